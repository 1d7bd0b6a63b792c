"""Sources and sinks: Parquet tables, landed Atom feed pages, saved graphs."""
