"""Saving and loading a graph as Parquet tables.

A dataset is named from the search text and the number of papers ingested:
``authors-<label>-total<n>.parquet`` and ``collab-<label>-total<n>.parquet``,
with colons removed from the label. Files are sorted within partitions on
``id`` and ``src`` so that point lookups skip row groups by their statistics.
Names have Bloom filters, which tell row groups without a name apart. The edges
are kept a second time in the order of ``dest`` (``collab-by-dest-...``), so that
an author's edges are found quickly from either end.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coauthor_graph.session import write_parquet_counted

AUTHOR_COLUMNS = ("id", "name")
EDGE_COLUMNS = ("src", "dest", "paper_id", "title")


def dataset_suffix(label: str, n: int) -> str:
    """``<label without colons>-total<n>``."""
    return f"{label.replace(':', '')}-total{n}"


def graph_paths(root: str, suffix: str) -> tuple[str, str]:
    return (os.path.join(root, f"authors-{suffix}.parquet"),
            os.path.join(root, f"collab-{suffix}.parquet"))


def standard_authors(df: DataFrame) -> DataFrame:
    """``id bigint, name string``, taking the first two columns by position."""
    first, second = df.columns[:2]
    return df.select(F.col(first).cast("bigint").alias("id"), F.col(second).cast("string").alias("name"))


def standard_edges(df: DataFrame) -> DataFrame:
    """``src, dest bigint, paper_id, title string``, taking the first four columns by position.

    Older saves name the paper id column differently; position is what counts.
    """
    c = df.columns[:4]
    return df.select(
        F.col(c[0]).cast("bigint").alias("src"),
        F.col(c[1]).cast("bigint").alias("dest"),
        F.col(c[2]).cast("string").alias("paper_id"),
        F.col(c[3]).cast("string").alias("title"),
    )


def by_dest_path(root: str, suffix: str) -> str:
    return os.path.join(root, f"collab-by-dest-{suffix}.parquet")


#: Parquet options for Bloom filters on names, as large as the names of a row group need.
NAME_FILTERS = {"parquet.bloom.filter.enabled#name": "true", "parquet.bloom.filter.adaptive.enabled": "true",
                "parquet.bloom.filter.max.bytes": str(8 << 20)}


def write_table(df: DataFrame, path: str, sort_key: str, options: dict[str, str] | None = None) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written.

    The count is observed by the write job itself, not read back.
    """
    return int(write_parquet_counted(df, path, sort_key, options=options)["rows"])


def graph_write(authors: DataFrame, collabs: DataFrame, root: str, label: str = "all",
                n: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Write both tables, replacing what was there; one row per table: ``table, path, rows``.

    ``n`` defaults to the number of distinct paper ids among the edges.
    ``options`` are further Parquet options, such as the size of row groups.
    """
    spark = authors.sparkSession
    if n is None:
        n = collabs.agg(F.count_distinct("paper_id")).first()[0]
    suffix, options = dataset_suffix(label, n), options or {}
    a_path, c_path = graph_paths(root, suffix)
    a_rows = write_table(standard_authors(authors), a_path, "id", NAME_FILTERS | options)
    c_rows = write_table(standard_edges(collabs), c_path, "src", options)
    # Ranges of both ends, as one author can hold a large share of the edges.
    by_dest = standard_edges(collabs).repartitionByRange("dest", "src").sortWithinPartitions("dest", "src")
    by_dest.write.mode("overwrite").options(**options).parquet(by_dest_path(root, suffix))
    return spark.createDataFrame(
        [("authors", a_path, a_rows), ("collabs", c_path, c_rows)],
        "table string, path string, rows bigint",
    )


def _read(spark: SparkSession, path: str, what: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"saved {what} table not found at {path}") from exc


def graph_read(spark: SparkSession, root: str, suffix: str) -> tuple[DataFrame, DataFrame]:
    """Load ``authors-<suffix>.parquet`` and ``collab-<suffix>.parquet`` in the standard schema."""
    a_path, c_path = graph_paths(root, suffix)
    return (standard_authors(_read(spark, a_path, "author")),
            standard_edges(_read(spark, c_path, "edge")))


def read_by_dest(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """The edges that :func:`graph_write` saved in the order of ``dest``."""
    return standard_edges(_read(spark, by_dest_path(root, suffix), "edge"))


def bucketed_table(spark: SparkSession, path: str, schema: str, keys: tuple[str, ...], buckets: int,
                   rows: DataFrame | None = None) -> DataFrame:
    """Open the bucketed table at ``path``, in this or another session; joins on ``keys`` don't shuffle it.

    ``rows`` are added to it first, one file for each bucket.
    """
    name, by = f"saved_{hashlib.sha256(path.encode()).hexdigest()[:24]}", ", ".join(keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
              f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{location}'")
    if rows is not None:
        rows.repartition(buckets, *keys).select(spark.table(name).columns).write.insertInto(name)
    return spark.table(name)


def read_graph_files(spark: SparkSession, authors_path: str, collabs_path: str) -> tuple[DataFrame, DataFrame]:
    """Load a graph from two explicit table paths, in the standard schema."""
    return (standard_authors(_read(spark, authors_path, "author")),
            standard_edges(_read(spark, collabs_path, "edge")))


# Reference SQL (DuckDB): reading the saved edge table back gives its rows as stored.
GRAPH_READ_SQL = "select src, dest, paper_id, title from saved_collabs"
