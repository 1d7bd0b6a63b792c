"""Pages of unusual but valid form, overlapping pages, and tables stored as folders."""

from __future__ import annotations

import pytest

from coauthor_graph import jobs
from coauthor_graph.sources import tables
from tests.helpers import assert_same, rows_of

# Made-up pages for the test.
ENTRY = ('<{p}entry><{p}id>http://example.org/abs/{i}v1</{p}id><{p}title>T</{p}title>{authors}'
         '<x:primary_category xmlns:x="http://example.org/x" term="stat.TH"/></{p}entry>')
PAGE = '{head}<{p}feed xmlns{q}="http://www.w3.org/2005/Atom"><t:totalResults xmlns:t="http://example.org/t">9</t:totalResults>{entries}</{p}feed{tail}'


def page(ids=("1",), names=("A",), p="", head="", tail=">"):
    authors = "".join(f"<{p}author><{p}name>{n}</{p}name></{p}author>" for n in names)
    return PAGE.format(head=head, p=p, q=":a" if p else "", tail=tail, entries="".join(ENTRY.format(p=p, i=i, authors=authors) for i in ids))


def pages(spark, bodies):
    schema = "fetch_id bigint, search_query string, start bigint, max_results int, fetched_at timestamp_ntz, body string"
    return spark.createDataFrame([(i, "all", start, 10, None, body) for i, (start, body) in enumerate(bodies)], schema)


# Extension elements that are named like Atom's own, and an entry quoted within another one.
FOREIGN = page().replace("<entry>", '<m:entry xmlns:m="http://example.org/m"><m:id>no</m:id></m:entry><entry xmlns:m="http://example.org/m">'
                         "<m:id>no</m:id><m:author><m:name>no</m:name></m:author><source><id>no</id><title>no</title></source>").replace(
    "</entry>", '<m:title>no</m:title><m:category term="no"/><category term="stat.TH"/></entry>')


def parses(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("feed_pages", "distance_requests", "saved_authors", "saved_collabs"):
        spark.read.parquet(tables.table_path(sf0001, name)).repartition(3).write.parquet(tables.table_path(str(tmp_path), name))
    for stream, batch in ((jobs.feed_entries_stream, jobs.feed_entries), (jobs.harvest_progress_stream, jobs.harvest_progress),
                          (jobs.batch_distance_stream, jobs.batch_distance)):
        want = batch(spark, sf0001)
        assert want.count() > 0
        assert_same(rows_of(stream(spark, str(tmp_path)).select(want.columns)), rows_of(want), stream.__name__)
    assert jobs.incremental_ingest(spark, str(tmp_path)).count() == jobs.incremental_ingest(spark, sf0001).count()
