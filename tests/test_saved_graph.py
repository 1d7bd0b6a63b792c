"""Saved graphs: lookups skip row groups, and a second question shuffles no edges."""

from __future__ import annotations

import re

import pytest

from coauthor_graph import jobs
from coauthor_graph.operators import lookup
from coauthor_graph.plans import traverse
from coauthor_graph.sources import storage
from tests.helpers import assert_same, rows_of

AUTHORS = 20_000


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Made-up authors, each with the ten that follow, in the order of the first; some edges are loops."""
    root = str(tmp_path_factory.mktemp("saved"))
    ids = spark.range(AUTHORS)
    authors = ids.selectExpr("id", "concat('Author ', hex(id * 7919 % 1000003)) as name")
    collabs = ids.selectExpr("id as src", f"explode(transform(sequence(0, 10), k -> (id + k * k * 37) % {AUTHORS})) as dest",
                             "concat('p', id) as paper_id", "repeat('title ', 5) as title")
    small = {"parquet.block.size": str(64 << 10), "parquet.page.size": str(16 << 10)}
    report = storage.graph_write(authors, collabs, root, "ti:made", 5, small).collect()
    assert [(r["table"], r["rows"]) for r in report] == [("authors", AUTHORS), ("collabs", 11 * AUTHORS)]
    return root, "timade-total5"


def rows_read(df) -> int:
    """The rows that the scan of a plan without shuffles gave, of those in the files."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numOutputRows").get().value()


def test_lookups_skip_row_groups(spark, saved):
    root, suffix = saved
    name = f"Author {7919 * 5 % 1000003:X}"
    found = jobs.author_by_name(spark, root, name, suffix)
    assert found.first()["id"] == 5 and rows_read(found) < AUTHORS / 2
    assert rows_read(jobs.author_by_name(spark, root, "Author none", suffix)) < AUTHORS / 2
    found = jobs.in_neighbors(spark, root, 700, suffix)
    assert found.count() == 11 and rows_read(found) < 11 * AUTHORS / 10


def test_edges_from_either_end_match_one_scan(spark, saved):
    root, suffix = saved
    edges, by_dest = jobs.graph_read(spark, root, suffix), storage.read_by_dest(spark, root, suffix)
    assert_same(rows_of(by_dest), rows_of(edges))
    for author in (0, 700, AUTHORS + 1):
        assert_same(rows_of(jobs.incident_collabs(spark, root, author, suffix)), rows_of(lookup.incident_collabs(edges, author)))
        assert_same(rows_of(jobs.coauthors(spark, root, author, suffix)), rows_of(lookup.coauthors(edges, author)))


def shuffled(df) -> list[str]:
    """For each scan of links in the plan, the steps between it and the join that uses it."""
    lines, out = str(df._jdf.queryExecution().executedPlan()).splitlines(), []
    for at, line in enumerate(lines):
        if "FileScan parquet" in line and "saved_" in line:
            assert "Bucketed: true" in line
            above, depth = [], re.search("[A-Z]", line).start()
            for step in reversed(lines[:at]):
                start = re.search("[A-Z]", step).start()
                if start < depth:
                    depth = start
                    above.append(step[start:].split()[0])
                    if "Join" in above[-1]:
                        break
            out.append(" ".join(above))
    return out


def test_saved_links_are_not_shuffled(spark, saved, monkeypatch):
    root, suffix = saved
    plain = traverse.prepare_graph(*storage.graph_read(spark, root, suffix))
    names = [f"Author {7919 * i % 1000003:X}" for i in (0, 5, 2000)]
    traverse.open_graph(spark, root, suffix)
    # The second time nothing is built any more.
    monkeypatch.setattr(traverse, "save_links", None)
    graph = traverse.open_graph(spark, root, suffix)
    for a, b in ((names[0], names[1]), (names[1], names[2])):
        assert_same(rows_of(traverse.distance_report(graph, a, b, 4)), rows_of(traverse.distance_report(plain, a, b, 4)))
    seeds = spark.createDataFrame([(5, 3)], "source bigint, limit int").checkpoint()
    level = traverse._first_level(graph, seeds).checkpoint()
    # As for a graph that is too large to broadcast.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        steps = shuffled(traverse._next_level(graph, level, [level]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert steps and not any("Exchange" in s for s in steps)


def test_evidence_reads_the_authors_of_the_path_only(spark, saved):
    graph = traverse.open_graph(spark, *saved)
    plan = str(traverse.hop_evidence(graph, [5, 42])._jdf.queryExecution().executedPlan())
    assert re.search(r"PushedFilters: \[.*In\(src, \[42,5\]\)|PushedFilters: \[.*In\(src, \[5,42\]\)", plan)
    assert traverse.hop_evidence(graph, [5, 42]).count() == 1 and traverse.hop_evidence(graph, None).count() == 0
