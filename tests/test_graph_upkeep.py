"""Reconciling, merging and refreshing a saved graph, and what categories add; all rows are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coauthor_graph import jobs
from coauthor_graph.operators import people, stats, validate
from coauthor_graph.sources import tables

URL = "http://example.org/abs/"
EDGES = "src bigint, dest bigint, paper_id string, title string"
PAPERS = "seq bigint, entry_id string, title string, authors array<string>"


@pytest.fixture(scope="module")
def authors(spark):
    return spark.createDataFrame([(0, "Ann"), (3, "Bo"), (5, "Bo"), (7, "ANN "), (8, "")], "id bigint, name string")


def test_reconcile_finds_lost_doubled_and_unsaved_edges(spark, authors):
    log = spark.createDataFrame([
        (1, URL + "same", "t", ["Ann", "Bo"]), (2, URL + "lost", "t", ["Ann", "Bo", ""]), (3, URL + "twice", "t", ["Ann", "Bo"]),
        (4, URL + "new", "t", ["Ann", None, "Nobody"]), (5, URL + "alone", "t", ["Ann"]), (6, None, "t", ["Ann", "Bo"]), (7, URL + "none", "t", None),
        (8, URL + "turned", "t", ["Bo", "Ann"])], PAPERS)
    saved = spark.createDataFrame([
        (0, 3, "same", "another title"), (0, 3, "lost", "t"), (0, 3, "twice", "t"), (0, 3, "twice", "t"), (0, 3, "other", "t"), (0, 3, "turned", "t")], EDGES)
    assert {tuple(r) for r in validate.graph_reconcile(authors, saved, log).collect()} == {
        ("same", 1, 1, 0, 0, "equal"), ("lost", 3, 1, 2, 0, "differs"), ("twice", 1, 2, 0, 1, "differs"), ("new", 3, 0, 3, 0, "unsaved"),
        ("other", 0, 1, 0, 1, "unlogged"), ("turned", 1, 1, 1, 1, "differs")}


def test_spellings_become_one_author(spark, authors):
    papers = spark.createDataFrame([
        (2, URL + "b", "two", ["José", "ann", None, " josé"]), (1, "c", None, ["New  Name", "bo", "\t"]), (3, None, "x", None)], PAPERS)
    saved = spark.createDataFrame([(7, 5, "a", "one"), (7, 5, "a", "one"), (0, 7, "a", "one"), (99, 5, "a", "one")], EDGES)
    merged = people.merge_spellings(authors, saved, papers)
    assert sorted(map(tuple, merged.authors.select("id", "name").collect())) == [(0, "Ann"), (3, "Bo"), (8, ""), (9, "New  Name"), (10, "José")]
    assert sorted(map(tuple, merged.merged_ids.collect())) == [(0, 0), (3, 3), (5, 3), (7, 0), (8, 8)]
    assert sorted(map(str, map(tuple, merged.collabs.collect()))) == sorted(map(str, [
        (0, 3, "a", "one"), (0, 3, "a", "one"), (0, 0, "a", "one"), (99, 3, "a", "one"),
        (10, 0, "b", "two"), (10, 10, "b", "two"), (0, 10, "b", "two"), (9, 3, "c", None), (9, 8, "c", None), (3, 8, "c", None)]))


def test_category_gain(spark):
    papers = spark.createDataFrame([
        (["A", "B"], ["stat.ML", "x"]), (["A", "B", "C", "C", None], ["x", "y", "x", None]), (["C", "A"], ["y"]), (["D", ""], None), (None, ["z"]), (["A"], ["only.main", "stat.TH"])],
        "authors array<string>, categories array<string>")
    assert {tuple(r) for r in stats.category_gain(papers).collect()} == {("x", 1, 1, 2), ("y", 2, 1, 2), ("z", 1, 0, 0), ("only.main", 0, 0, 0)}


def test_category_gain_shuffles_each_pair_once(spark):
    rows = [(["Ann", "Bo", "Cy"], ["stat.ML"]), (["Ann", "Bo", "Di"], ["x", "y"])]
    gain = stats.category_gain(spark.createDataFrame(rows, "authors array<string>, categories array<string>"))
    plan = gain._jdf.queryExecution().executedPlan().toString()
    by_pair = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "a#" in line and "b#" in line]
    assert len(by_pair) == 2  # pairs inside and outside the main dataset


def test_separate_hash_passes_over_seeds_that_mix_values(spark):
    names = spark.createDataFrame([("Ann",), ("Bo",), ("Bo",), (None,)], "name string")
    # The first seed gives all values one hash.
    hashed = stats.separate_hash(names, lambda seed, value: F.when(seed == 0, 0).otherwise(F.xxhash64(seed, value)))
    assert names.select(hashed("name")).distinct().count() == 3


def test_merged_graphs_are_written(spark, sf0001, tmp_path):
    edges = jobs.merge_spellings(spark, sf0001, str(tmp_path))
    authors = spark.read.parquet(str(tmp_path / "authors-merged.parquet"))
    became = spark.read.parquet(str(tmp_path / "merged-ids.parquet"))
    assert became.count() == tables.saved_authors(spark, sf0001).count() and authors.count() == authors.select("name_key").distinct().count()
    assert edges.count() > tables.saved_collabs(spark, sf0001).count()
