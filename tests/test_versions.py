"""Paper versions, graph refreshes, search strings and name matches on small rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from coauthor_graph import jobs
from coauthor_graph.operators import lookup
from coauthor_graph.plans import query_text
from coauthor_graph.sources import tables

DELIVERIES = "seq bigint, entry_id string, title string, updated timestamp_ntz, authors array<string>"
URL = "http://example.org/abs/"
DAY = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def deliveries(spark):
    return spark.createDataFrame([
        (1, URL + "a/1v1", "one", DAY, ["Ann", "Bo"]),
        (2, URL + "a/1v3", "one, revised", None, ["New", "Bo", None, "Ann"]),
        (3, URL + "a/1v2", "late", DAY, ["Cy", "Bo"]),
        (4, "https://example.org/abs/a/1v3", "copy", DAY, ["Dee", "Bo"]),
        (5, URL + "a/1v1", "one", DAY + dt.timedelta(1), ["Ann", "Bo"]),
        (6, URL + "b", "no version", DAY, None),
        (7, None, "no url", DAY, ["Eve", ""]),
        (8, "c1234567890", "too many digits", DAY, ["Ann"]),
    ], DELIVERIES)


def test_search_strings_agree_with_their_predicates(spark, monkeypatch):
    """Made-up papers, some of them repeated, and strings of up to four random terms."""
    monkeypatch.setattr(query_text, "STRINGS_PER_SCAN", 0)
    rng = random.Random(5)
    text = lambda n: rng.choice([None, "", *[" ".join(rng.choices(["Graph", "cut", "a-b", "É", "of"], k=rng.randint(1, n))) for _ in range(8)]])
    rows = [(text(4), text(9), rng.choice([None, [], [text(2), text(3)]]), rng.choice([None, ["x.A"], ["x.A", None, "y"]])) for _ in range(60)]
    rows = [(i, *r) for i, r in enumerate(rows + rows[:20] * 2)]
    papers = spark.createDataFrame(rows, "seq bigint, title string, summary string, authors array<string>, categories array<string>"
                                   ).selectExpr("*", "timestamp_ntz'2026-01-01' as published", "'x' as entry_id")
    terms = ["all", "ti:graph", "ti:%22graph+cut%22", "all:%22a+b+of%22", "all:É", "au:cut", "au:%22of+graph%22", "cat:x.A", "cat:y", "ti:A-B"]
    strings = {"+".join([rng.choice(terms), *[f"{rng.choice(['AND', 'OR', 'ANDNOT'])}+{rng.choice(terms)}" for _ in range(rng.randint(0, 3))]]) for _ in range(40)}
    want = papers.select(F.explode(F.array_compact(F.array(*[F.when(query_text.search_predicate(q), F.lit(q)) for q in strings]))).alias("q"), "seq")
    got = query_text.search_string_papers(papers, spark.createDataFrame([(q,) for q in strings], "search_query string"))
    assert sorted(map(tuple, got.where("status = 'hit'").select("search_query", "seq").collect())) == sorted(map(tuple, want.collect()))


def test_unknown_names_match_other_spellings(spark):
    authors = spark.createDataFrame([(1, "Ann  Bo"), (2, "ann bo"), (3, "José"), (4, " ")], "id bigint, name string")
    requests = spark.createDataFrame(
        [("Ann Bo", "Ann Bo"), ("Ann Bo", None), ("ann bo", "José"), ("  ", "Nobody")], "author1 string, author2 string")
    got = {(r["requested"], r["id"], r["requests"]) for r in lookup.unknown_name_matches(requests, authors).collect()}
    assert got == {("Ann Bo", 1, 2), ("Ann Bo", 2, 2), ("José", 3, 1), ("  ", None, 1), ("Nobody", None, 1)}


def test_the_default_pair_has_an_answer(spark, sf0001):
    report = jobs.distance_report(spark, sf0001).collect()
    assert {r["hop"] for r in report} == {1, 2} and report[0]["status"] == "found"


def test_estimates_are_close(spark, sf001):
    papers = tables.papers(spark, sf001)
    names, pairs = set(), set()
    for r in papers.select("authors").collect():
        byline = {n for n in r["authors"] or [] if n is not None}
        names |= byline
        pairs |= {(a, b) for a in byline for b in byline if a < b}
    assert abs(jobs.approx_author_count(spark, sf001).first()[0] / len(names) - 1) < 0.02
    assert abs(jobs.approx_coauthor_pairs(spark, sf001).first()[0] / len(pairs) - 1) < 0.02
