"""Field and phrase search predicates on small rows built here (titles and names are made up)."""

from __future__ import annotations

import pytest

from coauthor_graph.operators import search
from coauthor_graph.plans.query_text import search_predicate

ROWS = [
    (1, "Graph cuts for <i>images</i>", "an lstm model", ["Ada Example", "Bo Sample"], ["stat.TH"]),
    (2, "Graphs &amp; trees", None, ["ada example"], ["stat.ML", "cs.LG"]),
    (3, None, "graph theory in the abstract", [], None),
    (4, "A\n    wrapped graph title", "", ["Bo  Sample", ""], ["stat.TH", "math.ST"]),
    (5, "", None, None, ["stat.TH"]),
]


@pytest.fixture(scope="module")
def papers(spark):
    schema = "seq bigint, title string, summary string, authors array<string>, categories array<string>"
    return spark.createDataFrame(ROWS, schema)


def seqs(papers, pred):
    return sorted(r.seq for r in papers.where(pred).select("seq").collect())


def test_field_codes(papers):
    assert seqs(papers, search.search_field("ti", "graph")) == [1, 4]
    assert seqs(papers, search.search_field("abs", "graph")) == [3]
    assert seqs(papers, search.search_field("all", "graph")) == [1, 3, 4]
    assert seqs(papers, search.search_field("au", "sample")) == [1, 4]
    assert seqs(papers, search.search_field("cat", "stat.TH")) == [1, 4, 5]


def test_phrase_is_consecutive_and_within_one_name(papers):
    assert seqs(papers, search.search_phrase("ti", "graph cuts")) == [1]
    assert seqs(papers, search.search_phrase("ti", "cuts graph")) == []
    assert seqs(papers, search.search_phrase("au", "bo sample")) == [1, 4]
    assert seqs(papers, search.search_phrase("au", "example bo")) == []


def test_boolean_combinations_keep_null_fields_out_of_matches(papers):
    both = search.search_field("ti", "graph") & search.search_field("cat", "stat.TH")
    assert seqs(papers, both) == [1, 4]
    andnot = search.search_field("ti", "graph") & ~search.search_field("cat", "math.ST")
    assert seqs(papers, andnot) == [1]
    assert seqs(papers, ~search.search_field("cat", "stat.TH")) == [2, 3]


def test_raw_search_strings_use_the_same_predicates(papers):
    assert seqs(papers, search_predicate("ti:graph+AND+cat:stat.TH")) == [1, 4]
    assert seqs(papers, search_predicate("au:%22bo+sample%22")) == [1, 4]
    assert seqs(papers, search_predicate("all")) == [1, 2, 3, 4, 5]


def test_unknown_field_is_refused():
    with pytest.raises(ValueError):
        search.search_field("xx", "graph")


@pytest.mark.parametrize("start, size", [(0, 3), (2, 5), (7, 40), (13, 1), (14, 5), (0, 0)])
def test_pages_over_several_blocks(spark, monkeypatch, start, size):
    monkeypatch.setattr(search, "PAGE_BLOCK_BITS", 3)
    kept = [-9, -1, 0, 3, 7, 8, 9, 30, 31, 32, 500, 1 << 40, (1 << 40) + 1, (1 << 62) + 5]
    rows = [(s, "graph") for s in kept] + [(s + 1, "tree") for s in (0, 9, 500)] + [(None, "graph")]
    papers = spark.createDataFrame(rows, "seq bigint, title string")
    got = search.search_page(papers, search.title_has("graph"), start, size).orderBy("rank").collect()
    assert [(r.rank, r.seq) for r in got] == list(enumerate(kept))[start: start + size]
