"""Dangling edges, with few unknown ids and with too many to send around."""

from __future__ import annotations

import pytest

from coauthor_graph.operators import validate


@pytest.mark.parametrize("sent", [0, 1 << 20])
def test_dangling_rows_are_counted_once(spark, monkeypatch, sent):
    monkeypatch.setattr(validate, "IDS_SENT", sent)
    authors = spark.createDataFrame([(1, "a"), (2, "b"), (3, ""), (4, "b")], "id bigint, name string")
    rows = [(1, 2), (1, 9), (9, 8), (9, 9), (8, 1), (2, 2), (1, 2)]
    collabs = spark.createDataFrame([(a, b, "p", None) for a, b in rows], "src bigint, dest bigint, paper_id string, title string")
    assert validate.graph_validate(authors, collabs).first().asDict() == {
        "authors": 4, "edges": 7, "self_loops": 2, "repeated_rows": 1, "dangling_rows": 4, "blank_names": 1, "duplicate_names": 1,
        "isolated_authors": 2}
