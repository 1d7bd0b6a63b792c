"""The corpus pipeline, stage by stage, on documents made up here; and operators whose input has columns of their own names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from coauthor_graph.llm import near_duplicates, sharding, url_filter

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _found string, kept int, text_key int"
WORDS = {"en": "the river and house with green water over small stones near old bridge people walk".split(),
         "de": "der fluss und das haus mit grünem wasser über kleine steine nahe alte brücke leute gehen".split()}
MAIL = "Write to ann.sample@example.org today."


def documents() -> list[tuple]:
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(WORDS[lang], k=80)), lang) for lang, first in (("en", 0), ("de", 100)) for i in range(first, first + 30)]
    texts += [(200, None, "en"), (201, "", "en"), (202, " \n", None), (203, "12 34", "de"),
              (204, texts[3][1], "en"), (205, texts[3][1], "en"), (None, texts[4][1], "en"),
              (206, " ".join(rng.choices(WORDS["en"], k=40_000)), None), (207, texts[7][1] + " " + MAIL + " " + texts[8][1], "en")]
    rows = [(i, t, lang, None, len(t or ""), "own", i, None) for i, t, lang in texts]
    return [*rows, rows[5], rows[-2]]


def test_stages_keep_clean_documents_whole(spark, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        after[name] = docs.collect()
    # Texts without a letter go; missing labels are filled in.
    assert sorted(str(r["doc_id"]) for r in after["language"]) == sorted(str(r[0]) for r in rows if r[0] not in (200, 201, 202, 203))
    assert {r["lang"] for r in after["language"] if r["doc_id"] == 206} == {"en"}
    # One of each group of equal texts stays, the one with the smallest id.
    left = {r["doc_id"]: r for r in after["near duplicates"]}
    assert sorted(left) == [*range(30), *range(100, 130), 206, 207] and len(left) == len(after["near duplicates"])
    texts = {r[0]: r[1] for r in rows}
    for r in after["personal data"]:
        want = texts[r["doc_id"]].replace("ann.sample@example.org", "[EMAIL]")
        assert (r["text"], r["n_chars"], r["_found"], r["kept"]) == (want, len(want), "own", r["doc_id"])
    # The packed pieces hold every masked text, byte for byte.
    pieces = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces.setdefault(r["doc_id"], []).append((r["piece"], bytes(r["content"])))
    assert {i: b"".join(part for _, part in sorted(found)).decode() for i, found in pieces.items()} == {r["doc_id"]: r["text"] for r in after["personal data"]}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["_at", "_part", "_n", "row", "kept", "_kept", "shape", "_SHAPE", "with.dot"])
def test_columns_of_any_name_stay(spark, name):
    rows = spark.range(6).selectExpr("id as doc_id", "concat('text of row ', id) as text", "'http://a.org/x' as url", f"id * 2 as `{name}`")
    for result in (sharding.shuffle_into_shards(rows, 2), near_duplicates.keep_one_of_each(rows, bits=0), url_filter.judge(rows)):
        assert sorted((r["doc_id"], r[name]) for r in result.collect()) == [(i, 2 * i) for i in range(6)]
