"""The Merkle manifest against a plain version that hashes lists."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from coauthor_graph.llm import jobs, merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string, id string"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root of a list of digests, and for each of them the steps (before, after) to it."""
    steps, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, below = [], []
        for s in range(0, len(nodes), 8):
            run = nodes[s: s + 8]
            for at in range(len(run)):
                for i in held[s + at]:
                    steps[i].append((run[:at], run[at + 1:]))
            up.append(hashed(*run))
            below.append(sum(held[s: s + 8], []))
        nodes, held = up, below
    return nodes[0], steps


def plain(rows: list[tuple]) -> list[tuple]:
    """Per row: id, leaf, subroot, root and the digests of its proof."""
    trees = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf_of(doc_id, source, lang, n_chars, text), doc_id))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: climb([leaf for _, _, leaf, _ in sorted(trees[lang])]) for lang in langs}
    root, top = climb([built[lang][0] for lang in langs])
    return [(doc_id, leaf, built[lang][0], root, "".join(x for before, after in below + above for x in before + after))
            for lang, above in zip(langs, top) for (_, _, leaf, doc_id), below in zip(sorted(trees[lang]), built[lang][1])]


def made_up(n: int, langs: list[str | None]) -> list[tuple]:
    rng = random.Random(n)
    return [(i * 3, rng.choice([None, "", "Some Text é", "UPPER"]), rng.choice(langs), rng.choice([None, "web"]), i, "x", "y") for i in range(n)]


def written(df) -> list[tuple]:
    return sorted(map(tuple, df.select("doc_id", "leaf", "subroot", "root", merkle.siblings("proof")).collect()), key=str)


# A third of the trees' rows or more lie in one language; some trees have one row, some a last run of one.
@pytest.mark.parametrize("rows", [
    made_up(1, ["en"]), made_up(9, ["en"]), made_up(150, ["en"] * 6 + [None, "", "é", "z", "fr"]),
    made_up(40, [f"l{i}" for i in range(30)]),
    [(None, None, None, None, None, None, None)] * 3 + [(5, "same", "en", "s", 1, "x", "y")] * 10 + [(None, "no id", "en", "s", 1, None, None)],
], ids=["one row", "last run of one", "one large tree", "many trees", "nulls and repeated rows"])
def test_proofs_match_lists(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.row_digest("doc_id", "source", "lang", "n_chars", "text"))
    got = merkle.with_proofs(docs, "lang", "doc_id").checkpoint()
    assert written(got) == sorted(plain(rows), key=str)
    assert set(got.columns) == {*docs.columns, "subroot", "proof"} and got.where(F.col("id") == "y").count() == sum(r[-1] == "y" for r in rows)
    assert got.where(merkle.folded("leaf", "proof") != F.col("root")).count() == 0
    assert got.where(merkle.folded(F.sha2("leaf", 256), "proof") == F.col("root")).count() == 0


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", merkle.row_digest("doc_id"))
    got = merkle.with_proofs(docs, "lang", "doc_id")
    assert got.count() == 0 and {"subroot", "root", "proof"} <= set(got.columns)


def test_tampered_documents_are_found(spark, tmp_path):
    rows = made_up(100, ["en", "fr"])
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    from zlib import crc32

    capital = {r[0] for r in rows if r[1] not in (None, "")}
    got = {r["doc_id"]: r["verified"] for r in jobs.verify_manifest(spark, str(tmp_path)).collect()}
    assert got == {i: crc32(str(i).encode()) % 3 != 0 or i not in capital for i in got} and len(set(got.values())) == 2
