"""Fingerprints, model scores and edited texts against plain versions written from their definitions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from coauthor_graph.llm import jobs, language_model, near_duplicates
from coauthor_graph.llm.tables import drawn_rows

SPACE = " \t\n\x0b\x0c\r"


def plain_words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in SPACE:
        lower = lower.replace(c, " ")
    return [w for w in lower.split(" ") if w]


def plain_fingerprint(text: str | None) -> int:
    words = plain_words(text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one two", "A b\tC\x0bd", "É É É é", "a b c d", "x " * 5000]
    texts += [" ".join(rng.choice("ab Cd éf 漢字 9".split()) for _ in range(rng.randint(1, 60))) for _ in range(50)]
    for text in texts:
        assert near_duplicates.fingerprint(text) == plain_fingerprint(text)


def plain_model(texts: list[str | None]):
    """Interpolated modified Kneser-Ney over word pairs; texts follow an end mark and close with one."""
    pairs, words = Counter(), Counter()
    for text in texts:
        line = ["", *plain_words(text), ""]
        pairs.update(zip(line, line[1:]))
        words.update(line[1:])
    before = Counter(second for _, second in pairs)

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0.0] + [min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]

    of_pairs, of_words = discounts(pairs.values()), discounts(before.values())
    spare = sum(of_words[min(3, c)] for c in before.values()) / len(pairs)
    given = Counter()
    for (first, _), c in pairs.items():
        given[first] += of_pairs[min(3, c)]

    def probability(first: str, second: str) -> float:
        low = max(0, before[second] - of_words[min(3, before[second])]) / len(pairs) + spare / (len(words) + 1)
        if not words[first]:
            return low
        c = pairs[first, second]
        return (max(0, c - of_pairs[min(3, c)]) + given[first] * low) / words[first]

    return words, probability


def test_language_model_scores(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(40)], k=rng.randint(0, 30))) for _ in range(80)] + [None, "", "W1 w1"]
    words, probability = plain_model(texts)
    # All known words and one unknown word share the whole probability after any word.
    for first in ["", "w0", "w7"]:
        assert math.isclose(sum(probability(first, w) for w in [*words, "new"]), 1, rel_tol=1e-9)
    asked = [*texts[:20], None, "", "new words w3", "W2\tw3 w2"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    table = spark.createDataFrame(list(enumerate(asked)), "i int, text string")
    total = sum(words.values())
    for r in language_model.with_scores(table, model).collect():
        line = ["", *plain_words(asked[r["i"]]), ""]
        score = sum(math.log10(probability(a, b)) for a, b in zip(line, line[1:]))
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in line[1:])
        assert (r["scores"]["n_tokens"], r["scores"]["n_known"]) == (len(line) - 1, sum(w in words for w in line[1:]))
        assert math.isclose(r["scores"]["score"], score, rel_tol=1e-9) and math.isclose(r["scores"]["base_score"], base, rel_tol=1e-9)


def test_edited_texts(spark, tmp_path):
    texts = {3: "abcdef", 5: None, 8: "é漢字xy", 9: "", 12: "a longer text than the others", 20: "z"}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    ids = list(texts)
    got = {r["doc_id"]: r for r in jobs.fingerprint_documents(spark, str(tmp_path)).collect()}
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        own, following = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())


def test_samples_stay_within_their_bound(spark):
    rows = spark.range(200_000, numPartitions=16)
    sizes = [drawn_rows(rows, 200_000, 2_000, seed).count() for seed in range(3)]
    assert all(1_500 < n <= 2_000 for n in sizes) and drawn_rows(rows, 200_000, 200_000).count() == 200_000
    assert drawn_rows(rows, 200_000, 2_000).agg(F.max("id")).first()[0] > 190_000
