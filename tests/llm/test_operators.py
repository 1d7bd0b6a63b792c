"""Each text operator on small rows made up here, against a plain version, a round trip or held-out texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coauthor_graph.llm import (language, language_model, near_duplicates, packing, personal_data, pieces, sharding, simhash,
                                tables, url_filter, vector_search)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, fingerprint string"
# Made-up texts: null, empty, blank, repeated, without letters, and one very long.
ODD = [None, "", " \n", "one", "same text here again", "same text here again", "12 34", "é" * 70_000, "Mail a.b@example.org or +1 (555) 010-9999."]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, None, None, "x", "y") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "en", "s", 1, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(rng, n=60):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randint(0, 9)) for _ in range(n))


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(40):
        base = words(rng, 300).split()
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(300)] = "changed"
            texts.append(" ".join(base))
    prints = [near_duplicates.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    # Small leaves and tasks force the trees to split and the shards to be dealt out.
    got = near_duplicates.near_duplicate_groups(docs, leaf_rows=10, task_rows=15)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(group))
    assert len(set(group)) < len(texts)
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(group))


def test_odd_rows_in_near_duplicates(odd, none):
    assert near_duplicates.near_duplicate_groups(odd).count() == len(ODD) + 2
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert {0, 4} <= {r["doc_id"] for r in kept.collect()} and kept.where("doc_id in (1, 2, 5)").count() == 0
    assert near_duplicates.keep_one_of_each(none).count() == 0


def test_personal_data(spark, odd, none):
    texts = [f"Call +1 (555) 010-{n:04d} now, card 4111 1111 1111 1111, host 10.0.{n % 200}.7 or u{n}@mail.example.com." for n in range(60)]
    weights = personal_data.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    finder = personal_data.Finder(weights)
    base, added = finder.spans(texts[0])
    assert [k for *_, k in base] == ["phone", "card", "ip", "email"] and not added
    # National forms are learnt from the international ones; plain numbers are not taken.
    assert [k for *_, k in finder.spans("ring (555) 010-1234 later")[1]] == ["phone"]
    assert finder.spans("in 1999 we had 12 of 30") == ([], [])
    masked = personal_data.mask_personal_data(odd, weights)
    assert masked.columns == odd.columns and masked.where("doc_id = 8").first()["text"] == "Mail [EMAIL] or [PHONE]."
    assert personal_data.with_personal_data(none, personal_data.train(none)).count() == 0


def test_packing_keeps_all_tokens_within_the_budget(odd, none):
    got = packing.pack(odd, context=64, batch_tokens=256, buckets=4).toPandas()
    sizes = [len((t or "").encode()) + 1 for t in [*ODD, ODD[4], "no id"]]
    assert got["n_tokens"].sum() == sum(sizes) and (got["n_tokens"] <= got["bucket"]).all()
    batches = got.groupby(["bucket", "batch"])
    assert (batches.size() * batches["bucket"].first() <= 256).all()
    assert not got.duplicated(["bucket", "batch", "slot"]).any()
    assert packing.pack(none).count() == 0


def test_packed_pieces_hold_their_own_text(spark, odd):
    # Made-up texts; some end where a piece does, and ids are repeated and null.
    texts = [*ODD, ODD[4], "no id", "x" * 63, "y" * 64, "\r\n\u0085\u2028" * 40]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(1, t) for t in texts[-3:]], "doc_id bigint, text string"))
    got = packing.pack(docs, context=64, batch_tokens=256, buckets=4).toPandas()
    last = got["n_tokens"] - got["content"].map(len)
    assert set(last) == {0, 1} and last.sum() == len(texts)
    whole = {i: b"".join(g.sort_values("piece")["content"]) for i, g in got[got["doc_id"] != 1].groupby("doc_id")}
    assert whole[7].decode() == ODD[7] and whole[8].decode() == ODD[8]
    assert sorted(b"".join(got["content"])) == sorted("".join(t or "" for t in texts).encode())
    ids = spark.createDataFrame([(1, [*range(10)]), (1, []), (2, None), (None, [7] * 4)], "doc_id bigint, ids array<int>")
    cut = packing.pack(ids, tokens=F.col("ids"), context=4, batch_tokens=8).collect()
    assert sorted(r["content"] for r in cut) == [[0, 1, 2, 3], [4, 5, 6, 7], [7] * 4, [8, 9]]
    assert all(len(r["content"]) == r["n_tokens"] for r in cut)


def test_buckets_have_the_least_padding():
    from itertools import combinations

    rng = random.Random(2)
    for _ in range(30):
        sizes = {rng.randint(1, 30): rng.randint(1, 9) for _ in range(7)}
        padded = lambda ends: sum(n * min(e for e in ends if e >= s) for s, n in sizes.items())
        best = min(padded((*c, max(sizes))) for k in range(3) for c in combinations(sizes, k))
        assert padded(packing.best_buckets([*sizes], [*sizes.values()], 3)) == best


def test_shards_are_even_and_shuffled(spark, odd, none):
    got = sharding.shuffle_into_shards(spark.range(0, 1003, numPartitions=5), 7, seed=3).toPandas()
    assert sorted(got["id"]) == list(range(1003)) and set(got.groupby("shard").size()) == {143, 144}
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert abs(np.corrcoef(got["id"], got["shard"])[0, 1]) < 0.15
    assert sharding.shuffle_into_shards(odd, 3).count() == len(ODD) + 2
    assert sharding.shuffle_into_shards(none, 3).count() == 0


def test_large_draws_have_the_right_mean():
    rng = np.random.default_rng(0)
    drawn = [sharding.draw(rng, 10**10, 3 * 10**10, 10_000) for _ in range(300)]
    assert abs(np.mean(drawn) - 2500) < 15 and 30 < np.std(drawn) < 60


def test_simhash_and_its_near_pairs(spark, odd, none):
    rng = np.random.default_rng(4)
    prints = rng.integers(-(1 << 63), 1 << 63, 200)
    prints = np.concatenate([prints, prints[:80] ^ (np.int64(1) << rng.integers(0, 63, 80)), prints[:40] ^ np.int64(0b10101)])
    want = {(int(a), int(b)) for a in prints for b in prints if a < b and (int(a) ^ int(b) & (1 << 64) - 1).bit_count() >= 0
            and ((int(a) ^ int(b)) & (1 << 64) - 1).bit_count() <= 3}
    pairs = simhash.near_pairs(spark.createDataFrame([(int(x),) for x in prints], "fingerprint bigint"))
    got = [tuple(r) for r in pairs.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    named = {r["doc_id"]: r["fingerprint"] for r in simhash.with_simhash(odd.select("doc_id", "text"), ["doc_id"]).collect()}
    assert len(named) == len(ODD) + 1 and named[4] == named[5] and named[0] == named[1]
    assert simhash.with_simhash(none.select("doc_id", "text"), ["doc_id"]).count() == 0


def test_url_filter(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.NET/en/1?x", "https://b.net", "https://b.net/", "ftp://x.org/fr/1#a", "http://example.com/de/2"]
    urls += [f"http://h{i}.net/spam/{i}" for i in range(50)] + ["http://fresh.info/spam/7", "http://fresh.info/news/7"]
    rows = {r["url"]: r for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert [(rows[u]["host"], rows[u]["path"], rows[u]["rule"]) for u in urls[:8]] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("b.net", "", None), ("b.net", "/", "net/"),
        ("x.org", "/fr/1", "org/fr/"), ("example.com", "/de/2", "example.com/de/")]
    assert rows["http://fresh.info/spam/7"]["verdict"] == "block" and rows["http://fresh.info/news/7"]["verdict"] == "allow"
    assert url_filter.judge(spark.createDataFrame([], "url string, host string")).count() == 0


def test_pieces_are_those_of_the_library(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library, own = SentencePieceProcessor(model_proto=model), pieces.PieceCoder(model)
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "a", "the", "ing", "é", "日本", "▁", ".", "..", "http://", "don't", "😀", "\x00", "12", "    x", "();"]
    for text in ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]:
        ids = library.encode(text) + [library.eos_id()]
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)
    coded = pieces.with_ids(odd, model)
    assert coded.where("doc_id < 8 and pieces.text <> coalesce(text, '')").count() == 0
    again = pieces.with_text(coded.select("pieces.ids", "pieces.text"), model, out="again")
    assert again.where("again <> text").count() == 0


def test_languages_of_unseen_texts(spark, odd, none):
    rng = random.Random(6)
    kinds = {"en": "the of and thing with that shall", "de": "der die und nicht schön über ein", "fr": "le la être très pour qui où"}
    text = lambda k: " ".join(rng.choices(kinds[k].split(), k=30))
    model = language.train(spark.createDataFrame([(text(k), k) for k in kinds for _ in range(40)], "text string, lang string"))
    new = spark.createDataFrame([(text(k), k) for k in kinds for _ in range(10)], "text string, lang string")
    assert language.with_language(new, model).where("language.lang <> lang or language.score not between 0 and 1").count() == 0
    found = {r["doc_id"]: r["language"]["lang"] for r in language.with_language(odd, model).collect()}
    assert [found[i] for i in (0, 1, 2, 6)] == ["und"] * 4 and found[7] != "und"
    assert language.with_language(odd, language.train(none)).where("language.lang <> 'und'").count() == 0


def test_copies_count_once_in_language_training(spark, monkeypatch):
    rows = spark.createDataFrame([("the same text", "en")] * 500 + [("ein anderer", "de")], "text string, lang string")
    seen = []
    monkeypatch.setattr(language, "fit", lambda presence, labels: seen.append((len(presence), labels)))
    language.train(rows)
    assert seen == [(2, ["de", "en"])]


def test_copies_do_not_crowd_out_other_texts_in_language_training(spark, monkeypatch):
    rows = spark.createDataFrame([("the same text", "en")] * 5000 + [(f"the text of {i}", "en") for i in range(99)], "text string, lang string")
    seen = []
    monkeypatch.setattr(language, "fit", lambda presence, labels: seen.append(len(labels)))
    language.train(rows, train_rows=50)
    assert 30 < seen[0] < 70


def test_languages_of_very_long_texts(spark):
    # Made-up languages: each has its own 3,000 characters, in any order.
    rng = np.random.default_rng(9)
    text = lambda kind, n: "".join(map(chr, rng.integers(0x4E00 + 3000 * kind, 0x4E00 + 3000 * (kind + 1), n)))
    model = language.train(spark.createDataFrame([(text(k, 300), str(k)) for k in range(3) for _ in range(60)], "text string, lang string"))
    long = [text(k, 400_000) for k in range(3)]
    assert max(np.mean(language.presence(t) > 0.5) for t in long) < 0.5
    assert [model.languages[i] for i in model.scores(long).argmax(axis=1)] == ["0", "1", "2"]


def test_language_model_is_a_distribution(spark, odd, none):
    rng = random.Random(7)
    model = language_model.train(spark.createDataFrame([(words(rng, 20),) for _ in range(50)], "text string"))
    known = sorted({f"{w}{d}" for w in "alpha beta gamma delta epsilon zeta eta theta iota kappa".split() for d in range(10)})
    # After a known word: all words, the end, and one share for unknown words.
    first, both = model.score(["alpha1"]), model.score([f"alpha1 {w}" for w in [*known, "unseen"]])
    hashes, sizes = language_model.tokens(["alpha1"])
    assert model.ids(hashes)[0] < model.starts[-1] and sizes[0] == 2
    after = {w: s for w, s in zip([*known, "unseen"], both["score"])}
    end = {w: s for w, s in zip([*known, "unseen"], model.score([*known, "unseen"])["score"])}
    start = {w: model.score([w])["score"][0] for w in ("alpha1",)}
    assert np.isfinite([*after.values(), *end.values(), *start.values()]).all() and first["n_known"][0] == 2
    scores = language_model.with_scores(odd, model).select("scores.*").toPandas()
    assert len(scores) == len(ODD) + 2 and (scores["score"] < 0).all()
    assert language_model.with_scores(odd, language_model.train(none)).count() == len(ODD) + 2


def test_vector_search_matches_all_scores(spark):
    rng = np.random.default_rng(8)
    rows = [[int(x) for x in v] for v in rng.integers(-9, 9, (400, 6))]
    table = spark.createDataFrame([*enumerate(rows), (400, None), (401, [1, None]), (402, [5])], "vec_id bigint, vector array<bigint>")
    got = sorted(tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=5, range_rows=50, query_rows=7).collect())
    whole = np.array([*rows, [5, 0, 0, 0, 0, 0]])
    ids, want = [*range(400), 402], []
    for q in range(0, 400, 20):
        best = sorted((-int(s), i) for i, s in zip(ids, whole @ whole[q]) if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_copies_of_a_vector_are_searched_in_parts(spark, monkeypatch):
    search = vector_search.best_rows

    def bounded(queries, query_ids, floor, rows, ids, k):
        assert len(rows) <= 50
        return search(queries, query_ids, floor, rows, ids, k)

    monkeypatch.setattr(vector_search, "best_rows", bounded)
    table = spark.createDataFrame([(i, [3, 4] if i % 3 else [i % 7, -i % 5]) for i in range(400)], "vec_id bigint, vector array<bigint>")
    got = vector_search.top_k(table, F.col("vec_id") == 1, k=300, range_rows=50).toPandas()
    rows = {r["vec_id"]: r["vector"] for r in table.collect()}
    best = sorted((-(3 * a + 4 * b), i) for i, (a, b) in rows.items() if i != 1)[:300]
    assert [*zip(-got.sort_values("rank")["score"], got.sort_values("rank")["vec_id"])] == best


def test_texts_come_in_slices_of_bounded_size():
    texts = [None, "", "x" * 50, "yy", "é" * 3, None]
    slices = list(tables.text_slices(iter([pa.array(texts), pa.array([], pa.string()), pa.array(texts[2:]).slice(1)]), size=10))
    assert slices == [[None, "", "x" * 50], ["yy", "é" * 3], [None], ["yy", "é" * 3], [None]]


def test_filtering_by_language_scores_each_text_once(odd):
    found = language.with_language(odd, language.LanguageModel([], np.zeros((language.WIDTH, 0), np.float32)))
    plan = found.where("language.lang <> 'und'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
