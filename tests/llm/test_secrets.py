"""The secret scan against plain versions. All credentials here are made up for the test."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from coauthor_graph.llm import jobs, secrets


def entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def test_windows_match_counting_each_anew():
    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choice(rng.choice(["ab", string.ascii_letters, string.hexdigits])) for _ in range(rng.randint(0, 90)))
        covered = {i for s in range(len(text) - 15) if entropy(text[s: s + 16]) >= 3.3 for i in range(s, s + 16)}
        assert {i for a, b in secrets.random_parts(text, 16, 3.3) for i in range(a, b)} == covered


TEXTS = [
    None, "", "plain words only", 'Password = "hunter2-x" and TOKEN:abc', "token:token:abcdef", "api_key='k3yk3yk3y' apikey: 12345", "ſecret=abcdefgh",
    "AKIA" + "A1B2C3D4E5F6G7H8", "AKIAAKIA1234", "f" * 23 + " " + "0a" * 12, "é🙂 secret=== abcdef" * 2, "password" + " " * 100_000, "secret = x" * 5,
]


def plain(text: str) -> list[tuple[int, str, int]]:
    out = []
    for kind, pattern, good in (
            ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             lambda m: len(m[2]) >= 6),
            ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if good(m)]
    return sorted(out, key=lambda x: (x[0], secrets.KINDS.index(x[1])))


def test_job_finds_the_fixed_forms(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in jobs.find_secrets(spark, str(tmp_path)).collect():
        want = plain(TEXTS[r["doc_id"]] or "")
        written = ",".join(f"{k}:{s}:{e}" for s, k, e in want)
        assert r["base_sha256"] == sha256(written.encode()).hexdigest(), TEXTS[r["doc_id"]]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == kind for _, k, _ in want) for kind in ("assign", "access", "hex")]
        assert [x for x in r["spans"].split(",") if x and not x.startswith("random")] == [x for x in written.split(",") if x]


KEY = "wJq7xUtnFeMI9K8DsNGbPyR2fiCZaEo3vLh"  # made up


@pytest.mark.parametrize("text, found", [
    (f"use {KEY} here", [(4, 4 + len(KEY), "random")]),
    (f"at https://host.test/{KEY}", []),
    (f"sha256-{KEY}", []),
    ("id 3F2504E0-4F89-41D3-9A0C-0305E82C3301", []),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", []),
    ("Donaudampfschifffahrtsgesellschaftskapitaen getUserAccountByIdentifier", []),
    ("7194650238716405928371", []),
    (f"token={KEY}", [(0, 6 + len(KEY), "assign")]),
    ("", []),
])
def test_random_strings(text, found):
    base = secrets.by_rule(text)
    got = base + secrets.by_entropy(text, base, secrets.any_of(secrets.HARMLESS))
    assert [k for _, _, k in got] == [k for _, _, k in found]
    # The first and last windows of a random string can lie below the limit.
    assert all(a <= s <= a + 3 and b - 3 <= e <= b for (s, e, _), (a, b, _) in zip(got, found))


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, f"x {KEY}", "kept", 2)], "doc_id int, text string, kind string, secrets int")
    row = secrets.with_secrets(docs).collect()[0]
    assert row["kind"] == "kept" and [s["kind"] for s in row["secrets"]] == ["random"]
    assert secrets.with_secrets(docs, harmless=("x ",)).collect()[0]["secrets"] == []
    assert secrets.with_secrets(docs.limit(0)).count() == 0
