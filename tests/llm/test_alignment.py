"""Token alignment against a plain version, and its fragments under any bracketing."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coauthor_graph.llm import alignment, jobs

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: null, empty, blanks, odd spaces, names of special tokens, a character the piece model changes, no spaces at all.
TEXTS = [None, "", " ", "  two  spaces ", "one", "one", "The cat sat on the unbelievable mat, didn't it?\n\n\tYes no", "naïve 漢字 🙂 é",
         "a <|endoftext|> b<s></s> <unk> <0x41>", "changed ▁ sign", "x" * 3000, "漢" * 900, " ".join(["Größe der Wörter", "tokenization's"] * 300)]


@pytest.fixture(scope="module")
def files():
    out = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(FOLDER, name), "rb") as f:
            out.append(f.read())
    return out


def plain(texts):
    """Per text: numbers of tokens and groups, the groups, and the linked tokens, by walking over both token lists."""
    a_coder = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_coder.encode_special_tokens = True
    b_coder = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = {c: bytes([b]) for b, c in alignment_letters().items()}
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = a_coder.encode(" " + text, add_special_tokens=False) if text else None
        a = list(zip(a.ids, (b"".join(letters[c] for c in t) for t in a.tokens))) if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode()) for i in (b_coder.encode(text) if text else []) for p in [b_coder.id_to_piece(i)]]
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        groups, links, own_a, own_b, at_a, at_b, rest = [], Counter(), [], [], 0, 0, list(b)
        for i, raw in a:
            own_a.append(i)
            at_a += len(raw)
            while rest and at_b + len(rest[0][1]) <= at_a:
                own_b.append(rest[0][0])
                at_b += len(rest.pop(0)[1])
            if at_a == at_b:
                groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
                links[own_a[-1], own_b[-1]] += 1
                own_a, own_b = [], []
        yield len(a), len(b), len(groups), ";".join(groups), links


def alignment_letters():
    """The character that byte-level vocabularies write for each byte."""
    from tokenizers.pre_tokenizers import ByteLevel

    out = {b: chr(b) for b in range(128) if chr(b).isprintable() and b != 32}
    for text in (chr(c) for c in (*range(0x800), *range(0x800, 0x110000, 0x400)) if not 0xD800 <= c < 0xE000):
        written = "".join(w for w, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text))
        out.update(zip(text.encode(), written))
    return out


@pytest.mark.parametrize("piece_bytes", [1 << 18, 7, 100, 1000])
def test_alignment_matches_a_plain_walk(spark, files, piece_bytes):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id int, text string, row string, piece string")
    got = {r["doc_id"]: r for r in alignment.with_alignment(docs, *files, piece_bytes=piece_bytes).collect()}
    assert len(got) == len(TEXTS)
    for i, want in enumerate(plain(TEXTS)):
        assert (got[i]["row"], got[i]["piece"]) == ("x", "y")
        found = got[i]["alignment"]
        assert tuple(found)[:4] == want[:4], TEXTS[i]
        links = Counter()
        for link, n in zip(found["links"], found["times"]):
            links[link & 0xFFFFFFFF, link >> 32] += n
        assert links == want[4]


def test_fragments_join_in_any_bracketing():
    rng = random.Random(3)
    tokens = [f"{rng.randint(0, 99)}{rng.choice(',,|')}" for _ in range(60)]
    parts = []
    for t in tokens:
        # A place where both kinds end comes with the second kind's token too.
        parts.append(alignment.Fragment(t, "7;") if t.endswith("|") else alignment.Fragment(t, "8,"))
    want = reduce(alignment.Fragment.__add__, parts)
    for _ in range(20):
        left = list(parts)
        while len(left) > 1:
            i = rng.randrange(len(left) - 1)
            left[i: i + 2] = [left[i] + left[i + 1]]
        assert left[0] == want
    assert alignment.Fragment() + want == want == want + alignment.Fragment()


def test_pieces_cover_each_byte_once():
    text = " " + " ".join(["wörd", "漢字漢字", "x" * 50, "a b", "  "] * 40)
    for size in (5, 64, 1000):
        raw, at = text.encode(), 0
        for piece, low, high in alignment.pieces_of(text, size):
            assert piece.encode()[low:high] == raw[at: at + high - low]
            at += high - low
        assert at == len(raw)


def test_job_counts_links_over_all_documents(spark, tmp_path):
    texts = [*TEXTS, *["one two three"] * 5, "one threes"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want, total = list(plain(texts)), Counter()
    for row in want:
        total.update(row[4])
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    for r in jobs.align_tokenizers(spark, str(tmp_path)).collect():
        n_a, n_b, n_groups, groups, links = want[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, n_groups, sum(links.values()))
        assert r["groups_sha256"] == (sha256(groups.encode()).hexdigest() if groups else "")
        assert r["n_best"] == sum(n for (a, b), n in links.items() if total[a, b] == most[b])
        assert r["count_sum"] == sum(n * total[x] for x, n in links.items())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.align_tokenizers(spark, str(tmp_path)).count() == 0
