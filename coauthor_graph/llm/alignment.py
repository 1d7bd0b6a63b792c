"""Aligning the tokens of two tokenizers over the same bytes.

A byte-level BPE vocabulary and a SentencePiece model cut a text at different
places. Where tokens of both end at the same byte, the tokens up to there form a
group. A group's two last tokens end together and are linked.

A very long text is aligned in pieces, each in a task of its own. A piece is a
range of bytes, and takes the tokens that end in it. What it finds is a
fragment: tokens up to the first common end (their group may begin in an earlier
piece), whole groups, and tokens after the last common end. Fragments can be
joined in any bracketing as long as their order stays, so they are joined in
rounds of a few neighbours each.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from coauthor_graph.llm.shared_files import ArrayFolder
from coauthor_graph.llm.tables import text_slices
from coauthor_graph.session import ensure_checkpoint_dir, scratch_path

#: Bytes of a piece of a long text, and fragments joined at once.
PIECE_BYTES, FAN = 1 << 18, 8
#: Files that hold the counts of linked tokens, by the piece token's id.
COUNT_SHARDS = 128

# How byte-level vocabularies divide a text before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both tokenizers end a token before a single space between two visible characters. Here these are ASCII characters, or
# those that take two bytes from U+00C0 on.
_CUT = re.compile(rb"(?:(?<=[!-~])|(?<=[\xc3-\xdf][\x80-\xbf])) (?=[!-~\xc3-\xdf])")
_SPACE = "▁"

FRAGMENT = "head_a string, head_b string, groups string, tail_a string, tail_b string"
RESULT = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>, times array<int>"


class Fragment(NamedTuple):
    """Aligned tokens of neighbouring bytes, written as decimal ids.

    Each id is followed by a comma, or where tokens of both kinds end, by ``|`` (first
    kind) or ``;`` (second). Without such a place, all tokens are in the head.
    """

    head_a: str = ""
    head_b: str = ""
    groups: str = ""
    tail_a: str = ""
    tail_b: str = ""

    def __add__(self, after: Fragment) -> Fragment:
        if not self.head_a.endswith("|"):
            return Fragment(self.head_a + after.head_a, self.head_b + after.head_b, *after[2:])
        a, b = self.tail_a + after.head_a, self.tail_b + after.head_b
        if not a.endswith("|"):
            return self._replace(tail_a=a, tail_b=b)
        return Fragment(self.head_a, self.head_b, self.groups + a + b + after.groups, *after[3:])

    def closed(self) -> str:
        """The groups of a whole text: ``a1,a2|b1;a3|b2,b3``."""
        return (self.head_a + self.head_b + self.groups)[:-1]


def byte_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Bytes and id of each entry of a byte-level BPE vocabulary file (JSON) but the special tokens."""
    file = json.loads(vocabulary)
    model, merges = file["model"], [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
    if (file["pre_tokenizer"] or {}).get("type") != "ByteLevel" or file["normalizer"]:
        raise ValueError("only byte-level vocabularies that leave texts as they are are supported")
    ids = [model["vocab"][a + b] for a, b in merges]
    if ids != sorted(ids):
        raise ValueError("only vocabularies whose ids are in the order of their merges are supported")
    # Visible bytes stand for themselves, the others for the characters from U+0100 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    special = {t["content"] for t in file["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}


class Aligner:
    def __init__(self, vocabulary: bytes, model: bytes):
        ranks = byte_ranks(vocabulary)
        self.a = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = b = SentencePieceProcessor(model_proto=model)
        probe = " aÅﬁ  b\t"
        if b.normalize(probe) != (_SPACE + probe).replace(" ", _SPACE):
            raise ValueError("only models that leave texts as they are, with a space before them, are supported")
        self.raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(_SPACE, " ").encode()
                      for i in range(b.get_piece_size())]
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = list(map(len, ranks))
        self.size_b = np.array(list(map(len, self.raw_b)))
        # Each id as it is written within a group and at its end.
        self.written = np.array([f"{i}{end}" for n, last in ((len(self.size_a), "|"), (len(self.size_b), ";")) for i in range(n) for end in (",", last)], object)

    def align(self, texts: list[str], low: list[int], high: list[int]) -> Iterator[tuple | None]:
        """For each text (a space first), of the tokens that end in its bytes ``low < end <= high``: their fragment, numbers and links.

        None stands for texts that the tokens don't give back.
        """
        of_a = self.a.encode_ordinary_batch(texts, num_threads=1)
        of_b = self.b.encode([t[1:] for t in texts], num_threads=1)
        for text, a, b, lo, hi in zip(texts, of_a, of_b, low, high):
            # A byte-level vocabulary gives any text back.
            if b"".join(map(self.raw_b.__getitem__, b)) != text.encode():
                yield None
                continue
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
            in_a, in_b = (slice(*np.searchsorted(e, (lo, hi), side="right")) for e in (end_a, end_b))
            yield self.fragment(a[in_a], b[in_b], end_a[in_a], end_b[in_b])

    def fragment(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> tuple:
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        # Each group's tokens of the first kind come first, then those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate(([0], stop_b))[np.cumsum(last_a) - last_a]] = a * 2 + last_a
        order[np.arange(len(b)) + np.concatenate((stop_a, [len(a)]))[np.cumsum(last_b) - last_b]] = (len(self.size_a) + b) * 2 + last_b
        ids = self.written[order].tolist()
        links, times = np.unique(b[stop_b - 1] << 32 | a[stop_a - 1], return_counts=True)
        if not len(stop_a):
            return Fragment("".join(ids[: len(a)]), "".join(ids[len(a):])), len(a), len(b), 0, links, times
        first, head, tail = stop_a[0], stop_a[0] + stop_b[0], stop_a[-1] + stop_b[-1]
        open_a = tail + len(a) - stop_a[-1]
        parts = Fragment(*("".join(ids[s:e]) for s, e in ((0, first), (first, head), (head, tail), (tail, open_a), (open_a, None))))
        return parts, len(a), len(b), len(stop_a), links, times


def pieces_of(text: str, size: int = PIECE_BYTES) -> Iterator[tuple[str, int, int]]:
    """A text (a space first) in ranges of about ``size`` bytes: what to tokenize for each, and the range's place in it.

    What is tokenized begins and ends where both tokenizers end a token, so the tokens are those of the whole text.
    """
    raw = text.encode()
    cuts = np.array([0, *(m.start() for m in _CUT.finditer(raw)), len(raw)])
    # A range without any cut would have to tokenize all of its neighbour's text again; it joins the next one.
    bounds = [0]
    for at in range(size, len(raw), size):
        if np.searchsorted(cuts, at) > np.searchsorted(cuts, bounds[-1], side="right"):
            bounds.append(at)
    for low, high in zip(bounds, [*bounds[1:], len(raw)]):
        start, end = cuts[np.searchsorted(cuts, low, side="right") - 1], cuts[np.searchsorted(cuts, high)]
        yield raw[start:end].decode(), int(low - start), int(high - start)


@lru_cache(1)
def _aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """The aligner of this worker; later tasks use it again."""
    return Aligner(vocabulary, model)


def _aligned(found: list[tuple | None], whole: bool) -> list[pa.Array]:
    """Columns for what was found: numbers, groups (of a whole text) or the parts of a fragment, links and their numbers."""
    none = (Fragment(), 0, 0, 0, (), ())
    rows = [none if x is None else x for x in found]
    numbers = [pa.array([int(r[i]) for r in rows], pa.int64()) for i in (1, 2, 3)]
    ends = pa.array(np.cumsum([0, *(len(r[4]) for r in rows)]), pa.int32())
    links, times = (pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *(r[i] for r in rows)]).astype(t)))
                    for i, t in ((4, np.int64), (5, np.int32)))
    texts = [[r[0].closed() for r in rows]] if whole else zip(*(r[0] for r in rows)) if rows else [[]] * 5
    return [*numbers, *(pa.array(t, pa.string()) for t in texts), links, times]


def with_alignment(docs: DataFrame, vocabulary: bytes, model: bytes, text: str = "text", out: str = "alignment", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Add ``out``: a struct of the aligned tokens of each whole text, with a space before it.

    ``vocabulary`` is the content of a byte-level BPE vocabulary's JSON file, ``model`` that of a SentencePiece BPE
    model's. The struct has the numbers of tokens (``n_a, n_b``) and of groups, the ``groups`` as
    ``a1,a2|b1;a3|b2,b3``, and the linked tokens: ``links`` (the second token's id times 2 ** 32, plus the first's) and how
    many ``times`` each occurs. Texts that are null or empty, or that the tokens don't give back, have none. Special
    tokens' names in a text are plain text. Other columns stay; one named ``out`` is replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    files = spark.sparkContext.broadcast((vocabulary, model))
    docs = docs.drop(out)
    columns, size = docs.columns, F.coalesce(F.octet_length(text), F.lit(0))
    result = StructType.fromDDL(RESULT)

    @F.arrow_udf(result)
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _aligner(*files.value)
        for texts in text_slices(batches):
            some = [" " + t for t in texts if t]
            found = own.align(some, [0] * len(some), [len(t) * 4 + 1 for t in some])
            yield pa.StructArray.from_arrays(_aligned([next(found) if t else None for t in texts], True), result.names)

    short = docs.where(size <= piece_bytes).withColumn(out, whole(F.col(text)))

    @F.arrow_udf("array<struct<text:string,low:int,high:int>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array([[dict(zip(("text", "low", "high"), p)) for p in pieces_of(" " + t, piece_bytes)] for t in texts],
                           pa.list_(pa.struct({"text": pa.string(), "low": pa.int32(), "high": pa.int32()})))

    # The number of a row is saved with it, so that a task that runs again finds the same.
    long = docs.where(size > piece_bytes).select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc")).checkpoint()
    fragment = StructType.fromDDL(f"n_a bigint, n_b bigint, n_groups bigint, {FRAGMENT}, links array<bigint>, times array<int>, whole boolean")

    @F.arrow_udf(fragment)
    def part(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _aligner(*files.value)
        for batch in batches:
            for piece in batch.to_pylist():
                found = list(own.align([piece["text"]], [piece["low"]], [piece["high"]]))
                yield pa.StructArray.from_arrays([*_aligned(found, False), pa.array([found[0] is not None])], fragment.names)

    parts = (long.select("row", F.posexplode(cut(F.col(f"doc.{text}"))).alias("i", "piece")).repartition("row", "i")
             .select("row", "i", part("piece").alias("f")).select("row", "i", "f.*").checkpoint())

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i")
        texts = sum((Fragment(*r) for r in rows[list(Fragment._fields)].itertuples(index=False)), Fragment())
        return pd.DataFrame([[rows["row"].iloc[0], rows["i"].iloc[0] // FAN, *texts]], columns=["row", "i", *Fragment._fields])

    pieces = parts.agg(F.max("i")).first()[0] or 0
    texts = parts.select("row", "i", *Fragment._fields)
    while pieces:
        texts = texts.groupBy("row", F.expr(f"i div {FAN}").alias("_run")).applyInPandas(join, f"row bigint, i int, {FRAGMENT}")
        pieces //= FAN
    numbers = parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in ("n_a", "n_b", "n_groups")), F.min("whole").alias("whole"),
                                       F.flatten(F.collect_list("links")).alias("links"), F.flatten(F.collect_list("times")).alias("times"))
    written = F.concat("head_a", "head_b", "groups")
    joined = (numbers.join(texts, "row").withColumn("groups", F.left(written, F.length(written) - 1))
              .select("row", F.struct(*(F.when(F.col("whole"), F.col(f.name)).otherwise(F.lit([] if "array" in f.dataType.simpleString() else "" if f.name == "groups" else 0).cast(f.dataType))
                                        .alias(f.name) for f in result)).alias("found")))
    return short.unionByName(long.join(joined, "row").select("doc.*", F.col("found").alias(out)))


def with_link_counts(aligned: DataFrame, links: str = "links", times: str = "times", out: str = "link_counts") -> DataFrame:
    """Add ``out``: how common the links of each row are over all rows.

    ``count_sum`` adds up, over a row's links, how often their two tokens are linked
    in the whole table; ``n_best`` counts the links with the first token that their
    second one is linked with most often, ties included. ``aligned`` is read twice:
    pass a saved table. Null or empty links give 0.
    """
    spark = aligned.sparkSession
    folder = ArrayFolder(scratch_path(spark, "link-counts"))
    link = F.explode(F.arrays_zip(F.col(links).alias("link"), F.col(times).alias("times"))).alias("x")
    counts = aligned.select(link).groupBy("x.link").agg(F.sum("x.times").alias("n"))

    def save(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("link")
        folder.save(f"links-{key[0]}", rows["link"].to_numpy(np.int64))
        best = rows["n"] == rows.groupby(rows["link"].to_numpy() >> 32)["n"].transform("max")
        # The lowest bit tells whether the link is its second token's most common one.
        folder.save(f"counts-{key[0]}", rows["n"].to_numpy(np.int64) * 2 + best.to_numpy())
        return pd.DataFrame({"shard": [key[0]]})

    shard = F.pmod(F.shiftright("link", 32), F.lit(COUNT_SHARDS)).cast("int").alias("shard")
    counts.groupBy(shard).applyInPandas(save, "shard int").agg(F.count(F.lit(1))).collect()

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for linked, often in batches:
            keys, back = np.unique(linked.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
            shards, found = (keys >> 32) % COUNT_SHARDS, np.zeros(len(keys), np.int64)
            for s in np.unique(shards):
                at = shards == s
                found[at] = folder.load(f"counts-{s}")[np.searchsorted(folder.load(f"links-{s}"), keys[at])]
            found, n = found[back], often.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.concatenate(([0], np.cumsum([len(x) if x is not None else 0 for x in linked.to_pylist()] if linked.null_count else np.diff(linked.offsets.to_numpy()))))
            sums = [np.concatenate(([0], np.cumsum(x)))[ends] for x in ((found & 1) * n, (found >> 1) * n)]
            yield pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], ["n_best", "count_sum"])

    return aligned.withColumn(out, look_up(links, times))
