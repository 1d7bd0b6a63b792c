"""An interpolated modified Kneser-Ney bigram model, counted in Spark and kept in sorted hash arrays.

Words are known by their 64-bit hashes. The distinct hashes, sorted, are split
into files by their first bits; a word's id is its place in this order. Pairs of
ids are counted in shards of their own and kept the same way. No file grows
beyond a share of the corpus, and workers map the files to look words up.

A pair seen ``c`` times gives up a discount that depends on ``c``; what all
pairs of a first word give up goes to the second word's own probability, which
counts the different words it follows. One share of that is left for words that
the corpus doesn't hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coauthor_graph.llm.shared_files import ArrayFolder
from coauthor_graph.llm.tables import portions
from coauthor_graph.session import scratch_path

#: Bytes of text for each shard, and tokens that a task counts before it passes the counts on.
SHARD_BYTES, HELD_TOKENS = 32 << 20, 4_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each text closed by the hash of the empty word; and the number of tokens of each."""
    parts = []
    for t in texts:
        words = (t or "").encode("utf-8", "replace").lower().split()
        words.append(b"")
        parts.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _small(a: np.ndarray) -> np.ndarray:
    return a.astype(np.min_scalar_type(int(a.max()))) if len(a) else a.astype(np.uint8)


def _write(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys as their compressed steps, and small counts."""
    import pyarrow as pa

    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(steps).tobytes(), "zstd", asbytes=True), _small(counts).tobytes()


def _read(n: int, keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    import pyarrow as pa

    steps = np.frombuffer(pa.decompress(keys, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    width = len(counts) // max(1, n)
    return (np.cumsum(np.ascontiguousarray(steps.T).view(np.uint64).ravel(), dtype=np.uint64),
            np.frombuffer(counts, f"u{width}").astype(np.int64) if n else np.empty(0, np.int64))


_COUNTS = "shard int, kind int, n bigint, keys binary, counts binary"


def _rows(shard: np.ndarray, keys: np.ndarray, counts: np.ndarray, kind: int = 0) -> list[tuple]:
    """One row of counts for each shard; ``keys`` are sorted."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    return [(int(shard[at[0]]), kind, len(at), *_write(keys[at], counts[at])) for at in np.split(order, cuts[1:]) if len(at)]


def _gathered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    parts = [_read(n, k, c) for n, k, c in zip(rows["n"], rows["keys"], rows["counts"])]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))


def _discounts(n: list[int]) -> tuple[float, float, float, float]:
    """What keys seen 0, 1, 2 and 3 or more times give up, from how many keys were seen 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    bound = lambda c, d: min(c, max(0.1, d))
    return 0.0, bound(1, 1 - 2 * y * n2 / n1), bound(2, 2 - 3 * y * n3 / n2), bound(3, 3 - 4 * y * n4 / n3)


@dataclass
class BigramModel:
    folder: ArrayFolder
    bits: int  # there are 2 ** bits shards of words, and as many of pairs
    starts: np.ndarray  # id of the first word of each shard, and the number of words
    tokens: int
    pairs: int = 0
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    spare: float = 1.0  # share of the lowest order that goes to all words evenly

    def find(self, kind: str, shard: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard: its number, which of the sorted ``keys`` it holds, and where."""
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange((1 << self.bits) + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            at, held = order[cuts[s]: cuts[s + 1]], self.folder.load(f"{kind}-{s}")
            if len(held):
                place = np.minimum(np.searchsorted(held, keys[at]), len(held) - 1)
                good = held[place] == keys[at]
                yield int(s), at[good], place[good]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each word hash; unknown words have the number of words as id."""
        keys, back = np.unique(hashes, return_inverse=True)
        ids = np.full(len(keys), self.starts[-1], np.int64)
        for s, at, place in self.find("words", word_shard(keys, self.bits), keys):
            ids[at] = self.starts[s] + place
        return ids[back]

    def pair_keys(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each token with the one before it; an end token stands before each text."""
        before = np.empty_like(ids)
        before[1:] = ids[:-1]
        before[np.cumsum(sizes) - sizes] = ids[sizes[0] - 1]
        return before.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64)

    def facts(self, ids: np.ndarray) -> np.ndarray:
        """Columns for each id: count, words before it, and pairs it begins by count 1, 2 and more."""
        keys, back = np.unique(ids, return_inverse=True)
        out = np.zeros((len(keys), 5))
        cuts = np.searchsorted(keys, self.starts)
        for s in np.flatnonzero(np.diff(cuts)):
            at = slice(cuts[s], cuts[s + 1])
            local = keys[at] - self.starts[s]
            out[at, 0] = self.folder.load(f"counts-{s}")[local]
            out[at, 1:] = self.folder.load(f"facts-{s}")[local]
        return out[back]

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """Tokens, known tokens, and log10 probability of each text by smoothed word counts and by the model."""
        hashes, sizes = tokens(texts)
        words, starts = int(self.starts[-1]), np.cumsum(sizes) - sizes
        ids = self.ids(hashes)
        seen = self.facts(ids)
        base = np.log10((seen[:, 0] + 0.1) / (self.tokens + 0.1 * (words + 1)))
        follow = seen[:, 1]
        low = np.maximum(0, follow - np.take(self.word_discounts, np.minimum(3, follow).astype(int))) / max(1, self.pairs) + self.spare / (words + 1)
        pairs, back = np.unique(self.pair_keys(ids, sizes), return_inverse=True)
        counts = np.zeros(len(pairs))
        for s, at, place in self.find("pairs", pair_shard(pairs, self.bits), pairs):
            counts[at] = self.folder.load(f"pair-counts-{s}")[place]
        counts = counts[back]
        first = np.empty_like(seen)
        first[1:] = seen[:-1]
        first[starts] = seen[sizes[0] - 1]
        total = first[:, 0]
        given = first[:, 2:] @ np.array(self.pair_discounts[1:])
        kept = np.maximum(0, counts - np.take(self.pair_discounts, np.minimum(3, counts).astype(int)))
        full = np.where(total > 0, (kept + given * low) / np.maximum(1, total), low)
        return pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat((seen[:, 0] > 0).astype(np.int64), starts),
                             "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(full), starts)})


def word_shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def pair_shard(pairs: np.ndarray, bits: int) -> np.ndarray:
    return (pairs * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def train(docs: DataFrame, text: str = "text") -> BigramModel:
    """Count all texts of ``docs`` (null: empty) and save the model in the shared checkpoint folder."""
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(size // SHARD_BYTES).bit_length())
    folder = ArrayFolder(scratch_path(docs.sparkSession, "language-model"))

    def counted(make, shard_of):
        """Counts of what ``make`` finds in the texts, passed on by shard whenever enough tokens are held."""
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held, n = [], 0
            for batch in chain(batches, repeat(None, 1)):
                for some in portions(batch["text"].tolist()) if batch is not None else [None]:
                    if some:
                        held.append(make(some))
                        n += len(held[-1])
                    if not held or some and n < HELD_TOKENS:
                        continue
                    keys, counts = np.unique(np.concatenate(held), return_counts=True)
                    held, n = [], 0
                    yield pd.DataFrame(_rows(shard_of(keys, bits), keys, counts), columns=["shard", "kind", "n", "keys", "counts"])
        return count

    def save_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _gathered(rows)
        folder.save(f"words-{key[0]}", keys)
        folder.save(f"counts-{key[0]}", _small(counts))
        return pd.DataFrame({"shard": [key[0]], "words": [len(keys)], "tokens": [counts.sum()]})

    def by_shard(counts: DataFrame) -> GroupedData:
        """The counts of each shard, in a task of its own, so that no task gathers more as the corpus grows."""
        return counts.repartitionById((1 << bits) + 1, F.col("shard")).groupBy("shard")

    words = texts.mapInPandas(counted(lambda t: tokens(t)[0], word_shard), _COUNTS)
    sizes = {r["shard"]: r for r in by_shard(words).applyInPandas(save_words, "shard int, words bigint, tokens bigint").collect()}
    for s in range(1 << bits):
        if s not in sizes:
            folder.save(f"words-{s}", np.empty(0, np.uint64))
    starts = np.cumsum([0] + [sizes[s]["words"] if s in sizes else 0 for s in range(1 << bits)])
    if starts[-1] >= 1 << 32:
        raise ValueError("more than 2 ** 32 different words")
    model = BigramModel(folder, bits, starts, sum(r["tokens"] for r in sizes.values()))
    if not model.tokens:
        model.word_discounts = model.pair_discounts = (0.0,) * 4
        return model

    def text_pairs(batch: list[str]) -> np.ndarray:
        hashes, lengths = tokens(batch)
        return model.pair_keys(model.ids(hashes), lengths)

    def save_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = _gathered(rows)
        folder.save(f"pairs-{key[0]}", pairs)
        folder.save(f"pair-counts-{key[0]}", _small(counts))
        out = []
        # What single words need to know of their pairs goes to the words' own shards.
        for kind, ids in ((0, pairs & np.uint64(0xFFFFFFFF)), *((c, pairs[np.minimum(3, counts) == c] >> np.uint64(32)) for c in (1, 2, 3))):
            found, n = np.unique(ids, return_counts=True)
            out += _rows(np.searchsorted(starts, found, side="right") - 1, found, n, kind)
        often = np.bincount(np.minimum(5, counts), minlength=6)[1:5]
        out.append((-1, 0, 4, *_write(np.arange(1, 5, dtype=np.uint64), often)))
        return pd.DataFrame(out, columns=["shard", "kind", "n", "keys", "counts"])

    def save_facts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        s = key[0]
        if s < 0:
            return pd.DataFrame({"shard": [s], "often": [_gathered(rows)[1].tolist()], "pairs": [0]})
        facts = np.zeros((starts[s + 1] - starts[s], 4), np.int64)
        for kind, own in rows.groupby("kind"):
            ids, n = _gathered(own)
            facts[ids.astype(np.int64) - starts[s], kind] = n
        folder.save(f"facts-{s}", facts.astype(np.min_scalar_type(int(facts.max(initial=0)))))
        often = np.bincount(np.minimum(5, facts[:, 0]), minlength=6)
        return pd.DataFrame({"shard": [s], "often": [[*often[1:5].tolist(), int((facts[:, 0] >= 3).sum())]], "pairs": [facts[:, 0].sum()]})

    pairs = texts.mapInPandas(counted(text_pairs, pair_shard), _COUNTS)
    found = by_shard(by_shard(pairs).applyInPandas(save_pairs, _COUNTS)).applyInPandas(save_facts, "shard int, often array<bigint>, pairs bigint").collect()
    for s in range(1 << bits):
        if not (folder.place[0].get_file_info(f"{folder.place[1]}/pairs-{s}.npy").size or 0):
            folder.save(f"pairs-{s}", np.empty(0, np.uint64))
    model.pairs = sum(r["pairs"] for r in found)
    model.pair_discounts = _discounts(next(r["often"] for r in found if r["shard"] < 0))
    often = np.sum([r["often"] for r in found if r["shard"] >= 0], axis=0)
    model.word_discounts = _discounts(often[:4].tolist())
    model.spare = float(np.dot(model.word_discounts[1:], [often[0], often[1], often[4]]) / model.pairs)
    return model


def with_scores(docs: DataFrame, model: BigramModel, text: str | Column = "text", out: str = "scores") -> DataFrame:
    """Add ``out``: a struct of ``n_tokens, n_known, base_score, score`` for the whole text.

    ``score`` is the model's log10 probability; with ``n_tokens`` it gives the
    perplexity, ``10 ** (-score / n_tokens)``. A null or empty text is an end
    token alone. Other columns stay; one named ``out`` is replaced.
    """

    @F.pandas_udf("n_tokens bigint, n_known bigint, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.score(some) for some in portions(texts.tolist())]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn(out, score(text))
