"""Language identification with string kernels.

Two texts are alike by the share of character n-grams (one to four characters,
each counted once) that both hold. Kernel ridge regression on this measure, one
classifier for each language, is made cheap by Nystroem landmarks: texts are
compared with a few hundred landmark texts only. As the kernel is an inner
product of presence vectors, landmarks and weights fold into one matrix, and a
batch of texts is scored with one matrix product.

A long text would hold nearly every hashed n-gram. It is cut into pieces, and
its vector is the mean of theirs, so its score is the mean of the pieces' scores
(up to a factor).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coauthor_graph.llm.tables import text_slices

UNDETERMINED = "und"
#: n-grams are hashed to this many positions.
WIDTH = 1 << 15
LONGEST = 4
#: Characters of a piece: few enough that its n-grams leave most positions free in any script.
PIECE = 4096
#: Labelled documents that training reads for each language, and landmarks among all of them.
TRAIN_ROWS = 600
LANDMARKS = 256
RIDGE = 1e-2

_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(m.group().isalpha() for m in _WORD_CHARACTER.finditer(text or ""))


def presence(text: str, width: int = WIDTH) -> np.ndarray:
    """The share of the lower-cased text's pieces that hold each hashed n-gram; the pieces cover all of the text."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    pieces = max(1, -(-len(points) // PIECE))
    total = np.zeros(width, np.float32)
    for i in range(pieces):
        # With the next characters, so that no n-gram is lost between two pieces.
        total += _holds(points[len(points) * i // pieces: len(points) * (i + 1) // pieces + LONGEST - 1], width)
    return total / np.float32(pieces)


def _holds(points: np.ndarray, width: int) -> np.ndarray:
    found = np.zeros(width, np.uint8)
    shift = np.uint32(32 - width.bit_length() + 1)
    gram = np.zeros(len(points), np.uint32)
    for n in range(min(LONGEST, len(points))):
        gram = (gram[: len(points) - n] * np.uint32(0x01000193) + points[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        found[gram >> shift] = 1
    return found


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    rows = rows.astype(np.float32)
    return rows / np.maximum(1e-6, np.sqrt(np.einsum("ij,ij->i", rows, rows)))[:, None]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # WIDTH x languages

    def scores(self, texts: list[str]) -> np.ndarray:
        """Regression outputs (-1 other language, 1 this language), one row for each text."""
        return unit(np.stack([presence(t) for t in texts])) @ self.weights


def fit(seen: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Kernel ridge regression on rows of presence vectors; landmarks are drawn evenly over the languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))

    kind = np.array([languages.index(x) for x in labels])
    turn = np.zeros(len(kind), int)
    for k in range(len(languages)):
        turn[kind == k] = np.arange((kind == k).sum())
    marks = unit(seen[np.lexsort((kind, turn))[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    # In blocks, as the vectors take four times the room as floating-point numbers.
    alike = np.concatenate([unit(seen[at: at + 256]) @ marks.T for at in range(0, len(seen), 256)])
    mapped = alike.astype(np.float64) @ root
    target = np.where(kind[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Each language weighs the same, however many rows it has.
    weigh = (1 / np.bincount(kind)[kind])[:, None]
    solved = np.linalg.solve(mapped.T @ (mapped * weigh) + ridge * np.eye(mapped.shape[1]), mapped.T @ (target * weigh))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", train_rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit on at most about ``train_rows`` different texts of each language, chosen by a hash of the text.

    Rows with a null label or without a letter are left out, and copies of a
    text count once, however many there are. The presence vectors are made
    where the texts are; only they come to the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    # One row for each language, as the model itself has one column for each.
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return fit(np.empty((0, WIDTH), np.uint8), [])
    share = F.create_map(*[F.lit(x) for lang_, n in sizes.items() for x in (lang_, min(1.0, train_rows / n))])[F.col("lang")]

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress(np.rint(presence(t) * 255).astype(np.uint8).tobytes(), 1) if has_letter(t) else None)

    chosen = (rows.withColumn("key", F.xxhash64("text")).where(F.pmod("key", F.lit(1_000_003)) < share * 1_000_003)
              .groupBy("lang", "key").agg(F.any_value("text").alias("text"))
              .select("lang", "key", packed("text").alias("seen")).collect())
    chosen = sorted((r for r in chosen if r["seen"]), key=lambda r: (r["lang"], r["key"]))
    seen = np.empty((len(chosen), WIDTH), np.uint8)
    for row, r in zip(seen, chosen):
        row[:] = np.frombuffer(zlib.decompress(r["seen"]), np.uint8)
    return fit(seen, [r["lang"] for r in chosen])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: a struct of ``lang`` and ``score`` (0 to 1) for the whole text.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if the model was trained on no rows. Equal scores go to the
    alphabetically first language. Other columns stay; one named ``out`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in text_slices(batches):
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            good = np.flatnonzero([has_letter(t) for t in texts]) if own.languages else np.empty(0, int)
            for at in range(0, len(good), 64):
                block = good[at: at + 64]
                got = own.scores([texts[i] for i in block])
                lang[block] = np.array(own.languages, object)[got.argmax(axis=1)]
                score[block] = np.clip((got.max(axis=1) + 1) / 2, 0, 1)
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    # A filter on the result would otherwise be moved below it, and every text scored twice.
    identify = identify.asNondeterministic()
    return docs.withColumn(out, identify(F.col(text)))
