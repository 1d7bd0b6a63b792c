"""Reading the text tables, and small helpers that several operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def drawn_rows(rows: DataFrame, total: int, most: int, seed: int = 1) -> DataFrame:
    """A sample of nearly ``most`` of the ``total`` rows, or all if they are no more.

    Each row is drawn by itself where it is read, so only the sample is sent on.
    Its size varies by far less than the tenth that is left free.
    """
    return rows if total <= most else rows.where(F.rand(seed) < 0.9 * most / total)


def hex64(c: Column) -> Column:
    """A bigint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(c), 16, "0"))


def portions(texts: list[str | None], characters: int = 1 << 22) -> Iterator[list[str | None]]:
    """Neighbouring texts in lists of about so many characters, to bound what a worker holds at once."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= characters:
            yield texts[start: i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def text_slices(batches: Iterator[pa.Array], size: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts of Arrow batches in lists of about ``size`` bytes, so that few are Python strings at once."""
    for texts in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size)) + 1
            yield texts.slice(start, stop - start).to_pylist()
            start = min(stop, len(texts))


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as it takes to differ from all columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
