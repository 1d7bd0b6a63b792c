"""Exact top-k search by inner product, block by block, with pruning.

Like vectors are put in one range, and a range is cut into blocks of rows. For
each block the largest and smallest value of every component is known, and with
them a bound on the score that any of its rows can reach for a query. A query
visits the blocks by falling bound and stops where the bound is below its
k-th best score so far. Whole ranges are left out in the same way. A range with
too many rows for one task, such as copies of one vector, is split.

Ranges and queries are saved once in the shared folder. A task takes a part of the
queries and a slice of the ranges and reads only those ranges that can matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coauthor_graph.llm.shared_files import ArrayFolder
from coauthor_graph.llm.tables import drawn_rows
from coauthor_graph.session import ensure_checkpoint_dir, scratch_path

#: Rows of a range and of a block, and rows that the ranges are laid out by.
RANGE_ROWS, BLOCK_ROWS, SAMPLE_ROWS = 8_000, 128, 4_096
#: Queries and ranges that a task takes at a time, on average, and the most tasks to make.
QUERY_ROWS, SLICE_RANGES, MOST_TASKS = 4_000, 64, 10_000


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _narrow(a: np.ndarray) -> np.ndarray:
    """The same integers in the smallest type that holds them."""
    return a.astype(np.result_type(np.min_scalar_type(a.min(initial=0)), np.min_scalar_type(a.max(initial=0)), np.int8))


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An exact product of integer matrices, in floating point where that is exact too."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 2**53 else a @ b


def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The most that a row between ``low`` and ``high`` can score, for each query and block."""
    return _dot(np.maximum(queries, 0), high.T) + _dot(np.minimum(queries, 0), low.T)


def best_of(q: np.ndarray, i: np.ndarray, s: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of each query's hits; the last of them raises the query's ``floor``."""
    keep = np.lexsort((i, -s, q))
    q, i, s = q[keep], i[keep], s[keep]
    place = np.arange(len(q)) - np.searchsorted(q, np.arange(len(floor)))[q]
    full = q[place == k - 1]
    floor[full] = np.maximum(floor[full], s[place == k - 1])
    return q[place < k], i[place < k], s[place < k]


def best_rows(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, rows: np.ndarray, ids: np.ndarray,
              k: int, block_rows: int = BLOCK_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, id and score of each query's ``k`` best rows that score at least its ``floor``."""
    # Rows near the same few rows are put next to each other, which keeps the blocks' bounds tight.
    marks = rows[:: max(1, block_rows)]
    order = np.argsort(_dot(rows, marks.T).argmax(axis=1), kind="stable")
    rows, ids = rows[order], ids[order]
    cuts = np.arange(0, len(rows), block_rows)
    bound = bounds(queries, np.minimum.reduceat(rows, cuts), np.maximum.reduceat(rows, cuts))
    turn = np.argsort(-bound, axis=1, kind="stable")
    floor = floor.copy()
    q, i, s = (np.empty(0, np.int64) for _ in range(3))
    every = np.arange(len(queries))
    for step in range(len(cuts)):
        block = turn[:, step]
        going = every[bound[every, block[every]] >= floor[every]]
        if not len(going):
            break
        every = going
        new = []
        for b in np.unique(block[going]):
            asking, at = going[block[going] == b], slice(cuts[b], cuts[b] + block_rows)
            score = _dot(queries[asking], rows[at].T)
            a, r = np.nonzero((score >= floor[asking][:, None]) & (query_ids[asking][:, None] != ids[at][None, :]))
            new.append((asking[a], ids[at][r], score[a, r]))
        q, i, s = best_of(*(np.concatenate([old, *(n[c] for n in new)]) for c, old in enumerate((q, i, s))), floor, k)
    return q, i, s


def split_ranges(placed: DataFrame, range_rows: int) -> DataFrame:
    """Split every ``range`` of more than ``range_rows`` rows into ranges of at most so many.

    ``nth`` numbers the rows of a range from 0 within each ``task``. Only the
    counts are shuffled, unless there are very many ranges to split.
    """
    whole = Window.partitionBy("range")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("range", "task").agg(F.count(F.lit(1)).alias("n"))
              .select("range", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"))
              .where(F.col("total") > range_rows).drop("total").checkpoint())
    piece = F.coalesce(F.floor((F.col("before") + F.col("nth")) / range_rows), F.lit(0))
    return (placed.join(before, ["range", "task"], "left")
            .select("id", "v", "asks", (F.shiftleft("range", 32) + piece).alias("range")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "vector",
          range_rows: int = RANGE_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row with ``is_query``, the ``k`` other rows of largest inner product.

    ``vector`` is an array of bigint; null vectors and those with a null take no
    part, and missing components count as 0. Equal scores go to the smaller id.
    Rows with the query's own id are no candidates; a repeated query is asked
    once, and other repeated rows are candidates each. With fewer than ``k``
    candidates, all are returned.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where("id is not null and v is not null and not exists(v, x -> x is null)"))
    n, asking, width = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("v"))).first()
    width = max(1, width or 1)
    drawn = matrix(drawn_rows(rows.select("v"), n, SAMPLE_ROWS).toPandas()["v"], width)
    marks = np.random.default_rng(1).permutation(drawn)[: max(1, math.ceil(n / range_rows))]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(len(marks), np.int64)
        for b in batches:
            if len(b):
                own = _dot(matrix(b["v"], width), marks.T).argmax(axis=1)
                yield b.assign(range=own, task=task, nth=seen[own] + pd.Series(own).groupby(own).cumcount().to_numpy())
                seen += np.bincount(own, minlength=len(seen))

    placed = split_ranges(rows.mapInPandas(place, "id bigint, v array<bigint>, asks boolean, range bigint, task int, nth bigint").checkpoint(), range_rows)
    folder = ArrayFolder(scratch_path(vectors.sparkSession, "vector-search"))
    lowest, none = -(1 << 62), np.empty(0, np.int64)

    def save_range(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        """Save a range's rows. Its own queries meet them at once: their k-th best score is a floor for all other ranges."""
        own, ids, asks = matrix(held["v"], width), held["id"].to_numpy(np.int64), held["asks"].to_numpy(bool)
        folder.save(f"rows-{key[0]}", _narrow(own))
        folder.save(f"ids-{key[0]}", ids)
        floor = np.full(asks.sum(), lowest)
        for at in range(0, len(floor), BLOCK_ROWS):
            some = slice(at, at + BLOCK_ROWS)
            q, _, score = best_rows(own[asks][some], ids[asks][some], floor[some], own, ids, k)
            full = np.bincount(q, minlength=len(floor[some])) >= k
            worst = np.full(len(full), 1 << 62)
            np.minimum.at(worst, q, score)
            floor[some][full] = worst[full]
        # One row for the range, with the extremes of its components, and one for each of its queries.
        blank, one = [None] * len(floor), [None]
        columns = {"range": [key[0], *blank], "low": [own.min(axis=0), *blank], "high": [own.max(axis=0), *blank],
                   "id": one + ids[asks].tolist(), "v": one + list(own[asks]), "floor": one + floor.tolist()}
        return pd.DataFrame({name: pd.Series(values, dtype=object if name in ("low", "high", "v") else "Int64") for name, values in columns.items()})

    saved = placed.groupBy("range").applyInPandas(
        save_range, "range bigint, low array<bigint>, high array<bigint>, id bigint, v array<bigint>, floor bigint").checkpoint()

    def save_slice(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        for name in ("range", "low", "high"):
            folder.save(f"slice-{name}-{key[0]}", np.array(held[name].tolist(), np.int64))
        return pd.DataFrame({"slice": [key[0]]})

    def save_queries(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        folder.save(f"queries-{key[0]}", _narrow(matrix(held["v"], width)))
        folder.save(f"asked-{key[0]}", held[["id", "floor"]].to_numpy(np.int64))
        return pd.DataFrame({"part": [key[0]]})

    def parted(column: str, total: int, most: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(max(1, math.ceil(total / most))))

    ranges = saved.where("range is not null")
    slices = [r[0] for r in ranges.groupBy(parted("range", ranges.count(), SLICE_RANGES)).applyInPandas(save_slice, "slice bigint").collect()]
    parts = (saved.where("id is not null").dropDuplicates(["id"]).groupBy(parted("id", asking, query_rows))
             .applyInPandas(save_queries, "part bigint").checkpoint())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each part of the queries and slice of the ranges: visit the ranges by falling bound."""
        for part, slice_ in (pair for b in batches for pair in zip(b["part"], b["slice"])):
            queries, (ids, floor) = folder.read(f"queries-{part}").astype(np.int64), folder.read(f"asked-{part}").T.copy()
            names, low, high = (folder.read(f"slice-{name}-{slice_}") for name in ("range", "low", "high"))
            bound = bounds(queries, low, high)
            found = none, none, none
            for r in np.argsort(-bound.max(axis=0), kind="stable"):
                going = np.flatnonzero(bound[:, r] >= floor)
                if len(going):
                    q, i, score = best_rows(queries[going], ids[going], floor[going], folder.read(f"rows-{names[r]}").astype(np.int64), folder.read(f"ids-{names[r]}"), k)
                    found = best_of(*(np.concatenate(both) for both in zip(found, (going[q], i, score))), floor, k)
            yield pd.DataFrame({"query_id": ids[found[0]], "vec_id": found[1], "score": found[2]})

    # The pairs are only numbers; what they stand for is read from the shared folder, so no vector is copied for them.
    pairs = parts.select("part", F.explode(F.lit(slices).cast("array<bigint>")).alias("slice"))
    tasks = min(MOST_TASKS, max(1, parts.count() * len(slices)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.repartition(tasks).mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
