"""A uniform random shuffle of a table into shards of exactly planned sizes.

How many rows of each partition go to each shard is drawn first, from the
multivariate hypergeometric distribution that a uniform shuffle has. The rows
of a partition are then put in random order and dealt out by these counts, and
each shard is put in random order again. No step needs all rows in one place.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coauthor_graph.session import ensure_checkpoint_dir

#: Rows of a shard that are put in order together.
SORTED_ROWS = 100_000


def draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` items drawn from ``good + bad`` are good. Sums beyond numpy's limit are drawn by inversion."""
    if not n or not good:
        return 0
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, n))
    low, high = max(0, n - bad), min(n, good)
    mode = min(high, max(low, (n + 1) * (good + 1) // (good + bad + 2)))
    reach = 20 + int(12 * math.sqrt(n * (good / (good + bad)) * (bad / (good + bad))))
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    ratio = np.log((good - k[:-1]) * (n - k[:-1])) - np.log((k[:-1] + 1) * (bad - n + k[:-1] + 1))
    weight = np.concatenate(([0.0], np.cumsum(ratio)))
    mass = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(mass, rng.random() * mass[-1], side="right")])


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that go from each partition (outer) to each shard (inner); shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(partition_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in partition_rows:
        left, row = sum(room), []
        for s in range(shards):
            left -= room[s]
            take = draw(rng, room[s], left, n)
            row.append(take)
            n -= take
        room = [r - t for r, t in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (bigint, from 0 without gaps in each shard).

    Every order of all rows is equally likely, and shard sizes differ by one at
    most. Values play no part, so nulls and repeated rows are dealt like any
    other; columns named ``shard`` or ``slot`` are replaced, all others stay. The rows are
    checkpointed with their random order, so that a task that runs again deals
    the same; pass narrow rows and join wide columns later.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Spark adds a partition's number to the seed. With seeds that lie close together, the second order of one partition
    # would repeat the first order of another.
    first, second = (int(s) >> 1 for s in np.random.SeedSequence(seed).generate_state(2, np.uint64))
    # The caller's columns travel in one struct, so that none can clash with those added on the way.
    given = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")))
    local = (rows.select(given.alias("row")).withColumn("_first", F.rand(first)).sortWithinPartitions("_first").drop("_first")
             .withColumn("_at", F.monotonically_increasing_id()).withColumn("_second", F.rand(second)).checkpoint())
    local = local.withColumn("_part", F.shiftright("_at", 33))
    sizes = sorted((r["_part"], r["count"]) for r in local.groupBy("_part").count().collect())
    total = sum(n for _, n in sizes)
    # One row for each partition: where, in its random order, each shard's share ends.
    ends = [[p, *np.cumsum(row).tolist()] for (p, _), row in zip(sizes, communication_matrix([n for _, n in sizes], shards, seed))]
    plan = (rows.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(ends)), "array<array<bigint>>")).alias("row"))
            .select(F.col("row")[0].alias("_part"), F.slice("row", 2, shards).alias("_ends")))
    place = F.col("_at").bitwiseAND((1 << 33) - 1)
    dealt = (local.join(plan, "_part")
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= place)).cast("int")))
    # A shard's final order is that of a second random number; slices of its range are sorted apart.
    slices = max(1, math.ceil(total / shards / SORTED_ROWS))
    dealt = dealt.withColumn("_slice", F.floor(F.col("_second") * slices))
    counts = dealt.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("_second", "_at"))
    return (dealt.withColumn("_inside", inside).join(before, ["shard", "_slice"])
            .withColumn("slot", F.col("_before") + F.col("_inside") - 1)
            .select("row.*", "shard", "slot"))
