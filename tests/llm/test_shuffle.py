"""The shuffle into shards is uniform over several partitions."""

from __future__ import annotations

import numpy as np

from coauthor_graph.llm.sharding import shuffle_into_shards


def shuffled(spark, seed, parts=4, n=20_000, shards=10):
    rows = shuffle_into_shards(spark.range(0, n * parts, 1, parts), shards, seed).toPandas().sort_values("id")
    return [rows[c].to_numpy().reshape(parts, n) for c in ("shard", "slot")]


def test_orders_of_partitions_are_independent(spark):
    shard, slot = shuffled(spark, 0)
    next_shard, next_slot = shuffled(spark, 1)
    # No order repeats another: neither within a shuffle, nor in that of the next seed.
    for a in (shard, slot):
        for b in (shard, slot, next_shard, next_slot):
            for p in range(4):
                for q in range(4):
                    if a is not b or p != q:
                        assert abs(np.corrcoef(a[p], b[q])[0, 1]) < 0.04


def test_rows_of_each_partition_spread_evenly(spark):
    shard, slot = shuffled(spark, 7)
    for p in range(4):
        expected = shard.shape[1] / 100
        cells = np.histogram2d(shard[p], slot[p], bins=(10, 10), range=((0, 10), (0, 8000)))[0]
        # Chi-squared with 99 degrees of freedom exceeds 170 about once in 100,000 times.
        assert ((cells - expected) ** 2 / expected).sum() < 170
