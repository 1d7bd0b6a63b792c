"""How close every author is to all others: one search from many authors, kept as bits.

The mean distance of an author is estimated by that to a sample of the authors in
the same component. Every sampled author owns one bit. A row of a level holds the
bits of the authors whose search reaches it there, so a round of the search sends
one row of a few words over each link, whatever the number of searches, and
``bit_or`` joins the rows that arrive at an author before and after the shuffle.
Components share the bits, as no search leaves its own; one with no more authors
than bits gives exact means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coauthor_graph.plans.traverse import Graph, collab_components, neighbours
from coauthor_graph.session import checkpoint_counted

#: 64-bit words for each author: 960 searches in each component. The means of nearly all authors are then
#: within a few per cent, and Spark still drops the rows beyond a rank of 1,000 before it sorts a component.
WORDS = 15


def author_closeness(graph: Graph, words: int = WORDS, seed: int = 29) -> DataFrame:
    """Per author: ``id, name, connected, mean_distance``.

    ``connected`` is the exact number of other authors that some chain leads to,
    ``mean_distance`` the estimated average of the hops to them, NULL without any.
    """
    members = collab_components(graph).checkpoint()
    drawn = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("id", F.lit(seed)), "id"))
    sources = members.where("size > 1").withColumn("nth", drawn).where(F.col("nth") <= 64 * words)
    own_bit = f"transform(sequence(0, {words - 1}), i -> if((nth - 1) div 64 = i, shiftleft(1L, (nth - 1) % 64), 0L))"
    level = sources.select("id", F.expr(own_bit).alias("bits")).checkpoint()
    all_bits = F.array(*(F.bit_or(F.col("bits")[i]) for i in range(words)))
    before, n, hops = level.limit(0), 1, []
    while n:
        # An author next to one at distance d is itself at d - 1, d or d + 1, so two levels tell what is new.
        reached = neighbours(graph, level, "bits").groupBy(F.col("v").alias("id")).agg(all_bits.alias("bits"))
        seen = level.unionByName(before).groupBy("id").agg(all_bits.alias("seen"))
        fresh = reached.join(seen, "id", "left").select("id", F.expr("if(seen is null, bits, zip_with(bits, seen, (b, s) -> b & ~s))").alias("bits"))
        found = fresh.withColumn("found", F.expr("aggregate(bits, 0L, (n, b) -> n + bit_count(b))")).where("found > 0")
        found, counts = checkpoint_counted(found)
        n = counts["rows"]
        if n:
            hops.append(found.select("id", "found", (F.col("found") * (len(hops) + 1)).alias("hops")))
        before, level = level, found.drop("found")
    named = members.join(graph.authors.select("id", "name"), "id", "left").withColumn("connected", (F.col("size") - 1).cast("bigint"))
    if not hops:
        return named.select("id", "name", "connected", F.lit(None).cast("double").alias("mean_distance"))
    means = reduce(DataFrame.unionByName, hops).groupBy("id").agg((F.sum("hops") / F.sum("found")).alias("mean_distance"))
    return named.join(means, "id", "left").select("id", "name", "connected", "mean_distance")
