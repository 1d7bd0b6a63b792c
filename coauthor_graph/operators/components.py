"""Connected components of an edge list by repeated contraction.

Each round every vertex points at the neighbour (or itself) with the smallest
hashed id, and the edges are rewritten between those targets. Hashing the ids
first makes long chains shrink by a constant share per round, whatever order
their ids are in. A vertex with very many neighbours is safe: its minimum is a
partial aggregate, and the joins read checkpointed tables on both sides, so
adaptive execution can split the hub's rows over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coauthor_graph.session import checkpoint_counted, ensure_checkpoint_dir


def _ranked(c: str) -> Column:
    return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``id, root`` for every vertex on an edge between two different vertices.

    ``edges`` holds two bigint columns; direction, repeats, loops and rows with
    a null end don't matter. Vertices share a ``root`` exactly when a chain of
    edges joins them; the root is one of them, not always the smallest.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    live, n = checkpoint_counted(
        edges.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b"))
        .where("a <> b").distinct())
    if not n["rows"]:
        return live.select(F.col("a").alias("id"), F.col("b").alias("root"))
    roots = None
    while n["rows"]:
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = (both.groupBy("a").agg(F.min(_ranked("b")).alias("m"))
                .select(F.col("a").alias("id"), F.least(_ranked("a"), "m")["id"].alias("to"))
                .checkpoint())
        live, n = checkpoint_counted(
            live.join(step.select(F.col("id").alias("a"), F.col("to").alias("ta")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("to").alias("tb")), "b")
            .where("ta <> tb").select(F.col("ta").alias("a"), F.col("tb").alias("b")).distinct())
        if roots is None:
            roots = step.select("id", F.col("to").alias("root"))
        else:
            roots = (roots.join(step.select(F.col("id").alias("root"), "to"), "root", "left")
                     .select("id", F.coalesce("to", "root").alias("root")))
    return roots.checkpoint()
