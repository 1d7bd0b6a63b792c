"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each row.

The rows of each group are the leaves of a tree: every ``FAN`` neighbouring
nodes are hashed to one, until one is left. The groups' roots are the leaves of
one more tree, whose root is the manifest's digest. A row's proof lists, level by
level, the digests beside it; hashing it together with them gives the root again.

Proofs are built by pointer jumping. Each node first knows its parent and the
digests beside it. A self-join then gives every node the digests that its
ancestor knows, and that ancestor's own ancestor, so the distance covered doubles
each time, and few joins reach the root from any depth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coauthor_graph.session import ensure_checkpoint_dir

#: Neighbouring nodes that are hashed to one.
FAN = 8

PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 (lowercase hex) of values, each written with its length in bytes before it, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(proof: Column | str) -> Column:
    """All digests of a proof, level by level and from left to right, as one string."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _beside(digests: Column, at: Column) -> Column:
    """What stands before and after position ``at`` of a run of digests."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                    F.array_join(F.slice(digests, at + 2, F.lit(FAN)), "").alias("after"))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add the place ``i`` of each row within its ``tree``, by ``order``, and the number ``n`` of the tree's rows.

    The rows are sorted over all tasks, so a tree may be as large as the table.
    What is joined afterwards has one row for each task and tree.
    """
    at = (rows.orderBy("tree", *order).withColumn("_at", F.monotonically_increasing_id())
          .withColumn("_task", F.shiftright("_at", 33)).checkpoint())
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (at.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("tree", "_task", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("n")))
    return (at.join(starts, ["tree", "_task"]).withColumn("i", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_at", "_task", "_first", "_before", "_n"))


def _climb(nodes: DataFrame, name: str, widest: int) -> tuple[DataFrame, list[DataFrame], int]:
    """Hash the nodes of each tree (``id, tree, i, n, digest``) level by level.

    Returns the trees' roots, for each level the links ``id, up, proof, subroot``
    of its nodes to their parents, and the number of levels.
    """
    roots, links = [], []
    while widest > 1:
        roots.append(nodes.where("n = 1"))
        up = F.concat_ws("/", F.lit(name), F.lit(len(links)), "i", "tree")
        runs = (nodes.where("n > 1").groupBy("tree", F.expr(f"i div {FAN}").alias("i"))
                .agg(F.array_sort(F.collect_list(F.struct("i", "id", "digest"))).alias("run"), F.max("n").alias("n"))
                .select(up.alias("id"), "tree", "i", F.expr(f"(n + {FAN - 1}) div {FAN}").alias("n"),
                        F.sha2(F.array_join("run.digest", ""), 256).alias("digest"), "run").checkpoint())
        links.append(runs.select(F.col("id").alias("up"), F.col("run.digest").alias("digests"), F.posexplode("run").alias("at", "node"))
                     .select("node.id", "up", F.array(_beside(F.col("digests"), F.col("at"))).alias("proof"), "node.digest"))
        nodes = runs.drop("run")
        widest = -(-widest // FAN)
    return reduce(DataFrame.unionByName, [*roots, nodes]), links, len(links)


def with_proofs(rows: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot, root`` and ``proof`` to rows that hold their own digest in ``leaf``.

    ``tree`` is the column whose values have a tree each; a null is a value of its
    own and comes first. Leaves ascend by ``order`` (nulls first, ties by digest).
    Repeated rows are leaves of their own. A table of one row has that row's digest
    as root, and an empty proof. An empty table gives an empty result. Columns with
    the added names are replaced. Pass narrow rows; values must be sortable.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    # Saved first: sorting reads its input twice, and digests of whole texts take long.
    leaves = rows.select(name.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")).checkpoint()
    leaves = _placed(leaves, "order", "digest")
    # The lowest level keeps the rows of a run together, so that no row has to carry its neighbours' digests.
    digests = F.col(f"run.row.{leaf}")
    low = (leaves.groupBy("tree", F.expr(f"i div {FAN}").alias("i")).agg(F.array_sort(F.collect_list(F.struct("i", "row"))).alias("run"), F.max("n").alias("n"))
           .select(F.concat_ws("/", F.lit("leaves"), "i", "tree").alias("id"), "tree", "i", (F.col("n") == 1).alias("alone"),
                   F.expr(f"(n + {FAN - 1}) div {FAN}").alias("n"), F.when(F.col("n") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
                   "run").checkpoint())
    widest = low.agg(F.max("n")).first()[0]
    if widest is None:
        return rows.select(*kept, *(F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("proof", PROOF))))
    subroots, links, depth = _climb(low.select("id", "tree", "i", "n", "digest"), "groups", widest)
    subroots = _placed(subroots.select("id", F.col("tree").alias("group"), "digest", F.lit("").alias("tree")), "group").checkpoint()
    top, above, height = _climb(subroots.select("id", "tree", "i", "n", "digest"), "all", subroots.count())
    root = top.select("id", "digest").first()
    none = F.lit(None).cast("string")
    # A link out of a group's root knows that root's digest; it is handed down with the proofs.
    known = [x.withColumn("subroot", none).drop("digest") for x in links] + [x.withColumnRenamed("digest", "subroot") if i == 0 else x.withColumn("subroot", none).drop("digest") for i, x in enumerate(above)]
    hops = low.select("id", none.alias("up"), F.lit(None).cast(PROOF).alias("proof"), none.alias("subroot")).limit(0)
    hops = reduce(DataFrame.unionByName, known, hops).checkpoint()
    reached = 1
    while reached < depth + height:
        ancestor = hops.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("proof").alias("rest"), F.col("subroot").alias("its_subroot"))
        further = (hops.where(F.col("up") != root["id"]).join(ancestor, "up")
                   .select("id", F.col("next").alias("up"), F.concat("proof", "rest").alias("proof"), F.coalesce("subroot", "its_subroot").alias("subroot")))
        hops = hops.where(F.col("up") == root["id"]).unionByName(further).checkpoint()
        reached *= 2
    own = F.when(F.col("alone"), F.array().cast(PROOF)).otherwise(F.array(_beside(F.col("digests"), F.col("at"))))
    return (low.join(hops.drop("up"), "id", "left")
            .select("alone", "proof", "subroot", digests.alias("digests"), F.posexplode("run").alias("at", "leaf"))
            .select("leaf.row.*", F.coalesce("subroot", F.lit(root["digest"])).alias("subroot"), F.lit(root["digest"]).alias("root"),
                    F.concat(own, F.coalesce("proof", F.array().cast(PROOF))).alias("proof")))
