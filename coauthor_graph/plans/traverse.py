"""Graph traversal as rounds of joins: search trees, distances, chains, components.

The graph is undirected and unweighted: vertices are dictionary ids plus
every edge end, and two different ids are adjacent when an edge row joins
them either way. Self-loops and repeated rows add nothing.

Breadth-first search runs one round of joins per level, for any number of
sources at once:

* the frontier (level d) joins the adjacency on ``id = u``;
* candidates are anti-joined against levels d and d - 1 only. In an
  undirected graph every neighbour of a level-d vertex lies on level d - 1,
  d or d + 1, so older levels never need to be consulted and the cost of a
  round does not grow with the number of vertices already visited;
* when paths are wanted, each new vertex keeps the smallest parent path
  (``min`` over arrays); the smallest path to a vertex extends the smallest
  path to one of its parents, so this yields the lexicographically smallest
  shortest path;
* each level is checkpointed to the shared checkpoint folder, which cuts
  the lineage and survives executor loss.

Only the size of each new level returns to the driver: it decides whether
to stop.

Search trees of more sources than there are shuffle partitions are built the
other way round: the rows of a source stay in one task, and the links that its
frontier needs come to it (:func:`_tree_in_blocks`).

Distances between given pairs come from searches from both ends, each over half
the way, for all pairs at once (:func:`pair_answers`). A ball of half the radius
holds a small part of the whole one, so the rows grow with the ends and their
near surroundings, and not with all that each end can reach.

The adjacency is hash-partitioned on ``(u, salt)`` and checkpointed once,
so each round shuffles only the frontier. ``salt`` is 0 except for hubs,
authors with more than ``rows_per_salt`` co-authors: a hub's rows are spread
over several salt values by a hash of ``v``, so no task holds a whole hub,
and a frontier row of a hub is copied once per salt before the join.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coauthor_graph.operators.build import adjacency as adjacency_of
from coauthor_graph.operators.build import smallest_ids
from coauthor_graph.operators.build import vertices as vertices_of
from coauthor_graph.operators.components import connected_components
from coauthor_graph.session import checkpoint_counted as checkpoint_with_metrics
from coauthor_graph.session import checkpoint_partitioned, ensure_checkpoint_dir, keeps_partitioning
from coauthor_graph.sources import storage

DEFAULT_DEPTH = 3

# Authors with more co-authors than this are hubs; their adjacency rows are
# spread over one salt value for each so many rows. There is at most one hub
# for each so many links, so the hub table can be broadcast.
ADJ_ROWS_PER_SALT = 1 << 18

# Sources sampled for the mean-distance estimate; with this many the
# standard error of the ratio estimate is a small fraction of the 5% bound.
MEAN_DISTANCE_SOURCES = 256

STATUS_FOUND = "found"
STATUS_DEPTH_LIMIT = "depth_limit"
STATUS_DISCONNECTED = "disconnected"
STATUS_UNKNOWN = "unknown_author"


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same job."""
    saved, metrics = checkpoint_with_metrics(df)
    return saved, int(metrics["rows"])


@dataclass
class Graph:
    """A prepared graph: dictionary, edge rows, vertices, partitioned adjacency and hubs.

    ``adjacency``: ``u, v, salt``; ``hubs``: ``u, salts`` for the salted vertices.
    """

    authors: DataFrame
    collabs: DataFrame
    vertices: DataFrame
    adjacency: DataFrame
    hubs: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.authors.sparkSession


LINKS_SCHEMA, LINK_KEYS = "u BIGINT, v BIGINT, salt INT", ("u", "salt")


def _salted(collabs: DataFrame, rows_per_salt: int) -> tuple[DataFrame, DataFrame]:
    """The adjacency with salts, and the hubs."""
    links = adjacency_of(collabs).checkpoint()
    salts = F.ceil(F.col("degree") / F.lit(rows_per_salt)).cast("int")
    hubs = (
        links.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
        .where(F.col("degree") > rows_per_salt)
        .select("u", salts.alias("salts"))
        .checkpoint()
    )
    salt = F.when(F.col("salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("v"), F.col("salts")))
    return links.join(F.broadcast(hubs), "u", "left").select("u", "v", salt.cast("int").alias("salt")), hubs


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_graph(authors: DataFrame, collabs: DataFrame, partitions: int | None = None,
                  rows_per_salt: int = ADJ_ROWS_PER_SALT) -> Graph:
    """Build the adjacency once, partitioned on ``(u, salt)``, and checkpoint it, the hubs and the vertices."""
    spark = authors.sparkSession
    ensure_checkpoint_dir(spark)
    adj, hubs = _salted(collabs, rows_per_salt)
    adj = checkpoint_partitioned(adj, partitions or _partitions(spark), *LINK_KEYS)
    return Graph(authors, collabs, vertices_of(authors, collabs).checkpoint(), adj, hubs)


def save_links(authors: DataFrame, collabs: DataFrame, root: str, suffix: str, partitions: int | None = None,
               rows_per_salt: int = ADJ_ROWS_PER_SALT) -> None:
    """Save the adjacency, hubs and vertices of a saved graph beside it, for :func:`open_graph`."""
    spark = authors.sparkSession
    ensure_checkpoint_dir(spark)
    buckets = partitions or _partitions(spark)
    adj, hubs = _salted(collabs, rows_per_salt)
    # The folder is new each time; the last table written names it, so that a save that stops halfway isn't opened.
    name = f"links-{suffix}-{uuid.uuid4().hex[:12]}"
    folder = os.path.join(root, name)
    storage.bucketed_table(spark, os.path.join(folder, "links"), LINKS_SCHEMA, LINK_KEYS, buckets, adj)
    hubs.write.parquet(os.path.join(folder, "hubs"))
    vertices_of(authors, collabs).write.parquet(os.path.join(folder, "vertices"))
    saved = spark.createDataFrame([(name, buckets)], "folder string, buckets int")
    saved.write.mode("overwrite").parquet(os.path.join(root, f"links-{suffix}.parquet"))


def open_graph(spark: SparkSession, root: str, suffix: str) -> Graph:
    """Open a saved graph by name, ready for searches.

    The first time, its adjacency is saved beside it, in buckets. From then on no
    search, in this session or another, shuffles the edges.
    """
    authors, collabs = storage.graph_read(spark, root, suffix)
    where = os.path.join(root, f"links-{suffix}.parquet")
    try:
        saved = spark.read.parquet(where).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        save_links(authors, collabs, root, suffix)
        saved = spark.read.parquet(where).first()
    folder = os.path.join(root, saved["folder"])
    vertices, hubs = (spark.read.parquet(os.path.join(folder, name)) for name in ("vertices", "hubs"))
    links = storage.bucketed_table(spark, os.path.join(folder, "links"), LINKS_SCHEMA, LINK_KEYS, saved["buckets"])
    return Graph(authors, collabs, vertices, links, hubs)


@dataclass
class Levels:
    """The outcome of a breadth-first search."""

    levels: list[DataFrame]  # level d holds source, id, depth, limit[, path]
    sizes: list[int]  # rows per level

    def tree(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.levels)


# What a level can keep of the way between its vertices and their source: the smallest one from
# the source (path), and the smallest one to it (back), both as ids.
PATH, BACK = "path", "back"


def neighbours(graph: Graph, frontier: DataFrame, *keep: str) -> DataFrame:
    """The neighbours ``v`` of every ``id`` of ``frontier``, with the columns of ``keep``."""
    adj = graph.adjacency.alias("a")
    # Copy each hub row of the frontier once per salt, then meet the adjacency
    # on (id, salt), which matches its partitioning: only the frontier moves.
    hubs = F.broadcast(graph.hubs.withColumnRenamed("u", "id"))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1))
    salted = frontier.join(hubs, "id", "left").withColumn("salt", copies).drop("salts")
    cond = (F.col("f.id") == F.col("a.u")) & (F.col("f.salt") == F.col("a.salt"))
    return salted.alias("f").join(adj, cond).select("a.v", *(f"f.{c}" for c in keep))


def _expand(graph: Graph, frontier: DataFrame, ways: tuple[str, ...]) -> DataFrame:
    """Neighbours of the frontier: ``source, id, limit`` and the ways of the vertex they come from."""
    return neighbours(graph, frontier, "source", "limit", *ways).select("source", F.col("v").alias("id"), "limit", *ways)


def _first_level(graph: Graph, seeds: DataFrame, ways: tuple[str, ...] = ()) -> DataFrame:
    """Level 0 of ``seeds`` (``source, limit``): the sources that are vertices."""
    start = seeds.join(graph.vertices.withColumnRenamed("id", "source"), "source", "left_semi")
    return start.select("source", F.col("source").alias("id"), F.lit(0).alias("depth"), F.col("limit").cast("int"),
                        *(F.array("source").alias(way) for way in ways))


def _next_level(graph: Graph, frontier: DataFrame, levels: list[DataFrame], ways: tuple[str, ...] = ()) -> DataFrame:
    """The vertices next to ``frontier`` (rows of the last level) that no level holds yet."""
    # Neighbours of a level lie on the level itself, or on one beside it.
    seen = reduce(DataFrame.unionByName, [level.select("source", "id") for level in levels[-2:]])
    near = _expand(graph, frontier, ways)
    if ways:
        # Every vertex beside a hub would lead back to it; steps back along the own way are told without a shuffle.
        near = near.where(~F.array_contains(ways[0], F.col("id")))
    # Of the ways to a vertex that meet in one task, only the smallest is shuffled. The limit depends on the source alone.
    best = near.groupBy("source", "id").agg(F.min("limit").alias("limit"), *(F.min(way).alias(way) for way in ways))
    fresh = best.join(seen, ["source", "id"], "left_anti")
    here = F.array("id")
    grown = {PATH: lambda: F.concat(PATH, here), BACK: lambda: F.concat(here, BACK)}
    return fresh.select("source", "id", F.lit(len(levels)).alias("depth"), "limit", *(grown[way]().alias(way) for way in ways))


def bfs(graph: Graph, seeds: DataFrame, with_paths: bool = False, max_depth: int | None = None) -> Levels:
    """Multi-source breadth-first search.

    ``seeds``: ``source, limit`` — one row per source; ``limit`` is the
    deepest level to build for it (NULL: no limit), ``max_depth`` that for all.
    Sources that are not vertices are dropped.
    """
    ensure_checkpoint_dir(graph.spark)
    ways = (PATH,) if with_paths else ()
    level, n = checkpoint_counted(_first_level(graph, seeds, ways))
    levels, sizes = [], []
    while n or not levels:
        levels.append(level)
        sizes.append(n)
        if len(levels) - 1 == max_depth:
            break
        frontier = level.where(F.col("limit").isNull() | (F.col("limit") > len(levels) - 1))
        level, n = checkpoint_counted(_next_level(graph, frontier, levels, ways))
    return Levels(levels, sizes)


def pair_answers(graph: Graph, pairs: DataFrame, with_paths: bool = False) -> DataFrame:
    """The pairs that are near enough: ``id1, id2, distance[, path]``.

    ``pairs``: ``id1, id2, limit``, each pair of different vertices once; a pair
    at a distance above its limit has no row. All ends are searched together, and
    each round takes both ends of the open pairs one level further. Two ends have
    met where their latest levels share a vertex. The end that more pairs ask for
    takes the larger half of an odd way, and the levels of the other one are
    looked up in it, so that an author whom all ask for is searched once. ``path``
    is the smallest of the shortest ones: the smallest ways from ``id1`` to the
    shared vertices, continued by the smallest ways from there to ``id2``.
    """
    ensure_checkpoint_dir(graph.spark)
    ways = (PATH, BACK) if with_paths else ()
    asked = pairs.select(F.explode(F.array("id1", "id2")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    first = F.col("n1") >= F.col("n2")
    open_pairs, left = checkpoint_counted(
        pairs.join(asked.toDF("id1", "n1"), "id1").join(asked.toDF("id2", "n2"), "id2")
        .where("limit > 0").select("id1", "id2", "limit", F.when(first, F.col("id1")).otherwise(F.col("id2")).alias("busy"),
                                   F.when(first, F.col("id2")).otherwise(F.col("id1")).alias("other")))
    ends = open_pairs.select(F.explode(F.array("busy", "other")).alias("source")).distinct()
    levels = [_first_level(graph, ends.select("source", F.lit(None).alias("limit")), ways).checkpoint()]
    found = []
    while left:
        step = len(levels)
        grows = F.array(F.struct(F.col("busy").alias("source"), (F.col("limit") >= 2 * step - 1).alias("grows")),
                        F.struct(F.col("other").alias("source"), (F.col("limit") >= 2 * step).alias("grows")))
        growing = open_pairs.select(F.inline(grows)).where("grows").select("source").distinct()
        levels.append(_next_level(graph, levels[-1].join(growing, "source", "left_semi"), levels, ways).checkpoint())
        near = levels[-2].unionByName(levels[-1]).select(F.col("source").alias("other"), "id", F.col("depth").alias("near"), *(F.col(w).alias(f"near_{w}") for w in ways))
        far = levels[-1].select(F.col("source").alias("busy"), "id", *(F.col(w).alias(f"far_{w}") for w in ways))
        met = (open_pairs.join(near, "other").join(far, ["busy", "id"])
               .withColumn("distance", F.col("near") + step).where("distance <= limit"))
        if with_paths:
            joined = {w: F.concat(f"{w}_{PATH}", F.expr(f"slice({o}_{BACK}, 2, size({o}_{BACK}))")) for w, o in (("far", "near"), ("near", "far"))}
            path = F.when(F.col("busy") == F.col("id1"), joined["far"]).otherwise(joined["near"])
            met = met.groupBy("id1", "id2").agg(F.min(F.struct("distance", path.alias("path"))).alias("best")).select("id1", "id2", "best.*")
        else:
            met = met.groupBy("id1", "id2").agg(F.min("distance").alias("distance"))
        # A pair without a new vertex on either side can't meet any more.
        grew = levels[-1].select("source", F.lit(True).alias("grew")).distinct()
        more = F.col("distance").isNull() & (F.col("limit") > 2 * step) & F.col("busy_grew") & F.col("other_grew")
        judged, counts = checkpoint_with_metrics(
            open_pairs.join(met, ["id1", "id2"], "left").join(grew.toDF("busy", "busy_grew"), "busy", "left")
            .join(grew.toDF("other", "other_grew"), "other", "left").withColumn("more", F.coalesce(more, F.lit(False))),
            F.count_if("more").alias("more"))
        found.append(judged.where("distance is not null").select("id1", "id2", "distance", *([PATH] if with_paths else [])))
        open_pairs, left = judged.where("more").select(open_pairs.columns), counts["more"]
    if found:
        return reduce(DataFrame.unionByName, found)
    return pairs.select("id1", "id2", F.lit(None).cast("int").alias("distance"), *([F.array("id1").alias("path")] if with_paths else [])).limit(0)


def extends_to(graph: Graph, asked: DataFrame) -> DataFrame:
    """The rows of ``asked`` for which some vertex lies exactly ``limit`` hops from ``id1``: ``id1, id2, limit``.

    ``asked`` holds different rows ``id1, id2, limit`` of vertices that are more than
    ``limit`` hops apart. One search from the author with the most co-authors
    answers nearly all: where it reaches both ends, the way between them has such
    a vertex, and its own levels bound how far ``id1`` can see. Only the authors
    left, mostly those in small groups of their own, are searched one by one.
    """
    asked, n = checkpoint_counted(asked)
    columns = ["id1", "id2", "limit"]
    if not n:
        return asked
    yes, rest, deepest = [], asked, asked.agg(F.max("limit")).first()[0]
    if n > 1:
        centre = (graph.adjacency.groupBy("u").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "u").limit(1)
                  .select(F.col("u").alias("source"), F.lit(2 * deepest).alias("limit")))
        seen = bfs(graph, centre, max_depth=2 * deepest)
        far, hops = len(seen.levels) - 1, seen.tree().select("id", "depth")
        judged = (asked.join(hops.toDF("id1", "hops1"), "id1", "left").join(hops.toDF("id2", "hops2"), "id2", "left")
                  .withColumn("yes", F.when(F.col("hops2").isNotNull() | (F.greatest("hops1", far - F.col("hops1")) >= F.col("limit")), True)
                              .when(F.col("hops1") + far < F.col("limit"), False)))
        judged = judged.withColumn("yes", F.when(F.col("hops1").isNotNull(), F.col("yes"))).checkpoint()
        yes.append(judged.where("yes").select(columns))
        rest = judged.where("yes is null").select(columns)
    seeds = rest.groupBy(F.col("id1").alias("source")).agg(F.max("limit").alias("limit"))
    reached = bfs(graph, seeds, max_depth=deepest).tree().groupBy(F.col("source").alias("id1")).agg(F.max("depth").alias("reached"))
    yes.append(rest.join(reached, "id1").where("reached >= limit").select(columns))
    return reduce(DataFrame.unionByName, yes)


def _next_in_blocks(graph: Graph, levels: list[DataFrame], blocks: int) -> DataFrame:
    """The level after ``levels``, whose rows stay where the block of their source lies."""
    # A block asks once for the co-authors of a vertex, however many of its sources have reached it.
    lists = replace(graph, adjacency=graph.adjacency.groupBy("u", "salt").agg(F.collect_list("v").alias("v")))
    asked = levels[-1].select("block", "id").distinct()
    links = neighbours(lists, asked, "block", "id").repartitionById(blocks, "block")
    # A broadcast join would lose track of the blocks, and the rows would be shuffled after it.
    near = levels[-1].join(links.hint("merge"), ["block", "id"]).select("block", "source", "path", F.explode("v").alias("id"))
    fresh = near.where(~F.array_contains("path", F.col("id"))).groupBy("block", "source", "id").agg(F.min("path").alias("path"))
    for level in levels[-2:]:
        fresh = fresh.join(level.select("block", "source", "id"), ["block", "source", "id"], "left_anti")
    return fresh.select("block", "source", "id", F.lit(len(levels)).alias("depth"), F.concat("path", F.array("id")).alias("path"))


def _tree_in_blocks(graph: Graph, start: DataFrame, depth_max: int | None, blocks: int) -> list[DataFrame]:
    """The levels of a search with paths from many sources; ``start`` is the first one.

    What many sources reach grows with their number times the graph. So these rows stay
    in one block, and so in one task, for each source, and the links are shuffled to the
    blocks instead: in a round at most the whole graph to each. The last level, mostly the
    largest, is computed where the tree is read, and isn't checkpointed.
    """
    block = F.pmod(F.xxhash64("source"), F.lit(blocks)).cast("int")
    level = start.select(block.alias("block"), "source", "id", "depth", "path").repartitionById(blocks, "block")
    levels: list[DataFrame] = []
    while True:
        with keeps_partitioning(graph.spark):
            level, n = checkpoint_counted(level)
        if not n:
            return levels
        levels.append(level)
        if depth_max is not None and len(levels) > depth_max:
            return levels
        level = _next_in_blocks(graph, levels, blocks)
        if len(levels) == depth_max:
            return [*levels, level]


def bfs_tree(graph: Graph, sources: DataFrame | list[int], depth_max: int = DEFAULT_DEPTH) -> DataFrame:
    """Every vertex within ``depth_max`` hops of each source, with depth, parent and path.

    ``path`` is the lexicographically smallest shortest path, source first.
    """
    spark = graph.spark
    if isinstance(sources, list):
        sources = spark.createDataFrame([(int(s),) for s in sources], "source bigint")
    seeds = sources.select(F.col(sources.columns[0]).cast("bigint").alias("source")).distinct().select(
        "source", F.lit(depth_max).cast("int").alias("limit")
    )
    start, n = checkpoint_counted(_first_level(graph, seeds, (PATH,)))
    blocks = _partitions(spark)
    if n > blocks:
        levels = _tree_in_blocks(graph, start, depth_max, blocks)
    else:
        # Few sources can't occupy all tasks with a block each; their rows are spread by vertex.
        levels = bfs(graph, start.select("source", "limit"), with_paths=True, max_depth=depth_max).levels
    parent = F.get("path", F.size("path") - 2)
    return reduce(DataFrame.unionByName, [level.select("source", "id", "depth", parent.alias("parent"), "path") for level in levels])


def _resolve_one(graph: Graph, name: str | None) -> int | None:
    if name is None:
        return None
    row = graph.authors.where(F.col("name") == F.lit(name)).agg(F.min("id")).first()
    return None if row[0] is None else int(row[0])


def _are_vertices(graph: Graph, *ids: int | None) -> bool:
    """True when every id is a vertex (one filtered scan of the vertices)."""
    if any(v is None for v in ids):
        return False
    wanted = set(int(v) for v in ids)
    found = graph.vertices.where(F.col("id").isin(*wanted)).select("id").distinct().count()
    return found == len(wanted)


@dataclass
class PairAnswer:
    id1: int | None
    id2: int | None
    depth_max: int
    distance: int | None
    status: str
    path: list[int] | None


def pair_search(graph: Graph, id1: int | None, id2: int | None, depth_max: int = DEFAULT_DEPTH,
                with_path: bool = False) -> PairAnswer:
    """Distance and status between two vertex ids (with the chosen path if asked)."""
    if not _are_vertices(graph, id1, id2):
        return PairAnswer(id1, id2, depth_max, None, STATUS_UNKNOWN, None)
    if id1 == id2:
        return PairAnswer(id1, id2, depth_max, 0, STATUS_FOUND, [id1])
    pair = graph.spark.createDataFrame([(int(id1), int(id2), depth_max)], "id1 bigint, id2 bigint, limit int")
    row = pair_answers(graph, pair, with_path).first()
    if row is not None:
        return PairAnswer(id1, id2, depth_max, row["distance"], STATUS_FOUND, list(row["path"]) if with_path else None)
    status = STATUS_DISCONNECTED if extends_to(graph, pair).isEmpty() else STATUS_DEPTH_LIMIT
    return PairAnswer(id1, id2, depth_max, None, status, None)


def collab_distance_ids(graph: Graph, id1: int, id2: int, depth_max: int = DEFAULT_DEPTH) -> DataFrame:
    """One row: ``id1, id2, depth_max, distance, status``."""
    ans = pair_search(graph, id1, id2, depth_max)
    return graph.spark.createDataFrame(
        [(id1, id2, depth_max, ans.distance, ans.status)],
        "id1 bigint, id2 bigint, depth_max int, distance int, status string",
    )


def collab_distance(graph: Graph, author1: str, author2: str, depth_max: int = DEFAULT_DEPTH) -> DataFrame:
    """One row: ``author1, author2, id1, id2, depth_max, distance, status`` for two exact names."""
    id1, id2 = _resolve_one(graph, author1), _resolve_one(graph, author2)
    ans = pair_search(graph, id1, id2, depth_max)
    return graph.spark.createDataFrame(
        [(author1, author2, id1, id2, depth_max, ans.distance, ans.status)],
        "author1 string, author2 string, id1 bigint, id2 bigint, depth_max int, distance int, status string",
    )


def _chain(graph: Graph, author1: str, author2: str, depth_max: int) -> PairAnswer:
    id1, id2 = _resolve_one(graph, author1), _resolve_one(graph, author2)
    return pair_search(graph, id1, id2, depth_max, with_path=True)


def path_steps(graph: Graph, path: list[int] | None) -> DataFrame:
    """``step, id, name`` for a chain of ids; no rows for no chain."""
    spark = graph.spark
    steps = spark.createDataFrame([(i, int(v)) for i, v in enumerate(path or [])], "step int, id bigint")
    names = graph.authors.select("id", "name")
    return steps.join(names, "id", "left").select("step", "id", "name")


def collab_path(graph: Graph, author1: str, author2: str, depth_max: int = DEFAULT_DEPTH) -> DataFrame:
    """One shortest chain, source first, with names: ``step, id, name``."""
    ans = _chain(graph, author1, author2, depth_max)
    return path_steps(graph, ans.path if ans.status == STATUS_FOUND else None)


def hop_evidence(graph: Graph, path: list[int] | None) -> DataFrame:
    """Every edge row behind each hop of a chain: ``hop, from_id, to_id, author_1, author_2, title, paper_id``.

    The hop table has at most ``depth_max`` rows, so it is broadcast and the
    edge rows are filtered map side.
    """
    spark = graph.spark
    ids = [int(i) for i in path or []]
    hops = spark.createDataFrame([(h, ids[h - 1], ids[h]) for h in range(1, len(ids))], "hop int, from_id bigint, to_id bigint")
    # Told by their ids, the row groups without these authors are skipped.
    edges = graph.collabs.where(F.col("src").isin(ids) & F.col("dest").isin(ids))
    names = graph.authors.where(F.col("id").isin(ids))
    return edges_of_hops(edges, names, F.broadcast(hops))


def edges_of_hops(collabs: DataFrame, authors: DataFrame, hops: DataFrame) -> DataFrame:
    """The columns of ``hops`` (``from_id, to_id`` among them) with every edge row between the two ids.

    Adds ``author_1, author_2, title, paper_id``, the names in stored order.
    """
    ends = hops.withColumns({"lo": F.least("from_id", "to_id"), "hi": F.greatest("from_id", "to_id")})
    edges = collabs.select(
        "src", "dest", "paper_id", "title",
        F.least("src", "dest").alias("lo"), F.greatest("src", "dest").alias("hi"),
    )
    joined = edges.join(ends, ["lo", "hi"])
    names = authors.select("id", "name")
    a1 = names.select(F.col("id").alias("src"), F.col("name").alias("author_1"))
    a2 = names.select(F.col("id").alias("dest"), F.col("name").alias("author_2"))
    return (
        joined.join(a1, "src", "left").join(a2, "dest", "left")
        .select(*hops.columns, "author_1", "author_2", "title", "paper_id")
    )


def path_evidence(graph: Graph, author1: str, author2: str, depth_max: int = DEFAULT_DEPTH) -> DataFrame:
    """Every shared paper for each hop of the chosen chain: ``hop, author_1, author_2, title, paper_id``."""
    ans = _chain(graph, author1, author2, depth_max)
    path = ans.path if ans.status == STATUS_FOUND else None
    return hop_evidence(graph, path).select("hop", "author_1", "author_2", "title", "paper_id")


def distance_report(graph: Graph, author1: str, author2: str, depth_max: int = DEFAULT_DEPTH) -> DataFrame:
    """Resolve two names, find the distance, explain each hop; one NULL-hop row when there is nothing to explain."""
    ans = _chain(graph, author1, author2, depth_max)
    spark = graph.spark
    cols = ["author1", "author2", "status", "distance", "hop", "from_id", "to_id",
            "author_1", "author_2", "title", "paper_id"]
    if ans.status == STATUS_FOUND and ans.distance and ans.distance >= 1:
        ev = hop_evidence(graph, ans.path)
        return ev.select(
            F.lit(author1).alias("author1"), F.lit(author2).alias("author2"),
            F.lit(ans.status).alias("status"), F.lit(ans.distance).cast("int").alias("distance"),
            "hop", "from_id", "to_id", "author_1", "author_2", "title", "paper_id",
        ).select(*cols)
    return spark.createDataFrame(
        [(author1, author2, ans.status, ans.distance, None, None, None, None, None, None, None)],
        "author1 string, author2 string, status string, distance int, hop int, from_id bigint, "
        "to_id bigint, author_1 string, author_2 string, title string, paper_id string",
    )


def _answered(graph: Graph, requests: DataFrame, default_depth: int, with_paths: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The requests with ids, those of them between different authors, and the answers to their pairs."""
    names = smallest_ids(graph.authors)
    n1 = names.select(F.col("name").alias("author1"), F.col("id").alias("id1"))
    n2 = names.select(F.col("name").alias("author2"), F.col("id").alias("id2"))
    req = (
        requests.select("request_id", "author1", "author2",
                        F.coalesce(F.col("depth_max"), F.lit(default_depth)).cast("int").alias("depth_max"))
        .join(n1, "author1", "left")
        .join(n2, "author2", "left")
        .checkpoint()
    )
    apart = req.where("id1 <> id2")
    answers = pair_answers(graph, apart.groupBy("id1", "id2").agg(F.max("depth_max").alias("limit")), with_paths).checkpoint()
    return req, apart, answers


def near_distances(graph: Graph, requests: DataFrame, default_depth: int = DEFAULT_DEPTH) -> DataFrame:
    """The distance alone for every request, NULL where there is none: ``request_id, author1, author2, depth_max, distance``.

    Spares the search that tells why a distance is missing (:func:`batch_distance`).
    """
    req, _, answers = _answered(graph, requests, default_depth)
    distance = F.when(F.col("id1") == F.col("id2"), 0).when(F.col("distance") <= F.col("depth_max"), F.col("distance"))
    return req.join(answers, ["id1", "id2"], "left").select("request_id", "author1", "author2", "depth_max", distance.cast("int").alias("distance"))


def batch_distance(graph: Graph, requests: DataFrame, default_depth: int = DEFAULT_DEPTH,
                   with_paths: bool = False) -> DataFrame:
    """Distance and status for every row of ``request_id, author1, author2, depth_max``.

    The requested pairs are searched together, from both ends (:func:`pair_answers`).
    ``with_paths`` adds ``path``: the ids of the chosen chain, NULL unless found.
    """
    req, apart, answers = _answered(graph, requests, default_depth, with_paths)
    missed = apart.join(answers, ["id1", "id2"], "left_anti").select("id1", "id2", F.col("depth_max").alias("limit")).distinct()
    deep = extends_to(graph, missed).select("id1", "id2", F.col("limit").alias("depth_max"), F.lit(True).alias("deep"))
    joined = req.join(answers, ["id1", "id2"], "left").join(deep, ["id1", "id2", "depth_max"], "left")
    same = F.col("id1") == F.col("id2")
    within = F.col("distance") <= F.col("depth_max")
    status = (
        F.when(F.col("id1").isNull() | F.col("id2").isNull(), F.lit(STATUS_UNKNOWN))
        .when(same | within, F.lit(STATUS_FOUND))
        # A longer way than asked for passes through the limit.
        .when(F.col("distance").isNotNull() | F.col("deep"), F.lit(STATUS_DEPTH_LIMIT))
        .otherwise(F.lit(STATUS_DISCONNECTED))
    )
    return joined.select(
        "request_id", "author1", "author2", "depth_max",
        F.when(same, F.lit(0)).when(within, F.col("distance")).cast("int").alias("distance"), status.alias("status"),
        *([F.when(same, F.array("id1")).when(within, F.col("path")).alias("path")] if with_paths else []),
    )


def level_sizes(graph: Graph, source: int) -> DataFrame:
    """Vertices at each distance from one source, to the edge of its component."""
    spark = graph.spark
    seeds = spark.createDataFrame([(int(source), None)], "source bigint, limit int")
    result = bfs(graph, seeds)
    rows = [(d, n) for d, n in enumerate(result.sizes) if n > 0]
    return spark.createDataFrame(rows, "depth int, authors bigint")


def collab_components(graph: Graph) -> DataFrame:
    """Per vertex: ``id, component`` (smallest id of its component) and ``size``.

    The last join reads checkpointed tables on both sides, so adaptive
    execution can split a component that holds most vertices.
    """
    roots = connected_components(graph.adjacency.where("u < v"), "u", "v")
    members = graph.vertices.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root")).checkpoint()
    groups = members.groupBy("root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size")).checkpoint()
    return members.join(groups, "root").select("id", "component", "size")


def approx_mean_distance(graph: Graph, sample: int = MEAN_DISTANCE_SOURCES, seed: int = 17) -> DataFrame:
    """Estimated mean shortest distance over connected ordered pairs, and their exact number.

    Sources are a bottom-k sample, by a seeded 64-bit hash of the id, of the
    vertices that have at least one co-author: isolated vertices add
    nothing to either sum, so leaving them out only removes wasted samples.
    The hash makes the sample uniform, deterministic and chosen without
    collecting ids. With at most ``sample`` such vertices every one is a
    source and the mean is exact. The estimate is the ratio of distance
    sums to reached-vertex counts over the sampled sources.
    """
    spark = graph.spark
    comp = collab_components(graph).checkpoint()
    connected_pairs = comp.agg(F.sum(F.col("size") - 1)).first()[0] or 0
    sources = (
        comp.where(F.col("size") > 1)
        .orderBy(F.xxhash64(F.col("id"), F.lit(seed)), "id").limit(sample)
        .select(F.col("id").alias("source"), F.lit(None).cast("int").alias("limit"))
    )
    result = bfs(graph, sources)
    totals = result.tree().where(F.col("depth") > 0).agg(
        F.sum("depth").alias("s"), F.count(F.lit(1)).alias("n")
    ).first()
    mean = None if not totals["n"] else float(totals["s"]) / float(totals["n"])
    return spark.createDataFrame([(mean, int(connected_pairs))], "mean_distance double, connected_pairs bigint")
