"""Near-duplicate groups of documents from SimHash fingerprints and vantage-point trees.

A fingerprint has one bit for each bit position that is set in more than half
of the hashes of the text's word shingles. Two fingerprints are linked if they
differ in few bits, and documents form a group if a chain of links joins them.

The links are found with a vantage-point tree. Each inner node holds a vantage
fingerprint, a bit mask and a radius; the fingerprints within the radius (over
the masked bits) lie on one side, the others on the other side. By the triangle
inequality a search needs the far side only if its own distance is within the
search radius of the boundary. Each leaf is a shard: every fingerprint is
stored in one leaf, and asks every leaf that its search ball reaches.

Distances between whole fingerprints of unrelated texts are nearly all alike,
so a single tree would prune little. Of two halves of a linked pair, however,
one differs in at most half of the allowed bits. So there is one tree for each
half, searched with half the radius, and links are checked over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coauthor_graph.llm.tables import drawn_rows, text_slices, unused_name
from coauthor_graph.operators.components import connected_components
from coauthor_graph.session import checkpoint_counted, ensure_checkpoint_dir

SEED = 42
HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
ALL_BITS = 0xFFFFFFFFFFFFFFFF
#: The trees are drawn up from at most this many fingerprints; all are searched.
TREE_SAMPLE = 1 << 16
#: Fingerprints that a leaf should hold, and the most that one task compares with one another.
LEAF_ROWS = 2_000
TASK_ROWS = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 majority bits over the text's word shingles; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    stops = ends[-n:].tolist()
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts, stops)), repeat(SEED)),
        np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at: at + (1 << 16)].astype("<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add the fingerprint of ``text`` as a bigint (the 64 bits read as a signed number)."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(out, simhash(F.col(text)))


@dataclass
class Node:
    """An inner node (with a vantage point) or a leaf of a vantage-point tree."""

    share: float
    leaf: int = -1
    vantage: int = 0
    mask: int = 0
    radius: int = 0
    slack: int = 0
    near: Node | None = field(default=None, repr=False)
    far: Node | None = field(default=None, repr=False)


def distance(a: np.ndarray, b: np.ndarray | np.uint64, mask: int = ALL_BITS) -> np.ndarray:
    return np.bitwise_count((a ^ b) & np.uint64(mask)).astype(np.int16)


def build_tree(sample: np.ndarray, total: int, half: int, bits: int, leaf_rows: int = LEAF_ROWS) -> Node:
    """A tree for ``total`` fingerprints, shaped by ``sample``; a search over ``half`` has radius ``bits // 2``.

    Each split is the best of several vantage points: the one whose two sides
    leave the fewest comparisons, counting searches that reach both. Where the
    half no longer separates (many fingerprints share it), whole fingerprints
    do, with the full radius. A node that nothing separates stays a leaf.
    """
    rng, leaves = np.random.default_rng(7), iter(range(1 << 30))

    def grow(rows: np.ndarray, queries: np.ndarray) -> Node:
        share = len(rows) / max(1, len(sample))
        best = None
        if share * total > leaf_rows and len(rows) >= 8:
            for mask, slack in ((half, bits // 2), (ALL_BITS, bits)):
                for vantage in rng.choice(rows, 6):
                    of_rows, of_queries = distance(rows, vantage, mask), distance(queries, vantage, mask)
                    for radius in np.unique(np.quantile(of_rows, (0.3, 0.5, 0.7)).astype(int)):
                        inside = (of_rows <= radius).sum()
                        cost = inside * (of_queries <= radius + slack).sum() + (len(rows) - inside) * (of_queries > radius - slack).sum()
                        if best is None or cost < best[0]:
                            best = cost, int(vantage), mask, int(radius), slack
        if best is None or best[0] > 0.9 * len(rows) * len(queries):
            return Node(share, leaf=next(leaves))
        _, vantage, mask, radius, slack = best
        of_rows, of_queries = distance(rows, np.uint64(vantage), mask), distance(queries, np.uint64(vantage), mask)
        return Node(share, -1, vantage, mask, radius, slack,
                    grow(rows[of_rows <= radius], queries[of_queries <= radius + slack]),
                    grow(rows[of_rows > radius], queries[of_queries > radius - slack]))

    return grow(sample, sample)


def shards(tree: Node, prints: np.ndarray) -> Iterator[tuple[Node, np.ndarray, np.ndarray]]:
    """For each leaf that ``prints`` reach: the leaf, the positions that reach it, and which of them it stores."""
    todo = [(tree, np.arange(len(prints)), np.ones(len(prints), bool))]
    while todo:
        node, at, home = todo.pop()
        if not len(at):
            continue
        if node.leaf >= 0:
            yield node, at, home
            continue
        d = distance(prints[at], np.uint64(node.vantage), node.mask)
        for side, reach, stored in ((node.near, d <= node.radius + node.slack, d <= node.radius),
                                    (node.far, d > node.radius - node.slack, d > node.radius)):
            todo.append((side, at[reach], (home & stored)[reach]))


def spanning_links(stored: np.ndarray, asking: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of the shard which a chain of pairs within ``bits`` joins.

    A dense group gives one link for each fingerprint, not one for each pair.
    """
    label = np.arange(len(stored))
    left, right = [], []
    for at in range(0, len(asking), 256):
        block = asking[at: at + 256]
        q, m = np.nonzero(np.bitwise_count(block[:, None] ^ stored[None, :]) <= bits)
        if not len(q):
            continue
        new = np.flatnonzero(np.diff(q, prepend=-1))
        first = m[new][np.cumsum(np.diff(q, prepend=-1) > 0) - 1]
        other = block[q[new]] != stored[m[new]]
        left.append(block[q[new]][other])
        right.append(stored[m[new]][other])
        while len(apart := np.flatnonzero(label[first] != label[m])):
            a, b = label[first[apart]], label[m[apart]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            high, keep = np.unique(high, return_index=True)
            low = low[keep]
            left.append(stored[low])
            right.append(stored[high])
            to = np.arange(len(stored))
            to[high] = low
            while not np.array_equal(to[to], to):
                to = to[to]
            label = to[label]
    if not left:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, total: int, bits: int = 3, leaf_rows: int = LEAF_ROWS,
               task_rows: int = TASK_ROWS, tree_sample: int = TREE_SAMPLE) -> DataFrame:
    """Links ``a, b`` between the distinct bigints of ``prints.fingerprint`` within ``bits`` differing bits.

    Every pair within that distance is joined by a chain of the returned links.
    Leaves that hold or are asked for more than ``task_rows`` fingerprints are
    compared block by block in several tasks.
    """
    drawn = drawn_rows(prints.select("fingerprint"), total, tree_sample).collect()
    sample = np.array([r["fingerprint"] for r in drawn], np.int64).view(np.uint64)
    trees = [build_tree(sample, total, half, bits, leaf_rows) for half in HALVES]
    parts = {}
    for k, tree in enumerate(trees):
        for leaf, at, home in shards(tree, sample):
            scale = total / len(sample) / task_rows
            parts[k, leaf.leaf] = int(np.ceil(home.sum() * scale)) or 1, int(np.ceil(len(at) * scale)) or 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            mixed = own * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            out = []
            for k, tree in enumerate(trees):
                for leaf, at, home in shards(tree, own):
                    stores, asks = parts.get((k, leaf.leaf), (1, 1))
                    for s in range(stores):
                        for q in range(asks):
                            is_stored = home & (mixed[at] % np.uint64(stores) == s)
                            is_asking = mixed[at] % np.uint64(asks) == q
                            use = is_stored | is_asking
                            out.append(pd.DataFrame({
                                "shard": f"{k}.{leaf.leaf}.{s}.{q}", "fingerprint": own[at][use].view(np.int64),
                                "stored": is_stored[use], "asking": is_asking[use]}))
            if out:
                yield pd.concat(out)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        a, b = spanning_links(own[rows["stored"].to_numpy(bool)], own[rows["asking"].to_numpy(bool)], bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("fingerprint").mapInPandas(deal, "shard string, fingerprint bigint, stored boolean, asking boolean")
    return dealt.groupBy("shard").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 3, bits: int = 3, **limits: int) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, text_key, fingerprint, component_id``.

    ``component_id`` is the smallest id in the document's group. ``text_key``
    is the XXH64 of the text, to tell rows with the same id apart. A null text
    counts as empty; texts without words have fingerprint 0 and are linked like
    any other. Repeated rows are returned as often as they occur. A null id
    takes part, but names a group only if no other id can. Other columns are
    ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"), F.col(text).alias("text"))
    slim = with_fingerprint(slim, shingle=shingle).drop("text").checkpoint()
    prints, n = checkpoint_counted(slim.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    if not n["rows"]:
        return slim.withColumn("component_id", F.col("doc_id"))
    roots = connected_components(near_links(prints, n["rows"], bits, **limits))
    named = (prints.join(roots.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")).checkpoint())
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    groups = named.join(first, "root").select("fingerprint", "component_id").checkpoint()
    return slim.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs``, all columns, less all but one of each near-duplicate group.

    The row with the smallest id stays (of several, the one with the smallest
    text hash; of identical rows, one). All columns stay, whatever their names.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **options)
    # A null id sorts last, so that it stays only where its group has no other.
    pick = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    own = unused_name(docs, "kept")
    kept = (groups.groupBy(F.coalesce("component_id", "fingerprint").alias("g"), F.col("component_id").isNull().alias("n"))
            .agg(F.min(pick).alias(own)).select(own))
    # One key without nulls serves the join and the removal of repeats, so that the texts are shuffled once.
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"))
    return docs.withColumn(own, key).join(kept, own, "left_semi").dropDuplicates([own]).drop(own)
