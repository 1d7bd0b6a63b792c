"""Document fingerprints in SQL functions: SimHash, and block tables that find all near ones.

The terms of a text are its pairs of neighbouring words. Each occurrence of a
term votes on 64 bits with the term's hash, so a term weighs as much as it is
frequent in the text. To find near fingerprints, the bits are cut into blocks.
If two fingerprints differ in at most ``radius`` bits, some ``KEY_BLOCKS`` of
``radius + KEY_BLOCKS`` blocks are equal, so it is enough to compare
fingerprints that agree in such a set of blocks.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BLOCKS = 2
_PAIR_OF_BITS = (1 << 32) + 1


def with_simhash(texts: DataFrame, keys: list[str], text: str = "text", out: str = "fingerprint") -> DataFrame:
    """The rows of ``texts`` with the columns ``keys`` and the fingerprint of ``text`` (bigint).

    Rows with equal keys must have equal texts; each is returned. A null text
    counts as empty, and has the hash of the empty word as fingerprint.
    """
    words = texts.select(*keys, F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+").alias("_words"))
    last = F.greatest(F.size("_words") - 2, F.lit(0))
    terms = (words.select(*keys, "_words", F.explode(F.sequence(F.lit(0), last)).alias("_i"))
             .select(*keys, "_i", F.xxhash64(F.get("_words", F.col("_i")), F.get("_words", F.col("_i") + 1)).alias("_hash")))
    # Each sum counts two bits, one in either half, so the table has half as many columns.
    votes = [F.sum(F.shiftrightunsigned("_hash", b).bitwiseAND(F.lit(_PAIR_OF_BITS))).alias(f"_v{b}") for b in range(32)]
    counted = terms.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum((F.col("_i") == 0).cast("int")).alias("_rows"), *votes)
    bits = F.lit(0).cast("bigint")
    for b in range(32):
        low, high = F.col(f"_v{b}").bitwiseAND((1 << 32) - 1), F.shiftrightunsigned(f"_v{b}", 32)
        for count, at in ((low, b), (high, b + 32)):
            value = (1 << at) - (1 << 64 if at == 63 else 0)
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("_n"), F.lit(value).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return (counted.select(*keys, bits.alias(out), F.explode(F.sequence(F.lit(1), F.col("_rows"))).alias("_copy")).drop("_copy"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of equal bits of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def near_pairs(prints: DataFrame, radius: int = 3, fingerprint: str = "fingerprint") -> DataFrame:
    """Each pair ``a < b`` of different fingerprints at most ``radius`` bits apart, once.

    Equal fingerprints are merged first. A fingerprint has a bounded number of
    others within the radius, so the pairs grow in proportion to the input.
    """
    count = radius + KEY_BLOCKS
    edges = [round(i * 64 / count) for i in range(count + 1)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) - (1 << 64 if sum(c) >> 63 else 0) for c in combinations(blocks, KEY_BLOCKS)]
    tables = F.array(*(F.col("fp").bitwiseAND(F.lit(m).cast("bigint")) for m in masks))
    keyed = (prints.select(F.col(fingerprint).alias("fp")).where("fp is not null").distinct()
             .select("fp", F.posexplode(tables).alias("table", "key")))
    differ = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    # A pair can agree in several tables; only the first of them reports it.
    first = F.lit(len(masks))
    for t in reversed(range(len(masks))):
        first = F.when(differ.bitwiseAND(F.lit(masks[t]).cast("bigint")) == 0, t).otherwise(first)
    same = (F.col("l.table") == F.col("r.table")) & (F.col("l.key") == F.col("r.key"))
    near = (F.col("l.fp") < F.col("r.fp")) & (F.bit_count(differ) <= radius) & (first == F.col("l.table"))
    return keyed.alias("l").join(keyed.alias("r"), same & near).select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))
