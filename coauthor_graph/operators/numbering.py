"""Ordered numbering and running totals without a single-partition window.

A global ``row_number()`` or running ``sum()`` with no ``partitionBy`` moves
every row into one task. Instead we cut the ordering key into fixed-width
blocks, number (or sum) within each block with a window partitioned by the
block, and add the total of all earlier blocks. Only the per-block totals,
one row per block, meet in a single window; the rows themselves stay spread
over the cluster. The result does not depend on how the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of one block of the leading ordering key (for example ``seq``). A
# block holds at most this many distinct key values, so the rows numbered
# within one window partition stay bounded however large the table grows.
DEFAULT_BLOCK = 1 << 20

_BLOCK = "_block"
_OFFSET = "_block_offset"
_WITHIN = "_within_block"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def running_total(df: DataFrame, value: Column | str, order_by: Sequence[str],
                  out: str, partition_by: Sequence[str] = (),
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows up to and including this one.

    Rows are ordered by ``order_by`` (which must be unique within each
    ``partition_by`` group, and whose first column is an integer) and the
    sum restarts for every ``partition_by`` group.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    parts = list(partition_by)
    lead = F.col(order_by[0])
    blocked = df.withColumn(_BLOCK, F.floor(lead / F.lit(block)).cast("bigint")).withColumn(
        "_value", value_col.cast("bigint")
    )
    within_w = (
        Window.partitionBy(*_cols(parts + [_BLOCK]))
        .orderBy(*_cols(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_within = blocked.withColumn(_WITHIN, F.sum("_value").over(within_w))

    block_sums = blocked.groupBy(*parts, _BLOCK).agg(F.sum("_value").alias("_block_sum"))
    offset_w = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    if parts:
        offset_w = Window.partitionBy(*_cols(parts)).orderBy(_BLOCK).rowsBetween(
            Window.unboundedPreceding, -1
        )
    offsets = block_sums.select(
        *parts, _BLOCK, F.coalesce(F.sum("_block_sum").over(offset_w), F.lit(0)).alias(_OFFSET)
    )
    return (
        with_within.join(offsets, [*parts, _BLOCK], "inner")
        .withColumn(out, F.col(_OFFSET) + F.col(_WITHIN))
        .drop(_BLOCK, _OFFSET, _WITHIN, "_value")
    )


def number_rows(df: DataFrame, order_by: Sequence[str], out: str, start: int | Column = 0,
                partition_by: Sequence[str] = (), block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = ``start``, ``start`` + 1, ... in ``order_by`` order, with no gaps."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = running_total(df, F.lit(1), order_by, "_rank", partition_by, block)
    return numbered.withColumn(out, (start_col + F.col("_rank") - 1).cast("bigint")).drop("_rank")
