"""Numbering the rows of each group without gaps, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coauthor_graph.session import ensure_checkpoint_dir


def number_within(rows: DataFrame, group: str, out: str) -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... within each value of ``group``, in the order in which ``rows`` lie.

    The rows are checkpointed first, so that their order is fixed even if a
    task runs again. They are then numbered within each partition they lay in,
    and the counts of the earlier partitions are added. Pass narrow rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    fixed = (rows.withColumn("_at", F.monotonically_increasing_id())
             .withColumn("_part", F.shiftright("_at", 33)).checkpoint())
    counts = fixed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_at"))
    return (fixed.withColumn("_inside", inside).join(before, [group, "_part"])
            .withColumn(out, F.col("_before") + F.col("_inside") - 1).drop("_at", "_part", "_inside", "_before"))
