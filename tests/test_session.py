"""Session helpers: counted checkpoints and writes, and partition-keeping checkpoints."""

from __future__ import annotations

from pyspark.sql import functions as F

from coauthor_graph.session import checkpoint_counted, checkpoint_partitioned, write_parquet_counted


def test_checkpoint_counted_reports_rows_and_metrics(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"))
    saved, metrics = checkpoint_counted(df, F.max("k").alias("top"))
    assert metrics == {"rows": 1000, "top": 6}
    assert saved.count() == 1000


def test_counted_write_matches_what_is_read_back(spark, tmp_path):
    df = spark.range(500).select(F.col("id"), (F.col("id") % 3 == 0).alias("third"))
    path = str(tmp_path / "t.parquet")
    metrics = write_parquet_counted(df, path, "id", F.sum(F.col("third").cast("int")).alias("thirds"))
    back = spark.read.parquet(path)
    assert metrics["rows"] == back.count() == 500
    assert metrics["thirds"] == back.where("third").count()


def test_checkpoint_partitioned_keeps_partitioning_and_setting(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    df = spark.range(2000).select((F.col("id") % 50).alias("u"), F.col("id").alias("v"))
    saved = checkpoint_partitioned(df, 6, "u")
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    part = saved._jdf.queryExecution().executedPlan().outputPartitioning().toString()
    assert part.startswith("hashpartitioning(u") and part.endswith(", 6)")
    assert saved.rdd.getNumPartitions() == 6
    assert sorted(saved.collect()) == sorted(df.collect())
