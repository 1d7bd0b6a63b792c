"""Session helpers: a tuned local session and the shared checkpoint folder.

Iterative jobs (graph traversal, components) cut their lineage with
``DataFrame.checkpoint()``, and streaming jobs keep their progress in a
checkpoint folder. Both need a folder every executor can reach. The cluster
names it in ``spark.checkpoint.dir``; we only pick one ourselves when the
session runs in local mode and nothing is configured.
"""

from __future__ import annotations

import contextlib
import itertools
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "coauthor_graph",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set on the context.

    Order: the context's checkpoint folder, then ``spark.checkpoint.dir``.
    In local mode with neither set, a fresh folder under the system temp
    folder is used (one machine, so local disk is shared by definition).
    On a cluster with nothing configured this raises, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coauthor-graph-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"No checkpoint folder: set {CHECKPOINT_CONF} to a folder on shared storage "
        "(for example an HDFS or object-store path) before running iterative or streaming jobs."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has somewhere to write."""
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder.

    Used for tables a job writes to cut lineage or to hold streaming state
    and output; each call gives a fresh path so runs never collide.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_observations = itertools.count()


def _observed(df: DataFrame, metrics: tuple[Column, ...]) -> tuple[DataFrame, Observation]:
    obs = Observation(f"metrics_{next(_observations)}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics), obs


def checkpoint_counted(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with its row count (``rows``) and any named ``metrics``.

    The metrics are observed by the checkpoint job itself, in its final
    stage, so they need no second pass and a retried task counts once.
    """
    marked, obs = _observed(df, metrics)
    saved = marked.checkpoint()
    return saved, {k: (0 if v is None else v) for k, v in obs.get.items()}


def write_parquet_counted(df: DataFrame, path: str, sort_key: str | None = None,
                          *metrics: Column, options: dict[str, str] | None = None) -> dict:
    """Overwrite ``path`` with ``df``; return ``rows`` and any named ``metrics`` of what was written."""
    marked, obs = _observed(df, metrics)
    if sort_key is not None:
        marked = marked.sortWithinPartitions(sort_key)
    marked.write.mode("overwrite").options(**(options or {})).parquet(path)
    return {k: (0 if v is None else v) for k, v in obs.get.items()}


@contextlib.contextmanager
def keeps_partitioning(spark: SparkSession) -> Iterator[None]:
    """Checkpoints taken in this context keep the partitioning and the sort order of their rows.

    A checkpoint taken under adaptive execution reports an unknown
    partitioning, so later joins on the same columns would shuffle it again.
    Adaptive execution is off here; the session setting is restored afterwards.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_partitioned(df: DataFrame, partitions: int, *cols: str) -> DataFrame:
    """Hash-partition and sort ``df`` on ``cols`` and checkpoint it, keeping both properties.

    A sort-merge join on ``cols`` then neither moves nor sorts this side.
    """
    with keeps_partitioning(df.sparkSession):
        return df.repartition(partitions, *cols).sortWithinPartitions(*cols).checkpoint()
