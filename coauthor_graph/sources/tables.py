"""Loading the workload's input tables with their standard schemas.

Each loader selects and casts explicitly, so later stages can rely on the
column types and Catalyst can prune every column a job does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def papers(spark: SparkSession, root: str) -> DataFrame:
    """Paper entries as harvested: one row per delivery, keyed by ``seq``."""
    return read_table(spark, root, "papers").select(
        F.col("seq").cast("bigint"),
        "entry_id",
        "title",
        "summary",
        "published",
        "updated",
        "authors",
        "categories",
        "primary_category",
        "comment",
    )


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses of the paged search API, one document per row."""
    return read_table(spark, root, "feed_pages").select(
        F.col("fetch_id").cast("bigint"),
        "search_query",
        F.col("start").cast("bigint"),
        F.col("max_results").cast("int"),
        "fetched_at",
        "body",
    )


def saved_authors(spark: SparkSession, root: str) -> DataFrame:
    """Author dictionary of an earlier build: ``id bigint, name string``."""
    return read_table(spark, root, "saved_authors").select(
        F.col("id").cast("bigint"), F.col("name").cast("string")
    )


def saved_collabs(spark: SparkSession, root: str) -> DataFrame:
    """Edge list of an earlier build: ``src, dest bigint, paper_id, title string``."""
    return read_table(spark, root, "saved_collabs").select(
        F.col("src").cast("bigint"),
        F.col("dest").cast("bigint"),
        F.col("paper_id").cast("string"),
        F.col("title").cast("string"),
    )


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Log of the papers delivered for the saved graph, with their later versions."""
    return read_table(spark, root, "deliveries").select(
        F.col("seq").cast("bigint"), "entry_id", "title", "updated", "authors"
    )


def distance_requests(spark: SparkSession, root: str) -> DataFrame:
    """Author pairs users asked the collaboration distance for."""
    return read_table(spark, root, "distance_requests").select(
        F.col("request_id").cast("bigint"),
        "author1",
        "author2",
        F.col("depth_max").cast("int"),
        "requested_at",
    )
