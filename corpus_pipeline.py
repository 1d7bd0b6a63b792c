"""From raw documents to packed training batches.

Each stage reads what the one before it kept, written as Parquet in the
session's shared checkpoint folder. Columns beyond those of the documents stay
until the documents are packed. No documents give no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coauthor_graph.llm import language, near_duplicates, packing, personal_data
from coauthor_graph.llm.tables import read, unused_name
from coauthor_graph.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; fill in missing language labels.

    Those are the null and empty texts and those without a letter. Repeated rows stay.
    """
    own = unused_name(docs, "found")
    found = language.with_language(docs, language.train(docs), out=own)
    lang = F.coalesce("lang", f"{own}.lang")
    return found.where(F.col(f"{own}.lang") != language.UNDETERMINED).withColumn("lang", lang).drop(own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, a null id only if there is no other."""
    return near_duplicates.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the text lengths up to date. Null texts stay null."""
    return personal_data.mask_personal_data(docs, personal_data.train(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents to training sequences and pack these into batches. Null and empty texts are an end token alone."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; return the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
