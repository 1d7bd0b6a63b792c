"""Runnable jobs over the text tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coauthor_graph.llm import (alignment, language, language_model, merkle, near_duplicates, packing, personal_data, pieces, secrets, sharding,
                                simhash, url_filter, vector_search)
from coauthor_graph.llm.numbering import number_within
from coauthor_graph.llm.tables import fold, hex64, read
from coauthor_graph.session import scratch_path


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the rules find, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.train(docs))
    base = F.col("personal_data.base")
    return found.select(
        "doc_id", *(F.regexp_count(base, F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(base, 256).alias("base_sha256"), F.col("personal_data.spans").alias("spans"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, cut to training sequences and packed into batches of like length."""
    return packing.pack(read(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards; their row counts differ by one at most."""
    docs = read(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them.

    ``model_file`` is read where the job is started; it defaults to the 32k BPE
    model in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    coded = pieces.with_ids(read(spark, root, "documents").select("doc_id", "text"), model)
    written = F.replace(F.btrim(F.col("pieces.ids").cast("string"), F.lit("[]")), F.lit(", "), F.lit(" "))
    return coded.select(
        "doc_id", F.size("pieces.ids").cast("bigint").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("pieces.text", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language.train(docs.where(~held_out))
    return (language.with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is blocked, by rule or by the template of its path."""
    return url_filter.judge(read(spark, root, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """How stable fingerprints are: each document against an edited version of itself, and against the next document.

    In the edited text, the second half is replaced by the beginning of the
    next document by id (after the last: the first). ``n_near`` counts the
    other fingerprints at most 3 bits away.
    """
    # Both joins below take the texts by the same two columns and no null key, so that the texts are shuffled once.
    docs = read(spark, root, "documents").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"),
                                                 F.coalesce("text", F.lit("")).alias("text"))
    doc_id, half = F.expr("cast(nullif(key, '') as bigint)"), "cast(floor(char_length(text) / 2) as int)"
    ids = docs.groupBy(doc_id.alias("doc_id")).agg(F.max(F.expr(half)).alias("half")).where("doc_id is not null")
    placed = number_within(ids.orderBy("doc_id").withColumn("all", F.lit(0)), "all", "rank").drop("all").checkpoint()
    last = F.lit(placed.agg(F.max("rank")).first()[0])
    follows = (placed.withColumn("next_rank", F.when(F.col("rank") < last, F.col("rank") + 1).otherwise(0))
               .select("doc_id", "half", "next_rank")
               .join(placed.select(F.col("doc_id").alias("next_id"), F.col("rank").alias("next_rank")), "next_rank").checkpoint())
    heads = (docs.join(follows.select(F.coalesce(F.col("next_id").cast("string"), F.lit("")).alias("key"), "doc_id", F.col("half").alias("most")), "key")
             .select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.expr("left(text, most)").alias("head"))
             .groupBy("key").agg(F.min("head").alias("head")))
    edited = (docs.join(heads, "key", "left").withColumn("doc_id", doc_id)
              .withColumn("edited", F.expr(f"concat(left(text, char_length(text) - {half}), left(coalesce(head, ''), {half}))"))
              .select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                      F.xxhash64("text").alias("text_key"),
                      F.explode(F.array(F.struct(F.lit(0).alias("v"), "text"), F.struct(F.lit(1).alias("v"), F.col("edited").alias("text")))).alias("x"))
              .select("doc_id", "n_chars", "edited_sha256", "text_key", "x.v", "x.text"))
    keys = ["doc_id", "n_chars", "edited_sha256", "text_key"]
    prints = simhash.with_simhash(edited, [*keys, "v"])
    # Both versions of a row side by side; repeated rows keep their number.
    both = (prints.groupBy(*keys).agg(F.max(F.when(F.col("v") == 0, F.col("fingerprint"))).alias("own"),
                                      F.max(F.when(F.col("v") == 1, F.col("fingerprint"))).alias("changed"),
                                      F.sum("v").alias("rows"))
            .select(*keys, "own", "changed", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy")).checkpoint())
    next_print = (follows.select(F.col("doc_id").alias("of_id"), F.col("next_id").alias("doc_id"))
                  .join(both.groupBy("doc_id").agg(F.min("own").alias("next_own")), "doc_id").select(F.col("of_id").alias("doc_id"), "next_own"))
    pairs = simhash.near_pairs(both, 3, "own")
    near = (pairs.select(F.explode(F.array("a", "b")).alias("own")).groupBy("own").agg(F.count(F.lit(1)).alias("n_near")).checkpoint())
    return (both.join(next_print, "doc_id", "left").join(near, "own", "left").select(
        "doc_id", "n_chars", "edited_sha256", hex64(F.col("own")).alias("fingerprint"), hex64(F.col("changed")).alias("edited_fingerprint"),
        simhash.likeness("own", "changed").alias("near_edited"), F.coalesce(simhash.likeness("own", "next_own"), F.lit(0.0)).alias("near_next"),
        F.coalesce("n_near", F.lit(0)).alias("n_near")))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document by a language model of nine tenths of them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    model = language_model.train(docs.where(~held_out))
    return language_model.with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "scores.n_tokens", "scores.n_known",
        F.lit(int(model.tokens)).cast("bigint").alias("train_tokens"), "scores.base_score", "scores.score")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors, by integer inner product, of every hundredth vector."""
    rows = read(spark, root, "embeddings")
    finite = F.expr("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return vector_search.top_k(whole, F.col("vec_id") % 100 == 0)


def verify_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle manifest of all documents, with a proof for each, checked against documents of which a third were tampered with.

    Tampering only lower-cases a text's letters A to Z, so it shows where a text has any.
    """
    docs, rest = read(spark, root, "documents"), ("doc_id", "source", "lang", "n_chars")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.coalesce(fold(F.col("doc_id"), 3) == 0, F.lit(False))
    leaf = merkle.row_digest(*rest, "text")
    # Most documents need one digest only; null stands for the same again.
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, merkle.row_digest(*rest, lower)).alias("now"))
    return (merkle.with_proofs(leaves, "lang", "doc_id").withColumn("folded_root", merkle.folded(F.coalesce("now", "leaf"), "proof"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings("proof"), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def align_tokenizers(spark: SparkSession, root: str, vocabulary_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model match in every document.

    The files are read where the job is started; they default to the 50k byte-level
    vocabulary and the 32k piece model in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = []
    for path in (vocabulary_file or os.path.join(folder, "byte_bpe_50k.json"), model_file or os.path.join(folder, "piece_bpe_32k.model")):
        with open(path, "rb") as f:
            files.append(f.read())
    found = alignment.with_alignment(read(spark, root, "documents").select("doc_id", "text"), *files)
    saved = scratch_path(spark, "alignment")
    groups = F.when(F.col("alignment.groups") == "", "").otherwise(F.sha2("alignment.groups", 256))
    found.select("doc_id", "alignment.n_a", "alignment.n_b", "alignment.n_groups", groups.alias("groups_sha256"),
                 "alignment.links", "alignment.times").write.parquet(saved)
    # Each group ends with one link.
    return alignment.with_link_counts(spark.read.parquet(saved)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "link_counts.n_best", "link_counts.count_sum", "groups_sha256")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of what the fixed forms find, and all spans."""
    found = secrets.with_secrets(read(spark, root, "documents").select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
