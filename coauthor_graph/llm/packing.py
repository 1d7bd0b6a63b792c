"""Packing documents into training batches of like length, with as little padding as can be.

A histogram of the lengths of the whole corpus has at most ``context`` entries,
however many documents there are. Dynamic programming over it finds the bucket
lengths with the least padding; inside a bucket, as many pieces as the token
budget allows form a batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coauthor_graph.llm.numbering import number_within
from coauthor_graph.session import scratch_path

#: Tokens of one training sequence, and of one batch with its padding.
CONTEXT = 4096
BATCH_TOKENS = 65_536
BUCKETS = 16


def byte_tokens(text: str = "text") -> Column:
    """Tokens of a byte-level model: one for each UTF-8 byte, then one end token."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def cut_bytes(context: int, text: str = "text") -> Column:
    """The UTF-8 bytes of a text cut to strings of ``context`` characters, one for each byte.

    The last string is shorter, as the end token follows it.
    """
    # One regular expression cuts the text in a single pass, however long it is.
    single = F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1")
    parts = F.regexp_extract_all(single, F.lit(f"(?s).{{1,{context}}}"), F.lit(0))
    return F.when(F.coalesce(F.octet_length(text), F.lit(0)) % context == 0, F.concat(parts, F.array(F.lit("")))).otherwise(parts)


def best_buckets(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to that give the fewest padding tokens."""
    if not lengths:
        return []
    order = np.argsort(lengths)
    size, n = np.asarray(lengths, np.int64)[order], np.asarray(counts, np.int64)[order]
    rows = np.concatenate(([0], np.cumsum(n)))
    # With all rows up to j padded to size[j-1], only the padded total differs between choices.
    best = np.concatenate(([0], size * rows[1:]))
    cuts = []
    for _ in range(min(buckets, len(size)) - 1):
        new, cut = best.copy(), np.zeros(len(best), np.int64)
        for j in range(1, len(best)):
            total = best[:j] + size[j - 1] * (rows[j] - rows[:j])
            cut[j] = total.argmin()
            new[j] = total[cut[j]]
        cuts.append(cut)
        best = new
    ends, j = [], len(size)
    for cut in [*reversed(cuts), np.zeros(len(size) + 1, np.int64)]:
        if j:
            ends.append(int(size[j - 1]))
            j = int(cut[j])
    return ends[::-1]


def pack(docs: DataFrame, doc_id: str = "doc_id", tokens: Column | None = None, context: int = CONTEXT,
         batch_tokens: int = BATCH_TOKENS, buckets: int = BUCKETS) -> DataFrame:
    """One row for each piece of a document: ``doc_id, piece, first_token, n_tokens, bucket, batch, slot, content``.

    A document longer than ``context`` tokens is cut into pieces of that length
    and a rest, so every token is in exactly one piece. ``bucket`` is the
    length its pieces are padded to, and ``batch`` counts from 0 within the
    bucket. A batch holds ``batch_tokens`` tokens at most, padding included;
    only a bucket's last batch can have free slots. ``tokens`` is an array of a
    document's tokens; null and empty ones give no row. If it is left out, the
    tokens are the UTF-8 bytes of ``text`` and an end token. ``content`` holds
    the piece's own tokens: a part of the array, or the bytes without the end
    token. Repeated rows are packed each, null ids too.
    """
    if batch_tokens < context:
        raise ValueError("batch_tokens must hold at least one sequence of context tokens")
    if tokens is None:
        length, parts, content = byte_tokens(), cut_bytes(context), F.encode("content", "ISO-8859-1")
    else:
        length, content = F.coalesce(F.size(tokens), F.lit(0)).cast("bigint"), F.col("content")
        parts = F.when(length > 0, F.transform(F.sequence(F.lit(1), F.greatest(length, F.lit(1)).cast("int"), F.lit(context)),
                                               lambda first: F.slice(tokens, first, context)))
    # The texts stay in a table of their own while the batches are worked out from lengths and keys.
    path = scratch_path(docs.sparkSession, "pieces")
    (docs.select(F.col(doc_id).alias("doc_id"), length.alias("_length"), F.posexplode(parts).alias("piece", "content"))
     .withColumn("piece", F.col("piece").cast("bigint")).withColumn("first_token", F.col("piece") * context)
     .select("doc_id", "piece", "first_token", F.least(F.lit(context), F.col("_length") - F.col("first_token")).cast("bigint").alias("n_tokens"),
             content.alias("content"), F.monotonically_increasing_id().alias("_key")).write.parquet(path))
    pieces = docs.sparkSession.read.parquet(path)
    histogram = pieces.groupBy("n_tokens").count().collect()
    ends = best_buckets([r["n_tokens"] for r in histogram], [r["count"] for r in histogram], buckets)
    fit = F.lit(context).cast("bigint")
    for end in reversed(ends):
        fit = F.when(F.col("n_tokens") <= end, F.lit(end).cast("bigint")).otherwise(fit)
    numbered = number_within(pieces.select("_key", fit.alias("bucket")), "bucket", "_rank")
    room = F.floor(F.lit(batch_tokens) / F.col("bucket"))
    return pieces.join(numbered, "_key").select(
        "doc_id", "piece", "first_token", "n_tokens", "bucket",
        F.floor(F.col("_rank") / room).alias("batch"), (F.col("_rank") % room).alias("slot"), "content")
