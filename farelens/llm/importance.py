"""Quality classifier by importance resampling.

Texts are bags of hashed words and word pairs. One generative model holds how often each
hash bucket occurs in all documents, another how often in documents labelled as good. A
document's importance is the ratio of its probabilities under the two. Sampling without
replacement in proportion to importance is done by Gumbel top-k: add Gumbel noise to the
log importance and keep the ``k`` largest sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import documents
from farelens.llm.words import ngrams, split_words, text_blocks

BITS = 17  # 2**BITS hash buckets
LABELLED = 20_000  # good documents that the target model learns from, at most
RANK_ACCURACY = 100_000  # the cut's rank is right to one part in this
CHANCE = 3.0  # a bucket counts only if the two models differ by more than so many standard deviations
KEPT_GOOD = 0.98
NOISE_SEED = 17

COUNTS = "bucket int, n_all bigint, n_target bigint"


def _buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of rows: the bucket of each word and word pair, and the row it is in."""
    for first, data, offsets in text_blocks(texts):
        words = split_words(data, offsets)
        rows = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(words.bounds))
        whole = rows[1:] == rows[:-1]
        hashes = np.concatenate([words.hashes, ngrams(words.hashes, 2)[whole]])
        yield (hashes >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([rows, rows[1:][whole]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    everything, target = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for batch in batches:
        good = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
        for buckets, rows in _buckets(batch.column("text")):
            everything += np.bincount(buckets, minlength=1 << BITS)
            target += np.bincount(buckets[good[rows]], minlength=1 << BITS)
    some = np.flatnonzero(everything)
    yield pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), pa.array(everything[some]), pa.array(target[some])], ["bucket", "n_all", "n_target"]
    )


def _good(held_out: bool) -> Column:
    """Good documents to learn from, or the fifth of them that sets the size of the sample."""
    fifth = F.pmod(F.xxhash64("doc_id", F.lit(NOISE_SEED + 1)), F.lit(5)) == 0
    return (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & (fifth if held_out else ~fifth)


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of target to overall probability for each bucket.

    The overall model counts every document. The target model counts documents labelled
    ``quality = 1`` and not toxic: all, or ``LABELLED`` of them chosen by hash.
    """
    good = (
        labels.where(_good(False) & F.col("doc_id").isNotNull())
        .select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
        .withColumn("target", F.lit(True))
    )
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")
    parts = marked.select("text", F.coalesce("target", F.lit(False)).alias("target")).mapInArrow(_count, COUNTS)
    counts = parts.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).toPandas()
    everything, target = np.zeros(1 << BITS), np.zeros(1 << BITS)
    everything[counts["bucket"]], target[counts["bucket"]] = counts["n_all"], counts["n_target"]
    expected = everything * target.sum() / max(everything.sum(), 1)
    differs = np.abs(target - expected) > CHANCE * np.sqrt(expected + 1)
    return np.where(differs, np.log((target + 0.5) / (expected + 0.5)), 0.0)


def _log_importance(ratios: Broadcast) -> Column:
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        seen = np.zeros(len(texts), bool)
        for buckets, rows in _buckets(texts):
            out += np.bincount(rows, ratios.value[buckets], len(texts))
            seen[rows] = True
        return pa.array(np.where(seen, out, -np.inf))

    return F.arrow_udf(weigh, "double").asNondeterministic()("text")


def weigh(docs: DataFrame, ratios: Broadcast) -> DataFrame:
    """Add each document's ``log_importance`` and its sampling key ``importance_rank_key``.

    Texts without words, null ones included, have the importance 0 and come last. Columns of
    these two names are replaced.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(NOISE_SEED)), 11) + 0.5) / 2.0**53
    return docs.withColumn("log_importance", _log_importance(ratios)).withColumn(
        "importance_rank_key", F.col("log_importance") - F.log(-F.log(uniform))
    )


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``log_importance`` and ``kept``: whether the document is in the sample.

    The sample is the ``k`` documents with the largest keys, with ``k`` just large enough that
    ``KEPT_GOOD`` of good documents that the model did not learn from are among them; without
    such labels all texts with words are kept. Equal keys fall on the same side.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    good = docs.select("doc_id", "text").join(labels.where(_good(True)).select("doc_id"), "doc_id", "left_semi")
    keys = weigh(good, ratios).where(F.col("log_importance") > float("-inf"))
    cut = keys.agg(F.percentile_approx("importance_rank_key", 1 - KEPT_GOOD, RANK_ACCURACY)).first()[0]
    kept = (F.col("importance_rank_key") >= F.lit(float("-inf") if cut is None else cut)) & (F.col("log_importance") > float("-inf"))
    return weigh(docs, ratios).withColumn("kept", F.coalesce(kept, F.lit(False))).drop("importance_rank_key")


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its log importance and whether it is kept."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return resample(documents(spark, root).select("doc_id", "text"), labels).drop("text")
