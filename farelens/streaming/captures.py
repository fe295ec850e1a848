"""Continuous ingestion of saved responses and pages with Structured Streaming.

Response saves and page saves arrive as Parquet files in two folders. One
streaming aggregation keeps, per (kind, capture_key), the save with the largest
capture_seq and the number of saves (the state store holds one row per key).
Each micro-batch's updated keys are handed to ``foreachBatch``, which writes:

- ``changes/``: the updated latest-save rows;
- ``offers/``: the offers parsed from each updated response (with reject_reason,
  so rejected offers are quarantined rather than dropped silently);
- ``locales/``: the locale read from each updated page.

Every output folder is keyed by the micro-batch id and overwritten on replay, so
a restart from the checkpoint neither repeats nor skips saves. Readers merge on
read: a key's current offers are those parsed from its latest response, with the
locale of its latest page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import captures as C
from farelens.plans import ingest as I
from farelens.sources.tables import SCHEMAS


def _saves(spark: SparkSession, folder: str, table: str, payload: str, kind: str, files_per_trigger: int) -> DataFrame:
    s = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    return s.select(
        F.lit(kind).alias("kind"), "capture_key", "capture_seq", "captured_at", F.col(payload).alias("text")
    )


def _write_batch(out_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(
            "kind", "capture_key",
            F.col("_b.capture_seq").alias("capture_seq"),
            F.col("_b.captured_at").alias("captured_at"),
            F.col("_b.text").alias("text"),
            "n_saves",
        ).persist()
        b.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
        responses = b.where(F.col("kind") == "response").select(
            "capture_key", "capture_seq", F.col("text").alias("body")
        )
        offers = C.extract_offers(C.parsed_offers(responses.select("capture_key", "body")), keep=["offer_text"])
        seqs = responses.select("capture_key", F.col("capture_seq").alias("response_seq"))
        offers.join(seqs, "capture_key").write.mode("overwrite").parquet(f"{out_dir}/offers/batch={batch_id}")
        pages = b.where(F.col("kind") == "page").select("capture_key", "capture_seq", F.col("text").alias("html"))
        C.page_locale(pages).join(
            pages.select("capture_key", F.col("capture_seq").alias("page_seq")), "capture_key"
        ).write.mode("overwrite").parquet(f"{out_dir}/locales/batch={batch_id}")
        b.unpersist()

    return apply


def run_capture_stream(
    spark: SparkSession,
    response_folder: str | None,
    page_folder: str | None,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> None:
    """Process every save available in the folders (micro-batch by micro-batch), then stop.

    Call again after more files land: the checkpoint resumes after the last
    committed micro-batch.
    """
    streams = []
    if response_folder:
        streams.append(_saves(spark, response_folder, "capture_log", "body", "response", files_per_trigger))
    if page_folder:
        streams.append(_saves(spark, page_folder, "capture_pages", "html", "page", files_per_trigger))
    saves = streams[0] if len(streams) == 1 else streams[0].unionByName(streams[1])
    latest = saves.groupBy("kind", "capture_key").agg(
        F.max(F.struct("capture_seq", "captured_at", "text")).alias("_b"),
        F.count(F.lit(1)).alias("n_saves"),
    )
    q = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _latest(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Current latest save per key: the update with the largest (seq, n_saves)."""
    ch = spark.read.parquet(f"{out_dir}/changes").where(F.col("kind") == kind)
    g = ch.groupBy("capture_key").agg(F.max(F.struct("capture_seq", "n_saves", "captured_at", "text")).alias("_b"))
    return g.select(
        "capture_key",
        F.col("_b.capture_seq").alias("capture_seq"),
        F.col("_b.captured_at").alias("captured_at"),
        F.col("_b.text").alias("text"),
        F.col("_b.n_saves").alias("n_saves"),
    )


def latest_captures_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upserted latest-capture table: one row per key, largest capture_seq seen."""
    return _latest(spark, out_dir, "response").select(
        "capture_key", "capture_seq", "captured_at", F.col("text").alias("body"), "n_saves"
    )


def _current_offers(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest(spark, out_dir, "response").select("capture_key", F.col("capture_seq").alias("response_seq"))
    offers = spark.read.parquet(f"{out_dir}/offers").drop("batch")
    return offers.join(latest, ["capture_key", "response_seq"]).dropDuplicates(["capture_key", "offer_index"])


def _current_locales(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest(spark, out_dir, "page").select("capture_key", F.col("capture_seq").alias("page_seq"))
    loc = spark.read.parquet(f"{out_dir}/locales").drop("batch")
    return loc.join(latest, ["capture_key", "page_seq"]).dropDuplicates(["capture_key"])


def quotes_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted offers of each key's latest response with its latest page's locale."""
    offers = _current_offers(spark, out_dir).where(F.col("reject_reason").isNull())
    return C.attach_locale(offers, _current_locales(spark, out_dir))


def quarantine_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return _current_offers(spark, out_dir).where(F.col("reject_reason").isNotNull()).select(
        "capture_key", "offer_index", "reject_reason", "offer_text"
    )


def audit_counts_view(spark: SparkSession, out_dir: str, search_requests: DataFrame, vantage_points: DataFrame) -> DataFrame:
    """Planned captures counted by status, from the current streamed state."""
    planned = C.plan_captures(search_requests, vantage_points).select("capture_key").distinct()
    saves = _latest(spark, out_dir, "response").select("capture_key", "n_saves")
    off = _current_offers(spark, out_dir).groupBy("capture_key").agg(F.count(F.lit(1)).alias("n_offers"))
    pages = _current_locales(spark, out_dir).select("capture_key", "n_spans")
    j = planned.join(saves, "capture_key", "left").join(off, "capture_key", "left").join(pages, "capture_key", "left")
    status = I.audit_status(F.col("n_saves"), F.col("n_offers"), F.col("n_spans"))
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_keys"))
