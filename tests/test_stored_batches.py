"""Batches written to stored tables: digits-only ids, and batches without rows."""

from pyspark.sql import functions as F

from farelens.plans import features


def test_a_batch_without_rows_loses_its_old_ones(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    batch = "20240410"
    for name in ("batch_config", "fx_rates", "raw_quotes"):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        if name != "fx_rates":
            first = rows.agg(F.min("batch_id")).first()[0]
            rows = rows.where(F.col("batch_id") == first).withColumn("batch_id", F.lit(batch))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    table = f"{tmp_path}/features"
    features.write_features(features.build_features(spark, str(tmp_path)), table)
    before = spark.read.parquet(table).count()
    assert before == features.refresh_batch_features(spark, str(tmp_path), batch, table).count() > 0
    spark.read.parquet(f"{root}/raw_quotes.parquet").limit(0).write.mode("overwrite").parquet(f"{tmp_path}/raw_quotes.parquet")
    assert features.refresh_batch_features(spark, str(tmp_path), batch, table).count() == 0
    assert spark.read.parquet(table).isEmpty()
