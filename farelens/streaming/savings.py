"""Keep route savings current while new quotes land.

Each micro-batch stores its quotes by quote batch, then recomputes the savings of just the
quote batches that it brought rows of, from all their stored quotes. Statistics never cross
quote batches, so no other batch is read. Outputs of a micro-batch live in folders named by
its number:

- ``quotes/``: the quotes as they arrived;
- ``savings/``: new savings of the batches concerned;
- ``current/``: which batches these are, written last. A batch's savings are those of the
  latest micro-batch listed here.

A replayed micro-batch replaces its folders, so a restart neither repeats nor skips quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from farelens.plans.features import prepared_quotes
from farelens.plans.quote_reports import savings_by_route_and_country
from farelens.session import path_exists
from farelens.sources.tables import SCHEMAS

SAVINGS = (
    "batch_id string, journey_route string, detected_country string, n_rows bigint, "
    "mode_cheapest_location_journey string, mean_savings double"
)


def _part() -> Column:
    """Folder name of a quote batch; also one without an id has a folder."""
    return F.concat(F.lit("id-"), F.coalesce("batch_id", F.lit("")))


def run_savings_stream(
    spark: SparkSession,
    quote_folder: str,
    batch_config: DataFrame,
    fx_rates: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> None:
    """Process all quote files that have landed in ``quote_folder``, then stop.

    Call again after more files land. Quotes of an unknown batch or without a rate fail the
    run, as they do in the batch job; it goes on from there once the configuration is mended.
    """
    stored_schema = StructType([*SCHEMAS["raw_quotes"].fields]).add("run", LongType()).add("part", StringType())

    def apply(arrived: DataFrame, run: int) -> None:
        arrived.withColumn("part", _part()).write.mode("overwrite").partitionBy("part").parquet(f"{out_dir}/quotes/run={run}")
        quotes = spark.read.schema(stored_schema).parquet(f"{out_dir}/quotes")
        concerned = quotes.where(F.col("run") == run).select("part").distinct()
        raw = quotes.join(concerned, "part", "left_semi").drop("run", "part")
        savings = savings_by_route_and_country(prepared_quotes(raw, batch_config, fx_rates))
        savings.write.mode("overwrite").parquet(f"{out_dir}/savings/run={run}")
        concerned.write.mode("overwrite").parquet(f"{out_dir}/current/run={run}")

    arrivals = spark.readStream.schema(SCHEMAS["raw_quotes"]).option("maxFilesPerTrigger", files_per_trigger).parquet(quote_folder)
    query = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply).trigger(availableNow=True).start()
    query.awaitTermination()


def current_savings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The savings table as of the last finished micro-batch; empty before the first one."""
    if not path_exists(spark, f"{out_dir}/current"):
        return spark.createDataFrame([], SAVINGS)
    latest = spark.read.schema("part string, run bigint").parquet(f"{out_dir}/current").groupBy("part").agg(F.max("run").alias("run"))
    savings = spark.read.schema(f"{SAVINGS}, run bigint").parquet(f"{out_dir}/savings")
    return savings.withColumn("part", _part()).join(latest, ["part", "run"], "left_semi").drop("part", "run")
