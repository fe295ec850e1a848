"""The stored savings after a stream of quote files equal those of all quotes at once."""

import pytest
from pyspark.sql import functions as F

from farelens.plans.quote_reports import route_country_savings
from farelens.sources.tables import Tables
from farelens.streaming.savings import current_savings, run_savings_stream


def rows(df):
    return sorted(((*r[:5], None if r[5] is None else round(r[5], 9)) for r in df.collect()), key=repr)


def test_any_division_and_a_restart_give_the_batch_result(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    batches = [r[0] for r in t.raw_quotes.select("batch_id").distinct().orderBy("batch_id").collect()]
    last = F.col("batch_id") == batches[-1]
    side = F.pmod(F.xxhash64("detected_country", "ticket_price", "first_flight_code"), F.lit(2))
    parts = [t.raw_quotes.where(~last & (side == 1)), t.raw_quotes.where(~last & (side == 0)), t.raw_quotes.where(last)]
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    run = lambda: run_savings_stream(spark, folder, t.batch_config, t.fx_rates, out, f"{tmp_path}/checkpoint")
    assert current_savings(spark, out).isEmpty()
    for part in parts:  # each part is a new start from the checkpoint
        part.coalesce(1).write.mode("append").parquet(folder)
        run()
    run()
    assert rows(current_savings(spark, out)) == rows(route_country_savings(spark, root))
    again = spark.read.parquet(f"{out}/savings").where("run = 2").select("batch_id").distinct().collect()
    assert [r[0] for r in again] == [batches[-1]]


def test_an_unknown_batch_fails_the_run(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    for name, batch in (("unknown", "no such batch"), ("missing", None)):
        folder = f"{tmp_path}/{name}"
        t.raw_quotes.withColumn("batch_id", F.lit(batch).cast("string")).coalesce(1).write.parquet(folder)
        with pytest.raises(Exception, match="(?i)batch"):
            run_savings_stream(spark, folder, t.batch_config, t.fx_rates, f"{folder}-out", f"{folder}-checkpoint")
        assert current_savings(spark, f"{folder}-out").isEmpty()
