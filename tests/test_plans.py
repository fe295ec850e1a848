"""Physical plan checks: one exchange for the fine grains, pushed-down scans, no Python in features."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from farelens.plans import features as FE
from farelens.plans import quote_reports as QR
from farelens.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fine_grain_statistics_share_one_exchange(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    stats = FE.stats_from_root(spark, root)
    plan = _plan(stats)
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    # The rates have an exchange of their own, on (rate_set, currency).
    keyed = [e for e in exchanges if not e.startswith("rate_set#")]
    # The raw quotes are partitioned once on (batch_id, _jkey); every window reuses it.
    assert len(keyed) == 1, exchanges
    assert "batch_id" in keyed[0] and "_jkey" in keyed[0]
    assert "Window" in plan


def test_quotes_are_parsed_by_compiled_code(spark, data_dir):
    # An adaptive plan shows its code only after it has run.
    adaptive, shown = spark.conf.get("spark.sql.adaptive.enabled"), io.StringIO()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    with contextlib.redirect_stdout(shown):
        FE.keyed_quotes(Tables(spark, f"{data_dir}/sf0.001").raw_quotes).explain("codegen")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]
    # Java leaves methods of more than 8000 bytes uncompiled.
    assert sizes and max(sizes) < 8000


def test_statistics_reuse_the_order_of_the_quotes(spark, data_dir):
    plan = _plan(FE.stats_from_root(spark, f"{data_dir}/sf0.001"))
    # Two for dropping repeated quotes, one by label and one by premium.
    assert len(re.findall(r"\bSort \[", plan)) == 4


def test_feature_table_runs_no_python(spark, data_dir):
    plan = _plan(FE.build_features(spark, f"{data_dir}/sf0.001"))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan


def test_dimension_joins_are_broadcast(spark, data_dir):
    plan = _plan(QR.convert_to_usd(spark, f"{data_dir}/sf0.001"))
    assert plan.count("BroadcastHashJoin") >= 2


def test_scan_prunes_columns_and_pushes_batch_filter(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    df = t.raw_quotes.where(F.col("batch_id") == "B240210").select("batch_id", "ticket_price")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,B240210)]" in plan
    assert "ReadSchema: struct<batch_id:string,ticket_price:double>" in plan


def test_route_report_is_lazy_and_reads_quotes_once(spark, data_dir):
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("route-report", "build only")
    plan = _plan(QR.route_country_savings(spark, f"{data_dir}/sf0.001"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs.getJobIdsForGroup("route-report")
    assert len(re.findall(r"FileScan parquet .*raw_quotes", plan)) == 1
