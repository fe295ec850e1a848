"""Spark queries against their DuckDB reference SQL over the stored tables."""

import math

import duckdb
import pytest
from farelens.plans import features as FE
from farelens.plans import quote_reports as QR
from farelens.sql import ORACLES

TABLES = ["vantage_points", "batch_config", "fx_rates", "label_maps", "search_requests",
          "capture_log", "capture_pages", "raw_quotes", "advice_requests"]

QUERIES = {
    "flight_id": QR.flight_id,
    "parse_timestamps": QR.parse_timestamps,
    "dedup_quotes": QR.dedup_quotes,
    "drop_invalid_quotes": QR.drop_invalid_quotes,
    "clean_quotes": FE.clean_quotes,
    "flight_price_stats": QR.flight_price_stats,
    "cheapest_country_flight": QR.cheapest_country_flight,
    "route_country_savings": QR.route_country_savings,
    "mode_cheapest_route": QR.mode_cheapest_route,
    "spread_classes": QR.spread_classes,
    "batch_rates": QR.batch_rates,
    "attach_batch_context": QR.attach_batch_context,
    "convert_to_usd": QR.convert_to_usd,
    "commute_time": QR.commute_time,
    "days_until_departure": QR.days_until_departure,
    "filter_country_coverage": QR.filter_country_coverage,
    "journey_keys": QR.journey_keys,
    "journey_price_stats": QR.journey_price_stats,
    "journey_country_price_stats": QR.journey_country_price_stats,
    "cheapest_country_journey": QR.cheapest_country_journey,
    "mean_savings": QR.mean_savings,
    "trimmed_mean_savings": QR.trimmed_mean_savings,
    "median_savings": QR.median_savings,
    "log_savings": QR.log_savings,
    "normalized_savings": QR.normalized_savings,
    "mode_cheapest_journey": QR.mode_cheapest_journey,
    "cheapest_country_wins": QR.cheapest_country_wins,
    "cleaning_report": QR.cleaning_report,
    "savings_by_lead_time": QR.savings_by_lead_time,
    "country_price_index": QR.country_price_index,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_dir, name, sf):
    root = f"{data_dir.rstrip('/')}/{sf}" if sf != "odd" else f"{data_dir.rstrip('/')}/odd"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    rel = con.execute(ORACLES[name])
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    df = QUERIES[name](spark, root)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
