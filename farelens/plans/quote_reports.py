"""Queries over the cleaning steps and the quote-grain statistics.

Each function takes (spark, root) where ``root`` is the folder holding the
tables, and returns a DataFrame with the columns its docstring names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.dates import with_parsed_dates
from farelens.operators import quotes as Q
from farelens.operators import savings as S
from farelens.plans import features as FE
from farelens.session import stored
from farelens.sources.tables import Tables

KEY = Q.QUOTE_KEY
GROUP_COLUMNS = ["batch_id", "grain", "group_key", "detected_country", "n_rows"]


def flight_id(spark: SparkSession, root: str) -> DataFrame:
    """Every raw quote with its flight key; times and seller dropped."""
    return Q.with_flight_id(Tables(spark, root).raw_quotes)


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date list text of raw_quotes and the timestamp it stands for."""
    raw = Tables(spark, root).raw_quotes
    texts = raw.select(F.col("departure_date").alias("text")).union(raw.select(F.col("arrival_date").alias("text")))
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    return with_parsed_dates(distinct.withColumn("ts", F.col("text")), ["ts"])


def dedup_quotes(spark: SparkSession, root: str) -> DataFrame:
    return Q.dedup_quotes(flight_id(spark, root))


def drop_invalid_quotes(spark: SparkSession, root: str) -> DataFrame:
    return Q.drop_invalid_quotes(dedup_quotes(spark, root))


def batch_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.batch_rates(t.batch_config, t.fx_rates)


def attach_batch_context(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    q = Q.attach_batch_context(drop_invalid_quotes(spark, root), t.batch_config)
    return q.select(*KEY, "query_date", "rate_set")


def _converted(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FE.converted_quotes(t.raw_quotes, t.batch_config, t.fx_rates)


def convert_to_usd(spark: SparkSession, root: str) -> DataFrame:
    return _converted(spark, root).select(*KEY, "detected_currency", "rate", "price_in_usd")


def commute_time(spark: SparkSession, root: str) -> DataFrame:
    q = FE.valid_quotes(Tables(spark, root).raw_quotes)
    return q.select(
        *KEY,
        F.col("departure_date").alias("departure_ts"),
        F.col("arrival_date").alias("arrival_ts"),
        Q.commute_minutes(F.col("departure_date"), F.col("arrival_date")).alias("commute_time"),
    )


def days_until_departure(spark: SparkSession, root: str) -> DataFrame:
    return _converted(spark, root).select(
        *KEY, "query_date", F.col("departure_date").alias("departure_ts"), "days_until_departure"
    )


def filter_country_coverage(spark: SparkSession, root: str) -> DataFrame:
    return FE.prepared_from_root(spark, root).select(*KEY, "flightid_in_countries_count")


def journey_keys(spark: SparkSession, root: str) -> DataFrame:
    return FE.prepared_from_root(spark, root).select(*KEY, *FE.JOURNEY_COLUMNS)


def flight_price_stats(spark: SparkSession, root: str) -> DataFrame:
    q = S.add_flight_stats(FE.prepared_from_root(spark, root), FE.PREFIX)
    return q.select(
        *KEY, "max_price_flightid", "min_price_flightid", "max_price_diff_flightid",
        "max_rel_price_diff_flightid", "abs_diff_to_min_price_flightid",
        "rel_diff_to_min_price_flightid", "rel_price_score_flightid",
    )


def journey_price_stats(spark: SparkSession, root: str) -> DataFrame:
    q = S.add_journey_stats(FE.prepared_from_root(spark, root), FE.PREFIX)
    return q.select(
        *KEY, "journey_id", "max_price_journeyid", "min_price_journeyid", "max_abs_diff_journeyid",
        "max_rel_diff_journey", "abs_diff_to_min_price_journeyid",
        "rel_diff_to_min_price_journeyid", "rel_price_score_journeyid",
    )


def journey_country_price_stats(spark: SparkSession, root: str) -> DataFrame:
    q = S.add_journey_stats(FE.prepared_from_root(spark, root), FE.PREFIX)
    q = S.add_journey_country_stats(q, FE.PREFIX)
    return q.select(
        *KEY, "max_journey_same_country", "min_journey_same_country",
        "max_abs_diff_peridgroup_journey_same_country",
        "max_rel_diff_peridgroup_journey_same_country",
        "price_diff_loc_to_glob_journey_min", "rel_price_diff_loc_to_glob_journey_min",
    )


def _with_flight_labels(prepared: DataFrame) -> DataFrame:
    return S.add_cheapest_flight(S.add_flight_stats(prepared, FE.PREFIX), FE.PREFIX)


def _flight_labels(spark: SparkSession, root: str) -> DataFrame:
    return _with_flight_labels(FE.prepared_from_root(spark, root))


def cheapest_country_flight(spark: SparkSession, root: str) -> DataFrame:
    """One row per (batch, flight): relative spread and cheapest country label or sentinel."""
    q = _flight_labels(spark, root)
    # Grouping on the partitioning prefix keeps this aggregation free of a shuffle.
    g = q.groupBy(*FE.PREFIX, "flight_id").agg(
        F.first("max_rel_price_diff_flightid").alias("max_rel_price_diff_flightid"),
        F.first(S.LABEL).alias(S.LABEL),
    )
    return g.select("batch_id", "flight_id", "max_rel_price_diff_flightid", S.LABEL)


def cheapest_country_journey(spark: SparkSession, root: str) -> DataFrame:
    q = S.add_journey_stats(FE.prepared_from_root(spark, root), FE.PREFIX)
    q = S.add_cheapest_journey(q, FE.PREFIX).where(F.col("journey_id").isNotNull())
    g = q.groupBy(*FE.PREFIX, "journey_id").agg(
        F.first("min_price_journeyid").alias("min_price_journeyid"),
        F.first("cheapest_location_journey").alias("cheapest_location_journey"),
    )
    return g.select("batch_id", "journey_id", "min_price_journeyid", "cheapest_location_journey")


JOURNEY_MEASURES = [
    "mean_savings_for_journeyid_in_detected_country", "trimmed_mean_savings_for_journeyid_in_detected_country",
    "median_savings_for_journeyid_country", "mode_cheapest_location_journeyid", "_jc_mode_count",
]


def _journey_groups(stats: DataFrame) -> DataFrame:
    """Journey x country statistics, one row per group (no shuffle: same partitioning)."""
    q = stats.where(F.col("journey_id").isNotNull())
    return q.groupBy(*FE.PREFIX, "journey_id", "detected_country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("mean_savings_for_journeyid_in_detected_country").alias("mean_savings"),
        F.first("trimmed_mean_savings_for_journeyid_in_detected_country").alias("trimmed_mean"),
        F.first("median_savings_for_journeyid_country").alias("median"),
        F.first("mode_cheapest_location_journeyid").alias("mode_label"),
        F.first("_jc_mode_count").alias("mode_count"),
    )


def savings_by_grain(stats: DataFrame) -> DataFrame:
    """Mean, trimmed mean, median and log savings per journey x country and route x country."""
    stats = stored(stats.select(*FE.PREFIX, "journey_id", "journey_route", "detected_country", S.PREMIUM, S.LABEL, *JOURNEY_MEASURES), "premiums")
    j = _journey_groups(stats).select(
        "batch_id", F.lit("journey").alias("grain"), F.col("journey_id").alias("group_key"),
        "detected_country", "n_rows", "mean_savings", "trimmed_mean", "median",
        F.log1p("mean_savings").alias("log_savings"),
    )
    r = S.route_country_stats(stats).select(
        "batch_id", F.lit("route").alias("grain"), F.col("journey_route").alias("group_key"),
        "detected_country", "n_rows", "mean_savings", "trimmed_mean", "median",
        F.log1p("trimmed_mean").alias("log_savings"),
    )
    return j.unionByName(r)


def mean_savings(spark: SparkSession, root: str) -> DataFrame:
    return savings_by_grain(FE.stats_from_root(spark, root)).select(*GROUP_COLUMNS, "mean_savings")


def trimmed_mean_savings(spark: SparkSession, root: str) -> DataFrame:
    g = savings_by_grain(FE.stats_from_root(spark, root))
    return g.select(*GROUP_COLUMNS, F.col("trimmed_mean").alias("trimmed_mean_savings"))


def median_savings(spark: SparkSession, root: str) -> DataFrame:
    g = savings_by_grain(FE.stats_from_root(spark, root))
    return g.select(*GROUP_COLUMNS, F.col("median").alias("median_savings"))


def log_savings(spark: SparkSession, root: str) -> DataFrame:
    return savings_by_grain(FE.stats_from_root(spark, root)).select(*GROUP_COLUMNS, "log_savings")


def normalized_savings(spark: SparkSession, root: str) -> DataFrame:
    return FE.build_features(spark, root).select(*KEY, "normalized_mean_savings")


def mode_cheapest_route(spark: SparkSession, root: str) -> DataFrame:
    r = S.route_country_modes(_flight_labels(spark, root))
    return r.select(
        "batch_id", "journey_route", "detected_country", "n_rows",
        F.col("mode_label").alias("mode_cheapest_location_journey"), "mode_count",
    )


def mode_cheapest_journey(spark: SparkSession, root: str) -> DataFrame:
    j = _journey_groups(FE.stats_from_root(spark, root))
    return j.select(
        "batch_id", "journey_id", "detected_country", "n_rows",
        F.col("mode_label").alias("mode_cheapest_location_journeyid"), "mode_count",
    )


def route_country_savings(spark: SparkSession, root: str) -> DataFrame:
    """Per route and shopper country: which country is usually cheapest and the mean premium."""
    return savings_by_route_and_country(FE.prepared_from_root(spark, root))


def savings_by_route_and_country(prepared: DataFrame) -> DataFrame:
    """``route_country_savings`` of prepared quotes."""
    r = S.route_country_modes(_with_flight_labels(prepared))
    return r.select(
        "batch_id", "journey_route", "detected_country", "n_rows",
        F.col("mode_label").alias("mode_cheapest_location_journey"), "mean_savings",
    )


def cheapest_country_wins(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and country label: flights seen, flights where it is the significant cheapest."""
    q = _flight_labels(spark, root)
    seen = q.groupBy(*FE.PREFIX, "flight_id", "detected_country").agg(F.first(S.LABEL).alias("label"))
    out = seen.groupBy("batch_id", "detected_country").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum(F.when(F.col("label") == F.col("detected_country"), 1).otherwise(0)).cast("bigint").alias("n_wins"),
    )
    return out.withColumn("win_share", F.col("n_wins") / F.col("n_flights"))


def spread_classes(spark: SparkSession, root: str) -> DataFrame:
    """Kept flights per batch by relative spread: zero, below 1.5, significant; and at exactly 7 labels."""
    q = S.add_flight_stats(FE.prepared_from_root(spark, root), FE.PREFIX)
    flights = q.groupBy(*FE.PREFIX, "flight_id").agg(
        F.first("max_rel_price_diff_flightid").alias("r"),
        F.first("flightid_in_countries_count").alias("c"),
    )
    r = F.col("r")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return flights.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_flights"),
        n(r == 0).alias("n_zero"),
        n((r > 0) & (r < S.SPREAD_THRESHOLD)).alias("n_small"),
        n(r >= S.SPREAD_THRESHOLD).alias("n_significant"),
        n(F.col("c") == Q.MIN_COUNTRIES).alias("n_at_threshold"),
    )


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and flights per batch after each cleaning step; empty batches show zeros."""
    t = Tables(spark, root)
    raw = t.raw_quotes
    keyed = FE.keyed_quotes(raw)
    deduped = Q.dedup_quotes(keyed, extra_keys=["_jkey"])
    valid = Q.drop_invalid_quotes(deduped)
    clean = FE.prepared_quotes(raw, t.batch_config, t.fx_rates)
    counts = [
        raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_raw")),
        deduped.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_after_dedup")),
        valid.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_after_invalid"),
            F.count_distinct("flight_id").alias("n_flights_before_coverage"),
        ),
        clean.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_after_coverage"),
            F.count_distinct("flight_id").alias("n_flights_after_coverage"),
        ),
    ]
    out = reduce(lambda a, b: a.join(b, "batch_id", "left"), counts)
    cols = ["n_raw", "n_after_dedup", "n_after_invalid", "n_after_coverage",
            "n_flights_before_coverage", "n_flights_after_coverage"]
    return out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def _premiums(spark: SparkSession, root: str) -> DataFrame:
    return S.add_flight_stats(FE.prepared_from_root(spark, root), FE.PREFIX)


def savings_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean and exact median premium per shopper country and booking lead week, all batches."""
    q = _premiums(spark, root).where(F.col("days_until_departure").isNotNull())
    q = q.withColumn("lead_week", F.floor(F.col("days_until_departure") / F.lit(7)).cast("bigint"))
    keys = ["detected_country", "lead_week"]
    values = stored(q.groupBy(*keys, S.PREMIUM).agg(F.count(F.lit(1)).alias("cnt")), "lead-premiums")
    r = S.rank_summary(values, keys, S.PREMIUM, "cnt")
    return r.select(*keys, "n_rows", F.col("mean").alias("mean_savings"), F.col("median").alias("median_savings"))


def country_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Country labels ranked by mean premium over all batches (rank 1 = lowest)."""
    q = stored(_premiums(spark, root).select("batch_id", "flight_id", "detected_country", S.PREMIUM), "premiums")
    base = q.groupBy("detected_country").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count_distinct("batch_id", "flight_id").alias("n_flights"),
        F.avg(F.when(F.col(S.PREMIUM) == 0, 1.0).otherwise(0.0)).alias("share_at_min"),
    )
    values = q.groupBy("detected_country", S.PREMIUM).agg(F.count(F.lit(1)).alias("cnt"))
    r = S.rank_summary(values, ["detected_country"], S.PREMIUM, "cnt").select(
        "detected_country", F.col("mean").alias("mean_savings"), F.col("median").alias("median_savings")
    )
    out = base.join(r, "detected_country")
    # One row per country label: the ranking window sees a small, bounded table.
    return out.withColumn("rank", F.rank().over(Window.orderBy("mean_savings")).cast("bigint")).select(
        "detected_country", "n_quotes", "n_flights", "share_at_min", "mean_savings", "median_savings", "rank"
    )


def approx_route_median_savings(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median premium per route x country from mergeable quantile sketches (rank error <= n/accuracy)."""
    q = _premiums(spark, root).where(F.col("journey_route").isNotNull())
    return q.groupBy("batch_id", "journey_route", "detected_country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(S.PREMIUM, 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_flights(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Distinct flights per route x country from HyperLogLog++ sketches."""
    q = FE.prepared_from_root(spark, root).where(F.col("journey_route").isNotNull())
    return q.groupBy("batch_id", "journey_route", "detected_country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("flight_id", rsd).cast("bigint").alias("approx_flights"),
    )


