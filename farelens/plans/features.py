"""Raw quote batches -> clean quotes -> the 56-column feature table.

Order matters: flight key, date parsing, dedup and invalid-row removal come
before the USD conversion and the coverage filter, and every statistic follows.
Each batch is self-contained: every key includes batch_id.

Physical shape: the raw rows are hash-partitioned once on (batch_id, _jkey),
where _jkey holds the journey id (or the flight id when the journey is unknown).
Flights nest in journeys, so dedup, the coverage count and all flight, journey and
journey x country windows reuse that one exchange. _jkey begins with a hash and comes first in
every sort, since Spark compares the first bytes of the first column before anything else, and
batches and routes have many rows with the same beginning. The windows' result is stored once; route x
country statistics are aggregated from it and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import quotes as Q
from farelens.operators import savings as S
from farelens.session import cpu_partitioned, fresh_work_path, stored
from farelens.sources.tables import Tables, read_table

PREFIX = S.DEFAULT_PREFIX

CLEAN_COLUMNS = [
    "batch_id", "airline_code", "departure_airport_code", "destination_airport_code",
    "ticket_price", "departure_date", "arrival_date", "first_flight", "first_flight_code",
    "last_flight_code", "detected_language", "detected_country", "detected_currency",
    "flight_id", "price_in_usd", "commute_time", "query_date", "days_until_departure",
    "flightid_in_countries_count",
]
JOURNEY_COLUMNS = ["departure_date_day", "arrival_date_day", "journey_route", "journey_id"]

FEATURE_COLUMNS = CLEAN_COLUMNS + JOURNEY_COLUMNS + [
    "max_price_flightid", "min_price_flightid", "max_price_diff_flightid",
    "max_rel_price_diff_flightid", "abs_diff_to_min_price_flightid",
    "rel_diff_to_min_price_flightid", "rel_price_score_flightid", "max_price_journeyid",
    "min_price_journeyid", "max_abs_diff_journeyid", "max_rel_diff_journey",
    "abs_diff_to_min_price_journeyid", "rel_diff_to_min_price_journeyid",
    "rel_price_score_journeyid", "cheapest_location_flight", "cheapest_location_journey",
    "max_journey_same_country", "min_journey_same_country",
    "max_abs_diff_peridgroup_journey_same_country", "max_rel_diff_peridgroup_journey_same_country",
    "price_diff_loc_to_glob_journey_min", "rel_price_diff_loc_to_glob_journey_min",
    "average_savings_for_journey_route_in_detected_country", "mode_cheapest_location_journey",
    "mode_cheapest_location_journeyid", "mean_savings_for_journeyid_in_detected_country",
    "trimmed_mean_savings_for_journeyid_in_detected_country",
    "log_mean_savings_for_journeyid_in_detected_country",
    "mean_savings_for_journey_route_in_detected_country",
    "trimmed_mean_savings_for_journey_route_in_detected_country",
    "log_mean_savings_for_journey_route_in_detected_country",
    "median_savings_for_journey_route_country", "median_savings_for_journeyid_country",
    "normalized_mean_savings",
]


def keyed_quotes(raw: DataFrame) -> DataFrame:
    """Raw rows with flight key, parsed dates, journey keys and _jkey, partitioned on it."""
    q = Q.with_journey_keys(Q.with_timestamps(Q.with_flight_id(raw)))
    key = F.coalesce(F.col("journey_id"), F.col("flight_id"))
    q = q.withColumn("_jkey", F.concat(F.hex(F.xxhash64("batch_id", key)), F.lit(" "), key))
    return cpu_partitioned(q, *PREFIX)


def valid_quotes(raw: DataFrame, min_price: float = Q.MIN_PRICE) -> DataFrame:
    """Deduplicated quotes with usable currency, country and price >= min_price."""
    return Q.drop_invalid_quotes(Q.dedup_quotes(keyed_quotes(raw), extra_keys=["_jkey"]), min_price)


def converted_quotes(
    raw: DataFrame, batch_config: DataFrame, fx_rates: DataFrame, min_price: float = Q.MIN_PRICE
) -> DataFrame:
    q = valid_quotes(raw, min_price)
    q = Q.attach_batch_context(q, batch_config)
    q = Q.convert_to_usd(q, fx_rates)
    return Q.with_durations(q)


def prepared_quotes(
    raw: DataFrame,
    batch_config: DataFrame,
    fx_rates: DataFrame,
    min_price: float = Q.MIN_PRICE,
    min_countries: int = Q.MIN_COUNTRIES,
) -> DataFrame:
    """Clean quotes with journey keys and the internal _jkey partitioning column."""
    q = converted_quotes(raw, batch_config, fx_rates, min_price)
    return Q.filter_country_coverage(q, min_countries, partition_prefix=PREFIX)


def quote_stats(prepared: DataFrame, threshold: float = S.SPREAD_THRESHOLD, trim: float = S.TRIM) -> DataFrame:
    """All flight, journey and journey x country columns, computed on one partitioning.

    Windows follow each other so that most find their rows in order already.
    """
    q = S.add_flight_stats(prepared, PREFIX)
    q = S.add_journey_stats(q, PREFIX)
    q = S.add_cheapest_flight(q, PREFIX, threshold)
    q = S.add_cheapest_journey(q, PREFIX)
    q = S.add_journey_country_savings(q, PREFIX, trim)
    return S.add_journey_country_stats(q, PREFIX)


def with_route_stats(stats: DataFrame, trim: float = S.TRIM) -> DataFrame:
    """Join route x country statistics back to every quote (null for a null route)."""
    stats = stored(stats, "quote-stats")
    route = S.route_country_stats(stats, trim).select(
        *S.ROUTE_KEYS,
        F.col("mean_savings").alias("average_savings_for_journey_route_in_detected_country"),
        F.col("mode_label").alias("mode_cheapest_location_journey"),
        F.col("trimmed_mean").alias("trimmed_mean_savings_for_journey_route_in_detected_country"),
        F.col("median").alias("median_savings_for_journey_route_country"),
    )
    out = stats.join(route, S.ROUTE_KEYS, "left")
    a = F.col("mean_savings_for_journeyid_in_detected_country")
    b = F.col("median_savings_for_journey_route_country")
    return out.withColumns(
        {
            "mean_savings_for_journey_route_in_detected_country": F.col(
                "average_savings_for_journey_route_in_detected_country"
            ),
            "log_mean_savings_for_journey_route_in_detected_country": F.log1p(
                F.col("trimmed_mean_savings_for_journey_route_in_detected_country")
            ),
            "normalized_mean_savings": F.coalesce((a + b) / F.lit(2.0), a, b),
        }
    )


def features_from_tables(
    raw: DataFrame,
    batch_config: DataFrame,
    fx_rates: DataFrame,
    min_price: float = Q.MIN_PRICE,
    min_countries: int = Q.MIN_COUNTRIES,
    threshold: float = S.SPREAD_THRESHOLD,
    trim: float = S.TRIM,
) -> DataFrame:
    """The feature table (FEATURE_COLUMNS) from raw quotes and the batch configuration."""
    prepared = prepared_quotes(raw, batch_config, fx_rates, min_price, min_countries)
    stats = quote_stats(prepared, threshold, trim)
    return with_route_stats(stats, trim).select(*FEATURE_COLUMNS)


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature table of every batch of ``root``/raw_quotes."""
    t = Tables(spark, root)
    return features_from_tables(t.raw_quotes, t.batch_config, t.fx_rates)


def clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prepared_quotes(t.raw_quotes, t.batch_config, t.fx_rates).select(*CLEAN_COLUMNS)


def prepared_from_root(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prepared_quotes(t.raw_quotes, t.batch_config, t.fx_rates)


def stats_from_root(spark: SparkSession, root: str) -> DataFrame:
    return quote_stats(prepared_from_root(spark, root))


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature table partitioned by batch_id, replacing only the batches written.

    Dynamic partition overwrite lets one batch be recomputed and replaced alone.
    """
    (
        features.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def refresh_batch_features(
    spark: SparkSession, root: str, batch_id: str | None = None, table_path: str | None = None
) -> DataFrame:
    """Recompute one batch's features and replace only that batch in the stored table.

    Statistics never cross batches, so the batch's raw rows alone suffice (the scan
    filter on batch_id is pushed into Parquet). Rerunning gives the same table.
    Without ``table_path`` a feature table of all batches is first written to a new
    work folder; without ``batch_id`` the first configured batch is refreshed.
    """
    if table_path is None:
        table_path = fresh_work_path(spark, "features")
        write_features(build_features(spark, root), table_path)
    if batch_id is None:
        batch_id = Tables(spark, root).batch_config.orderBy("batch_id").first()["batch_id"]
    raw = read_table(spark, root, "raw_quotes").where(F.col("batch_id") == batch_id)
    t = Tables(spark, root)
    feats = features_from_tables(raw, t.batch_config, t.fx_rates)
    # Written as one partition, so that a batch that has no rows any more loses its old ones.
    part = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(batch_id)
    feats.drop("batch_id").write.mode("overwrite").parquet(f"{table_path}/batch_id={part}")
    return spark.read.schema(feats.schema).parquet(table_path).where(F.col("batch_id") == batch_id).select(*FEATURE_COLUMNS)
