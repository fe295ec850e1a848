"""Cleaning of raw quotes: flight key, dates, dedup, invalid rows, USD, lead time.

Every statistic of the feature table starts from the rows these operators keep.
A quote is identified by (batch_id, flight_id, detected_country,
detected_language, ticket_price); every key here includes batch_id so batches
never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.dates import with_parsed_dates
from farelens.functions.text import is_missing

QUOTE_KEY = ["batch_id", "flight_id", "detected_country", "detected_language", "ticket_price"]

# Itinerary fields joined, in this order, into the flight key.
FLIGHT_KEY_FIELDS = [
    "airline_code", "departure_airport_code", "destination_airport_code", "first_flight",
    "last_flight_code", "arrival_date", "departure_date", "departure_time",
    "selling_airline", "arrival_time", "first_flight_code",
]

FLIGHT_ID_COLUMNS = [
    "batch_id", "airline_code", "departure_airport_code", "destination_airport_code",
    "ticket_price", "departure_date", "arrival_date", "first_flight", "first_flight_code",
    "last_flight_code", "detected_language", "detected_country", "detected_currency",
    "flight_id",
]

MIN_PRICE = 10.0
MIN_COUNTRIES = 7


def flight_id_expr() -> Column:
    """Eleven itinerary fields joined with '-', a missing field written 'nan'."""
    parts = [F.when(is_missing(F.col(c)), F.lit("nan")).otherwise(F.col(c)) for c in FLIGHT_KEY_FIELDS]
    return F.concat_ws("-", *parts)


def with_flight_id(raw: DataFrame) -> DataFrame:
    """Add flight_id and drop the fields used only for it (times and seller)."""
    return raw.withColumn("flight_id", flight_id_expr()).select(*FLIGHT_ID_COLUMNS)


def with_timestamps(df: DataFrame) -> DataFrame:
    """Parse the departure and arrival date lists into timestamps in place."""
    return with_parsed_dates(df, ["departure_date", "arrival_date"])


def dedup_quotes(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (batch, flight, country, language, local price); null-safe keys.

    Currency is the only column outside the key, so the kept row carries the
    smallest non-null currency of its group. ``extra_keys`` may add columns that
    are functions of batch and flight_id (to reuse an existing partitioning). They come first, so
    that later windows over them find the rows in order.
    """
    keys = list(extra_keys or []) + QUOTE_KEY
    rest = [c for c in df.columns if c not in keys]
    currency = F.col("detected_currency")
    pick = F.min(F.struct(currency.isNull().alias("_nocur"), currency.alias("_cur"), *[F.col(c) for c in rest]))
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def drop_invalid_quotes(df: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Drop rows missing currency, price or country; keep local price >= min_price."""
    p = F.col("ticket_price")
    return df.where(
        F.col("detected_currency").isNotNull()
        & p.isNotNull()
        & ~F.isnan(p)
        & F.col("detected_country").isNotNull()
        & (p >= F.lit(min_price))
    )


def judged_rates(fx_rates: DataFrame) -> DataFrame:
    """One row per (rate_set, currency) with its rate and, if it can't be used, the fault."""
    rates = fx_rates.groupBy("rate_set", "currency").agg(F.count(F.lit(1)).alias("_n"), F.first("rate").alias("rate"))
    rate = F.col("rate")
    bad = rate.isNull() | F.isnan(rate) | (F.abs(rate) == float("inf")) | (rate <= 0)
    return rates.withColumn("fault", F.when(F.col("_n") > 1, "duplicate rates").when(bad, "invalid rate")).drop("_n")


def batch_rates(batch_config: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every batch paired with every rate of its rate set, after checking the rates.

    Evaluating ``rate`` fails the job when a batch's rate set has no rates, when a
    (rate_set, currency) pair repeats, or when a rate is null, not finite or <= 0.
    """
    fault = F.concat("fault", F.lit(" for "), "rate_set", F.lit(" "), "currency")
    checked = judged_rates(fx_rates).select(
        "rate_set", "currency", F.when(F.col("fault").isNotNull(), F.raise_error(fault)).otherwise(F.col("rate")).alias("rate")
    )
    joined = batch_config.select("batch_id", "rate_set", "query_date").join(checked, "rate_set", "left")
    return joined.select(
        "batch_id",
        "rate_set",
        "query_date",
        "currency",
        F.when(F.col("currency").isNull(), F.raise_error(F.concat(F.lit("no rates for rate set "), F.col("rate_set"))))
        .otherwise(F.col("rate"))
        .alias("rate"),
    )


def attach_batch_context(df: DataFrame, batch_config: DataFrame) -> DataFrame:
    """Add query_date and rate_set of each row's batch; an unknown batch fails the job."""
    bc = batch_config.select(
        F.col("batch_id").alias("_bid"), F.col("query_date").alias("_qd"), F.col("rate_set").alias("_rs")
    )
    j = df.join(bc, df["batch_id"] == bc["_bid"], "left")
    unknown = F.raise_error(F.concat(F.lit("unknown batch "), F.col("batch_id")))
    return j.withColumn("query_date", F.when(F.col("_bid").isNull(), unknown).otherwise(F.col("_qd"))).withColumn(
        "rate_set", F.when(F.col("_bid").isNull(), unknown).otherwise(F.col("_rs"))
    ).drop("_bid", "_qd", "_rs")


def convert_to_usd(df: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """price_in_usd = ticket_price x rate of (rate_set, detected_currency).

    Rates are US dollars per unit. A surviving row whose rate is missing, repeated or invalid fails
    the job; the check also sits inside detected_country, which queries that read no price still read.
    """
    r = judged_rates(fx_rates).toDF("_rs", "_cur", "_rate", "_fault")
    j = df.join(r, (df["rate_set"] == r["_rs"]) & (df["detected_currency"] == r["_cur"]), "left")
    fault = F.when(F.col("_rs").isNull(), "no rate").otherwise(F.col("_fault"))
    failure = F.raise_error(F.concat(fault, F.lit(" for "), F.coalesce("detected_currency", F.lit("null")), F.lit(" in "), F.col("rate_set")))
    checked = lambda c: F.when(fault.isNotNull(), failure).otherwise(F.col(c))
    return (
        j.withColumn("rate", checked("_rate"))
        .withColumn("price_in_usd", F.col("ticket_price") * F.col("rate"))
        .withColumns({c: checked(c) for c in df.columns if c == "detected_country"})
        .drop("_rs", "_cur", "_rate", "_fault")
    )


def commute_minutes(dep: Column, arr: Column) -> Column:
    return F.timestamp_diff("SECOND", dep, arr) / F.lit(60.0)


def days_between_floor(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded toward minus infinity."""
    return F.floor(F.timestamp_diff("SECOND", start, end) / F.lit(86400.0)).cast("bigint")


def with_durations(df: DataFrame) -> DataFrame:
    """Add commute_time (minutes) and days_until_departure (floored days)."""
    return df.withColumn("commute_time", commute_minutes(F.col("departure_date"), F.col("arrival_date"))).withColumn(
        "days_until_departure", days_between_floor(F.col("query_date"), F.col("departure_date"))
    )


def filter_country_coverage(
    df: DataFrame, min_countries: int = MIN_COUNTRIES, partition_prefix: list[str] | None = None
) -> DataFrame:
    """Keep flights seen from at least ``min_countries`` distinct country labels in their batch.

    The per-flight set of labels is bounded by the number of vantage countries.
    """
    prefix = partition_prefix or ["batch_id"]
    w = Window.partitionBy(*prefix, "flight_id") if "flight_id" not in prefix else Window.partitionBy(*prefix)
    counted = df.withColumn(
        "flightid_in_countries_count", F.size(F.collect_set("detected_country").over(w)).cast("bigint")
    )
    return counted.where(F.col("flightid_in_countries_count") >= min_countries)


def journey_columns() -> dict[str, Column]:
    dep, dst = F.col("departure_airport_code"), F.col("destination_airport_code")
    route = F.when(is_missing(dep) | is_missing(dst), F.lit(None).cast("string")).otherwise(
        F.concat(dep, F.lit("-"), dst)
    )
    dep_day = F.date_format("departure_date", "dd-MM-yyyy")
    arr_day = F.date_format("arrival_date", "dd-MM-yyyy")
    return {
        "departure_date_day": dep_day,
        "arrival_date_day": arr_day,
        "journey_route": route,
        "journey_id": F.concat(route, F.lit(": "), dep_day, F.lit(" "), arr_day),
    }


def with_journey_keys(df: DataFrame) -> DataFrame:
    """Add day strings, the route FROM-TO and the journey 'route: depday arrday'."""
    return df.withColumns(journey_columns())
