"""Declared schemas of the stored tables and a reader that applies them.

Schemas are declared rather than inferred so that a malformed file fails fast and
the scan only reads the columns a query needs (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

SCHEMAS: dict[str, StructType] = {
    "vantage_points": _schema(
        ("vantage_code", S), ("country_name", S), ("display_currency", S),
        ("active", BooleanType()), ("weight", DoubleType()),
    ),
    "batch_config": _schema(
        ("batch_id", S), ("rate_set", S), ("query_date", TimestampNTZType()), ("source_file", S),
    ),
    "fx_rates": _schema(("rate_set", S), ("currency", S), ("rate", DoubleType())),
    "label_maps": _schema(("map_name", S), ("key", S), ("value", S)),
    "search_requests": _schema(
        ("request_id", LongType()), ("departure", S), ("destination", S),
        ("departure_date", S), ("return_date", S),
    ),
    "capture_log": _schema(
        ("capture_seq", LongType()), ("capture_key", S),
        ("captured_at", TimestampNTZType()), ("body", S),
    ),
    "capture_pages": _schema(
        ("capture_seq", LongType()), ("capture_key", S),
        ("captured_at", TimestampNTZType()), ("html", S),
    ),
    "raw_quotes": _schema(
        ("batch_id", S), ("airline_code", S), ("departure_airport_code", S),
        ("destination_airport_code", S), ("selling_airline", S), ("ticket_price", DoubleType()),
        ("departure_date", S), ("arrival_date", S), ("first_flight", S),
        ("first_flight_code", S), ("last_flight_code", S), ("departure_time", S),
        ("arrival_time", S), ("detected_language", S), ("detected_country", S),
        ("detected_currency", S),
    ),
    "advice_requests": _schema(
        ("request_id", LongType()), ("departure_name", S), ("destination_name", S),
        ("country", S), ("departure_date", DateType()), ("return_date", DateType()),
    ),
}

RAW_QUOTE_COLUMNS = [f.name for f in SCHEMAS["raw_quotes"].fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored Parquet table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
