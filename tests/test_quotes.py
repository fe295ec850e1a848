"""Cleaning steps: flight key, dates, dedup, invalid rows, rates, durations."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from farelens.functions.dates import parse_date_list
from farelens.operators import quotes as Q
from farelens.sources.tables import SCHEMAS


def _raw(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in SCHEMAS["raw_quotes"].fields}
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, SCHEMAS["raw_quotes"])


def test_parse_date_list(spark):
    cases = {
        "['2024', '3', '28', '7', '30']": dt.datetime(2024, 3, 28, 7, 30),
        "['2024', '3', '28', '7']": dt.datetime(2024, 3, 28, 7, 0),
        "['2024', '3', '28']": dt.datetime(2024, 3, 28),
        "['2024', '3', '28', 'null', '30']": dt.datetime(2024, 3, 28, 0, 30),
        "['2024', '3', '28', '7', 'WX']": dt.datetime(2024, 3, 28, 7, 0),
        "['2024', '13', '28', '7', '30']": None,
        "['2024', '3']": None,
        "['2024', '3', '28', '7', '30', '2024']": None,
        "['2024', '3', '28', '24', '0']": None,
        "['2024', 'x', '28']": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_date_list(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_flight_id_writes_missing_as_nan(spark):
    df = _raw(spark, [{"batch_id": "B", "airline_code": "NaN", "departure_airport_code": "", "destination_airport_code": "null",
                       "first_flight": None, "last_flight_code": "X1", "arrival_date": "['2024']", "departure_date": "d",
                       "departure_time": "7", "selling_airline": "S", "arrival_time": "9", "first_flight_code": " f"}])
    r = Q.with_flight_id(df).first()
    assert r["flight_id"] == "nan-nan-nan-nan-X1-['2024']-d-7-S-9- f"
    assert "selling_airline" not in Q.with_flight_id(df).columns


def test_dedup_is_null_safe_and_prefers_a_currency(spark):
    rows = [
        {"batch_id": "B", "airline_code": "A", "ticket_price": 10.0, "detected_country": None, "detected_currency": None},
        {"batch_id": "B", "airline_code": "A", "ticket_price": 10.0, "detected_country": None, "detected_currency": "USD"},
        {"batch_id": "B", "airline_code": "A", "ticket_price": 10.0, "detected_country": None, "detected_currency": "EUR"},
        {"batch_id": "B", "airline_code": "A", "ticket_price": float("nan"), "detected_country": "X"},
        {"batch_id": "B", "airline_code": "A", "ticket_price": float("nan"), "detected_country": "X"},
        {"batch_id": "B", "airline_code": "A", "ticket_price": 10.0, "detected_country": "X", "detected_language": "l"},
    ]
    d = Q.dedup_quotes(Q.with_flight_id(_raw(spark, rows)))
    assert d.count() == 3
    assert d.where(F.col("detected_country").isNull()).first()["detected_currency"] == "EUR"
    assert Q.dedup_quotes(d).count() == 3


def test_drop_invalid(spark):
    rows = [
        {"batch_id": "B", "ticket_price": 10.0, "detected_country": "X", "detected_currency": "C"},
        {"batch_id": "B", "ticket_price": 9.99, "detected_country": "X", "detected_currency": "C"},
        {"batch_id": "B", "ticket_price": float("nan"), "detected_country": "X", "detected_currency": "C"},
        {"batch_id": "B", "ticket_price": 50.0, "detected_country": None, "detected_currency": "C"},
        {"batch_id": "B", "ticket_price": 50.0, "detected_country": "X", "detected_currency": None},
    ]
    assert Q.drop_invalid_quotes(_raw(spark, rows)).count() == 1


def test_batch_rates_validation(spark):
    bc = spark.createDataFrame([("B1", "R1", dt.datetime(2024, 1, 1), "f")], SCHEMAS["batch_config"])
    good = spark.createDataFrame([("R1", "USD", 1.0), ("R1", "EUR", 1.1)], SCHEMAS["fx_rates"])
    assert Q.batch_rates(bc, good).count() == 2
    dup = spark.createDataFrame([("R1", "USD", 1.0), ("R1", "USD", 1.0)], SCHEMAS["fx_rates"])
    with pytest.raises(Exception):
        Q.batch_rates(bc, dup).collect()
    bad = spark.createDataFrame([("R1", "USD", 0.0)], SCHEMAS["fx_rates"])
    with pytest.raises(Exception):
        Q.batch_rates(bc, bad).collect()
    none = spark.createDataFrame([("R2", "USD", 1.0)], SCHEMAS["fx_rates"])
    with pytest.raises(Exception):
        Q.batch_rates(bc, none).collect()


def test_unknown_currency_or_batch_fails(spark):
    bc = spark.createDataFrame([("B1", "R1", dt.datetime(2024, 1, 1), "f")], SCHEMAS["batch_config"])
    fx = spark.createDataFrame([("R1", "USD", 2.0)], SCHEMAS["fx_rates"])
    q = spark.createDataFrame([("B1", "USD", 10.0)], "batch_id string, detected_currency string, ticket_price double")
    out = Q.convert_to_usd(Q.attach_batch_context(q, bc), fx).first()
    assert out["price_in_usd"] == 20.0
    with pytest.raises(Exception):
        Q.convert_to_usd(Q.attach_batch_context(q.withColumn("detected_currency", F.lit("EUR")), bc), fx).collect()
    with pytest.raises(Exception):
        Q.attach_batch_context(q.withColumn("batch_id", F.lit("B9")), bc).collect()


def test_days_until_departure_floors(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 27, 22, 15), dt.datetime(2024, 3, 28, 6, 0)),
         (dt.datetime(2024, 3, 27, 22, 15), dt.datetime(2024, 3, 27, 6, 0))],
        "q timestamp_ntz, d timestamp_ntz",
    )
    got = [r[0] for r in df.select(Q.days_between_floor(F.col("q"), F.col("d"))).collect()]
    assert got == [0, -1]


def test_a_missing_or_repeated_rate_fails_without_reading_prices(spark):
    rows = spark.createDataFrame([("R1", "EUR", 10.0, "X")], "rate_set string, detected_currency string, ticket_price double, detected_country string")
    for rates in ([("R1", "USD", 2.0)], [("R1", "EUR", 2.0), ("R1", "EUR", 2.0)]):
        with pytest.raises(Exception, match="rates? for EUR"):
            converted = Q.convert_to_usd(rows, spark.createDataFrame(rates, SCHEMAS["fx_rates"]))
            converted.groupBy("detected_country").count().collect()


def test_dedup_keeps_the_smallest_currency_whatever_the_other_columns(spark):
    rows = [
        {"batch_id": "B", "airline_code": None, "ticket_price": 10.0, "detected_currency": "USD"},
        {"batch_id": "B", "airline_code": "NaN", "ticket_price": 10.0, "detected_currency": "EUR"},
    ]
    assert [r["detected_currency"] for r in Q.dedup_quotes(Q.with_flight_id(_raw(spark, rows))).collect()] == ["EUR"]
