"""Capture bookkeeping and extraction of offers from saved search responses.

A capture is one saved search response (``capture_log``) and the HTML page saved
with it (``capture_pages``), both filed under the capture key
``{vantage}_{from}_to_{to}_on_{dd.MM.yyyy}_back_{dd.MM.yyyy}``. A retry saves again
under the same key; the latest save (largest capture_seq) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import offers as O
from farelens.functions.pages import span_texts
from farelens.session import cpu_partitioned

LOCALE_CLASS = "twocKe"

OFFER_COLUMNS = [
    "capture_key", "offer_index", "airline_code", "departure_airport_code",
    "destination_airport_code", "selling_airline", "ticket_price", "departure_date",
    "arrival_date", "first_flight", "first_flight_code", "last_flight_code",
    "departure_time", "arrival_time",
]
LOCALE_COLUMNS = ["detected_language", "detected_country", "detected_currency"]
INGEST_COLUMNS = OFFER_COLUMNS + LOCALE_COLUMNS


def latest_save(saves: DataFrame, payload: str) -> DataFrame:
    """The row with the largest capture_seq per capture_key, and how many saves the key had.

    captured_at is carried but never used to choose: clocks can run late. The
    max-of-struct aggregate combines map-side, so a key saved many times ships one
    row per map task. The latest rows are then spread over a fixed number of
    partitions by key: parsing them is CPU-bound, and partitions sized by bytes
    would put all the parsing of a small table into one task.
    """
    best = F.max(F.struct("capture_seq", "captured_at", payload)).alias("_b")
    g = saves.groupBy("capture_key").agg(best, F.count(F.lit(1)).alias("n_saves"))
    latest = g.select(
        "capture_key",
        F.col("_b.capture_seq").alias("capture_seq"),
        F.col("_b.captured_at").alias("captured_at"),
        F.col(f"_b.{payload}").alias(payload),
        "n_saves",
    )
    return cpu_partitioned(latest, "capture_key")


def latest_capture(capture_log: DataFrame) -> DataFrame:
    return latest_save(capture_log, "body")


def latest_page(capture_pages: DataFrame) -> DataFrame:
    return latest_save(capture_pages, "html")


def plan_captures(search_requests: DataFrame, vantage_points: DataFrame) -> DataFrame:
    """Every search paired with every active vantage point, and the key its capture is filed under.

    Every search fans out by the number of active vantage points, a small table.
    """
    points = vantage_points.where(F.col("active")).select("vantage_code")
    s = search_requests.crossJoin(points)
    key = F.concat(
        F.col("vantage_code"), F.lit("_"), F.col("departure"), F.lit("_to_"), F.col("destination"),
        F.lit("_on_"), F.col("departure_date"), F.lit("_back_"), F.col("return_date"),
    )
    return s.select("request_id", "vantage_code", key.alias("capture_key"))


def parsed_offers(latest: DataFrame) -> DataFrame:
    """One row per offer of each latest response: offer_index (from 0), text and levels L0..L4."""
    return O.parse_offers(latest)


def explode_offers(latest: DataFrame) -> DataFrame:
    """One row per offer fragment of each latest response, numbered from 0."""
    return parsed_offers(latest).select("capture_key", "offer_index", "offer_text")


def offer_tokens(offers: DataFrame) -> DataFrame:
    """One row per token: depth, position within its depth, and text."""
    return O.offer_tokens(offers)


def offer_helpers(year_min: int = 2024, year_max: int = 2025) -> dict[str, Column]:
    """Arrays several fields read: computed once per offer, then referenced."""
    return {
        "_ys": O.year_positions(F.col("L1"), year_min, year_max),
        "_codes": O.flight_code_candidates(F.col("L3")),
    }


def offer_fields() -> dict[str, Column]:
    l0, l1, l2, l3, l4 = (F.col(f"L{n}") for n in range(5))
    ys = F.col("_ys")
    fields: dict[str, Column] = {}
    fields.update(O.route_fields(l0))
    fields.update(O.fare_fields(l1))
    fields.update(O.date_fields(l1, ys))
    fields["first_flight"] = O.first_leg(l2)
    fields["first_flight_code"] = O.first_flight_code(F.col("_codes"))
    fields["last_flight_code"] = O.last_flight_code(l3, l4)
    fields.update(O.leg_times(l3))
    fields["reject_reason"] = O.reject_reason(l0, l1, l2, l3, ys)
    return fields


def extract_offers(parsed: DataFrame, year_min: int = 2024, year_max: int = 2025, keep: list[str] | None = None) -> DataFrame:
    """The twelve offer fields of every parsed offer and, for unreadable offers, a reject_reason."""
    lv = parsed.withColumns(offer_helpers(year_min, year_max))
    f = offer_fields()
    return lv.select(
        *OFFER_COLUMNS[:2], *[f[c].alias(c) for c in OFFER_COLUMNS[2:]], f["reject_reason"].alias("reject_reason"),
        *(keep or []),
    )


def page_locale(latest_pages: DataFrame, locale_class: str = LOCALE_CLASS) -> DataFrame:
    """Language, country label and currency from the first three locale spans of each page.

    Inner tags are removed and entities decoded; the text is not trimmed. With
    fewer than three spans all three are null.
    """
    pages = latest_pages.select("capture_key", span_texts("html", locale_class).alias("_spans"))
    spans = F.col("_spans")
    n = F.size(spans)
    return pages.select(
        "capture_key",
        *[F.when(n >= 3, F.get(spans, i)).alias(name) for i, name in enumerate(LOCALE_COLUMNS)],
        n.cast("int").alias("n_spans"),
    )


def attach_locale(accepted: DataFrame, locales: DataFrame) -> DataFrame:
    """Accepted offers with the locale of the page under the same key; no page, no rows."""
    return accepted.join(locales.select("capture_key", *LOCALE_COLUMNS), "capture_key", "inner").select(*INGEST_COLUMNS)


def dates_as_list_text(c: Column) -> Column:
    """Render a date part array the way stored quotes hold it: "['2024', '3', '28']"."""
    quoted = F.transform(c, lambda e: F.concat(F.lit("'"), e, F.lit("'")))
    return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))
