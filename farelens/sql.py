"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Tests run these over the same Parquet tables, registered as views named after
the tables, and compare them with the Spark results.
"""

from __future__ import annotations


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ('', 'NaN', 'null'))"


def _nan(c: str) -> str:
    return f"CASE WHEN {_missing(c)} THEN 'nan' ELSE {c} END"


# Itinerary fields joined, in this order, into the flight key.
_FLIGHT_FIELDS = [
    "airline_code", "departure_airport_code", "destination_airport_code", "first_flight",
    "last_flight_code", "arrival_date", "departure_date", "departure_time",
    "selling_airline", "arrival_time", "first_flight_code",
]

FLIGHT_ID = f"""
SELECT batch_id, airline_code, departure_airport_code, destination_airport_code, ticket_price,
       departure_date, arrival_date, first_flight, first_flight_code, last_flight_code,
       detected_language, detected_country, detected_currency,
       concat_ws('-', {', '.join(_nan(c) for c in _FLIGHT_FIELDS)}) AS flight_id
FROM raw_quotes
"""


def _ts(text: str) -> str:
    """Timestamp from list text: 3, 4 or 5 parts, 'null' as 0, a non-integer fifth part as 0."""
    parts = f"list_transform(string_split(regexp_replace(trim({text}), '^\\[|\\]$', '', 'g'), ','), lambda x: trim(trim(x), ''''))"
    el = lambda i: f"{parts}[{i}]"
    def num(i: int, lenient: bool = False) -> str:
        e = el(i)
        if lenient:
            return f"CASE WHEN regexp_full_match({e}, '[+-]?[0-9]+') THEN TRY_CAST({e} AS BIGINT) ELSE 0 END"
        return f"CASE WHEN {e} = 'null' THEN 0 WHEN regexp_full_match({e}, '[+-]?[0-9]+') THEN TRY_CAST({e} AS BIGINT) END"
    n = f"len({parts})"
    h = f"CASE WHEN {n} >= 4 THEN {num(4)} ELSE 0 END"
    mi = f"CASE WHEN {n} = 5 THEN {num(5, True)} ELSE 0 END"
    txt = (
        f"format('{{:04d}}-{{:02d}}-{{:02d}} {{:02d}}:{{:02d}}', {num(1)}, {num(2)}, {num(3)}, {h}, {mi})"
    )
    ok = f"{num(1)} BETWEEN 1 AND 9999 AND {num(2)} BETWEEN 1 AND 12 AND {num(3)} BETWEEN 1 AND 31 AND ({h}) BETWEEN 0 AND 23 AND ({mi}) BETWEEN 0 AND 59"
    return f"CASE WHEN {text} IS NOT NULL AND {n} BETWEEN 3 AND 5 AND {ok} THEN try_strptime({txt}, '%Y-%m-%d %H:%M') END"


PARSE_TIMESTAMPS = f"""
SELECT text, {_ts('text')} AS ts
FROM (SELECT departure_date AS text FROM raw_quotes UNION SELECT arrival_date FROM raw_quotes)
WHERE text IS NOT NULL
"""

_KEY = "batch_id, flight_id, detected_country, detected_language, ticket_price"

DEDUP_QUOTES = f"""
SELECT batch_id, min(airline_code) AS airline_code, min(departure_airport_code) AS departure_airport_code,
       min(destination_airport_code) AS destination_airport_code, ticket_price,
       min(departure_date) AS departure_date, min(arrival_date) AS arrival_date,
       min(first_flight) AS first_flight, min(first_flight_code) AS first_flight_code,
       min(last_flight_code) AS last_flight_code, detected_language, detected_country,
       min(detected_currency) AS detected_currency, flight_id
FROM ({FLIGHT_ID}) f
GROUP BY {_KEY}
"""

DROP_INVALID_QUOTES = f"""
SELECT * FROM ({DEDUP_QUOTES}) d
WHERE detected_currency IS NOT NULL AND ticket_price IS NOT NULL AND NOT isnan(ticket_price)
  AND detected_country IS NOT NULL AND ticket_price >= 10
"""

CLEAN_QUOTES = f"""
WITH v AS ({DROP_INVALID_QUOTES}),
c AS (
  SELECT v.batch_id, airline_code, departure_airport_code, destination_airport_code, ticket_price,
         {_ts('v.departure_date')} AS departure_date, {_ts('v.arrival_date')} AS arrival_date,
         first_flight, first_flight_code, last_flight_code, detected_language, detected_country,
         detected_currency, flight_id, ticket_price * r.rate AS price_in_usd, b.query_date
  FROM v JOIN batch_config b ON v.batch_id = b.batch_id
         JOIN fx_rates r ON r.rate_set = b.rate_set AND r.currency = v.detected_currency
),
d AS (
  SELECT *, date_diff('second', departure_date, arrival_date) / 60.0 AS commute_time,
         CAST(floor(date_diff('second', query_date, departure_date) / 86400.0) AS BIGINT) AS days_until_departure,
         count(DISTINCT detected_country) OVER (PARTITION BY batch_id, flight_id) AS flightid_in_countries_count
  FROM c
)
SELECT batch_id, airline_code, departure_airport_code, destination_airport_code, ticket_price,
       departure_date, arrival_date, first_flight, first_flight_code, last_flight_code,
       detected_language, detected_country, detected_currency, flight_id, price_in_usd,
       commute_time, query_date, days_until_departure, flightid_in_countries_count
FROM d WHERE flightid_in_countries_count >= 7
"""

_STATS = f"""
WITH q AS ({CLEAN_QUOTES}),
k AS (
  SELECT *, CASE WHEN {_missing('departure_airport_code')} OR {_missing('destination_airport_code')} THEN NULL
                 ELSE departure_airport_code || '-' || destination_airport_code END AS journey_route,
         strftime(departure_date, '%d-%m-%Y') AS departure_date_day, strftime(arrival_date, '%d-%m-%Y') AS arrival_date_day
  FROM q
),
f AS (
  SELECT *, journey_route || ': ' || departure_date_day || ' ' || arrival_date_day AS journey_id,
         min(price_in_usd) OVER (PARTITION BY batch_id, flight_id) AS min_f,
         max(price_in_usd) OVER (PARTITION BY batch_id, flight_id) AS max_f
  FROM k
),
p AS (
  SELECT *, (price_in_usd / min_f - 1) * 100 AS premium, (max_f - min_f) / min_f * 100 AS rel_f
  FROM f
),
l AS (
  SELECT *, CASE WHEN rel_f >= 1.5 THEN min(CASE WHEN price_in_usd = min_f THEN detected_country END)
                 OVER (PARTITION BY batch_id, flight_id) ELSE 'No Significant Difference Found' END AS label
  FROM p
)
"""

FLIGHT_PRICE_STATS = _STATS + f"""
SELECT {_KEY}, max_f AS max_price_flightid, min_f AS min_price_flightid, max_f - min_f AS max_price_diff_flightid,
       rel_f AS max_rel_price_diff_flightid, price_in_usd - min_f AS abs_diff_to_min_price_flightid,
       premium AS rel_diff_to_min_price_flightid,
       CASE WHEN rel_f = 0 THEN NULL ELSE premium / rel_f END AS rel_price_score_flightid
FROM l
"""

CHEAPEST_COUNTRY_FLIGHT = _STATS + """
SELECT DISTINCT batch_id, flight_id, rel_f AS max_rel_price_diff_flightid, label AS cheapest_location_flight FROM l
"""

_ROUTE_GROUPS = """
, g AS (
  SELECT batch_id, journey_route, detected_country, premium, label,
         row_number() OVER (PARTITION BY batch_id, journey_route, detected_country ORDER BY premium) AS rn,
         count(*) OVER (PARTITION BY batch_id, journey_route, detected_country) AS n
  FROM l WHERE journey_route IS NOT NULL
),
m AS (
  SELECT batch_id, journey_route, detected_country, label, count(*) AS c FROM g GROUP BY ALL
),
mm AS (
  SELECT batch_id, journey_route, detected_country, arg_min(label, (-c, label)) AS mode_label, max(c) AS mode_count
  FROM m GROUP BY ALL
),
s AS (
  SELECT batch_id, journey_route, detected_country, count(*) AS n_rows, avg(premium) AS mean_savings,
         median(premium) AS median_savings,
         avg(premium) FILTER (WHERE rn > CASE WHEN n >= 10 THEN floor(0.1 * n) ELSE 0 END
                              AND rn <= n - CASE WHEN n >= 10 THEN floor(0.1 * n) ELSE 0 END) AS trimmed_mean_savings
  FROM g GROUP BY ALL
)
"""

ROUTE_COUNTRY_SAVINGS = _STATS + _ROUTE_GROUPS + """
SELECT s.batch_id, s.journey_route, s.detected_country, n_rows, mode_label AS mode_cheapest_location_journey, mean_savings
FROM s JOIN mm USING (batch_id, journey_route, detected_country)
"""

MODE_CHEAPEST_ROUTE = _STATS + _ROUTE_GROUPS + """
SELECT s.batch_id, s.journey_route, s.detected_country, n_rows, mode_label AS mode_cheapest_location_journey, mode_count
FROM s JOIN mm USING (batch_id, journey_route, detected_country)
"""

SPREAD_CLASSES = _STATS + """
, fl AS (SELECT DISTINCT batch_id, flight_id, rel_f, flightid_in_countries_count AS c FROM l)
SELECT batch_id, count(*) AS n_flights, count(*) FILTER (WHERE rel_f = 0) AS n_zero,
       count(*) FILTER (WHERE rel_f > 0 AND rel_f < 1.5) AS n_small,
       count(*) FILTER (WHERE rel_f >= 1.5) AS n_significant, count(*) FILTER (WHERE c = 7) AS n_at_threshold
FROM fl GROUP BY batch_id
"""

LATEST_CAPTURE = """
SELECT capture_key, arg_max(capture_seq, capture_seq) AS capture_seq, arg_max(captured_at, capture_seq) AS captured_at,
       arg_max(body, capture_seq) AS body, count(*) AS n_saves
FROM capture_log GROUP BY capture_key
"""

LATEST_PAGE = """
SELECT capture_key, max(capture_seq) AS capture_seq, arg_max(captured_at, capture_seq) AS captured_at,
       arg_max(html, capture_seq) AS html, count(*) AS n_saves
FROM capture_pages GROUP BY capture_key
"""

PLAN_CAPTURES = """
SELECT s.request_id, v.vantage_code,
       v.vantage_code || '_' || s.departure || '_to_' || s.destination || '_on_' || s.departure_date || '_back_' || s.return_date AS capture_key
FROM search_requests s, vantage_points v WHERE v.active
"""

BATCH_RATES = """
SELECT b.batch_id, b.rate_set, b.query_date, r.currency, r.rate
FROM batch_config b JOIN fx_rates r ON r.rate_set = b.rate_set
"""

RESOLVE_AIRPORTS = """
SELECT a.request_id, coalesce(d.value, 'Unknown') AS departure_code, coalesce(t.value, 'Unknown') AS destination_code
FROM advice_requests a
LEFT JOIN (SELECT DISTINCT key, value FROM label_maps WHERE map_name = 'departure_airport_mapper') d ON d.key = a.departure_name
LEFT JOIN (SELECT DISTINCT key, value FROM label_maps WHERE map_name = 'destination_airport_mapper') t ON t.key = a.destination_name
"""

TRANSLATE_COUNTRIES = """
SELECT a.request_id, a.country, coalesce(m.value, a.country) AS country_en
FROM advice_requests a
LEFT JOIN (SELECT DISTINCT key, value FROM label_maps WHERE map_name = 'reverse_country_mapper') m ON m.key = a.country
"""

_CONVERTED = f"""
WITH v AS ({DROP_INVALID_QUOTES})
SELECT v.*, b.query_date, b.rate_set, r.rate, v.ticket_price * r.rate AS price_in_usd,
       {_ts('v.departure_date')} AS departure_ts, {_ts('v.arrival_date')} AS arrival_ts
FROM v JOIN batch_config b ON v.batch_id = b.batch_id
       JOIN fx_rates r ON r.rate_set = b.rate_set AND r.currency = v.detected_currency
"""

ATTACH_BATCH_CONTEXT = f"""
SELECT {_KEY}, query_date, rate_set FROM ({_CONVERTED}) c
"""

CONVERT_TO_USD = f"""
SELECT {_KEY}, detected_currency, rate, price_in_usd FROM ({_CONVERTED}) c
"""

COMMUTE_TIME = f"""
SELECT {_KEY}, departure_ts, arrival_ts, date_diff('second', departure_ts, arrival_ts) / 60.0 AS commute_time
FROM ({_CONVERTED}) c
"""

DAYS_UNTIL_DEPARTURE = f"""
SELECT {_KEY}, query_date, departure_ts,
       CAST(floor(date_diff('second', query_date, departure_ts) / 86400.0) AS BIGINT) AS days_until_departure
FROM ({_CONVERTED}) c
"""

FILTER_COUNTRY_COVERAGE = f"""
SELECT {_KEY}, flightid_in_countries_count FROM ({CLEAN_QUOTES}) c
"""

JOURNEY_KEYS = _STATS + f"""
SELECT {_KEY}, departure_date_day, arrival_date_day, journey_route, journey_id FROM l
"""

_JOURNEY = """
, j AS (
  SELECT *,
         CASE WHEN journey_id IS NOT NULL THEN max(price_in_usd) OVER (PARTITION BY batch_id, journey_id) END AS max_j,
         CASE WHEN journey_id IS NOT NULL THEN min(price_in_usd) OVER (PARTITION BY batch_id, journey_id) END AS min_j,
         CASE WHEN journey_id IS NOT NULL THEN max(price_in_usd) OVER (PARTITION BY batch_id, journey_id, detected_country) END AS max_jc,
         CASE WHEN journey_id IS NOT NULL THEN min(price_in_usd) OVER (PARTITION BY batch_id, journey_id, detected_country) END AS min_jc
  FROM l
)
"""

JOURNEY_PRICE_STATS = _STATS + _JOURNEY + f"""
SELECT {_KEY}, journey_id, max_j AS max_price_journeyid, min_j AS min_price_journeyid, max_j - min_j AS max_abs_diff_journeyid,
       (max_j - min_j) / min_j * 100 AS max_rel_diff_journey, price_in_usd - min_j AS abs_diff_to_min_price_journeyid,
       (price_in_usd / min_j - 1) * 100 AS rel_diff_to_min_price_journeyid,
       CASE WHEN max_j = min_j THEN NULL ELSE ((price_in_usd / min_j - 1) * 100) / ((max_j - min_j) / min_j * 100) END
         AS rel_price_score_journeyid
FROM j
"""

JOURNEY_COUNTRY_PRICE_STATS = _STATS + _JOURNEY + f"""
SELECT {_KEY}, max_jc AS max_journey_same_country, min_jc AS min_journey_same_country,
       max_jc - min_jc AS max_abs_diff_peridgroup_journey_same_country,
       (max_jc - min_jc) / min_jc * 100 AS max_rel_diff_peridgroup_journey_same_country,
       min_jc - min_j AS price_diff_loc_to_glob_journey_min, (min_jc - min_j) / min_j * 100 AS rel_price_diff_loc_to_glob_journey_min
FROM j
"""

CHEAPEST_COUNTRY_JOURNEY = _STATS + _JOURNEY + """
SELECT batch_id, journey_id, min(min_j) AS min_price_journeyid,
       min(CASE WHEN price_in_usd = min_j THEN detected_country END) AS cheapest_location_journey
FROM j WHERE journey_id IS NOT NULL GROUP BY batch_id, journey_id
"""

_GRAINS = """
, gg AS (
  SELECT batch_id, 'journey' AS grain, journey_id AS group_key, detected_country, premium, label FROM l WHERE journey_id IS NOT NULL
  UNION ALL
  SELECT batch_id, 'route', journey_route, detected_country, premium, label FROM l WHERE journey_route IS NOT NULL
),
gr AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, grain, group_key, detected_country ORDER BY premium) AS rn,
         count(*) OVER (PARTITION BY batch_id, grain, group_key, detected_country) AS n
  FROM gg
),
gs AS (
  SELECT batch_id, grain, group_key, detected_country, count(*) AS n_rows, avg(premium) AS mean_savings,
         median(premium) AS median_savings,
         avg(premium) FILTER (WHERE rn > CASE WHEN n >= 10 THEN floor(0.1 * n) ELSE 0 END
                              AND rn <= n - CASE WHEN n >= 10 THEN floor(0.1 * n) ELSE 0 END) AS trimmed_mean_savings
  FROM gr GROUP BY ALL
)
"""

_GROUP_COLS = "batch_id, grain, group_key, detected_country, n_rows"

MEAN_SAVINGS = _STATS + _GRAINS + f"SELECT {_GROUP_COLS}, mean_savings FROM gs"
TRIMMED_MEAN_SAVINGS = _STATS + _GRAINS + f"SELECT {_GROUP_COLS}, trimmed_mean_savings FROM gs"
MEDIAN_SAVINGS = _STATS + _GRAINS + f"SELECT {_GROUP_COLS}, median_savings FROM gs"
LOG_SAVINGS = _STATS + _GRAINS + f"""
SELECT {_GROUP_COLS}, ln(1 + CASE WHEN grain = 'journey' THEN mean_savings ELSE trimmed_mean_savings END) AS log_savings FROM gs
"""

NORMALIZED_SAVINGS = _STATS + _GRAINS + f"""
SELECT l.batch_id, l.flight_id, l.detected_country, l.detected_language, l.ticket_price,
       CASE WHEN a.mean_savings IS NOT NULL AND b.median_savings IS NOT NULL THEN (a.mean_savings + b.median_savings) / 2
            ELSE coalesce(a.mean_savings, b.median_savings) END AS normalized_mean_savings
FROM l
LEFT JOIN gs a ON a.grain = 'journey' AND a.batch_id = l.batch_id AND a.group_key = l.journey_id AND a.detected_country = l.detected_country
LEFT JOIN gs b ON b.grain = 'route' AND b.batch_id = l.batch_id AND b.group_key = l.journey_route AND b.detected_country = l.detected_country
"""

MODE_CHEAPEST_JOURNEY = _STATS + """
, m AS (SELECT batch_id, journey_id, detected_country, label, count(*) AS c FROM l WHERE journey_id IS NOT NULL GROUP BY ALL)
SELECT batch_id, journey_id, detected_country, sum(c) AS n_rows,
       arg_min(label, (-c, label)) AS mode_cheapest_location_journeyid, max(c) AS mode_count
FROM m GROUP BY ALL
"""

CHEAPEST_COUNTRY_WINS = _STATS + """
, s AS (SELECT DISTINCT batch_id, flight_id, detected_country, label FROM l)
SELECT batch_id, detected_country, count(*) AS n_flights, count(*) FILTER (WHERE label = detected_country) AS n_wins,
       count(*) FILTER (WHERE label = detected_country) / count(*) AS win_share
FROM s GROUP BY ALL
"""

CLEANING_REPORT = f"""
WITH r AS (SELECT batch_id, count(*) AS n FROM raw_quotes GROUP BY ALL),
d AS (SELECT batch_id, count(*) AS n FROM ({DEDUP_QUOTES}) x GROUP BY ALL),
v AS (SELECT batch_id, count(*) AS n, count(DISTINCT flight_id) AS f FROM ({DROP_INVALID_QUOTES}) x GROUP BY ALL),
c AS (SELECT batch_id, count(*) AS n, count(DISTINCT flight_id) AS f FROM ({CLEAN_QUOTES}) x GROUP BY ALL)
SELECT r.batch_id, r.n AS n_raw, coalesce(d.n, 0) AS n_after_dedup, coalesce(v.n, 0) AS n_after_invalid,
       coalesce(c.n, 0) AS n_after_coverage, coalesce(v.f, 0) AS n_flights_before_coverage, coalesce(c.f, 0) AS n_flights_after_coverage
FROM r LEFT JOIN d USING (batch_id) LEFT JOIN v USING (batch_id) LEFT JOIN c USING (batch_id)
"""

SAVINGS_BY_LEAD_TIME = _STATS + """
SELECT detected_country, CAST(floor(days_until_departure / 7) AS BIGINT) AS lead_week, count(*) AS n_rows,
       avg(premium) AS mean_savings, median(premium) AS median_savings
FROM l WHERE days_until_departure IS NOT NULL GROUP BY ALL
"""

COUNTRY_PRICE_INDEX = _STATS + """
, c AS (
  SELECT detected_country, count(*) AS n_quotes, count(DISTINCT (batch_id, flight_id)) AS n_flights,
         avg(CASE WHEN premium = 0 THEN 1.0 ELSE 0.0 END) AS share_at_min, avg(premium) AS mean_savings,
         median(premium) AS median_savings
  FROM l GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY mean_savings) AS rank FROM c
"""

VALIDATE_REQUESTS = """
WITH a AS (SELECT CAST(max(query_date) AS DATE) AS as_of FROM batch_config)
SELECT r.request_id,
       CASE WHEN r.departure_date IS NULL OR r.return_date IS NULL THEN 'missing_date'
            WHEN r.departure_date < a.as_of THEN 'past_departure'
            WHEN r.return_date < r.departure_date THEN 'return_before_departure' ELSE 'ok' END AS status,
       CASE WHEN r.departure_date IS NOT NULL AND r.return_date IS NOT NULL AND r.departure_date >= a.as_of
                 AND r.return_date >= r.departure_date THEN CAST(r.departure_date - a.as_of AS INTEGER) END AS lead_days
FROM advice_requests r, a
"""

ORACLES: dict[str, str] = {
    "flight_id": FLIGHT_ID,
    "parse_timestamps": PARSE_TIMESTAMPS,
    "dedup_quotes": DEDUP_QUOTES,
    "drop_invalid_quotes": DROP_INVALID_QUOTES,
    "clean_quotes": CLEAN_QUOTES,
    "flight_price_stats": FLIGHT_PRICE_STATS,
    "cheapest_country_flight": CHEAPEST_COUNTRY_FLIGHT,
    "route_country_savings": ROUTE_COUNTRY_SAVINGS,
    "mode_cheapest_route": MODE_CHEAPEST_ROUTE,
    "spread_classes": SPREAD_CLASSES,
    "batch_rates": BATCH_RATES,
    "attach_batch_context": ATTACH_BATCH_CONTEXT,
    "convert_to_usd": CONVERT_TO_USD,
    "commute_time": COMMUTE_TIME,
    "days_until_departure": DAYS_UNTIL_DEPARTURE,
    "filter_country_coverage": FILTER_COUNTRY_COVERAGE,
    "journey_keys": JOURNEY_KEYS,
    "journey_price_stats": JOURNEY_PRICE_STATS,
    "journey_country_price_stats": JOURNEY_COUNTRY_PRICE_STATS,
    "cheapest_country_journey": CHEAPEST_COUNTRY_JOURNEY,
    "mean_savings": MEAN_SAVINGS,
    "trimmed_mean_savings": TRIMMED_MEAN_SAVINGS,
    "median_savings": MEDIAN_SAVINGS,
    "log_savings": LOG_SAVINGS,
    "normalized_savings": NORMALIZED_SAVINGS,
    "mode_cheapest_journey": MODE_CHEAPEST_JOURNEY,
    "cheapest_country_wins": CHEAPEST_COUNTRY_WINS,
    "cleaning_report": CLEANING_REPORT,
    "savings_by_lead_time": SAVINGS_BY_LEAD_TIME,
    "country_price_index": COUNTRY_PRICE_INDEX,
}
