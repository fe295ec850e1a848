"""Price statistics at quote grain: spreads, cheapest countries and premiums.

p is the USD price. The *premium* of a quote is how far it lies above the cheapest
price of the same flight: ``(p / flight minimum - 1) x 100``, so 150 against 100 is
50 (not 33). "Savings" aggregates average this premium per group.

Grains nest: flight within journey (route, departure day, arrival day) within
route. Flight and journey statistics are windows over one shared partitioning
``(_jkey, batch_id)`` where ``_jkey`` stands for the journey id, or for the flight id when
the journey is unknown; route statistics are aggregated separately and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens import SENTINEL

P = "price_in_usd"
PREMIUM = "rel_diff_to_min_price_flightid"
LABEL = "cheapest_location_flight"
SPREAD_THRESHOLD = 1.5
TRIM = 0.1
DEFAULT_PREFIX = ["_jkey", "batch_id"]


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(num, den) * F.lit(100.0)


def _guard(key: str, value: Column) -> Column:
    return F.when(F.col(key).isNotNull(), value)


def add_flight_stats(df: DataFrame, prefix: list[str] = DEFAULT_PREFIX) -> DataFrame:
    """Max, min, spread and relative spread per flight; each quote's gap and score."""
    w = Window.partitionBy(*prefix, "flight_id")
    df = df.withColumn("max_price_flightid", F.max(P).over(w)).withColumn(
        "min_price_flightid", F.min(P).over(w)
    )
    mx, mn, p = F.col("max_price_flightid"), F.col("min_price_flightid"), F.col(P)
    return df.withColumns(
        {
            "max_price_diff_flightid": mx - mn,
            "max_rel_price_diff_flightid": _pct(mx - mn, mn),
            "abs_diff_to_min_price_flightid": p - mn,
            PREMIUM: (F.try_divide(p, mn) - F.lit(1.0)) * F.lit(100.0),
        }
    ).withColumn(
        "rel_price_score_flightid", F.try_divide(F.col(PREMIUM), F.col("max_rel_price_diff_flightid"))
    )


def add_journey_stats(df: DataFrame, prefix: list[str] = DEFAULT_PREFIX) -> DataFrame:
    """The same seven measures per journey, across its flights and countries."""
    w = Window.partitionBy(*prefix)
    df = df.withColumn("max_price_journeyid", _guard("journey_id", F.max(P).over(w))).withColumn(
        "min_price_journeyid", _guard("journey_id", F.min(P).over(w))
    )
    mx, mn, p = F.col("max_price_journeyid"), F.col("min_price_journeyid"), F.col(P)
    return df.withColumns(
        {
            "max_abs_diff_journeyid": mx - mn,
            "max_rel_diff_journey": _pct(mx - mn, mn),
            "abs_diff_to_min_price_journeyid": p - mn,
            "rel_diff_to_min_price_journeyid": (F.try_divide(p, mn) - F.lit(1.0)) * F.lit(100.0),
        }
    ).withColumn(
        "rel_price_score_journeyid",
        F.try_divide(F.col("rel_diff_to_min_price_journeyid"), F.col("max_rel_diff_journey")),
    )


def add_cheapest_flight(
    df: DataFrame, prefix: list[str] = DEFAULT_PREFIX, threshold: float = SPREAD_THRESHOLD
) -> DataFrame:
    """Smallest country label at the flight minimum, or the sentinel below the spread threshold.

    Needs the columns of :func:`add_flight_stats`.
    """
    w = Window.partitionBy(*prefix, "flight_id")
    at_min = F.min(F.when(F.col(P) == F.col("min_price_flightid"), F.col("detected_country"))).over(w)
    return df.withColumn(
        LABEL,
        F.when(F.col("max_rel_price_diff_flightid") >= F.lit(threshold), at_min).otherwise(F.lit(SENTINEL)),
    )


def add_cheapest_journey(df: DataFrame, prefix: list[str] = DEFAULT_PREFIX) -> DataFrame:
    """Smallest country label at the journey minimum (ties go to the smallest label)."""
    w = Window.partitionBy(*prefix)
    best = F.min(F.struct(F.col(P), F.col("detected_country"))).over(w)
    return df.withColumn("cheapest_location_journey", _guard("journey_id", best["detected_country"]))


def add_journey_country_stats(df: DataFrame, prefix: list[str] = DEFAULT_PREFIX) -> DataFrame:
    """Spread within journey x country, and its minimum against the journey minimum.

    Needs the columns of :func:`add_journey_stats`.
    """
    w = Window.partitionBy(*prefix, "detected_country")
    df = df.withColumn("max_journey_same_country", _guard("journey_id", F.max(P).over(w))).withColumn(
        "min_journey_same_country", _guard("journey_id", F.min(P).over(w))
    )
    mx, mn, mj = F.col("max_journey_same_country"), F.col("min_journey_same_country"), F.col("min_price_journeyid")
    return df.withColumns(
        {
            "max_abs_diff_peridgroup_journey_same_country": mx - mn,
            "max_rel_diff_peridgroup_journey_same_country": _pct(mx - mn, mn),
            "price_diff_loc_to_glob_journey_min": mn - mj,
            "rel_price_diff_loc_to_glob_journey_min": _pct(mn - mj, mj),
        }
    )


def trim_count(n: Column, trim: float = TRIM) -> Column:
    """Values dropped from each end: floor(trim x n), none below 10 values."""
    return F.when(n >= 10, F.floor(n * F.lit(trim))).otherwise(F.lit(0)).cast("bigint")


def add_journey_country_savings(
    df: DataFrame, prefix: list[str] = DEFAULT_PREFIX, trim: float = TRIM
) -> DataFrame:
    """Mean, trimmed mean and exact median premium, and the modal flight label, per journey x country.

    Uses ranks within the (small) journey x country group, so nothing is collected
    into arrays. Needs the columns of :func:`add_cheapest_flight`.
    """
    part = [*prefix, "detected_country"]
    w = Window.partitionBy(*part)
    wo = Window.partitionBy(*part).orderBy(PREMIUM)
    wl = Window.partitionBy(*part, LABEL)
    ranked = (
        df.withColumn("_lc", F.count(F.lit(1)).over(wl))
        .withColumn("_rn", F.row_number().over(wo))
        .withColumn("_n", F.count(F.lit(1)).over(w))
    )
    n, rn, k = F.col("_n"), F.col("_rn"), trim_count(F.col("_n"), trim)
    kept = F.when((rn > k) & (rn <= n - k), F.col(PREMIUM))
    mid = F.when((rn == F.floor((n + 1) / 2)) | (rn == F.floor(n / 2) + 1), F.col(PREMIUM))
    mode = F.min(F.struct((-F.col("_lc")).alias("c"), F.col(LABEL).alias("l"))).over(w)
    return ranked.withColumns(
        {
            "mean_savings_for_journeyid_in_detected_country": _guard("journey_id", F.avg(PREMIUM).over(w)),
            "trimmed_mean_savings_for_journeyid_in_detected_country": _guard("journey_id", F.avg(kept).over(w)),
            "median_savings_for_journeyid_country": _guard("journey_id", F.avg(mid).over(w)),
            "mode_cheapest_location_journeyid": _guard("journey_id", mode["l"]),
            "_jc_mode_count": _guard("journey_id", -mode["c"]),
            "_jc_n": _guard("journey_id", n),
        }
    ).withColumn(
        "log_mean_savings_for_journeyid_in_detected_country",
        F.log1p(F.col("mean_savings_for_journeyid_in_detected_country")),
    ).drop("_rn", "_n", "_lc")


RESOLUTION = 64  # value ranges for each factor of e


def rank_summary(
    counts: DataFrame, keys: list[str], value: str, weight: str = "cnt", trim: float = TRIM, resolution: int = RESOLUTION
) -> DataFrame:
    """Exact n, mean, median and trimmed mean of ``value`` per group, for groups of any size.

    ``counts`` holds one row per distinct value of a group and its multiplicity ``weight``;
    it is read twice. Values fall into ranges of a logarithmic scale. The ranges' sizes and sums
    (a small table) tell which ranks each range holds. Ranges wholly inside the kept ranks add
    their sums; only those with a median rank or a trim boundary are ranked value by value. So
    no task sorts a whole group.

    The trimmed mean drops floor(trim x n) values from each end (none below 10
    values); the median averages the two middle values for an even count.
    """
    v, c, n = F.col("_v"), F.col("_c"), F.col("_n")
    lo, hi = F.col("_lo"), F.col("_hi")
    k = trim_count(n, trim)
    middle, next_middle = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    counts = counts.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), F.col(weight).alias("_c"))
    counts = counts.withColumn("_range", F.floor(F.signum(v) * F.log1p(F.abs(v)) * resolution))

    group = Window.partitionBy(*keys)
    running = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_size"), F.sum(v * c).alias("_sum"))
    ranges = ranges.withColumns({"_hi": F.sum("_size").over(running), "_n": F.sum("_size").over(group)})
    ranges = ranges.withColumn("_lo", hi - F.col("_size") + 1)
    ranges = ranges.withColumn("_kept", (lo > k) & (hi <= n - k))
    totals = ranges.groupBy(*keys).agg(
        F.first("_n").alias("n_rows"),
        (F.sum("_sum") / F.first("_n")).alias("mean"),
        F.sum(F.when(F.col("_kept"), F.col("_sum")).otherwise(0.0)).alias("_inner"),
    )

    has_middle = middle.between(lo, hi) | next_middle.between(lo, hi)
    cut = ~F.col("_kept") & (hi > k) & (lo <= n - k)
    ranked = counts.join(ranges.where(has_middle | cut).select(*keys, "_range", "_lo", "_n", "_kept"), [*keys, "_range"])
    running = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_hi", lo - 1 + F.sum("_c").over(running)).withColumn("_lo", hi - c + 1)
    kept = F.greatest(F.lit(0), F.least(hi, n - k) - F.greatest(lo, k + 1) + 1)
    parts = ranked.groupBy(*keys).agg(
        F.sum(F.when(F.col("_kept"), 0.0).otherwise(v * kept)).alias("_outer"),
        F.max(F.when(middle.between(lo, hi), v)).alias("_middle"),
        F.max(F.when(next_middle.between(lo, hi), v)).alias("_next"),
    )
    return totals.join(parts, keys).select(
        *keys,
        "n_rows",
        "mean",
        ((F.col("_middle") + F.col("_next")) / 2).alias("median"),
        ((F.col("_inner") + F.col("_outer")) / (F.col("n_rows") - 2 * trim_count(F.col("n_rows"), trim))).alias("trimmed_mean"),
    )


ROUTE_KEYS = ["batch_id", "journey_route", "detected_country"]


def route_country_modes(df: DataFrame) -> DataFrame:
    """Per (batch_id, journey_route, detected_country): n_rows, mean premium, and the modal
    flight label with its count.

    Only a count and a sum per label are shuffled, however many quotes a route has.
    """
    labels = df.where(F.col("journey_route").isNotNull()).groupBy(*ROUTE_KEYS, LABEL).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(PREMIUM).alias("_n"), F.sum(PREMIUM).alias("_sum")
    )
    best = F.min(F.struct((-F.col("_rows")).alias("count"), F.col(LABEL).alias("label")))
    groups = labels.groupBy(*ROUTE_KEYS).agg(F.sum("_n").alias("n_rows"), F.sum("_sum").alias("_sum"), best.alias("_best"))
    return groups.where("n_rows > 0").select(
        *ROUTE_KEYS, "n_rows", (F.col("_sum") / F.col("n_rows")).alias("mean_savings"),
        F.col("_best.label").alias("mode_label"), (-F.col("_best.count")).alias("mode_count"),
    )


def route_country_stats(df: DataFrame, trim: float = TRIM) -> DataFrame:
    """The columns of :func:`route_country_modes` with the trimmed mean and exact median premium.

    ``df`` is read three times, so pass a stored table.
    """
    values = df.where(F.col("journey_route").isNotNull()).groupBy(*ROUTE_KEYS, PREMIUM).agg(F.count(F.lit(1)).alias("cnt"))
    ranks = rank_summary(values, ROUTE_KEYS, PREMIUM, "cnt", trim).drop("n_rows", "mean")
    return route_country_modes(df).join(ranks, ROUTE_KEYS)
