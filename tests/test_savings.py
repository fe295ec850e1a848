"""Price statistics: hand-computed cases and laws."""

from pyspark.sql import functions as F

from farelens import SENTINEL
from farelens.operators import savings as S


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "batch_id string, _jkey string, flight_id string, journey_id string, detected_country string, price_in_usd double")


def test_flight_stats_premiums_and_scores(spark):
    q = _quotes(spark, [("B", "j", "f", "j", c, p) for c, p in [("a", 100.0), ("b", 110.0), ("c", 150.0)]])
    out = {r["detected_country"]: r for r in S.add_flight_stats(q).collect()}
    assert [round(out[c][S.PREMIUM], 9) for c in "abc"] == [0.0, 10.0, 50.0]
    assert [round(out[c]["rel_price_score_flightid"], 9) for c in "abc"] == [0.0, 0.2, 1.0]
    same = _quotes(spark, [("B", "j", "g", "j", c, 100.0) for c in "ab"])
    assert all(r["rel_price_score_flightid"] is None for r in S.add_flight_stats(same).collect())


def test_cheapest_flight_threshold(spark):
    rows = [("B", "j", "f1", "j", "b", 200.0), ("B", "j", "f1", "j", "a", 202.0),
            ("B", "j", "f2", "j", "b", 200.0), ("B", "j", "f2", "j", "a", 203.0),
            ("B", "j", "f3", "j", "z", 100.0), ("B", "j", "f3", "j", "y", 100.0), ("B", "j", "f3", "j", "x", 300.0)]
    out = S.add_cheapest_flight(S.add_flight_stats(_quotes(spark, rows)))
    got = {r["flight_id"]: r[S.LABEL] for r in out.collect()}
    assert got == {"f1": SENTINEL, "f2": "b", "f3": "y"}


def test_rank_summary_examples(spark):
    def summary(values):
        df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
        counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt"))
        return S.rank_summary(counts, ["g"], "v", "cnt").first()

    r = summary(list(range(9)) + [100])
    assert round(r["mean"], 9) == 13.6
    assert round(r["trimmed_mean"], 9) == 4.5
    assert round(r["median"], 9) == 4.5
    r = summary([1, 2, 4, 9])
    assert round(r["trimmed_mean"], 9) == 4.0
    assert round(r["median"], 9) == 3.0
    # Repeated values: ranks span several rows.
    r = summary([5, 5, 5, 1, 9, 9, 9, 9, 9, 9, 9, 2])
    assert r["n_rows"] == 12 and round(r["median"], 9) == 9.0


def test_journey_country_window_matches_rank_summary(spark):
    prem = [0, 1, 2, 3, 4, 5, 6, 7, 8, 100, 100]
    rows = [("B", "j", f"f{i}", "j", "c", 100.0 + p) for i, p in enumerate(prem)]
    q = spark.createDataFrame(rows, "batch_id string, _jkey string, flight_id string, journey_id string, detected_country string, price_in_usd double")
    # One quote per flight, so every premium is 0; use the price as the premium directly.
    q = q.withColumn(S.PREMIUM, F.col("price_in_usd") - 100.0).withColumn(S.LABEL, F.lit("x"))
    r = S.add_journey_country_savings(q).first()
    assert round(r["trimmed_mean_savings_for_journeyid_in_detected_country"], 9) == round(sum(sorted(prem)[1:-1]) / 9, 9)
    assert r["median_savings_for_journeyid_country"] == 5.0


def test_mode_ties_go_to_smallest_label(spark):
    labels = ["b", "a", "b", "a", "c"]
    rows = [("B", "r", "x", lab, float(i)) for i, lab in enumerate(labels)]
    q = spark.createDataFrame(rows, f"batch_id string, journey_route string, detected_country string, {S.LABEL} string, {S.PREMIUM} double")
    r = S.route_country_stats(q).first()
    assert (r["mode_label"], r["mode_count"], r["n_rows"]) == ("a", 2, 5)


def test_rank_summary_matches_brute_force_with_wide_and_narrow_ranges(spark):
    """Made-up groups: one large with many repeats, a small one and one below 10 rows."""
    import random
    import statistics

    rnd = random.Random(7)
    groups = {
        "big": [float(rnd.randint(0, 300)) for _ in range(5000)] + [1000.0] * 50,
        "mid": [rnd.random() * 10 for _ in range(57)],
        "tiny": [3.0, 1.0, 2.0],
        "signed": [rnd.gauss(0, 5) for _ in range(400)],
    }
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    for resolution in (1, 64):
        counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt"))
        got = {r["g"]: r for r in S.rank_summary(counts, ["g"], "v", "cnt", resolution=resolution).collect()}
        for g, vals in groups.items():
            xs = sorted(vals)
            n = len(xs)
            k = int(0.1 * n) if n >= 10 else 0
            kept = xs[k:n - k]
            assert got[g]["n_rows"] == n
            assert abs(got[g]["median"] - statistics.median(xs)) < 1e-9
            assert abs(got[g]["trimmed_mean"] - sum(kept) / len(kept)) < 1e-9
            assert abs(got[g]["mean"] - sum(xs) / n) < 1e-9
