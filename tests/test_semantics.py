"""Hand-made edge cases for the semantics the analyses depend on (floored days, null keys,
quantile ties, right-closed bins, rolling windows, scaling, modes, rounding, weekdays,
late deliveries, ranking ties, blank charges, first non-null values, splits)."""

import datetime as dt
import math

from pyspark.sql import functions as F


from shopmetrics.functions.dates import elapsed_days, weekday_index, weekday_name
from shopmetrics.functions.numeric import round_even
from shopmetrics.operators import frames
from shopmetrics.operators.ranking import exact_percentiles, global_rank, grouped_percentiles, top_k
from shopmetrics.plans.features import with_daily_features


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_elapsed_days_floor(spark):
    rows = [("early", ts("2024-01-10 12:00:00"), ts("2024-01-10 00:00:00")),
            ("late3h", ts("2024-01-10 00:00:00"), ts("2024-01-10 03:00:00")),
            ("exact", ts("2024-01-10 00:00:00"), ts("2024-01-10 00:00:00")),
            ("null", ts("2024-01-10 00:00:00"), None)]
    schema = "k string, a timestamp_ntz, b timestamp_ntz"
    got = {r["k"]: r["d"] for r in spark.createDataFrame(rows, schema).select("k", elapsed_days("a", "b").alias("d")).collect()}
    assert got == {"early": -1, "late3h": 0, "exact": 0, "null": None}


def test_quantile_bins_share_ties(spark):
    vals = [1.0] * 8 + [float(x) for x in range(2, 14)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = frames.qcut_labels(df, "x", 5).groupBy("x").agg(F.countDistinct("bin").alias("k")).collect()
    assert all(r["k"] == 1 for r in out)  # equal values never split across bins
    const = spark.createDataFrame([(3.0,)] * 5, "x double")
    assert {r["bin"] for r in frames.qcut_labels(const, "x", 5).collect()} == {1}


def test_exact_percentiles_match_linear_interpolation(spark):
    vals = [5.0, 1.0, 1.0, 2.0, 9.0, 7.0, 3.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    row = exact_percentiles(df, "x", [0.0, 0.25, 0.5, 0.9, 1.0]).first()
    xs = sorted(v for v in vals if v is not None)

    def linear(p):
        h = (len(xs) - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        return xs[lo] + (h - lo) * (xs[hi] - xs[lo])
    for i, p in enumerate([0.0, 0.25, 0.5, 0.9, 1.0]):
        assert abs(row[f"p{i}"] - linear(p)) < 1e-12
    grouped = {r["g"]: r["p0"] for r in grouped_percentiles(
        spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0), ("b", 20.0), ("b", 30.0)], "g string, v double"),
        "g", "v", [0.5]).collect()}
    assert grouped == {"a": 2.0, "b": 20.0}


def test_global_rank_and_top_k_ties(spark):
    df = spark.createDataFrame([(i % 3, f"id{i:03d}") for i in range(50)], "f int, id string")
    ranked = global_rank(df, ["f", "id"], out="pos", total="n").orderBy("pos").collect()
    assert [r["pos"] for r in ranked] == list(range(1, 51))
    assert [(r["f"], r["id"]) for r in ranked] == sorted((i % 3, f"id{i:03d}") for i in range(50))
    top = top_k(df, 3, [F.desc("f"), F.asc("id")]).orderBy("rank").collect()
    assert [r["id"] for r in top] == ["id002", "id005", "id008"]


def test_histogram_right_closed_with_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (6.0,), (6.5,), (72.0,), (80.0,)], "t double")
    h = frames.histogram(spark, df, "t", 0, 6, 12).orderBy("bin_left").collect()
    assert len(h) == 12
    assert h[0]["count"] == 1 and h[1]["count"] == 1 and h[11]["count"] == 1 and sum(r["count"] for r in h) == 3


def test_rolling_needs_full_window_and_lags_are_rows(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(40) if i not in (5, 6)]
    out = with_daily_features(spark.createDataFrame(days, "date date, revenue double")).orderBy("date").collect()
    assert out[5]["roll_mean_7"] is None and out[6]["roll_mean_7"] is not None
    assert out[10]["lag_1"] == out[9]["revenue"]  # one row back, across the missing dates
    assert abs(out[6]["roll_std_7"] - math.sqrt(sum((x - sum(r["revenue"] for r in out[:7]) / 7) ** 2
                                                   for x in (r["revenue"] for r in out[:7])) / 6)) < 1e-9


def test_scaling_constant_and_population_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, c double")
    mm = frames.minmax_scale(df, ["a", "c"]).collect()
    assert [r["c"] for r in mm] == [0.0, 0.0, 0.0]
    z = frames.zscore(df, ["a"]).collect()
    std = math.sqrt(sum((x - 7 / 3) ** 2 for x in (1, 2, 4)) / 3)
    assert abs(z[0]["a"] - (1 - 7 / 3) / std) < 1e-12


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([("g", 3), ("g", 1), ("g", 3), ("g", 1), ("h", 7)], "k string, v int")
    got = {r["k"]: r["mode"] for r in frames.mode_per_group(df, "k", "v").collect()}
    assert got == {"g": 1, "h": 7}


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (-2.5,)], "x double")
    assert [r["r"] for r in df.select(round_even("x", 2).alias("r")).collect()] == [0.12, 2.5, -2.5]
    assert [r["r"] for r in df.select(round_even("x", 0).alias("r")).collect()] == [0.0, 2.0, -2.0]


def test_weekday_monday_zero_and_iso_week(spark):
    df = spark.createDataFrame([(ts("2024-12-30 10:00:00"),), (ts("2024-12-29 10:00:00"),)], "t timestamp_ntz")
    rows = df.select(weekday_index("t").alias("i"), weekday_name("t").alias("n"),
                     F.weekofyear("t").alias("w")).collect()
    assert (rows[0]["i"], rows[0]["n"], rows[0]["w"]) == (0, "Monday", 1)
    assert (rows[1]["i"], rows[1]["n"]) == (6, "Sunday")


def test_null_delay_counts_late(spark):
    df = spark.createDataFrame([(-1,), (0,), (2,), (None,)], "d int")
    status = F.when(F.col("d") <= 0, "On Time / Early").otherwise("Late")
    assert [r["s"] for r in df.select(status.alias("s")).collect()] == ["On Time / Early", "On Time / Early", "Late", "Late"]


def test_first_non_null_and_latest(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, "x"), ("a", 3, "y"), ("b", 1, None)], "k string, o int, v string")
    got = {r["k"]: r["v"] for r in frames.first_non_null(df, "k", "v", "o").collect()}
    assert got == {"a": "x"}
    latest = {r["k"]: r["o"] for r in frames.latest_per_entity(df, "k", ["o"]).collect()}
    assert latest == {"a": 3, "b": 1}


def test_splits_are_disjoint_complete_and_exact(spark):
    df = spark.createDataFrame([(f"c{i}", int(i % 4 == 0)) for i in range(103)], "id string, y int")
    s = frames.stratified_split(df, "y", "id").toPandas()
    assert len(s) == 103 and s.id.is_unique
    for label, grp in s.groupby("y"):
        assert (grp.split == "train").sum() == math.floor(len(grp) * 0.8)
    h = frames.hash_split(df, "id").toPandas()
    again = frames.hash_split(df, "id").toPandas()
    assert (h.sort_values("id").split.values == again.sort_values("id").split.values).all()


def test_systematic_sample_and_rollup(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 251)], "v int")
    picked = sorted(r["v"] for r in frames.systematic_sample(df, ["v"], 100).collect())
    assert picked == list(range(1, 251, 2))
    sales = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.0), ("d", 1.0)], "k string, v double")
    got = {r["k"]: r["v"] for r in frames.rollup_others(sales, "k", ["a"], "v").collect()}
    assert got == {"a": 5.0, "Others": 5.0}


def test_value_counts_pivot_regression_describe(spark):
    df = spark.createDataFrame([("x", 1, 1.0, 2.0), ("x", 2, 2.0, 4.0), ("y", 1, 3.0, 6.0), ("y", None, 4.0, 8.0)],
                               "k string, c int, a double, b double")
    vc = frames.value_counts(df, "c", normalize=True).collect()
    assert [(r["c"], r["count"]) for r in vc] == [(1, 2), (2, 1)] and abs(sum(r["share"] for r in vc) - 100) < 1e-9
    pv = {r["k"]: (r["1"], r["2"]) for r in frames.pivot_counts(df.where("c IS NOT NULL"), "k", "c", [1, 2]).collect()}
    assert pv == {"x": (1, 1), "y": (1, 0)}
    line = frames.regression_line(df, "a", "b").first()
    assert abs(line["slope"] - 2) < 1e-12 and abs(line["intercept"]) < 1e-12 and abs(line["r2"] - 1) < 1e-12
    d = frames.describe(df, ["a"]).first()
    assert d["count"] == 4 and d["median"] == 2.5 and d["p25"] == 1.75
    tiers = spark.createDataFrame([(0.7,), (0.5,), (0.1,)], "r double").select(
        frames.tier("r", [(0.6, "High"), (0.4, "Medium")], "Low").alias("t")).collect()
    assert [r["t"] for r in tiers] == ["High", "Medium", "Low"]



def test_marts_publish_lookup_and_versions(spark, tmp_path):
    from shopmetrics.sources import marts
    root = str(tmp_path / "marts")
    df = spark.createDataFrame([(f"p{i % 7}", i) for i in range(40)], "person string, v int")
    first = marts.new_run_id()
    assert marts.publish(df, root, "history", first, layout_key="person") == 40
    assert marts.published_versions(spark, root, "history") == [first]
    rows = marts.lookup(spark, root, "history", "person", "p3", order_by=["v"], limit=2).collect()
    assert [r["v"] for r in rows] == [3, 10]
    keys = spark.createDataFrame([("p1",), ("p2",)], "person string")
    assert marts.lookup_many(spark, root, "history", keys, "person").count() == 12
    second = marts.new_run_id()
    marts.publish(df.where("v < 5"), root, "history", second)
    assert marts.read_mart(spark, root, "history").count() == 5 and second > first


def test_csv_reader_and_lenient_timestamps(spark, tmp_path):
    from shopmetrics.sources.tables import lenient_timestamp, read_csv_table
    path = tmp_path / "cats.csv"
    # Made-up category names.
    path.write_text("product_category_name,product_category_name_english\nalpha,Alpha\nbeta,Beta\n")
    assert read_csv_table(spark, str(path), "category_names").count() == 2
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("not a time",)], "t string")
    got = [r["x"] for r in df.select(lenient_timestamp("t").alias("x")).collect()]
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, 5) and got[1] is None
