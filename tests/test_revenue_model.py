"""The panel model of daily category revenue: gapless series, no look-ahead, better than the day before."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import revenue_model

START = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def days(spark):
    """Made-up series of two categories with a weekly pattern and noise."""
    rng = random.Random(5)
    rows = [(c, START + dt.timedelta(days=d), (50.0 if d % 7 < 5 else 200.0) * (c == "a") + rng.uniform(0, 90))
            for c in "ab" for d in range(150)]
    return spark.createDataFrame(rows, "category string, date date, revenue double")


def test_later_days_never_change_earlier_predictions(days):
    changed_from = F.lit(START + dt.timedelta(days=135))
    before, model = revenue_model.walk_forward(days, rounds=5)
    after, _ = revenue_model.walk_forward(
        days.withColumn("revenue", F.when(F.col("date") >= changed_from, 9999.0).otherwise(F.col("revenue"))), rounds=5)
    kept = [sorted(map(tuple, p.where(F.col("date") <= changed_from).select("category", "date", "naive", "predicted").collect()))
            for p in (before, after)]
    assert len(kept[0]) == 2 * 16 and kept[0] == kept[1]
    assert before.count() == 2 * 30 and model.getNumTrees == 5


def test_model_beats_the_day_before(days):
    rows = revenue_model.walk_forward(days)[0].collect()
    squared = {name: sum((r[name] - r.actual) ** 2 for r in rows) for name in ("predicted", "naive")}
    assert squared["predicted"] < 0.7 * squared["naive"]


def test_history_is_that_of_earlier_days(days):
    rows = {(r.category, r.date): r for r in revenue_model.with_past(days).collect()}
    row = rows["a", START + dt.timedelta(days=40)]
    past = [rows["a", START + dt.timedelta(days=40 - n)].revenue for n in range(1, 31)]
    assert (row.lag_1, row.lag_30) == (past[0], past[29])
    assert row.mean_7 == pytest.approx(sum(past[:7]) / 7)
    mean = sum(past) / 30
    assert row.std_30 == pytest.approx((sum((p - mean) ** 2 for p in past) / 29) ** 0.5)
    assert rows["b", START].lag_1 == 0 and rows["b", START].mean_7 == 0


def test_no_days_and_one_day(spark, days):
    assert revenue_model.walk_forward(days.limit(0))[0].collect() == []
    one = revenue_model.walk_forward(days.where((F.col("date") == F.lit(START)) & (F.col("category") == "a")))[0].collect()
    assert [(r.naive, r.predicted) for r in one] == [(0.0, 0.0)]


def test_saved_run_over_the_tables(spark, sf001, duck):
    rows = revenue_model.category_revenue_model(spark, sf001)
    expected = duck.execute("""
        WITH r AS (SELECT c.product_category_name_english AS category, CAST(o.order_purchase_timestamp AS DATE) AS date, l.price
                   FROM shop_order_lines l JOIN shop_orders o USING (order_id) JOIN shop_products USING (product_id)
                   JOIN category_names c USING (product_category_name)),
        d AS (SELECT min(date) AS a, max(date) - min(date) + 1 AS n FROM r)
        SELECT count(DISTINCT category) * (max(n) - floor(0.8 * max(n))), sum(price) FILTER (date >= a + CAST(floor(0.8 * n) AS INT))
        FROM r, d""").fetchone()
    assert (rows.count(), rows.agg(F.sum("actual")).first()[0]) == pytest.approx(expected)
    errors = {r.model: r for r in revenue_model.category_revenue_errors(spark, sf001).collect()}
    assert errors["boosted_trees"].rmse < errors["naive"].rmse
    importances = revenue_model.category_revenue_importances(spark, sf001).orderBy("rank").collect()
    assert len(importances) == len(revenue_model.FEATURES) and sum(r.importance for r in importances) == pytest.approx(1)
