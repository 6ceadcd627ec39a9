"""Daily revenue forecasting: a trend + weekly + yearly seasonal regression with an 80%
residual band over 30 future days, simple baselines on the last 20% of days, and a
walk-forward backtest over expanding windows."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.plans.features import daily_features, daily_revenue
from shopmetrics.session import saved
from shopmetrics.sources.tables import Tables

WEEKLY_TERMS, YEARLY_TERMS, HORIZON = 3, 5, 30


def _seasonal_terms(df: DataFrame, origin_date) -> DataFrame:
    t = F.datediff(F.col("date"), F.lit(origin_date)).cast("double")
    out = df.withColumn("t", t)
    names = ["t"]
    for period, terms, tag in ((7.0, WEEKLY_TERMS, "w"), (365.25, YEARLY_TERMS, "y")):
        for k in range(1, terms + 1):
            angle = F.lit(2 * math.pi * k / period) * F.col("t")
            out = out.withColumn(f"{tag}s{k}", F.sin(angle)).withColumn(f"{tag}c{k}", F.cos(angle))
            names += [f"{tag}s{k}", f"{tag}c{k}"]
    return VectorAssembler(inputCols=names, outputCol="features").transform(out)


def sales_forecast_30d(spark: SparkSession, data_dir: str, min_revenue: float = 100.0,
                       coverage: float = 0.8) -> DataFrame:
    """Kept daily revenue (> ``min_revenue``) with fitted values, plus 30 future days; the band
    holds the central ``coverage`` share of training residuals."""
    daily = daily_revenue(Tables(spark, data_dir), how="left").where(F.col("revenue") > min_revenue).transform(saved)
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    train = _seasonal_terms(daily, first)
    model = LinearRegression(featuresCol="features", labelCol="revenue", solver="normal", regParam=0.0).fit(train)
    fitted = model.transform(train)
    lo_q, hi_q = (1 - coverage) / 2, 1 - (1 - coverage) / 2
    q = fitted.agg(F.percentile(F.col("revenue") - F.col("prediction"), F.array(F.lit(lo_q), F.lit(hi_q)))).first()[0]
    lo, hi = min(q[0], 0.0), max(q[1], 0.0)
    future_dates = (daily.agg(F.max("date").alias("last"))
                    .select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", HORIZON))).alias("date"))
                    .withColumn("revenue", F.lit(None).cast("double")))
    future = model.transform(_seasonal_terms(future_dates, first))
    both = fitted.unionByName(future)
    return both.select("date", F.col("prediction").alias("predicted"),
                       (F.col("prediction") + F.lit(lo)).alias("lower_bound"),
                       (F.col("prediction") + F.lit(hi)).alias("upper_bound"), F.col("revenue").alias("actual"))


def model_errors(df: DataFrame, model: str, pred: str) -> DataFrame:
    """One row of errors of column ``pred`` against ``revenue``; ``_test_mean`` holds the mean revenue of all rows."""
    err = F.col(pred) - F.col("revenue")
    return df.agg(
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(F.col("revenue") != 0, F.abs(err) / F.abs(F.col("revenue")))) * 100.0).alias("mape"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum(F.pow(F.col("revenue") - F.col("_test_mean"), 2))))
        .alias("r2")).select(F.lit(model).alias("model"), "mae", "rmse", "mape", "r2")


def forecast_baselines(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """MAE, RMSE, MAPE and R squared of the mean / lag-1 / lag-7 / 7-day-mean baselines on the
    last 20% of the daily feature rows (one row per day: the ordered window is small)."""
    rows = daily_features(spark, data_dir).select("date", "revenue", "lag_1", "lag_7", "roll_mean_7")
    w = Window.orderBy("date")
    pos = rows.withColumn("_pos", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    cut = F.floor(F.col("_n") * F.lit(train_share))
    labelled = pos.withColumn("_train", F.col("_pos") <= cut).transform(saved)
    train_mean = labelled.where("_train").agg(F.avg("revenue")).first()[0]
    test = labelled.where(~F.col("_train")).withColumn("mean", F.lit(train_mean))
    test = test.withColumn("_test_mean", F.avg("revenue").over(Window.partitionBy()))
    out = None
    for model, col in (("mean", "mean"), ("lag_1", "lag_1"), ("lag_7", "lag_7"), ("roll_mean_7", "roll_mean_7")):
        part = model_errors(test, model, col)
        out = part if out is None else out.unionByName(part)
    return out


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = HORIZON, first_share: float = 0.5) -> DataFrame:
    """Walk-forward backtest: origins every ``horizon`` days from the middle of the series;
    each origin trains on all earlier days and forecasts the next ``horizon`` days with the
    mean, naive (last value), seasonal naive (same weekday last week) and linear-trend models.
    Rows and origins are matched by equi-joins on an origin index, not a range join."""
    daily = daily_revenue(Tables(spark, data_dir))
    pos = daily.withColumn("pos", F.row_number().over(Window.orderBy("date")) - 1).transform(saved)
    n = pos.count()
    start = max(int(n * first_share), 8)
    origins = list(range(start, n, horizon))
    if not origins:
        return spark.createDataFrame([], "model string, origin date, test_days bigint, mae double, rmse double, mape double")
    count = len(origins)
    first_origin = F.greatest(F.lit(0), F.ceil((F.col("pos") + 1 - F.lit(start)) / F.lit(horizon)).cast("int"))
    train = pos.where(F.col("pos") < F.lit(origins[-1])).select(
        "pos", "revenue", F.explode(F.sequence(first_origin, F.lit(count - 1))).alias("oi"))
    fits = train.groupBy("oi").agg(
        F.avg("revenue").alias("m_mean"), F.max_by("revenue", "pos").alias("m_naive"),
        F.regr_slope("revenue", "pos").alias("slope"), F.regr_intercept("revenue", "pos").alias("icpt"))
    test = (pos.where(F.col("pos") >= F.lit(start))
            .withColumn("oi", F.floor((F.col("pos") - F.lit(start)) / F.lit(horizon)).cast("int"))
            .withColumn("o_pos", F.lit(start) + F.col("oi") * F.lit(horizon)))
    # Seasonal naive: the value 7 * ceil(steps / 7) rows back, always inside the training rows.
    steps = F.col("pos") - F.col("o_pos") + 1
    test = test.withColumn("season_pos", F.col("pos") - F.lit(7) * F.ceil(steps / F.lit(7)))
    season = pos.select(F.col("pos").alias("season_pos"), F.col("revenue").alias("m_season"))
    joined = (test.join(fits, "oi").join(season, "season_pos", "left")
              .withColumn("m_trend", F.col("icpt") + F.col("slope") * F.col("pos")))
    origin_dates = pos.select(F.col("pos").alias("o_pos"), F.col("date").alias("origin"))
    joined = joined.join(origin_dates, "o_pos")
    long = joined.select("origin", "revenue", F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(col).alias("pred"))
        for name, col in (("mean", "m_mean"), ("naive", "m_naive"), ("seasonal_naive", "m_season"),
                          ("linear_trend", "m_trend"))])).alias("m")).select("origin", "revenue", "m.model", "m.pred")
    err = F.col("pred") - F.col("revenue")
    return long.groupBy("model", "origin").agg(
        F.count(F.lit(1)).alias("test_days"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(F.col("revenue") != 0, F.abs(err) / F.abs(F.col("revenue")))) * 100.0).alias("mape"))


FORECAST_BASELINES_SQL = """
WITH d AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS date, sum(p.payment_value) AS revenue
           FROM shop_orders o JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id GROUP BY 1),
f AS (SELECT date, revenue, lag(revenue, 1) OVER w AS lag_1, lag(revenue, 2) OVER w AS lag_2, lag(revenue, 3) OVER w AS lag_3,
        lag(revenue, 7) OVER w AS lag_7, lag(revenue, 14) OVER w AS lag_14, lag(revenue, 30) OVER w AS lag_30,
        CASE WHEN count(*) OVER (w ROWS 6 PRECEDING) = 7 THEN avg(revenue) OVER (w ROWS 6 PRECEDING) END AS roll_mean_7,
        CASE WHEN count(*) OVER (w ROWS 29 PRECEDING) = 30 THEN 1 END AS full30
      FROM d WINDOW w AS (ORDER BY date)),
c AS (SELECT *, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS n FROM f
      WHERE lag_30 IS NOT NULL AND full30 IS NOT NULL),
tr AS (SELECT avg(revenue) AS m FROM c WHERE pos <= floor(n * 0.8)),
te AS (SELECT c.*, tr.m AS mean, avg(revenue) OVER () AS tm FROM c, tr WHERE pos > floor(n * 0.8)),
l AS (SELECT 'mean' AS model, revenue, mean AS pred, tm FROM te UNION ALL SELECT 'lag_1', revenue, lag_1, tm FROM te
      UNION ALL SELECT 'lag_7', revenue, lag_7, tm FROM te UNION ALL SELECT 'roll_mean_7', revenue, roll_mean_7, tm FROM te)
SELECT model, avg(abs(pred - revenue)) AS mae, sqrt(avg((pred - revenue) ^ 2)) AS rmse,
       avg(CASE WHEN revenue <> 0 THEN abs(pred - revenue) / abs(revenue) END) * 100 AS mape,
       1 - sum((pred - revenue) ^ 2) / sum((revenue - tm) ^ 2) AS r2
FROM l GROUP BY 1
"""
