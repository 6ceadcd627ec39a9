"""Daily revenue per product category, learned as one panel and tested walk-forward.

All categories share one boosted-tree model on calendar fields and on each category's own past. The series are gapless:
a day without lines has revenue 0, as have the days before the first one. Features of a day use earlier days only, and each tested
day is predicted by a model that was fitted on earlier days only, refitted every four weeks.

The panel has one row per category and day, so it is small whatever the number of orders.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.plans.common import english_lines
from shopmetrics.plans.features import LAGS, ROLLS
from shopmetrics.plans.forecast import model_errors
from shopmetrics.session import data_tag, latest_run_dir, new_run_dir, saved
from shopmetrics.sources.tables import Tables

REFIT_DAYS = 28
CALENDAR = ["month", "day", "day_of_week", "iso_week", "is_weekend", "days_since_start"]
FEATURES = (CALENDAR + [f"lag_{n}" for n in LAGS] + [f"mean_{n}" for n in ROLLS] + [f"std_{n}" for n in ROLLS])


def category_days(t: Tables) -> DataFrame:
    """Revenue per English category on every day from the first to the last purchase date with lines."""
    sold = (english_lines(t).select("order_id", "category", "price")
            .join(t.orders.select("order_id", F.to_date("order_purchase_timestamp").alias("date")), "order_id")
            .groupBy("category", "date").agg(F.sum("price").alias("revenue"))).transform(saved)
    first, last = sold.agg(F.min("date"), F.max("date")).first()
    every_day = sold.select("category").distinct().withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return every_day.join(sold, ["category", "date"], "left").fillna(0.0, ["revenue"]) if first else sold


def with_past(days: DataFrame) -> DataFrame:
    """Adds calendar fields and the past of each category: revenue of single earlier days, and mean and standard deviation of
    the days before."""
    series = Window.partitionBy("category").orderBy("date")
    out = days.select(
        "category", "date", "revenue", F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.weekday("date").alias("day_of_week"), F.weekofyear("date").alias("iso_week"),
        (F.weekday("date") >= 5).cast("int").alias("is_weekend"), F.row_number().over(series).alias("days_since_start"))
    for n in LAGS:
        out = out.withColumn(f"lag_{n}", F.lag("revenue", n, 0.0).over(series))
    for n in ROLLS:
        before = series.rowsBetween(-n, -1)
        total = F.coalesce(F.sum("revenue").over(before), F.lit(0.0))
        squares = F.coalesce(F.sum(F.col("revenue") * F.col("revenue")).over(before), F.lit(0.0))
        out = out.withColumn(f"mean_{n}", total / n).withColumn(
            f"std_{n}", F.sqrt(F.greatest((squares - total * total / n) / (n - 1), F.lit(0.0))))
    return out


def walk_forward(days: DataFrame, train_share: float = 0.8, rounds: int = 20) -> tuple[DataFrame, GBTRegressionModel | None]:
    """category, date, actual, naive, predicted for every day after the first ``train_share`` of all days, and the last
    model fitted. ``days`` are those of category_days. Predictions are never negative; a day without any earlier one is
    predicted as the day before it, like all days when there is nothing to learn from."""
    # Placed and sorted by category and date, so that later days never change how earlier ones are learnt.
    panel = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_past(days)).select(
        "category", "date", "revenue", F.col("lag_1").alias("naive"), "days_since_start", "features").repartition(
        8, "category").sortWithinPartitions("category", "date").transform(saved)
    count = panel.agg(F.max("days_since_start")).first()[0] or 0
    learnt = int(count * train_share)
    starts = range(learnt, count, REFIT_DAYS)  # each model learns from the days up to its start
    booster = GBTRegressor(featuresCol="features", labelCol="revenue", maxIter=rounds, maxDepth=5, stepSize=0.2, seed=42)

    def fit(start: int) -> GBTRegressionModel | None:
        return booster.fit(panel.where(F.col("days_since_start") <= start)) if start else None

    with ThreadPoolExecutor(max_workers=4) as pool:  # small fits, which share the cluster
        models = list(pool.map(fit, starts))
    out = None
    for start, model in zip(starts, models):
        tested = panel.where(F.col("days_since_start").between(start + 1, start + REFIT_DAYS))
        scored = model.transform(tested) if model else tested.withColumn("prediction", F.col("naive"))
        part = scored.select("category", "date", F.col("revenue").alias("actual"), "naive",
                             F.greatest("prediction", F.lit(0.0)).alias("predicted"))
        out = part if out is None else out.unionAll(part)
    empty = panel.select("category", "date", F.col("revenue").alias("actual"), "naive", F.col("naive").alias("predicted"))
    return (empty if out is None else out), (models[-1] if models else None)


def train_revenue_model(spark: SparkSession, data_dir: str) -> str:
    """Tests the model, and saves its predictions, errors, ranked feature importances and last fit in a new folder."""
    predictions, model = walk_forward(category_days(Tables(spark, data_dir)))
    out = new_run_dir(spark, "models", f"category_revenue-{data_tag(spark, data_dir)}")
    predictions.write.parquet(os.path.join(out, "predictions"))
    tested = spark.read.parquet(os.path.join(out, "predictions")).withColumn("revenue", F.col("actual"))
    mean = tested.agg(F.avg("revenue")).first()[0]
    tested = tested.withColumn("_test_mean", F.lit(mean).cast("double"))
    errors = model_errors(tested, "boosted_trees", "predicted").unionAll(model_errors(tested, "naive", "naive"))
    shares = model.featureImportances.toArray().tolist() if model else [0.0] * len(FEATURES)
    ranked = sorted(zip(FEATURES, shares), key=lambda f: (-f[1], f[0]))
    if model:
        model.write().save(os.path.join(out, "last_model"))
    spark.createDataFrame([(k, name, share) for k, (name, share) in enumerate(ranked, 1)],
                          "rank int, feature string, importance double").write.parquet(os.path.join(out, "importances"))
    errors.write.parquet(os.path.join(out, "errors"))  # written last: marks the run complete
    return out


def _saved_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = latest_run_dir(spark, "models", f"category_revenue-{data_tag(spark, data_dir)}", marker="errors/_SUCCESS")
    return spark.read.parquet(os.path.join(run or train_revenue_model(spark, data_dir), name))


def category_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual revenue of every category on each tested day, beside that of the day before."""
    return spark.read.parquet(os.path.join(train_revenue_model(spark, data_dir), "predictions"))


def category_revenue_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, MAPE and R squared of the saved revenue model and of the naive forecast; trains one if none is saved."""
    return _saved_table(spark, data_dir, "errors")


def category_revenue_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features the saved revenue model relies on, ranked; trains one if none is saved."""
    return _saved_table(spark, data_dir, "importances")
