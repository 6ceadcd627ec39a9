"""Feature tables: per-person customer features for the lifetime-value model, the grocery
reorder training set, and daily revenue with calendar, lag and rolling features."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.functions.dates import elapsed_days, weekday_index
from shopmetrics.functions.numeric import correlation, ratio
from shopmetrics.operators.ranking import column_percentiles, percentile_values
from shopmetrics.session import data_tag, new_run_dir, saved
from shopmetrics.sources.tables import Tables

CUSTOMER_FEATURES = ["Recency", "Frequency", "Monetary", "AvgOrderValue", "AvgReview", "AvgDelivery", "AvgDelay",
                     "AvgPayment", "MaxPayment", "TotalPayment", "FavoriteMonth", "FavoriteDay"]


def _weighted_mode(df: DataFrame, key: str, value: str, weight: str, out: str) -> DataFrame:
    """Per key, the value with the largest total weight (smallest value on ties)."""
    totals = df.groupBy(key, value).agg(F.sum(weight).alias("_w"))
    return totals.groupBy(key).agg(F.min_by(value, F.struct(-F.col("_w"), F.col(value))).alias(out))


def customer_feature_values(t: Tables) -> DataFrame:
    """Unscaled per-person features over buyers x orders x payments x lines (inner) x reviews
    (left), with the fan-out of the join kept in every sum and mean.

    The fan-out is counted, not materialised: each order's payments, lines and reviews are
    aggregated first and the joined row count of an order is payments x lines x max(reviews, 1).
    An order with many lines therefore never multiplies rows in a shuffle.
    """
    pay = t.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("P"), F.sum("payment_value").alias("SP"),
                                             F.max("payment_value").alias("MP"))
    lines = t.lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("L"))
    rev = t.reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("R"), F.sum("review_score").alias("SR"))
    orders = (t.orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
                              "order_estimated_delivery_date")
              .join(t.buyers.select("customer_id", "customer_unique_id"), "customer_id")
              .join(pay, "order_id").join(lines, "order_id").join(rev, "order_id", "left")
              .withColumn("R1", F.greatest(F.coalesce("R", F.lit(0)), F.lit(1)))
              .withColumn("rows", F.col("P") * F.col("L") * F.col("R1"))
              .withColumn("dd", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"))
              .withColumn("dl", elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date"))
              .withColumn("month", F.month("order_purchase_timestamp"))
              .withColumn("wday", weekday_index("order_purchase_timestamp"))
              .transform(saved))
    latest = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    snapshot = F.lit((latest + dt.timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    money = F.col("SP") * F.col("L") * F.col("R1")
    per = orders.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count_distinct("order_id").alias("Frequency"),
        F.sum(money).alias("Monetary"), F.sum("rows").alias("_rows"), F.max("MP").alias("MaxPayment"),
        F.sum(F.coalesce("SR", F.lit(0)) * F.col("P") * F.col("L")).alias("_rs"),
        F.sum(F.coalesce("R", F.lit(0)) * F.col("P") * F.col("L")).alias("_rn"),
        F.sum(F.col("dd") * F.col("rows")).alias("_ds"), F.sum(F.when(F.col("dd").isNotNull(), F.col("rows"))).alias("_dn"),
        F.sum(F.col("dl") * F.col("rows")).alias("_ls"), F.sum(F.when(F.col("dl").isNotNull(), F.col("rows"))).alias("_ln"))
    month = _weighted_mode(orders, "customer_unique_id", "month", "rows", "FavoriteMonth")
    wday = _weighted_mode(orders, "customer_unique_id", "wday", "rows", "FavoriteDay")
    return (per.join(month, "customer_unique_id").join(wday, "customer_unique_id").select(
        "customer_unique_id",
        elapsed_days(F.col("_last"), snapshot).cast("double").alias("Recency"),
        F.col("Frequency").cast("double").alias("Frequency"),
        F.col("Monetary"),
        ratio("Monetary", "Frequency").alias("AvgOrderValue"),
        ratio("_rs", "_rn").alias("AvgReview"),
        ratio("_ds", "_dn").alias("AvgDelivery"),
        ratio("_ls", "_ln").alias("AvgDelay"),
        ratio("Monetary", "_rows").alias("AvgPayment"),
        F.col("MaxPayment"),
        F.col("Monetary").alias("TotalPayment"),
        F.col("FavoriteMonth").cast("double"), F.col("FavoriteDay").cast("double")))


def standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population std per column (std 0 divides by 1); one row of scalars."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return df.select(*[c for c in df.columns if c not in cols],
                     *[((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(c) for c in cols])


def build_customer_features(t: Tables) -> DataFrame:
    """Median-imputed, standardised customer features (not yet written)."""
    values = customer_feature_values(t).transform(saved)
    medians = column_percentiles(values, ["AvgReview", "AvgDelivery", "AvgDelay"], [0.5])
    filled = values.fillna({c: v[0] for c, v in medians.items() if v[0] is not None})
    return standardise(filled, CUSTOMER_FEATURES).select("customer_unique_id", *CUSTOMER_FEATURES)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person features, median-imputed and standardised, written to a new run folder of
    the work folder for the lifetime-value job and read back from there."""
    path = new_run_dir(spark, "tables", f"customer_features-{data_tag(spark, data_dir)}")
    build_customer_features(Tables(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def customer_feature_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of customer features, from one pass over the persons."""
    pairs = list(combinations(CUSTOMER_FEATURES, 2))
    varies = lambda c: F.min(c) < F.max(c)
    figures = customer_features(spark, data_dir).agg(*[
        F.when(varies(a) & varies(b), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation(F.col(a), F.col(b))))).alias(f"{a}|{b}")
        for a, b in pairs])
    return figures.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{a}|{b}").alias("corr")) for a, b in pairs
    ])).alias("pair")).select("pair.*")


CUSTOMER_FEATURES_SQL = """
WITH r AS (
  SELECT b.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, p.payment_value, rv.review_score,
    floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS dd,
    floor(date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400000000.0) AS dl
  FROM shop_buyers b JOIN shop_orders o ON o.customer_id = b.customer_id
  JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id
  JOIN shop_order_lines l ON l.order_id = o.order_id
  LEFT JOIN (SELECT DISTINCT * FROM shop_reviews) rv ON rv.order_id = o.order_id),
m AS (SELECT customer_unique_id, month(ts) AS v, count(*) AS n FROM r GROUP BY 1, 2),
w AS (SELECT customer_unique_id, isodow(ts) - 1 AS v, count(*) AS n FROM r GROUP BY 1, 2),
f AS (
  SELECT customer_unique_id,
    floor(date_diff('microsecond', max(ts), (SELECT max(ts) + INTERVAL 1 DAY FROM r)) / 86400000000.0)::DOUBLE AS Recency,
    count(DISTINCT order_id)::DOUBLE AS Frequency, sum(payment_value) AS Monetary,
    sum(payment_value) / count(DISTINCT order_id) AS AvgOrderValue, avg(review_score) AS AvgReview,
    avg(dd) AS AvgDelivery, avg(dl) AS AvgDelay, avg(payment_value) AS AvgPayment, max(payment_value) AS MaxPayment,
    sum(payment_value) AS TotalPayment,
    (SELECT arg_min(v, (-n, v)) FROM m WHERE m.customer_unique_id = r.customer_unique_id)::DOUBLE AS FavoriteMonth,
    (SELECT arg_min(v, (-n, v)) FROM w WHERE w.customer_unique_id = r.customer_unique_id)::DOUBLE AS FavoriteDay
  FROM r GROUP BY 1),
i AS (SELECT customer_unique_id, Recency, Frequency, Monetary, AvgOrderValue,
        coalesce(AvgReview, (SELECT median(AvgReview) FROM f)) AS AvgReview,
        coalesce(AvgDelivery, (SELECT median(AvgDelivery) FROM f)) AS AvgDelivery,
        coalesce(AvgDelay, (SELECT median(AvgDelay) FROM f)) AS AvgDelay,
        AvgPayment, MaxPayment, TotalPayment, FavoriteMonth, FavoriteDay FROM f)
SELECT customer_unique_id, """ + ", ".join(
    f"({c} - (SELECT avg({c}) FROM i)) / coalesce(nullif((SELECT stddev_pop({c}) FROM i), 0), 1) AS {c}"
    for c in CUSTOMER_FEATURES) + " FROM i"

CUSTOMER_FEATURE_CORR_SQL = f"WITH x AS ({CUSTOMER_FEATURES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS corr FROM x"
    for a, b in combinations(CUSTOMER_FEATURES, 2))

REORDER_COLUMNS = ["u_orders", "u_basket", "u_reorder", "u_days", "p_rows", "p_reorder", "p_cart", "up_rows",
                   "up_first", "up_reorder"]


def build_reorder_dataset(t: Tables) -> DataFrame:
    """One row per prior (user, product) with user, product and pair history features and the
    label from the user's train order."""
    orders = t.basket_orders
    lines = t.basket_lines
    prior = lines.join(orders.where(F.col("eval_set") == "prior"), "order_id").transform(saved)
    users = prior.groupBy("user_id").agg(
        F.max("order_number").cast("int").alias("u_orders"),
        ratio(F.count(F.lit(1)), F.count_distinct("order_id")).alias("u_basket"),
        F.avg("reordered").alias("u_reorder"), F.avg("days_since_prior_order").alias("u_days"))
    products = prior.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("p_rows"), F.avg("reordered").alias("p_reorder"),
        F.avg("add_to_cart_order").alias("p_cart"))
    pairs = prior.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("up_rows"), F.min("order_number").cast("int").alias("up_first"),
        F.avg("reordered").alias("up_reorder"))
    labels = (lines.join(orders.where(F.col("eval_set") == "train").select("order_id", "user_id"), "order_id")
              .groupBy("user_id", "product_id").agg(F.max("reordered").alias("label")))
    rows = (pairs.join(users, "user_id").join(products, "product_id")
            .join(labels, ["user_id", "product_id"], "left")).transform(saved)
    fill_days = None
    if rows.where(F.col("u_days").isNull()).limit(1).count():
        fill_days = percentile_values(rows, "u_days", [0.5])[0]
    out = rows.fillna({"u_days": fill_days}) if fill_days is not None else rows
    return out.select(
        "user_id", "product_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in REORDER_COLUMNS],
        F.coalesce("label", F.lit(0)).cast("int").alias("label")).select(
        "user_id", "product_id", F.col("u_orders").cast("int"), F.col("u_basket").cast("double"),
        F.col("u_reorder").cast("double"), F.col("u_days").cast("double"), F.col("p_rows").cast("bigint"),
        F.col("p_reorder").cast("double"), F.col("p_cart").cast("double"), F.col("up_rows").cast("bigint"),
        F.col("up_first").cast("int"), F.col("up_reorder").cast("double"), "label")


def reorder_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder training set: prior user-product pairs, ten history features, next-order label."""
    return build_reorder_dataset(Tables(spark, data_dir))


REORDER_DATASET_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines),
p AS (SELECT l.*, o.user_id, o.order_number, o.days_since_prior_order FROM l JOIN basket_orders o
      ON o.order_id = l.order_id AND o.eval_set = 'prior'),
u AS (SELECT user_id, max(order_number)::INTEGER AS u_orders, count(*) * 1.0 / count(DISTINCT order_id) AS u_basket,
             avg(reordered) AS u_reorder, avg(days_since_prior_order) AS u_days FROM p GROUP BY 1),
pr AS (SELECT product_id, count(*)::BIGINT AS p_rows, avg(reordered) AS p_reorder, avg(add_to_cart_order) AS p_cart
       FROM p GROUP BY 1),
up AS (SELECT user_id, product_id, count(*)::BIGINT AS up_rows, min(order_number)::INTEGER AS up_first,
              avg(reordered) AS up_reorder FROM p GROUP BY 1, 2),
lb AS (SELECT o.user_id, l.product_id, max(l.reordered) AS label FROM l JOIN basket_orders o
       ON o.order_id = l.order_id AND o.eval_set = 'train' GROUP BY 1, 2),
j AS (SELECT up.user_id, up.product_id, u.u_orders, u.u_basket, u.u_reorder, u.u_days, pr.p_rows, pr.p_reorder,
             pr.p_cart, up.up_rows, up.up_first, up.up_reorder, coalesce(lb.label, 0)::INTEGER AS label
      FROM up JOIN u ON u.user_id = up.user_id JOIN pr ON pr.product_id = up.product_id
      LEFT JOIN lb ON lb.user_id = up.user_id AND lb.product_id = up.product_id)
SELECT user_id, product_id, u_orders, u_basket, u_reorder, coalesce(u_days, (SELECT median(u_days) FROM j)) AS u_days,
       p_rows, p_reorder, p_cart, up_rows, up_first, up_reorder, label FROM j
"""

LAGS = [1, 2, 3, 7, 14, 30]
ROLLS = [7, 14, 30]
DAILY_COLUMNS = (["date", "revenue", "year", "month", "iso_week", "day", "day_of_week", "quarter", "is_weekend"]
                 + [f"lag_{n}" for n in LAGS] + [f"roll_mean_{n}" for n in ROLLS] + [f"roll_std_{n}" for n in ROLLS])


def daily_revenue(t: Tables, how: str = "inner") -> DataFrame:
    """(date, revenue): summed payments per calendar purchase date (orders x payments)."""
    return (t.orders.select("order_id", F.to_date("order_purchase_timestamp").alias("date"))
            .join(t.payments.select("order_id", "payment_value"), "order_id", how)
            .groupBy("date").agg(F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("revenue")))


def with_daily_features(daily: DataFrame) -> DataFrame:
    """Calendar fields, row lags and full-window rolling means / sample std of ``revenue``.

    The series has one row per day, so the row-ordered windows run over a small table."""
    w = Window.orderBy("date")
    out = daily.select(
        "date", "revenue", F.year("date").alias("year"), F.month("date").alias("month"),
        F.weekofyear("date").alias("iso_week"), F.dayofmonth("date").alias("day"),
        F.weekday("date").alias("day_of_week"), F.quarter("date").alias("quarter"),
        (F.weekday("date") >= 5).cast("int").alias("is_weekend"))
    for n in LAGS:
        out = out.withColumn(f"lag_{n}", F.lag("revenue", n).over(w))
    for n in ROLLS:
        frame = w.rowsBetween(-(n - 1), 0)
        full = F.count("revenue").over(frame) == n
        out = out.withColumn(f"roll_mean_{n}", F.when(full, F.avg("revenue").over(frame)))
        out = out.withColumn(f"roll_std_{n}", F.when(full, F.stddev_samp("revenue").over(frame)))
    return out


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with calendar fields, lags and rolling statistics; complete rows only."""
    return with_daily_features(daily_revenue(Tables(spark, data_dir))).dropna("any").select(*DAILY_COLUMNS)


DAILY_FEATURES_SQL = """
WITH d AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS date, sum(p.payment_value) AS revenue
           FROM shop_orders o JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id GROUP BY 1),
f AS (SELECT date, revenue, year(date)::INTEGER AS year, month(date)::INTEGER AS month, weekofyear(date)::INTEGER AS iso_week,
        day(date)::INTEGER AS day, (isodow(date) - 1)::INTEGER AS day_of_week, quarter(date)::INTEGER AS quarter,
        (isodow(date) >= 6)::INTEGER AS is_weekend,
        """ + ", ".join(f"lag(revenue, {n}) OVER (ORDER BY date) AS lag_{n}" for n in LAGS) + """,
        """ + ", ".join(
    f"CASE WHEN count(revenue) OVER (ORDER BY date ROWS {n - 1} PRECEDING) = {n} THEN avg(revenue) OVER (ORDER BY date ROWS {n - 1} PRECEDING) END AS roll_mean_{n}"
    for n in ROLLS) + """,
        """ + ", ".join(
    f"CASE WHEN count(revenue) OVER (ORDER BY date ROWS {n - 1} PRECEDING) = {n} THEN stddev_samp(revenue) OVER (ORDER BY date ROWS {n - 1} PRECEDING) END AS roll_std_{n}"
    for n in ROLLS) + """
      FROM d)
SELECT * FROM f WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in DAILY_COLUMNS)


