"""Delivery performance: time buckets, delay versus rating, item-level delivery statistics by
state / seller / review score / category, correlations and a seller delivery score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.plans.common import DELIVERY_ROWS_SQL, delivery_rows, with_order_days
from shopmetrics.functions.numeric import correlation
from shopmetrics.sources.tables import Tables

# Delivery-time buckets: label and inclusive upper bound in days (the last has none).
DELIVERY_BUCKETS = [("0-5 days", 5), ("6-10 days", 10), ("11-15 days", 15), ("16-20 days", 20),
                    ("21-25 days", 25), ("26-30 days", 30), ("31-45 days", 45), ("45+ days", None)]


def _bucket_columns(days: str):
    label, order = None, None
    for i, (name, upper) in enumerate(DELIVERY_BUCKETS, start=1):
        if upper is None:
            label, order = label.otherwise(name), order.otherwise(i)
        elif label is None:
            label, order = F.when(F.col(days) <= upper, name), F.when(F.col(days) <= upper, i)
        else:
            label, order = label.when(F.col(days) <= upper, name), order.when(F.col(days) <= upper, i)
    return label, order


def delivery_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a delivered date per delivery-time bucket (negatives fall in the first)."""
    t = Tables(spark, data_dir)
    label, order = _bucket_columns("delivery_days")
    return (with_order_days(t.orders).where(F.col("order_delivered_customer_date").isNotNull())
            .groupBy(label.alias("days_bucket"), order.cast("int").alias("bucket_order"))
            .agg(F.count(F.lit(1)).alias("order_count")))


DELIVERY_BUCKETS_SQL = """
WITH d AS (SELECT floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS x
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL)
SELECT CASE WHEN x <= 5 THEN '0-5 days' WHEN x <= 10 THEN '6-10 days' WHEN x <= 15 THEN '11-15 days'
            WHEN x <= 20 THEN '16-20 days' WHEN x <= 25 THEN '21-25 days' WHEN x <= 30 THEN '26-30 days'
            WHEN x <= 45 THEN '31-45 days' ELSE '45+ days' END AS days_bucket,
       (CASE WHEN x <= 5 THEN 1 WHEN x <= 10 THEN 2 WHEN x <= 15 THEN 3 WHEN x <= 20 THEN 4 WHEN x <= 25 THEN 5
             WHEN x <= 30 THEN 6 WHEN x <= 45 THEN 7 ELSE 8 END)::INTEGER AS bucket_order,
       count(*)::BIGINT AS order_count
FROM d GROUP BY 1, 2
"""


def rating_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score and distinct orders per whole day of delay, 1..45."""
    t = Tables(spark, data_dir)
    return (with_order_days(t.orders).where(F.col("delay_days").between(1, 45))
            .select("order_id", "delay_days")
            .join(t.reviews.select("order_id", "review_score"), "order_id")
            .groupBy("delay_days")
            .agg(F.avg("review_score").alias("avg_review_score"), F.count_distinct("order_id").alias("order_count")))


RATING_VS_DELAY_SQL = """
WITH d AS (SELECT order_id, floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0) AS delay_days FROM shop_orders)
SELECT d.delay_days::INTEGER AS delay_days, avg(r.review_score) AS avg_review_score, count(DISTINCT d.order_id)::BIGINT AS order_count
FROM d JOIN (SELECT DISTINCT * FROM shop_reviews) r ON r.order_id = d.order_id
WHERE d.delay_days BETWEEN 1 AND 45 GROUP BY 1
"""


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of delivery days over item-level rows.

    Delivery days take few distinct values, so the exact percentile's value->count map is small.
    """
    d = delivery_rows(Tables(spark, data_dir)).where(F.col("delivery_days").isNotNull())
    q = F.percentile("delivery_days", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return d.agg(F.count(F.lit(1)).alias("rows"), F.avg("delivery_days").alias("mean"),
                 F.stddev_samp("delivery_days").alias("std"), F.min("delivery_days").alias("min"),
                 q.alias("q"), F.max("delivery_days").alias("max")).select(
        "rows", "mean", "std", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("p75"), "max")


DELIVERY_SUMMARY_SQL = "WITH " + DELIVERY_ROWS_SQL + """
SELECT count(*)::BIGINT AS rows, avg(delivery_days) AS mean, stddev_samp(delivery_days) AS std,
       min(delivery_days)::INTEGER AS min, quantile_cont(delivery_days, 0.25) AS p25,
       quantile_cont(delivery_days, 0.5) AS median, quantile_cont(delivery_days, 0.75) AS p75,
       max(delivery_days)::INTEGER AS max
FROM drows WHERE delivery_days IS NOT NULL
"""


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time (delay <= 0) versus late rows; a missing delay counts as late."""
    d = delivery_rows(Tables(spark, data_dir))
    status = F.when(F.col("delay_days") <= 0, "On Time / Early").otherwise("Late")
    counts = d.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))
    # At most two rows: the global window is over the aggregate, not the data.
    return counts.withColumn("share", F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy()))


DELIVERY_STATUS_SQL = "WITH " + DELIVERY_ROWS_SQL + """
SELECT CASE WHEN delay_days <= 0 THEN 'On Time / Early' ELSE 'Late' END AS status, count(*)::BIGINT AS rows,
       count(*) * 100.0 / (SELECT count(*) FROM drows) AS share
FROM drows GROUP BY 1
"""


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days and distinct orders per buyer state, slowest first."""
    d = delivery_rows(Tables(spark, data_dir))
    per_state = (d.groupBy("customer_state")
                 .agg(F.avg("delivery_days").alias("avg_delivery_days"), F.count_distinct("order_id").alias("orders"))
                 .where(F.col("avg_delivery_days").isNotNull()))
    # One row per state: ranking the aggregate in one task is cheap.
    w = Window.orderBy(F.desc("avg_delivery_days"), F.asc("customer_state"))
    return per_state.withColumn("slow_rank", F.row_number().over(w).cast("int"))


DELIVERY_BY_STATE_SQL = "WITH " + DELIVERY_ROWS_SQL + """,
s AS (SELECT customer_state, avg(delivery_days) AS avg_delivery_days, count(DISTINCT order_id)::BIGINT AS orders
      FROM drows GROUP BY 1 HAVING avg(delivery_days) IS NOT NULL)
SELECT *, row_number() OVER (ORDER BY avg_delivery_days DESC, customer_state)::INTEGER AS slow_rank FROM s
"""


def seller_delivery(spark: SparkSession, data_dir: str, min_rows: int = 20) -> DataFrame:
    """Mean delivery and delay days per seller with at least ``min_rows`` item-level rows."""
    d = delivery_rows(Tables(spark, data_dir)).where(F.col("seller_id").isNotNull())
    return (d.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                 F.avg("delivery_days").alias("avg_delivery_days"), F.avg("delay_days").alias("avg_delay_days"))
            .where(F.col("rows") >= min_rows))


SELLER_DELIVERY_SQL = "WITH " + DELIVERY_ROWS_SQL + """
SELECT seller_id, count(*)::BIGINT AS rows, count(DISTINCT order_id)::BIGINT AS orders,
       avg(delivery_days) AS avg_delivery_days, avg(delay_days) AS avg_delay_days
FROM drows WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
"""


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and mean delivery days per review score."""
    d = delivery_rows(Tables(spark, data_dir)).where(F.col("review_score").isNotNull())
    per = d.groupBy("review_score").agg(F.count(F.lit(1)).alias("rows"),
                                        F.avg("delivery_days").alias("avg_delivery_days"))
    return per.select("review_score", "rows",
                      (F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy())).alias("share"),
                      "avg_delivery_days")


REVIEW_DISTRIBUTION_SQL = "WITH " + DELIVERY_ROWS_SQL + """
SELECT review_score, count(*)::BIGINT AS rows,
       count(*) * 100.0 / (SELECT count(*) FROM drows WHERE review_score IS NOT NULL) AS share,
       avg(delivery_days) AS avg_delivery_days
FROM drows WHERE review_score IS NOT NULL GROUP BY 1
"""


def delivery_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of delivery days, delay days and review score."""
    d = delivery_rows(Tables(spark, data_dir))
    names = ["delivery_days", "delay_days", "review_score"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    wide = d.agg(*[correlation(F.col(a), F.col(b)).alias(f"{a}__{b}") for a, b in pairs])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{a}__{b}").alias("corr"))
        for a, b in pairs])).alias("r")).select("r.*")


DELIVERY_CORR_SQL = "WITH " + DELIVERY_ROWS_SQL + """
SELECT 'delivery_days' AS col_a, 'delay_days' AS col_b, corr(delivery_days, delay_days) AS corr FROM drows
UNION ALL SELECT 'delivery_days', 'review_score', corr(delivery_days, review_score) FROM drows
UNION ALL SELECT 'delay_days', 'review_score', corr(delay_days, review_score) FROM drows
"""


def category_delivery_rating(spark: SparkSession, data_dir: str, min_rows: int = 30) -> DataFrame:
    """Mean rating and delivery days per English category with at least ``min_rows`` rows."""
    d = delivery_rows(Tables(spark, data_dir)).where(F.col("category").isNotNull())
    return (d.groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("review_score").alias("avg_rating"),
                 F.avg("delivery_days").alias("avg_delivery_days"))
            .where(F.col("rows") >= min_rows))


CATEGORY_DELIVERY_RATING_SQL = "WITH " + DELIVERY_ROWS_SQL + """
SELECT category, count(*)::BIGINT AS rows, avg(review_score) AS avg_rating, avg(delivery_days) AS avg_delivery_days
FROM drows WHERE category IS NOT NULL GROUP BY 1 HAVING count(*) >= 30
"""


def seller_delivery_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.4 (1 - scaled delivery) + 0.3 (1 - scaled delay) + 0.3 scaled rating per seller,
    each mean min-max scaled over sellers (0 when all sellers share one value)."""
    d = delivery_rows(Tables(spark, data_dir)).where(F.col("seller_id").isNotNull())
    per = d.groupBy("seller_id").agg(F.avg("delivery_days").alias("avg_delivery"),
                                     F.avg("delay_days").alias("avg_delay"),
                                     F.avg("review_score").alias("avg_rating"))
    cols = ["avg_delivery", "avg_delay", "avg_rating"]
    bounds = per.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()

    def scaled(c):
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None or hi == lo:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)

    score = (F.lit(0.4) * (1 - scaled("avg_delivery")) + F.lit(0.3) * (1 - scaled("avg_delay"))
             + F.lit(0.3) * scaled("avg_rating"))
    return per.select("seller_id", *[F.col(c).cast("double") for c in cols], score.alias("score"))


SELLER_DELIVERY_SCORE_SQL = "WITH " + DELIVERY_ROWS_SQL + """,
s AS (SELECT seller_id, avg(delivery_days) AS avg_delivery, avg(delay_days) AS avg_delay, avg(review_score) AS avg_rating
      FROM drows WHERE seller_id IS NOT NULL GROUP BY 1),
b AS (SELECT min(avg_delivery) a0, max(avg_delivery) a1, min(avg_delay) b0, max(avg_delay) b1,
             min(avg_rating) c0, max(avg_rating) c1 FROM s)
SELECT seller_id, avg_delivery, avg_delay, avg_rating,
  0.4 * (1 - coalesce((avg_delivery - a0) / nullif(a1 - a0, 0), 0 * avg_delivery))
  + 0.3 * (1 - coalesce((avg_delay - b0) / nullif(b1 - b0, 0), 0 * avg_delay))
  + 0.3 * coalesce((avg_rating - c0) / nullif(c1 - c0, 0), 0 * avg_rating) AS score
FROM s, b
"""


def approx_delivery_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per buyer state.

    percentile_approx keeps a bounded-size sketch per state and merges sketches map-side;
    ``accuracy`` = 10,000 bounds the rank error by n / 10,000."""
    t = Tables(spark, data_dir)
    d = (with_order_days(t.orders).where(F.col("order_delivered_customer_date").isNotNull())
         .select("customer_id", "delivery_days")
         .join(t.buyers.select("customer_id", "customer_state"), "customer_id"))
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("customer_state", "orders", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))
