"""Executive marketplace figures: headline KPIs, sales by month / weekday / payment type,
order status, per-state KPIs and places, distinct buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.functions.dates import WEEKDAY_NAMES, month_key, weekday_index
from shopmetrics.functions.numeric import ratio
from shopmetrics.functions.text import normalized_place
from shopmetrics.operators.ranking import top_k
from shopmetrics.plans.common import stitch_rows, with_order_days
from shopmetrics.sources.tables import Tables

KPI_COLUMNS = ["total_revenue", "total_orders", "total_customers", "aov", "avg_review",
               "avg_delivery_days", "delayed_order_pct", "avg_delay_days"]


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures. Revenue counts every payment row; AOV divides it by all
    orders; delivery means use orders that have the dates they need."""
    t = Tables(spark, data_dir)
    pay = t.payments.agg(F.sum("payment_value").alias("total_revenue"))
    orders = with_order_days(t.orders).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
        F.count_if(F.col("order_delivered_customer_date").isNotNull()
                   & F.col("order_estimated_delivery_date").isNotNull()).alias("_both"),
        F.coalesce(F.avg(F.when(F.col("delay_days") > 0, F.col("delay_days"))), F.lit(0.0)).alias("avg_delay_days"))
    people = t.buyers.agg(F.count_distinct("customer_unique_id").alias("total_customers"))
    reviews = t.reviews.agg(F.avg("review_score").alias("avg_review"))
    one = stitch_rows(pay, orders, people, reviews)
    return one.select(
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.col("total_orders").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        ratio(F.coalesce(F.col("total_revenue"), F.lit(0.0)), "total_orders").alias("aov"),
        F.col("avg_review").cast("double"),
        F.col("avg_delivery_days").cast("double"),
        (ratio("_late", "_both", 0.0) * 100.0).alias("delayed_order_pct"),
        F.col("avg_delay_days").cast("double"))


EXECUTIVE_KPIS_SQL = """
WITH pay AS (SELECT DISTINCT * FROM shop_payments),
rev AS (SELECT sum(payment_value) AS total_revenue FROM pay),
o AS (
  SELECT *,
    floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS dd,
    floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0) AS dl
  FROM shop_orders),
ok AS (
  SELECT count(*) AS total_orders, avg(dd) AS avg_delivery_days,
    coalesce(100.0 * sum(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END)
      / nullif(sum(CASE WHEN order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL THEN 1 ELSE 0 END), 0), 0) AS delayed_order_pct,
    coalesce(avg(CASE WHEN dl > 0 THEN dl END), 0) AS avg_delay_days
  FROM o)
SELECT coalesce(rev.total_revenue, 0) AS total_revenue, ok.total_orders::BIGINT AS total_orders,
  (SELECT count(DISTINCT customer_unique_id) FROM shop_buyers)::BIGINT AS total_customers,
  coalesce(rev.total_revenue, 0) / nullif(ok.total_orders, 0) AS aov,
  (SELECT avg(review_score) FROM (SELECT DISTINCT * FROM shop_reviews)) AS avg_review,
  ok.avg_delivery_days, ok.delayed_order_pct, ok.avg_delay_days
FROM rev, ok
"""


def kpi_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive figures as (metric, value) rows."""
    wide = executive_kpis(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in KPI_COLUMNS])
    return wide.unpivot([], KPI_COLUMNS, "metric", "value")


KPI_LIST_SQL = "WITH k AS (" + EXECUTIVE_KPIS_SQL + ")\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS metric, CAST({c} AS DOUBLE) AS value FROM k" for c in KPI_COLUMNS)


def _orders_with_payments(t: Tables, how: str = "left") -> DataFrame:
    return (t.orders.select("order_id", "order_purchase_timestamp")
            .join(t.payments.select("order_id", "payment_value"), "order_id", how))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per purchase month (orders left-joined to payments)."""
    t = Tables(spark, data_dir)
    return (_orders_with_payments(t)
            .groupBy(month_key("order_purchase_timestamp").alias("month"))
            .agg(F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


MONTHLY_SALES_SQL = """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       coalesce(sum(p.payment_value), 0) AS revenue, count(DISTINCT o.order_id)::BIGINT AS orders
FROM shop_orders o LEFT JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id
GROUP BY 1
"""


def weekday_spine(spark: SparkSession) -> DataFrame:
    """Seven labelled weekdays, Monday = 0 (a fixed label table)."""
    schema = T.StructType([T.StructField("weekday", T.StringType()), T.StructField("day_index", T.IntegerType())])
    return F.broadcast(spark.createDataFrame([(n, i) for i, n in enumerate(WEEKDAY_NAMES)], schema))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per purchase weekday; all seven days appear."""
    t = Tables(spark, data_dir)
    per_day = (_orders_with_payments(t)
               .groupBy(weekday_index("order_purchase_timestamp").alias("day_index"))
               .agg(F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("revenue"),
                    F.count_distinct("order_id").alias("orders")))
    return (weekday_spine(spark).join(per_day, "day_index", "left")
            .select("weekday", "day_index", "revenue", "orders"))


WEEKDAY_SALES_SQL = """
WITH d AS (
  SELECT (isodow(o.order_purchase_timestamp) - 1) AS day_index,
         coalesce(sum(p.payment_value), 0) AS revenue, count(DISTINCT o.order_id)::BIGINT AS orders
  FROM shop_orders o LEFT JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id
  GROUP BY 1),
s AS (SELECT * FROM (VALUES ('Monday',0),('Tuesday',1),('Wednesday',2),('Thursday',3),('Friday',4),
                            ('Saturday',5),('Sunday',6)) v(weekday, day_index))
SELECT s.weekday, s.day_index::INTEGER AS day_index, d.revenue, d.orders
FROM s LEFT JOIN d ON d.day_index = s.day_index
"""


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct paying orders per payment type."""
    t = Tables(spark, data_dir)
    return t.payments.groupBy("payment_type").agg(
        F.sum("payment_value").alias("revenue"), F.count_distinct("order_id").alias("orders"))


PAYMENT_METHODS_SQL = """
SELECT payment_type, sum(payment_value) AS revenue, count(DISTINCT order_id)::BIGINT AS orders
FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1
"""


def payment_type_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of payments per payment type; an order paid in several parts counts each of them."""
    return Tables(spark, data_dir).payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments"))


PAYMENT_TYPE_ROWS_SQL = """
SELECT payment_type, count(*)::BIGINT AS payments FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1
"""


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per order status."""
    t = Tables(spark, data_dir)
    return t.orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))


ORDER_STATUS_SQL = """
SELECT order_status, count(DISTINCT order_id)::BIGINT AS orders FROM shop_orders GROUP BY 1
"""


def state_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer state: revenue, persons, orders, mean delivery days, mean positive delay.

    Order-level figures are aggregated per order before payments fan the rows out, so the
    delivery means weigh each order once.
    """
    t = Tables(spark, data_dir)
    orders = (with_order_days(t.orders.select("order_id", "customer_id", "order_purchase_timestamp",
                                              "order_delivered_customer_date", "order_estimated_delivery_date"))
              .join(t.buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
              .where(F.col("customer_state").isNotNull()))
    order_figures = orders.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.avg("delivery_days"), F.lit(0.0)).alias("avg_delivery_days"),
        F.coalesce(F.avg(F.when(F.col("delay_days") > 0, F.col("delay_days"))), F.lit(0.0)).alias("avg_delay_days"))
    revenue = (orders.select("order_id", "customer_state")
               .join(t.payments.select("order_id", "payment_value"), "order_id")
               .groupBy("customer_state").agg(F.sum("payment_value").alias("revenue")))
    return (order_figures.join(revenue, "customer_state", "left")
            .select("customer_state", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "customers", "orders",
                    F.col("avg_delivery_days").cast("double"), F.col("avg_delay_days").cast("double")))


STATE_KPIS_SQL = """
WITH o AS (
  SELECT o.order_id, b.customer_unique_id, b.customer_state,
    floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS dd,
    floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0) AS dl
  FROM shop_orders o LEFT JOIN shop_buyers b ON b.customer_id = o.customer_id
  WHERE b.customer_state IS NOT NULL),
f AS (SELECT customer_state, count(DISTINCT customer_unique_id)::BIGINT AS customers,
        count(DISTINCT order_id)::BIGINT AS orders, coalesce(avg(dd), 0) AS avg_delivery_days,
        coalesce(avg(CASE WHEN dl > 0 THEN dl END), 0) AS avg_delay_days
      FROM o GROUP BY 1),
r AS (SELECT o.customer_state, sum(p.payment_value) AS revenue
      FROM o JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id GROUP BY 1)
SELECT f.customer_state, coalesce(r.revenue, 0) AS revenue, f.customers, f.orders,
       f.avg_delivery_days, f.avg_delay_days
FROM f LEFT JOIN r ON r.customer_state = f.customer_state
"""


def delivered_revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 states and top 10 cities (trimmed, lower-cased) by revenue of delivered orders."""
    t = Tables(spark, data_dir)
    rows = (t.orders.where(F.col("order_status") == "delivered").select("order_id", "customer_id")
            .join(t.payments.select("order_id", "payment_value"), "order_id")
            .join(t.buyers.select("customer_id", "customer_state", "customer_city"), "customer_id"))
    states = rows.groupBy(F.col("customer_state").alias("place")).agg(F.sum("payment_value").alias("revenue"))
    cities = rows.groupBy(normalized_place("customer_city").alias("place")).agg(
        F.sum("payment_value").alias("revenue"))
    top_states = top_k(states, 5, [F.desc("revenue"), F.asc("place")]).withColumn("level", F.lit("state"))
    top_cities = top_k(cities, 10, [F.desc("revenue"), F.asc("place")]).withColumn("level", F.lit("city"))
    return top_states.unionByName(top_cities).select("level", "place", "revenue", "rank")


DELIVERED_REVENUE_BY_PLACE_SQL = """
WITH r AS (
  SELECT b.customer_state, lower(trim(b.customer_city)) AS city, p.payment_value
  FROM shop_orders o JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id
  JOIN shop_buyers b ON b.customer_id = o.customer_id WHERE o.order_status = 'delivered'),
s AS (SELECT 'state' AS level, customer_state AS place, sum(payment_value) AS revenue FROM r GROUP BY 2),
c AS (SELECT 'city' AS level, city AS place, sum(payment_value) AS revenue FROM r GROUP BY 2),
rs AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, place)::INTEGER AS rank FROM s),
rc AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, place)::INTEGER AS rank FROM c)
SELECT * FROM rs WHERE rank <= 5 UNION ALL SELECT * FROM rc WHERE rank <= 10
"""


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons per buyer state."""
    t = Tables(spark, data_dir)
    return t.buyers.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("customers"))


CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, count(DISTINCT customer_unique_id)::BIGINT AS customers FROM shop_buyers GROUP BY 1
"""


def weekday_mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue per weekday over dates that had paid orders."""
    t = Tables(spark, data_dir)
    daily = (_orders_with_payments(t, "inner")
             .groupBy(F.to_date("order_purchase_timestamp").alias("d"))
             .agg(F.sum("payment_value").alias("rev")))
    return (daily.groupBy(F.date_format("d", "EEEE").alias("weekday"), F.weekday("d").alias("day_index"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("rev").alias("mean_revenue")))


WEEKDAY_MEAN_REVENUE_SQL = """
WITH d AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS d, sum(p.payment_value) AS rev
  FROM shop_orders o JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id GROUP BY 1)
SELECT dayname(d) AS weekday, (isodow(d) - 1)::INTEGER AS day_index, count(*)::BIGINT AS days, avg(rev) AS mean_revenue
FROM d GROUP BY 1, 2
"""


def approx_buyers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Orders (exact) and approximate distinct persons per purchase month.

    HyperLogLog++ sketches merge map-side, so a month of any size costs one small sketch per
    task; ``rsd`` = 0.005 keeps the relative error well inside 2%. Orders are counted apart: beside
    an exact distinct count, Spark would keep a sketch of 52 KB for every order.
    """
    t = Tables(spark, data_dir)
    per_month = (t.orders.select("order_id", "customer_id", month_key("order_purchase_timestamp").alias("month"))
                 .join(t.buyers.select("customer_id", "customer_unique_id"), "customer_id").groupBy("month"))
    orders = per_month.agg(F.count_distinct("order_id").alias("orders"))
    buyers = per_month.agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))
    return (orders.unionByName(buyers, allowMissingColumns=True).groupBy("month")
            .agg(F.max("orders").alias("orders"), F.max("buyers").alias("buyers")))


__all__ = ["executive_kpis", "kpi_list", "monthly_sales", "weekday_sales", "payment_methods", "order_status",
           "state_kpis", "delivered_revenue_by_place", "customers_by_state", "weekday_mean_revenue",
           "approx_buyers_by_month"]
