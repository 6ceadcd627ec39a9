"""Grocery basket analytics: headline figures, order timing, product and department
rankings, reorder behaviour, basket-size distributions and shopper groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.functions.dates import SUNDAY_FIRST_NAMES, name_of_index
from shopmetrics.functions.numeric import ratio, round_even
from shopmetrics.functions.text import contains_ci
from shopmetrics.operators.ranking import top_k
from shopmetrics.plans.common import GROCERY_ROWS_SQL, grocery_rows, stitch_rows
from shopmetrics.session import saved
from shopmetrics.sources.tables import Tables

ORGANIC = "organic"


def grocery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, users, products, departments, basket size, reorder rate, orders per user."""
    t = Tables(spark, data_dir)
    g = grocery_rows(t)
    orders = t.basket_orders.agg(F.count(F.lit(1)).alias("total_orders"),
                                 F.count_distinct("user_id").alias("unique_customers"))
    rows = g.agg(F.count_distinct("product_id").alias("unique_products"),
                 F.count_distinct("department").alias("num_departments"),
                 ratio(F.count(F.lit(1)), F.count_distinct("order_id")).alias("avg_basket_size"),
                 (F.avg("reordered") * 100.0).alias("repeat_purchase_rate"))
    one = stitch_rows(orders, rows)
    return one.select(F.col("total_orders").cast("bigint"), F.col("unique_customers").cast("bigint"),
                      F.col("unique_products").cast("bigint"), F.col("num_departments").cast("bigint"),
                      "avg_basket_size", "repeat_purchase_rate",
                      ratio("total_orders", "unique_customers").alias("avg_orders_per_customer"))


GROCERY_KPIS_SQL = "WITH " + GROCERY_ROWS_SQL + """
SELECT (SELECT count(DISTINCT order_id) FROM basket_orders)::BIGINT AS total_orders,
       (SELECT count(DISTINCT user_id) FROM basket_orders)::BIGINT AS unique_customers,
       count(DISTINCT product_id)::BIGINT AS unique_products, count(DISTINCT department)::BIGINT AS num_departments,
       count(*) * 1.0 / count(DISTINCT order_id) AS avg_basket_size, avg(reordered) * 100 AS repeat_purchase_rate,
       (SELECT avg(n) FROM (SELECT count(DISTINCT order_id) AS n FROM basket_orders GROUP BY user_id)) AS avg_orders_per_customer
FROM grocery
"""


def orders_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour of day and per weekday (0 = Sunday)."""
    o = Tables(spark, data_dir).basket_orders
    hours = o.groupBy(F.col("order_hour_of_day").alias("value")).agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("hour").alias("dimension"), "value", F.col("value").cast("string").alias("label"), "orders")
    days = o.groupBy(F.col("order_dow").alias("value")).agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("weekday").alias("dimension"), "value", name_of_index("value", SUNDAY_FIRST_NAMES).alias("label"),
        "orders")
    return hours.unionByName(days)


ORDERS_BY_TIME_SQL = """
SELECT 'hour' AS dimension, order_hour_of_day AS value, order_hour_of_day::VARCHAR AS label, count(*)::BIGINT AS orders
FROM basket_orders GROUP BY 2
UNION ALL
SELECT 'weekday', order_dow, ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][order_dow + 1],
       count(*)::BIGINT FROM basket_orders GROUP BY 2
"""


def dow_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in each of the 168 (weekday, hour) cells, zeros included."""
    o = Tables(spark, data_dir).basket_orders
    counts = o.groupBy("order_dow", "order_hour_of_day").agg(F.count(F.lit(1)).alias("orders"))
    schema = T.StructType([T.StructField("order_dow", T.IntegerType()), T.StructField("order_hour_of_day", T.IntegerType())])
    cells = F.broadcast(spark.createDataFrame([(d, h) for d in range(7) for h in range(24)], schema))
    return (cells.join(counts, ["order_dow", "order_hour_of_day"], "left")
            .select("order_dow", "order_hour_of_day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


DOW_HOUR_HEATMAP_SQL = """
WITH cells AS (SELECT d.d AS order_dow, h.h AS order_hour_of_day FROM range(7) d(d), range(24) h(h)),
c AS (SELECT order_dow, order_hour_of_day, count(*) AS n FROM basket_orders GROUP BY 1, 2)
SELECT cells.order_dow::INTEGER AS order_dow, cells.order_hour_of_day::INTEGER AS order_hour_of_day,
       coalesce(c.n, 0)::BIGINT AS orders
FROM cells LEFT JOIN c ON c.order_dow = cells.order_dow AND c.order_hour_of_day = cells.order_hour_of_day
"""


def _per_name(t: Tables) -> DataFrame:
    return grocery_rows(t).groupBy("product_name").agg(F.count(F.lit(1)).alias("purchases"),
                                                       F.avg("reordered").alias("reorder_rate"))


def top_bottom_products(spark: SparkSession, data_dir: str, top: int = 15, bottom: int = 20) -> DataFrame:
    """Most and least purchased product names."""
    per = _per_name(Tables(spark, data_dir)).select("product_name", "purchases")
    best = top_k(per, top, [F.desc("purchases"), F.asc("product_name")]).withColumn("end", F.lit("top"))
    worst = top_k(per, bottom, [F.asc("purchases"), F.asc("product_name")]).withColumn("end", F.lit("bottom"))
    return best.unionByName(worst).select("end", "rank", "product_name", "purchases")


TOP_BOTTOM_PRODUCTS_SQL = "WITH " + GROCERY_ROWS_SQL + """,
p AS (SELECT product_name, count(*)::BIGINT AS purchases FROM grocery GROUP BY 1)
SELECT * FROM (SELECT 'top' AS "end", row_number() OVER (ORDER BY purchases DESC, product_name)::INTEGER AS rank,
                      product_name, purchases FROM p) WHERE rank <= 15
UNION ALL
SELECT * FROM (SELECT 'bottom', row_number() OVER (ORDER BY purchases, product_name)::INTEGER AS rank,
                      product_name, purchases FROM p) WHERE rank <= 20
"""


def department_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per department with share and cumulative share, largest first.

    Departments form a small fixed set, so the ranking windows run over a tiny aggregate."""
    per = grocery_rows(Tables(spark, data_dir)).groupBy("department").agg(F.count(F.lit(1)).alias("purchases"))
    order = Window.orderBy(F.desc("purchases"), F.asc("department"))
    return (per.withColumn("share", F.col("purchases") * 100.0 / F.sum("purchases").over(Window.partitionBy()))
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .withColumn("cum_share", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0))))


DEPARTMENT_PARETO_SQL = "WITH " + GROCERY_ROWS_SQL + """,
p AS (SELECT department, count(*)::BIGINT AS purchases FROM grocery GROUP BY 1),
s AS (SELECT *, purchases * 100.0 / sum(purchases) OVER () AS share,
             row_number() OVER (ORDER BY purchases DESC, department)::INTEGER AS rank FROM p)
SELECT *, sum(share) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cum_share FROM s
"""


def product_reorder(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The most purchased product names with their reorder rate (4 places, half to even)."""
    per = _per_name(Tables(spark, data_dir))
    return top_k(per, limit, [F.desc("purchases"), F.asc("product_name")]).select(
        "rank", "product_name", "purchases", round_even("reorder_rate", 4).alias("reorder_rate"))


PRODUCT_REORDER_SQL = "WITH " + GROCERY_ROWS_SQL + """,
p AS (SELECT product_name, count(*)::BIGINT AS purchases, round_even(avg(reordered), 4) AS reorder_rate FROM grocery GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY purchases DESC, product_name)::INTEGER AS rank, product_name,
                      purchases, reorder_rate FROM p) WHERE rank <= 20
"""


def department_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and distinct products bought per department."""
    return grocery_rows(Tables(spark, data_dir)).groupBy("department").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("product_id").alias("unique_products"))


DEPARTMENT_BREADTH_SQL = "WITH " + GROCERY_ROWS_SQL + """
SELECT department, count(*)::BIGINT AS purchases, count(DISTINCT product_id)::BIGINT AS unique_products
FROM grocery GROUP BY 1
"""


def top_aisles(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """The (department, aisle) pairs with the most purchases."""
    per = grocery_rows(Tables(spark, data_dir)).groupBy("department", "aisle").agg(
        F.count(F.lit(1)).alias("purchases"))
    return top_k(per, limit, [F.desc("purchases"), F.asc("department"), F.asc("aisle")]).select(
        "rank", "department", "aisle", "purchases")


TOP_AISLES_SQL = "WITH " + GROCERY_ROWS_SQL + """,
p AS (SELECT department, aisle, count(*)::BIGINT AS purchases FROM grocery GROUP BY 1, 2)
SELECT * FROM (SELECT row_number() OVER (ORDER BY purchases DESC, department, aisle)::INTEGER AS rank,
                      department, aisle, purchases FROM p) WHERE rank <= 30
"""


def department_aisles(spark: SparkSession, data_dir: str, departments: int = 8) -> DataFrame:
    """Purchases of every aisle within the best-selling departments, over all orders whose lines are known."""
    per = grocery_rows(Tables(spark, data_dir), ("prior", "train")).groupBy("department", "aisle").agg(
        F.count(F.lit(1)).alias("purchases")).transform(saved)
    best = top_k(per.groupBy("department").agg(F.sum("purchases").alias("total")), departments,
                 [F.desc("total"), F.asc("department")], "department_rank")
    return per.join(F.broadcast(best), "department").select("department_rank", "department", "aisle", "purchases")


DEPARTMENT_AISLES_SQL = """
WITH g AS (SELECT p.department, p.aisle FROM (SELECT DISTINCT * FROM basket_lines) l
           JOIN basket_orders o ON o.order_id = l.order_id AND o.eval_set IN ('prior', 'train')
           JOIN grocery_products p ON p.product_id = l.product_id),
d AS (SELECT department, row_number() OVER (ORDER BY count(*) DESC, department)::INTEGER AS department_rank FROM g GROUP BY 1)
SELECT d.department_rank, department, g.aisle, count(*)::BIGINT AS purchases FROM g JOIN d USING (department)
WHERE department_rank <= 8 GROUP BY ALL
"""


def high_reorder(spark: SparkSession, data_dir: str, min_purchases: int = 100, limit: int = 15) -> DataFrame:
    """Highest reorder rates among names purchased at least ``min_purchases`` times."""
    per = _per_name(Tables(spark, data_dir)).where(F.col("purchases") >= min_purchases)
    return top_k(per, limit, [F.desc("reorder_rate"), F.desc("purchases"), F.asc("product_name")]).select(
        "rank", "product_name", "purchases", "reorder_rate")


HIGH_REORDER_SQL = "WITH " + GROCERY_ROWS_SQL + """,
p AS (SELECT product_name, count(*)::BIGINT AS purchases, avg(reordered) AS reorder_rate FROM grocery GROUP BY 1 HAVING count(*) >= 100)
SELECT * FROM (SELECT row_number() OVER (ORDER BY reorder_rate DESC, purchases DESC, product_name)::INTEGER AS rank,
                      product_name, purchases, reorder_rate FROM p) WHERE rank <= 15
"""


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of basket sizes (grocery rows per order) and of orders per user."""
    t = Tables(spark, data_dir)
    sizes = (grocery_rows(t).groupBy("order_id").agg(F.count(F.lit(1)).alias("value"))
             .groupBy("value").agg(F.count(F.lit(1)).alias("count"))
             .select(F.lit("basket_size").alias("measure"), "value", "count"))
    per_user = (t.basket_orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("value"))
                .groupBy("value").agg(F.count(F.lit(1)).alias("count"))
                .select(F.lit("orders_per_user").alias("measure"), "value", "count"))
    return sizes.unionByName(per_user)


BASKET_SUMMARY_SQL = "WITH " + GROCERY_ROWS_SQL + """,
s AS (SELECT count(*) AS v FROM grocery GROUP BY order_id),
u AS (SELECT count(DISTINCT order_id) AS v FROM basket_orders GROUP BY user_id)
SELECT 'basket_size' AS measure, v::BIGINT AS value, count(*)::BIGINT AS count FROM s GROUP BY v
UNION ALL SELECT 'orders_per_user', v::BIGINT, count(*)::BIGINT FROM u GROUP BY v
"""


def user_groups(spark: SparkSession, data_dir: str, heavy: int = 10, occasional: int = 3,
                organic_share: float = 0.30) -> DataFrame:
    """Heavy (>= 10 orders), occasional (<= 3) and organic-leaning (>= 30% organic rows) users."""
    per_user = grocery_rows(Tables(spark, data_dir)).groupBy("user_id").agg(
        F.max("order_number").alias("total_orders"),
        F.avg(F.when(contains_ci("product_name", ORGANIC), 1.0).otherwise(0.0)).alias("organic_share"))
    counts = per_user.agg(
        F.count_if(F.col("total_orders") >= heavy).alias("Heavy Buyers"),
        F.count_if(F.col("total_orders") <= occasional).alias("Occasional Buyers"),
        F.count_if(F.col("organic_share") >= organic_share).alias("Organic Shoppers"))
    return counts.unpivot([], ["Heavy Buyers", "Occasional Buyers", "Organic Shoppers"], "segment", "users")


USER_GROUPS_SQL = "WITH " + GROCERY_ROWS_SQL + """,
u AS (SELECT user_id, max(order_number) AS total_orders,
             avg(CASE WHEN lower(product_name) LIKE '%organic%' THEN 1.0 ELSE 0.0 END) AS organic_share
      FROM grocery GROUP BY 1)
SELECT 'Heavy Buyers' AS segment, count(*) FILTER (WHERE total_orders >= 10)::BIGINT AS users FROM u
UNION ALL SELECT 'Occasional Buyers', count(*) FILTER (WHERE total_orders <= 3)::BIGINT FROM u
UNION ALL SELECT 'Organic Shoppers', count(*) FILTER (WHERE organic_share >= 0.30)::BIGINT FROM u
"""


def term_reorder_share(spark: SparkSession, data_dir: str, term: str = ORGANIC) -> DataFrame:
    """Reorder rate and order reach of products whose name contains ``term`` versus the rest."""
    g = grocery_rows(Tables(spark, data_dir)).withColumn(
        "group", F.when(contains_ci("product_name", term), F.lit(term)).otherwise(F.lit("other")))
    per = g.groupBy("group").agg(F.count(F.lit(1)).alias("purchases"),
                                 (F.avg("reordered") * 100.0).alias("reorder_rate"),
                                 F.count_distinct("order_id").alias("orders"))
    all_orders = g.agg(F.count_distinct("order_id")).first()[0]
    return per.select("group", "purchases", "reorder_rate", "orders",
                      ratio(F.col("orders") * 100.0, F.lit(all_orders)).alias("order_share"))


TERM_REORDER_SHARE_SQL = "WITH " + GROCERY_ROWS_SQL + """
SELECT CASE WHEN lower(product_name) LIKE '%organic%' THEN 'organic' ELSE 'other' END AS "group",
       count(*)::BIGINT AS purchases, avg(reordered) * 100 AS reorder_rate, count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT order_id) * 100.0 / (SELECT count(DISTINCT order_id) FROM grocery) AS order_share
FROM grocery GROUP BY 1
"""
