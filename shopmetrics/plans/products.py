"""Product and category sales: category KPIs, best-selling products, price / freight leaders
and the monthly revenue of the most frequent categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.functions.dates import month_key
from shopmetrics.functions.numeric import ratio
from shopmetrics.operators.ranking import top_k
from shopmetrics.plans.common import english_lines
from shopmetrics.sources.tables import Tables


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, mean price / freight and freight percentage per English category."""
    lines = english_lines(Tables(spark, data_dir))
    return (lines.groupBy("category")
            .agg(F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders"),
                 F.avg("price").alias("avg_price"), F.avg("freight_value").alias("avg_freight"))
            .withColumn("freight_pct", ratio("avg_freight", "avg_price") * 100.0))


CATEGORY_KPIS_SQL = """
SELECT c.product_category_name_english AS category, sum(l.price) AS revenue,
       count(DISTINCT l.order_id)::BIGINT AS orders, avg(l.price) AS avg_price, avg(l.freight_value) AS avg_freight,
       avg(l.freight_value) / avg(l.price) * 100 AS freight_pct
FROM shop_order_lines l JOIN shop_products p ON p.product_id = l.product_id
JOIN category_names c ON c.product_category_name = p.product_category_name GROUP BY 1
"""


def top_products(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The products sold on the most lines, with their English category."""
    t = Tables(spark, data_dir)
    counts = t.lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    top = top_k(counts, limit, [F.desc("lines"), F.asc("product_id")])
    return (top.join(t.products.select("product_id", "product_category_name"), "product_id", "left")
            .join(t.category_names, "product_category_name", "left")
            .select("rank", "product_id", F.col("product_category_name_english").alias("category"), "lines"))


TOP_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*)::BIGINT AS lines FROM shop_order_lines GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY lines DESC, product_id)::INTEGER AS rank, * FROM c)
SELECT r.rank, r.product_id, n.product_category_name_english AS category, r.lines
FROM r LEFT JOIN shop_products p ON p.product_id = r.product_id
LEFT JOIN category_names n ON n.product_category_name = p.product_category_name WHERE r.rank <= 20
"""


def category_price_freight(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Top English categories by mean price and by mean freight."""
    per = english_lines(Tables(spark, data_dir)).groupBy("category").agg(
        F.avg("price").alias("price"), F.avg("freight_value").alias("freight"))
    out = None
    for metric in ("price", "freight"):
        part = (top_k(per.select("category", F.col(metric).alias("value")), limit,
                      [F.desc("value"), F.asc("category")])
                .select(F.lit(metric).alias("metric"), "rank", "category", "value"))
        out = part if out is None else out.unionByName(part)
    return out


CATEGORY_PRICE_FREIGHT_SQL = """
WITH c AS (SELECT n.product_category_name_english AS category, avg(l.price) AS price, avg(l.freight_value) AS freight
           FROM shop_order_lines l JOIN shop_products p ON p.product_id = l.product_id
           JOIN category_names n ON n.product_category_name = p.product_category_name GROUP BY 1),
a AS (SELECT 'price' AS metric, row_number() OVER (ORDER BY price DESC, category)::INTEGER AS rank, category, price AS value FROM c),
b AS (SELECT 'freight' AS metric, row_number() OVER (ORDER BY freight DESC, category)::INTEGER AS rank, category, freight AS value FROM c)
SELECT * FROM a WHERE rank <= 10 UNION ALL SELECT * FROM b WHERE rank <= 10
"""


def monthly_top5_categories(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Monthly revenue of the ``top`` English categories sold on the most lines."""
    t = Tables(spark, data_dir)
    lines = english_lines(t)
    leaders = top_k(lines.groupBy("category").agg(F.count(F.lit(1)).alias("n")), top,
                    [F.desc("n"), F.asc("category")]).select("category")
    # At most ``top`` names: a broadcast semi-join filters the lines without a shuffle.
    return (lines.join(F.broadcast(leaders), "category", "left_semi")
            .join(t.orders.select("order_id", "order_purchase_timestamp"), "order_id")
            .groupBy(month_key("order_purchase_timestamp").alias("month"), "category")
            .agg(F.sum("price").alias("revenue")))


MONTHLY_TOP5_CATEGORIES_SQL = """
WITH l AS (SELECT l.*, n.product_category_name_english AS category
           FROM shop_order_lines l JOIN shop_products p ON p.product_id = l.product_id
           JOIN category_names n ON n.product_category_name = p.product_category_name),
t AS (SELECT category FROM l GROUP BY 1 ORDER BY count(*) DESC, category LIMIT 5)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, l.category, sum(l.price) AS revenue
FROM l JOIN t ON t.category = l.category JOIN shop_orders o ON o.order_id = l.order_id GROUP BY 1, 2
"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count (each line counted as an order row) per English category, ranked
    by revenue (ties by category)."""
    per = english_lines(Tables(spark, data_dir)).groupBy("category").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    # One row per category: a small aggregate, so the ranking window is cheap.
    w = Window.orderBy(F.desc("revenue"), F.asc("category"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "category", "revenue", "lines")


CATEGORY_REVENUE_SQL = """
SELECT row_number() OVER (ORDER BY sum(l.price) DESC, n.product_category_name_english)::INTEGER AS rank,
       n.product_category_name_english AS category, sum(l.price) AS revenue, count(*)::BIGINT AS lines
FROM shop_order_lines l JOIN shop_products p ON p.product_id = l.product_id
JOIN category_names n ON n.product_category_name = p.product_category_name GROUP BY 2
"""
