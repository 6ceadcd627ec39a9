"""Row sets shared by several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.dates import elapsed_days
from shopmetrics.sources.tables import Tables


def with_order_days(orders: DataFrame) -> DataFrame:
    """Orders plus delivery_days (purchase -> delivered) and delay_days (estimated -> delivered)."""
    return (orders
            .withColumn("delivery_days", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"))
            .withColumn("delay_days", elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date")))


def stitch_rows(*rows: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row (union + max per column).

    Each input is a global aggregate of its own table, so every branch keeps its partial
    aggregation; the final step sees one row per branch.
    """
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    cols = []
    for r in rows:
        cols.extend(r.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def person_payments(t: Tables) -> DataFrame:
    """Buyers joined to orders (customer_id) and payments (order_id), inner."""
    return (t.buyers.select("customer_id", "customer_unique_id")
            .join(t.orders.select("order_id", "customer_id", "order_purchase_timestamp"), "customer_id")
            .join(t.payments.select("order_id", "payment_value"), "order_id"))


def delivery_rows(t: Tables) -> DataFrame:
    """Item-level delivery rows: delivered orders joined inner to buyers and left to reviews,
    lines, products and English category names, one row per combination (fan-out kept).

    Columns: order_id, customer_state, review_score, seller_id, category, delivery_days, delay_days.
    """
    orders = with_order_days(
        t.orders.where(F.col("order_status") == "delivered")
        .select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
                "order_estimated_delivery_date"))
    return (orders
            .join(t.buyers.select("customer_id", "customer_state"), "customer_id")
            .join(t.reviews.select("order_id", "review_score"), "order_id", "left")
            .join(t.lines.select("order_id", "product_id", "seller_id"), "order_id", "left")
            .join(t.products.select("product_id", "product_category_name"), "product_id", "left")
            .join(t.category_names, "product_category_name", "left")
            .select("order_id", "customer_state", "review_score", "seller_id",
                    F.col("product_category_name_english").alias("category"), "delivery_days", "delay_days"))


def english_lines(t: Tables) -> DataFrame:
    """Order lines with the English category of their product; untranslated or uncategorised
    lines are left out (inner joins). The category table is a fixed-size broadcast."""
    return (t.lines
            .join(t.products.select("product_id", "product_category_name"), "product_id")
            .join(t.category_names, "product_category_name")
            .withColumnRenamed("product_category_name_english", "category"))


def grocery_rows(t: Tables, eval_sets: tuple[str, ...] = ("prior",)) -> DataFrame:
    """Lines of prior (or other) grocery orders joined to their order and product (repeated lines once).

    The product table has a fixed size, so it is broadcast: the hottest product (a tenth of
    all lines) never concentrates in one join task.
    """
    orders = t.basket_orders.where(F.col("eval_set").isin(*eval_sets))
    return (t.basket_lines
            .join(orders, "order_id")
            .join(t.grocery_products, "product_id"))


# SQL fragments (DuckDB / standard SQL) for the same row sets, used by the *_SQL constants.
ELAPSED_SQL = "floor(date_diff('microsecond', {a}, {b}) / 86400000000.0)"

GROCERY_ROWS_SQL = """
grocery AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         o.user_id, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
         p.product_name, p.aisle_id, p.department_id, p.aisle, p.department
  FROM (SELECT DISTINCT * FROM basket_lines) l
  JOIN basket_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
  JOIN grocery_products p ON p.product_id = l.product_id
)"""

DELIVERY_ROWS_SQL = """
d_orders AS (
  SELECT order_id, customer_id,
         floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS delivery_days,
         floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0) AS delay_days
  FROM shop_orders WHERE order_status = 'delivered'
),
drows AS (
  SELECT o.order_id, b.customer_state, r.review_score, l.seller_id,
         c.product_category_name_english AS category, o.delivery_days, o.delay_days
  FROM d_orders o
  JOIN shop_buyers b ON b.customer_id = o.customer_id
  LEFT JOIN (SELECT DISTINCT * FROM shop_reviews) r ON r.order_id = o.order_id
  LEFT JOIN shop_order_lines l ON l.order_id = o.order_id
  LEFT JOIN shop_products p ON p.product_id = l.product_id
  LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
)"""
