"""Declared schemas and readers for the twelve raw tables.

Raw tables are read with an explicit schema (never inferred), so a file whose types drift
fails at read time instead of producing silently different results. Timestamps are
TIMESTAMP_NTZ: wall-clock times without a zone, exactly as stored.

``Tables`` hands out the cleaned views every job starts from. Tables that may hold exact
repeated rows (payments, reviews, grocery lines) are de-duplicated on the columns that
identify a row; the tables guarantee that rows equal on those columns are whole-row copies,
so this equals a whole-row DISTINCT while hashing only a few narrow columns (review texts
can be over 10,000 characters long).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.session import fit_shuffles

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
        ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS)),
    "shop_buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "shop_order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "shop_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "shop_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "shop_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_photos_qty", I), ("product_weight_g", L)),
    "shop_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "shop_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D), ("geolocation_city", S),
        ("geolocation_state", S)),
    "category_names": _schema(("product_category_name", S), ("product_category_name_english", S)),
    "basket_orders": _schema(
        ("order_id", L), ("user_id", L), ("eval_set", S), ("order_number", I), ("order_dow", I),
        ("order_hour_of_day", I), ("days_since_prior_order", D)),
    "basket_lines": _schema(("order_id", L), ("product_id", L), ("add_to_cart_order", I), ("reordered", I)),
    "grocery_products": _schema(
        ("product_id", L), ("product_name", S), ("aisle_id", I), ("department_id", I), ("aisle", S),
        ("department", S)),
    "telecom_accounts": _schema(
        ("customerID", S), ("gender", S), ("SeniorCitizen", I), ("Partner", S), ("Dependents", S),
        ("tenure", I), ("PhoneService", S), ("MultipleLines", S), ("InternetService", S),
        ("OnlineSecurity", S), ("OnlineBackup", S), ("DeviceProtection", S), ("TechSupport", S),
        ("StreamingTV", S), ("StreamingMovies", S), ("Contract", S), ("PaperlessBilling", S),
        ("PaymentMethod", S), ("MonthlyCharges", D), ("TotalCharges", S), ("Churn", S)),
}

MARKETPLACE_TABLES = ["shop_orders", "shop_buyers", "shop_order_lines", "shop_payments", "shop_reviews",
                      "shop_products", "shop_sellers", "category_names"]
GROCERY_TABLES = ["basket_orders", "basket_lines", "grocery_products"]
TELECOM_TABLES = ["telecom_accounts"]
RAW_TABLES = MARKETPLACE_TABLES + GROCERY_TABLES + TELECOM_TABLES

# Columns whose equality makes two rows whole-row copies of each other (row identity).
ROW_IDENTITY = {
    "shop_payments": ["order_id", "payment_sequential"],
    "shop_reviews": ["order_id", "review_id"],
    "basket_lines": ["order_id", "product_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read one raw table from CSV with a header, using the declared schema (no inference).
    Unparsable values become null (PERMISSIVE mode), like a lenient cast."""
    return (spark.read.schema(RAW_SCHEMAS[name]).option("header", True).option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", timestamp_format).csv(path))


def lenient_timestamp(name: str, fmt: str | None = None):
    """Text column ``name`` to TIMESTAMP_NTZ, null when it does not parse."""
    if fmt:
        return F.try_to_timestamp(F.col(name), F.lit(fmt)).cast("timestamp_ntz")
    return F.expr(f"try_cast(`{name}` AS TIMESTAMP_NTZ)")


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeated rows of a raw table (see module docstring). Rows are placed by order, so that a join or
    grouping by order that follows needs no second shuffle."""
    keys = ROW_IDENTITY.get(name)
    return df.repartition("order_id").dropDuplicates(keys) if keys else df


class Tables:
    """Lazy, cleaned views over the raw tables of one data folder.

    Attributes are DataFrames; nothing is read until an action runs. ``orders``,
    ``payments`` ... are the de-duplicated views; ``raw(name)`` gives a table as stored.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        fit_shuffles(spark, data_dir, RAW_TABLES)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def clean(self, name: str) -> DataFrame:
        return dedupe(self.raw(name), name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.clean("shop_orders")

    @cached_property
    def buyers(self) -> DataFrame:
        return self.clean("shop_buyers")

    @cached_property
    def lines(self) -> DataFrame:
        return self.clean("shop_order_lines")

    @cached_property
    def payments(self) -> DataFrame:
        return self.clean("shop_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.clean("shop_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.clean("shop_products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.clean("shop_sellers")

    @cached_property
    def category_names(self) -> DataFrame:
        """Fixed dimension of some 60 rows."""
        return self.clean("category_names")

    @cached_property
    def basket_orders(self) -> DataFrame:
        return self.clean("basket_orders")

    @cached_property
    def basket_lines(self) -> DataFrame:
        return self.clean("basket_lines")

    @cached_property
    def grocery_products(self) -> DataFrame:
        """Product dimension."""
        return self.clean("grocery_products")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.clean("telecom_accounts")
