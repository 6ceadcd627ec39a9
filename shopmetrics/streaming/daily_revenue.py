"""Daily orders and revenue maintained from order and payment streams.

Rows of either stream may arrive in any order and arbitrarily late (a payment before its
order, an order months after its day), so no watermark can ever close a day. Each micro-batch
therefore:

1. lands its de-duplicated rows in a new folder ``<root>/landing/<kind>/batch=<id>-<attempt>``
   (orders partitioned by purchase date); a replayed batch lands again under a new attempt, and
   every read de-duplicates, so replays never double-count;
2. finds the purchase dates it touches (its own orders, and the landed orders of its
   payments);
3. recomputes only those dates from everything landed and appends them as version ``<id>`` to
   ``<root>/daily``; readers take the newest version of each date.

Nothing is overwritten or deleted. The stream checkpoint keeps source progress, so stopping
and restarting neither loses nor repeats input, and the final table equals the batch
computation over the same rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.session import data_tag, work_dir
from shopmetrics.sources.tables import RAW_SCHEMAS, table_path

PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
LANDED_ORDERS = "order_id string, batch string, purchase_date date"
LANDED_PAYMENTS = ("order_id string, payment_sequential int, payment_type string, payment_installments int, "
                   "payment_value double, batch string")


def stream_path(path: str) -> str:
    """File streams need a directory or a glob; a single file becomes a glob matching only itself."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _process_batch(root: str):
    orders_dir, payments_dir = f"{root}/landing/orders", f"{root}/landing/payments"
    daily_dir = f"{root}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex[:8]
        batch = batch.persist()
        orders = (batch.where(F.col("kind") == "o")
                  .select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
                  .dropDuplicates(["order_id"]))
        pays = batch.where(F.col("kind") == "p").select(*PAYMENT_COLUMNS).dropDuplicates()
        orders.write.partitionBy("purchase_date").parquet(f"{orders_dir}/batch={batch_id}-{attempt}")
        pays.write.parquet(f"{payments_dir}/batch={batch_id}-{attempt}")
        all_orders = spark.read.schema(LANDED_ORDERS).parquet(orders_dir).select("order_id", "purchase_date")
        all_pays = spark.read.schema(LANDED_PAYMENTS).parquet(payments_dir).select(*PAYMENT_COLUMNS)
        touched = orders.select("purchase_date").unionByName(
            all_orders.join(pays.select("order_id").distinct(), "order_id", "left_semi").select("purchase_date"))
        touched = touched.distinct()
        # Dates touched by one micro-batch: a bounded broadcast.
        day_orders = (all_orders.join(F.broadcast(touched), "purchase_date", "left_semi")
                      .dropDuplicates(["order_id"]))
        per_day = day_orders.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("orders"))
        revenue = (day_orders.join(all_pays.dropDuplicates(), "order_id")
                   .groupBy("purchase_date").agg(F.sum("payment_value").alias("revenue")))
        (per_day.join(revenue, "purchase_date", "left")
         .select("purchase_date", "orders", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                 F.lit(batch_id).cast("long").alias("version"))
         .write.mode("append").parquet(daily_dir))
        batch.unpersist()

    return handle


def run_daily_revenue_stream(spark: SparkSession, orders_path: str, payments_path: str, root: str,
                             available_now: bool = True, processing_time: str | None = None):
    """Start (and with ``available_now`` run to completion) the streaming job; returns the query."""
    o_schema, p_schema = RAW_SCHEMAS["shop_orders"], RAW_SCHEMAS["shop_payments"]
    orders = spark.readStream.schema(o_schema).parquet(stream_path(orders_path)).select(
        F.lit("o").alias("kind"), "order_id", "order_purchase_timestamp",
        *[F.lit(None).cast(p_schema[c].dataType).alias(c) for c in PAYMENT_COLUMNS if c != "order_id"])
    payments = spark.readStream.schema(p_schema).parquet(stream_path(payments_path)).select(
        F.lit("p").alias("kind"), "order_id", F.lit(None).cast("timestamp_ntz").alias("order_purchase_timestamp"),
        *[c for c in PAYMENT_COLUMNS if c != "order_id"])
    writer = (orders.unionByName(payments).writeStream.foreachBatch(_process_batch(root))
              .option("checkpointLocation", os.path.join(root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The maintained table: the newest version of every date."""
    versions = spark.read.parquet(f"{root}/daily")
    latest = versions.groupBy("purchase_date").agg(
        F.max_by(F.struct("orders", "revenue"), "version").alias("r"))
    return latest.select("purchase_date", "r.orders", "r.revenue")


def streaming_daily_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the streaming job over the order and payment tables until caught up, then return
    the maintained daily table (purchase_date, orders, revenue)."""
    root = root or work_dir(spark, "streams", f"daily_revenue-{data_tag(spark, data_dir)}")
    run_daily_revenue_stream(spark, table_path(data_dir, "shop_orders"), table_path(data_dir, "shop_payments"), root)
    return read_daily_revenue(spark, root)


DAILY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM shop_orders),
p AS (SELECT DISTINCT * FROM shop_payments)
SELECT o.purchase_date, count(DISTINCT o.order_id)::BIGINT AS orders, coalesce(sum(p.payment_value), 0) AS revenue
FROM o LEFT JOIN p ON p.order_id = o.order_id GROUP BY 1
"""
