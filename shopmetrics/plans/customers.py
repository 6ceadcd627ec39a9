"""Customer analytics: spend leaders, purchase frequency, RFM scoring and segments, repeat
buyers, purchase history, and clustering / projection of standardised RFM features."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.functions.dates import day_key, elapsed_days
from shopmetrics.functions.numeric import bin_by_edges, md5_order_key
from shopmetrics.operators.ranking import column_percentiles, global_rank, top_k
from shopmetrics.plans.common import person_payments
from shopmetrics.session import data_tag, latest_run_dir, new_run_dir, saved
from shopmetrics.sources.tables import Tables

QUINTILES = [0.2, 0.4, 0.6, 0.8]
RFM_FEATURES = ["recency", "frequency", "monetary", "avg_order_value"]


def customer_spend_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 persons with the highest total payments (ties by id)."""
    t = Tables(spark, data_dir)
    spend = person_payments(t).groupBy("customer_unique_id").agg(F.sum("payment_value").alias("spend"))
    return top_k(spend, 20, [F.desc("spend"), F.asc("customer_unique_id")]).select(
        "rank", "customer_unique_id", "spend")


CUSTOMER_SPEND_TOP20_SQL = """
WITH s AS (
  SELECT b.customer_unique_id, sum(p.payment_value) AS spend
  FROM shop_buyers b JOIN shop_orders o ON o.customer_id = b.customer_id
  JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY spend DESC, customer_unique_id)::INTEGER AS rank,
                      customer_unique_id, spend FROM s) WHERE rank <= 20
"""


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons placed 1, 2, 3 ... distinct orders, with their share of all persons."""
    t = Tables(spark, data_dir)
    per_person = (t.buyers.select("customer_id", "customer_unique_id")
                  .join(t.orders.select("customer_id", "order_id"), "customer_id")
                  .groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("orders")))
    dist = per_person.groupBy("orders").agg(F.count(F.lit(1)).alias("persons"))
    # One row per distinct order count: a handful of rows, so the global window is cheap.
    return dist.withColumn("share", F.col("persons") * 100.0 / F.sum("persons").over(Window.partitionBy()))


PURCHASE_FREQUENCY_SQL = """
WITH p AS (SELECT b.customer_unique_id, count(DISTINCT o.order_id) AS orders
           FROM shop_buyers b JOIN shop_orders o ON o.customer_id = b.customer_id GROUP BY 1)
SELECT orders::BIGINT AS orders, count(*)::BIGINT AS persons,
       count(*) * 100.0 / (SELECT count(*) FROM p) AS share FROM p GROUP BY 1
"""


def customer_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation and quartiles of distinct orders per person."""
    t = Tables(spark, data_dir)
    per_person = (t.buyers.select("customer_id", "customer_unique_id")
                  .join(t.orders.select("customer_id", "order_id"), "customer_id")
                  .groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("orders")))
    # percentile keeps one counter per distinct order count, of which there are few.
    quartile = lambda p: F.percentile("orders", F.lit(p))
    return per_person.agg(
        F.count(F.lit(1)).alias("persons"), F.avg("orders").alias("mean"), F.stddev_samp("orders").alias("std"),
        F.min("orders").alias("min"), quartile(0.25).alias("p25"), quartile(0.5).alias("median"),
        quartile(0.75).alias("p75"), F.max("orders").alias("max"))


CUSTOMER_ORDERS_SUMMARY_SQL = """
SELECT count(*) AS persons, avg(orders) AS mean, stddev_samp(orders) AS std, min(orders) AS min,
       quantile_cont(orders, 0.25) AS p25, median(orders) AS median, quantile_cont(orders, 0.75) AS p75, max(orders) AS max
FROM (SELECT count(DISTINCT o.order_id) AS orders FROM shop_buyers b JOIN shop_orders o ON o.customer_id = b.customer_id
      GROUP BY b.customer_unique_id)
"""


def purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, orders and revenue of each first-purchase month in every later month, empty months included."""
    t = Tables(spark, data_dir)
    paid = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    at = F.col("order_purchase_timestamp")
    activity = (t.buyers.select("customer_id", "customer_unique_id")
                .join(t.orders.select("order_id", "customer_id", (F.year(at) * 12 + F.month(at) - 1).alias("month")), "customer_id")
                .join(paid, "order_id", "left")
                .groupBy("customer_unique_id", "month").agg(F.count_distinct("order_id").alias("orders"),
                                                            F.coalesce(F.sum("paid"), F.lit(0.0)).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cells = activity.withColumn("first", first).groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")).transform(saved)
    # From here on there is at most one row per pair of months.
    last = cells.agg(F.max("month").alias("last"))
    months = cells.where("month = first").select("first", F.col("buyers").alias("persons")).join(F.broadcast(last)).select(
        "first", "persons", F.explode(F.sequence("first", "last")).alias("month"))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1)
    filled = months.join(cells, ["first", "month"], "left").fillna(0, ["buyers", "orders", "revenue"])
    return filled.select(
        name.alias("cohort"), (F.col("month") - F.col("first")).cast("int").alias("months_since"), "persons", "buyers",
        "orders", "revenue", (F.col("buyers") * 100.0 / F.col("persons")).alias("retention_pct"))


PURCHASE_COHORTS_SQL = """
WITH r AS (SELECT b.customer_unique_id AS person, o.order_id, date_trunc('month', o.order_purchase_timestamp) AS month, p.paid
           FROM shop_buyers b JOIN shop_orders o ON o.customer_id = b.customer_id
           LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1) p
           ON p.order_id = o.order_id),
f AS (SELECT person, min(month) AS first FROM r GROUP BY 1),
c AS (SELECT first, count(*) AS persons FROM f GROUP BY 1),
s AS (SELECT c.*, unnest(range(date_diff('month', first, (SELECT max(month) FROM r)) + 1)) AS since FROM c)
SELECT strftime(s.first, '%Y-%m') AS cohort, s.since::INTEGER AS months_since, s.persons, count(DISTINCT r.person) AS buyers,
       count(DISTINCT r.order_id) AS orders, coalesce(sum(r.paid), 0) AS revenue,
       count(DISTINCT r.person) * 100.0 / s.persons AS retention_pct
FROM s LEFT JOIN (r JOIN f ON f.person = r.person) ON f.first = s.first AND date_diff('month', s.first, r.month) = s.since
GROUP BY s.first, s.since, s.persons
"""


def _snapshot(per_person: DataFrame) -> dt.datetime:
    """Latest purchase + 1 day (one scalar)."""
    latest = per_person.agg(F.max("last_purchase")).first()[0]
    return latest + dt.timedelta(days=1)


def rfm_base(t: Tables) -> DataFrame:
    """Per person: last purchase, recency (days to snapshot), distinct orders, payment sum,
    mean payment row, from buyers x orders x payments (inner)."""
    # One row per person, reused by the snapshot, both quantile passes and the final scoring.
    per_person = person_payments(t).groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("payment_value").alias("monetary"),
        F.avg("payment_value").alias("avg_payment")).transform(saved)
    snapshot = _snapshot(per_person)
    snap = F.lit(snapshot.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return per_person.withColumn("recency", elapsed_days(F.col("last_purchase"), snap))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency / frequency / monetary per person with quintile scores and a segment.

    Quintile edges are exact interpolated percentiles (computed with a distributed order
    statistic, four numbers reach the driver). The frequency score ranks persons by
    (frequency, id); that global position is computed per range partition, not in one task.
    """
    t = Tables(spark, data_dir)
    base = rfm_base(t).select("customer_unique_id", "recency", "frequency", "monetary")
    edges = column_percentiles(base, ["recency", "monetary"], QUINTILES)
    r_edges, m_edges = edges["recency"], edges["monetary"]
    ranked = global_rank(base, ["frequency", "customer_unique_id"], out="position", total="n")
    f_edges = [F.lit(1.0) + (F.col("n") - 1) * F.lit(p) for p in QUINTILES]  # percentiles of 1..n
    scored = (ranked
              .withColumn("r_score", (F.lit(6) - bin_by_edges("recency", r_edges)).cast("int"))
              .withColumn("f_score", bin_by_edges("position", f_edges))
              .withColumn("m_score", bin_by_edges("monetary", m_edges)))
    r, f = F.col("r_score"), F.col("f_score")
    segment = (F.when((r >= 4) & (f >= 4), "Champions")
               .when((r >= 3) & (f >= 3), "Loyal Customer")
               .when(r >= 4, "Potential Loyalists")
               .when((r <= 2) & (f >= 4), "At Risk")
               .otherwise("Others"))
    return scored.select(
        "customer_unique_id", F.col("recency").cast("int"), F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"), "r_score", "f_score", "m_score",
        F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_score"), segment.alias("segment"))


RFM_SCORES_SQL = """
WITH base AS (
  SELECT b.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase,
         count(DISTINCT o.order_id) AS frequency, sum(p.payment_value) AS monetary
  FROM shop_buyers b JOIN shop_orders o ON o.customer_id = b.customer_id
  JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id GROUP BY 1),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS s FROM base),
r AS (SELECT base.*, floor(date_diff('microsecond', last_purchase, snap.s) / 86400000000.0) AS recency,
             row_number() OVER (ORDER BY frequency, customer_unique_id) AS position FROM base, snap),
e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me,
             count(*) AS n FROM r),
s AS (
  SELECT r.*,
    6 - (1 + (re[1] < recency)::INT + (re[2] < recency)::INT + (re[3] < recency)::INT + (re[4] < recency)::INT) AS r_score,
    1 + (1 + (n - 1) * 0.2 < position)::INT + (1 + (n - 1) * 0.4 < position)::INT
      + (1 + (n - 1) * 0.6 < position)::INT + (1 + (n - 1) * 0.8 < position)::INT AS f_score,
    1 + (me[1] < monetary)::INT + (me[2] < monetary)::INT + (me[3] < monetary)::INT + (me[4] < monetary)::INT AS m_score
  FROM r, e)
SELECT customer_unique_id, recency::INTEGER AS recency, frequency::BIGINT AS frequency, monetary,
  r_score::INTEGER AS r_score, f_score::INTEGER AS f_score, m_score::INTEGER AS m_score,
  r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
  CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
       WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customer'
       WHEN r_score >= 4 THEN 'Potential Loyalists'
       WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk' ELSE 'Others' END AS segment
FROM s
"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per RFM segment: persons, revenue and mean recency / frequency / monetary."""
    return rfm_scores(spark, data_dir).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"),
        F.avg("recency").alias("avg_recency"), F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"))


RFM_SEGMENTS_SQL = """
SELECT segment, count(*)::BIGINT AS customers, sum(monetary) AS revenue, avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM (""" + RFM_SCORES_SQL + """) GROUP BY 1
"""


def repeat_buyers(spark: SparkSession, data_dir: str, limit: int = 100, min_candidates: int = 20) -> DataFrame:
    """Up to ``limit`` repeat buyers (smallest ids) with RFM values and a location.

    If fewer than ``min_candidates`` persons ordered twice, all persons are candidates.
    """
    t = Tables(spark, data_dir)
    scores = rfm_scores(spark, data_dir).select("customer_unique_id", "recency", "frequency", "monetary")
    repeaters = scores.where(F.col("frequency") >= 2)
    candidates = repeaters if repeaters.limit(min_candidates).count() >= min_candidates else scores
    chosen = candidates.orderBy("customer_unique_id").limit(limit)
    place = t.buyers.groupBy("customer_unique_id").agg(
        F.min_by(F.struct("customer_city", "customer_state"), "customer_id").alias("p"))
    return (chosen.join(place, "customer_unique_id", "left")
            .select("customer_unique_id", "recency", "frequency", "monetary",
                    F.col("p.customer_city").alias("customer_city"),
                    F.col("p.customer_state").alias("customer_state")))


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (person, delivered order, product) with English category, line price and date."""
    t = Tables(spark, data_dir)
    rows = (t.orders.where(F.col("order_status") == "delivered")
            .select("order_id", "customer_id", "order_purchase_timestamp")
            .join(t.buyers.select("customer_id", "customer_unique_id"), "customer_id")
            .join(t.lines.select("order_id", "order_item_id", "product_id", "price"), "order_id")
            .join(t.products.select("product_id", "product_category_name"), "product_id")
            .join(t.category_names, "product_category_name", "left"))
    return (rows.groupBy("customer_unique_id", "order_id", "product_id")
            .agg(F.max("product_category_name_english").alias("product_category"),
                 F.min_by("price", "order_item_id").alias("price"),
                 F.max("order_purchase_timestamp").alias("_ts"))
            .select("customer_unique_id", "order_id", "product_id", "product_category", "price",
                    day_key("_ts").alias("purchase_date")))


PURCHASE_HISTORY_SQL = """
SELECT b.customer_unique_id, o.order_id, l.product_id,
       max(c.product_category_name_english) AS product_category,
       arg_min(l.price, l.order_item_id) AS price,
       strftime(max(o.order_purchase_timestamp), '%Y-%m-%d') AS purchase_date
FROM shop_orders o JOIN shop_buyers b ON b.customer_id = o.customer_id
JOIN shop_order_lines l ON l.order_id = o.order_id
JOIN shop_products p ON p.product_id = l.product_id
LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
WHERE o.order_status = 'delivered'
GROUP BY 1, 2, 3
"""


def _standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population std per column, dividing by 1 when the std is 0.
    Means and stds are one small row of scalars."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        std = 1.0 if not std else std
        out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(std))
    return out


def rfm_person_features(t: Tables) -> DataFrame:
    """Per person: unscaled RFM values (raw_*) and the four standardised, log-scaled features."""
    base = rfm_base(t)
    logged = base.select(
        "customer_unique_id",
        F.col("recency").cast("double").alias("raw_recency"),
        F.col("frequency").cast("double").alias("raw_frequency"),
        F.col("monetary").alias("raw_monetary"),
        F.col("avg_payment").alias("raw_avg_order_value"),
        F.col("recency").cast("double").alias("recency"),
        F.log1p(F.col("frequency").cast("double")).alias("frequency"),
        F.log1p("monetary").alias("monetary"),
        F.log1p("avg_payment").alias("avg_order_value"))
    return _standardise(logged, RFM_FEATURES)


def rfm_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised recency and log frequency / spend / mean payment per person."""
    return rfm_person_features(Tables(spark, data_dir)).select("customer_unique_id", *RFM_FEATURES)


RFM_LOG_FEATURES_SQL = """
WITH base AS (
  SELECT b.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase,
         count(DISTINCT o.order_id) AS f, sum(p.payment_value) AS m, avg(p.payment_value) AS a
  FROM shop_buyers b JOIN shop_orders o ON o.customer_id = b.customer_id
  JOIN (SELECT DISTINCT * FROM shop_payments) p ON p.order_id = o.order_id GROUP BY 1),
x AS (SELECT customer_unique_id,
        floor(date_diff('microsecond', last_purchase, (SELECT max(last_purchase) + INTERVAL 1 DAY FROM base)) / 86400000000.0)::DOUBLE AS recency,
        ln(1 + f) AS frequency, ln(1 + m) AS monetary, ln(1 + a) AS avg_order_value FROM base),
s AS (SELECT avg(recency) mr, coalesce(nullif(stddev_pop(recency), 0), 1) sr,
             avg(frequency) mf, coalesce(nullif(stddev_pop(frequency), 0), 1) sf,
             avg(monetary) mm, coalesce(nullif(stddev_pop(monetary), 0), 1) sm,
             avg(avg_order_value) ma, coalesce(nullif(stddev_pop(avg_order_value), 0), 1) sa FROM x)
SELECT customer_unique_id, (recency - mr) / sr AS recency, (frequency - mf) / sf AS frequency,
       (monetary - mm) / sm AS monetary, (avg_order_value - ma) / sa AS avg_order_value FROM x, s
"""


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=RFM_FEATURES, outputCol="features").transform(features)


def fit_best_kmeans(points: DataFrame, k: int, starts: int, seed0: int = 42, max_iter: int = 50,
                    concurrency: int = 4):
    """Fit k-means from ``starts`` seeds and keep the model of least within-cluster sum of squares
    (ties: lowest seed).

    Each fit is MLlib's distributed Lloyd iteration over the cached points; fits are submitted
    from a few driver threads so their small jobs share the cluster instead of queueing."""
    def fit(seed):
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(points)
        return model.summary.trainingCost, seed, model

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results = list(pool.map(fit, [seed0 + s for s in range(starts)]))
    cost, _, model = min(results, key=lambda r: (r[0], r[1]))
    return model, cost


def person_clusters(spark: SparkSession, data_dir: str, k: int = 4, starts: int = 20) -> DataFrame:
    """Each person's k-means cluster over the standardised RFM features, with the raw values.

    The assignment is written to a new run folder of the work folder (so the projection can
    label persons with the same clustering) and read back from there."""
    feats = rfm_person_features(Tables(spark, data_dir))
    points = _assembled(feats).transform(saved)
    model, _ = fit_best_kmeans(points, k, starts)
    path = new_run_dir(spark, "tables", f"person_clusters-{data_tag(spark, data_dir)}")
    model.transform(points).withColumnRenamed("prediction", "cluster").drop("features").write.parquet(path)
    return spark.read.parquet(path)


def saved_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest saved cluster assignment of this data folder, computing one if none exists."""
    run = latest_run_dir(spark, "tables", f"person_clusters-{data_tag(spark, data_dir)}", marker="_SUCCESS")
    return spark.read.parquet(run) if run else person_clusters(spark, data_dir)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters (best of 20 starts) and the mean unscaled RFM values of each."""
    assigned = person_clusters(spark, data_dir)
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("raw_recency").alias("avg_recency"), F.avg("raw_frequency").alias("avg_frequency"),
        F.avg("raw_monetary").alias("avg_monetary"), F.avg("raw_avg_order_value").alias("avg_order_value"))


def cluster_count_scan(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 10,
                       starts: int = 3) -> DataFrame:
    """Within-cluster sum of squares and silhouette for k = k_min..k_max (best of ``starts``).

    The silhouette is MLlib's, which measures squared Euclidean distance in a single pass
    (sums of norms per cluster); the plain Euclidean form needs every pair of persons.
    """
    points = _assembled(rfm_person_features(Tables(spark, data_dir))).select("features").transform(saved)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    rows = []
    for k in range(k_min, k_max + 1):
        model, cost = fit_best_kmeans(points, k, starts)
        rows.append((k, float(cost), float(evaluator.evaluate(model.transform(points)))))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def pca_projection(spark: SparkSession, data_dir: str, sample_size: int = 2500) -> DataFrame:
    """First two principal components of the standardised RFM features (fitted on all persons),
    for the ``sample_size`` persons with the smallest md5 of their id, with their cluster from
    the saved customer clustering."""
    assigned = saved_person_clusters(spark, data_dir)
    points = _assembled(assigned.select("customer_unique_id", "cluster", *RFM_FEATURES))
    model = PCA(k=2, inputCol="features", outputCol="pc").fit(points)
    sample = points.orderBy(md5_order_key("customer_unique_id"), "customer_unique_id").limit(sample_size)
    return (model.transform(sample)
            .withColumn("pc", vector_to_array("pc"))
            .select("customer_unique_id", F.col("pc")[0].alias("pc1"), F.col("pc")[1].alias("pc2"),
                    F.col("cluster").cast("int").alias("cluster")))


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each person's latest order to the day after the latest order overall, with
    their last purchase time (buyers joined to orders, all statuses)."""
    t = Tables(spark, data_dir)
    last = (t.buyers.select("customer_id", "customer_unique_id")
            .join(t.orders.select("customer_id", "order_purchase_timestamp"), "customer_id")
            .groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("last_purchase")).transform(saved))
    snap = _snapshot(last)
    snap_col = F.lit(snap.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return last.select("customer_unique_id", "last_purchase",
                       elapsed_days(F.col("last_purchase"), snap_col).alias("recency_days"))


CUSTOMER_RECENCY_SQL = """
WITH l AS (SELECT b.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase
           FROM shop_buyers b JOIN shop_orders o ON o.customer_id = b.customer_id GROUP BY 1)
SELECT customer_unique_id, last_purchase,
       floor(date_diff('microsecond', last_purchase, (SELECT max(last_purchase) + INTERVAL 1 DAY FROM l)) / 86400000000.0)::INTEGER AS recency_days
FROM l
"""
