"""Marketplace seller performance: leaderboard figures, sellers per state, revenue
concentration (Pareto curve and the 80% point) and a health score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.numeric import ratio, round_even
from shopmetrics.operators.ranking import global_rank, global_running, top_k
from shopmetrics.sources.tables import Tables


def _rated_lines(t: Tables) -> DataFrame:
    """Per seller: pairs of line and review (review_rows) and the sum of their scores."""
    # Reviews per order are pre-aggregated so the join does not fan lines out per review.
    per_order = t.reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("s"))
    return (t.lines.select("order_id", "seller_id").join(per_order, "order_id")
            .groupBy("seller_id").agg(F.sum("n").alias("review_rows"), F.sum("s").alias("_score_sum")))


def seller_leaderboard(spark: SparkSession, data_dir: str, min_reviews: int = 20) -> DataFrame:
    """Per seller: revenue, distinct orders, order value, line-review pairs and mean rating
    (rating only with at least ``min_reviews`` pairs)."""
    t = Tables(spark, data_dir)
    lines = t.lines.select("order_id", "seller_id", "price")
    sales = lines.groupBy("seller_id").agg(F.sum("price").alias("revenue"),
                                           F.count_distinct("order_id").alias("orders"))
    return (sales.join(_rated_lines(t), "seller_id", "left")
            .select("seller_id", "revenue", "orders", ratio("revenue", "orders").alias("aov"),
                    F.coalesce("review_rows", F.lit(0)).cast("bigint").alias("review_rows"),
                    F.when(F.col("review_rows") >= min_reviews,
                           ratio("_score_sum", "review_rows")).alias("avg_rating")))


SELLER_LEADERBOARD_SQL = """
WITH s AS (SELECT seller_id, sum(price) AS revenue, count(DISTINCT order_id)::BIGINT AS orders
           FROM shop_order_lines GROUP BY 1),
r AS (SELECT l.seller_id, count(*) AS review_rows, avg(r.review_score) AS avg_rating
      FROM shop_order_lines l JOIN (SELECT DISTINCT * FROM shop_reviews) r ON r.order_id = l.order_id GROUP BY 1)
SELECT s.seller_id, s.revenue, s.orders, s.revenue / s.orders AS aov,
       coalesce(r.review_rows, 0)::BIGINT AS review_rows,
       CASE WHEN r.review_rows >= 20 THEN r.avg_rating END AS avg_rating
FROM s LEFT JOIN r ON r.seller_id = s.seller_id
"""


def seller_rating_leaders(spark: SparkSession, data_dir: str, min_reviews: int = 20) -> DataFrame:
    """All sellers with at least ``min_reviews`` line-review pairs, ranked by mean rating."""
    rated = _rated_lines(Tables(spark, data_dir)).where(F.col("review_rows") >= min_reviews).select(
        "seller_id", ratio("_score_sum", "review_rows").alias("avg_rating"), F.col("review_rows").alias("reviews"))
    ranked = global_rank(rated, [F.desc("avg_rating"), F.asc("seller_id")], out="rank", total="_n")
    return ranked.select(F.col("rank").cast("int"), "seller_id", "avg_rating", "reviews")


SELLER_RATING_LEADERS_SQL = """
SELECT row_number() OVER (ORDER BY avg_rating DESC, seller_id)::INTEGER AS rank, seller_id, avg_rating, reviews
FROM (SELECT l.seller_id, avg(r.review_score) AS avg_rating, count(*) AS reviews
      FROM shop_order_lines l JOIN (SELECT DISTINCT * FROM shop_reviews) r ON r.order_id = l.order_id
      GROUP BY 1 HAVING count(*) >= 20)
"""


def sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sellers per seller state."""
    t = Tables(spark, data_dir)
    return t.sellers.groupBy("seller_state").agg(F.count_distinct("seller_id").alias("sellers"))


SELLERS_BY_STATE_SQL = """
SELECT seller_state, count(DISTINCT seller_id)::BIGINT AS sellers FROM shop_sellers GROUP BY 1
"""


def seller_figures(t: Tables) -> DataFrame:
    """Per seller over lines left-joined to orders, reviews and sellers (review fan-out kept):
    revenue, distinct orders, mean rating (0 when none) and state."""
    review_stats = t.reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_rev"),
                                                     F.sum("review_score").alias("sum_rev"))
    # A line with k reviews counts k times (k = 0 counts once), exactly like the fan-out join.
    rows = (t.lines.select("order_id", "seller_id", "price")
            .join(review_stats, "order_id", "left")
            .withColumn("mult", F.greatest(F.coalesce("n_rev", F.lit(0)), F.lit(1))))
    per = rows.groupBy("seller_id").agg(
        F.sum(F.col("price") * F.col("mult")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sum_rev").alias("_rs"), F.sum("n_rev").alias("_rn"))
    return (per.join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "revenue", "orders",
                    F.coalesce(ratio("_rs", "_rn"), F.lit(0.0)).alias("rating"),
                    F.col("seller_state").alias("state")))


SELLER_FIGURES_SQL = """
sf AS (
  SELECT l.seller_id, sum(l.price) AS revenue, count(DISTINCT l.order_id)::BIGINT AS orders,
         coalesce(avg(r.review_score), 0) AS rating, max(s.seller_state) AS state
  FROM shop_order_lines l LEFT JOIN shop_orders o ON o.order_id = l.order_id
  LEFT JOIN (SELECT DISTINCT * FROM shop_reviews) r ON r.order_id = l.order_id
  LEFT JOIN shop_sellers s ON s.seller_id = l.seller_id
  GROUP BY 1)"""


def _pareto(t: Tables) -> DataFrame:
    ordered = [F.desc("revenue"), F.asc("seller_id")]
    return global_running(seller_figures(t), ordered, {"rank": F.lit(1), "cum_revenue": F.col("revenue")})


def seller_pareto_curve(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """About ``points`` points of seller percentile versus cumulative revenue share."""
    p = _pareto(Tables(spark, data_dir))
    step = F.greatest(F.lit(1), F.floor(F.col("rank_total") / points))
    return (p.where((F.col("rank") - 1) % step == 0)
            .select(F.col("rank").cast("int"),
                    round_even(F.col("rank") * 100.0 / F.col("rank_total"), 2).alias("seller_percentile"),
                    round_even(F.col("cum_revenue") * 100.0 / F.col("cum_revenue_total"), 2).alias("revenue_share")))


SELLER_PARETO_CURVE_SQL = "WITH " + SELLER_FIGURES_SQL + """,
p AS (SELECT row_number() OVER (ORDER BY revenue DESC, seller_id) AS rank,
             sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total, count(*) OVER () AS n FROM sf)
SELECT rank::INTEGER AS rank, round_even(rank * 100.0 / n, 2) AS seller_percentile,
       round_even(cum * 100.0 / total, 2) AS revenue_share
FROM p WHERE (rank - 1) % greatest(1, n // 100) = 0
"""


def seller_pareto_80(spark: SparkSession, data_dir: str, target: float = 0.8) -> DataFrame:
    """How many top sellers produce ``target`` of seller revenue, and their share of sellers."""
    p = _pareto(Tables(spark, data_dir))
    return (p.where(F.col("cum_revenue") >= F.lit(target) * F.col("cum_revenue_total"))
            .agg(F.min("rank").alias("sellers_to_80"), F.max("rank_total").alias("sellers"))
            .select(F.col("sellers").cast("bigint"), F.col("sellers_to_80").cast("bigint"),
                    (F.col("sellers_to_80") * 100.0 / F.col("sellers")).alias("share_of_sellers")))


SELLER_PARETO_80_SQL = "WITH " + SELLER_FIGURES_SQL + """,
p AS (SELECT row_number() OVER (ORDER BY revenue DESC, seller_id) AS rank,
             sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total, count(*) OVER () AS n FROM sf)
SELECT max(n)::BIGINT AS sellers, min(rank)::BIGINT AS sellers_to_80, min(rank) * 100.0 / max(n) AS share_of_sellers
FROM p WHERE cum >= 0.8 * total
"""


def seller_health(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Top sellers by 100 (0.5 revenue/max + 0.3 orders/max + 0.2 rating/5)."""
    s = seller_figures(Tables(spark, data_dir))
    top = s.agg(F.max("revenue").alias("r"), F.max("orders").alias("o")).first()
    score = F.lit(100.0) * (F.lit(0.5) * F.col("revenue") / F.lit(top["r"])
                            + F.lit(0.3) * F.col("orders") / F.lit(float(top["o"]))
                            + F.lit(0.2) * F.col("rating") / F.lit(5.0))
    scored = s.withColumn("health_score", score)
    return top_k(scored, limit, [F.desc("health_score"), F.asc("seller_id")]).select(
        "rank", "seller_id", "revenue", "orders", "rating", "state", "health_score")


SELLER_HEALTH_SQL = "WITH " + SELLER_FIGURES_SQL + """,
h AS (SELECT *, 100 * (0.5 * revenue / max(revenue) OVER () + 0.3 * orders / max(orders) OVER ()
                       + 0.2 * rating / 5) AS health_score FROM sf)
SELECT * FROM (SELECT row_number() OVER (ORDER BY health_score DESC, seller_id)::INTEGER AS rank,
                      seller_id, revenue, orders, rating, state, health_score FROM h) WHERE rank <= 100
"""
