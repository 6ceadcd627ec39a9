"""Recommendations and similarity: grocery product neighbours by co-purchase counts and by
TF-IDF text profiles, marketplace item-to-item cosine, a latent-factor rating model with
top-n unbought products per person, similar-to-last-purchase lists, a hybrid grocery
recommender and its precision / recall at 5."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.functions.numeric import md5_bucket
from shopmetrics.operators.factors import FactorModel, fit_factor_model
from shopmetrics.operators.pairs import cosine_pairs, nearest
from shopmetrics.operators.ranking import top_k, top_k_per_group
from shopmetrics.operators.sparse_neighbors import top_k_dot_neighbors
from shopmetrics.plans.common import grocery_rows
from shopmetrics.plans.customers import purchase_history
from shopmetrics.session import data_tag, latest_run_dir, new_run_dir, saved
from shopmetrics.sources.tables import Tables

# Stop words left out of product text terms.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
              "the", "to", "with"]


def item_neighbors_counts(spark: SparkSession, data_dir: str, top: int = 500, k: int = 10) -> DataFrame:
    """For the ``top`` most purchased names, the ``k`` other top names with the highest cosine
    of per-user purchase counts (ties by name; names with no shared user have similarity 0)."""
    g = grocery_rows(Tables(spark, data_dir))
    # One scan of the grocery rows: purchase counts per (user, name), reused for popularity and vectors.
    counts = g.groupBy("user_id", "product_name").agg(F.count(F.lit(1)).cast("double").alias("c")).transform(saved)
    totals = counts.groupBy("product_name").agg(F.sum("c").alias("n"))
    popular = top_k(totals, top, [F.desc("n"), F.asc("product_name")]).select("product_name").transform(saved)
    # ``top`` names at most: a bounded broadcast.
    vectors = counts.join(F.broadcast(popular), "product_name", "left_semi")
    sims = cosine_pairs(vectors, "user_id", "product_name", "c")
    # Zero-similarity fill: a name with fewer than k positive neighbours takes further names
    # in name order; the first k + ... names always hold enough of them (bounded: 2k names).
    first_names = [r[0] for r in popular.orderBy("product_name").limit(2 * k).collect()]
    zeros = (popular.select(F.col("product_name").alias("a"))
             .withColumn("b", F.explode(F.array(*[F.lit(x) for x in first_names])))
             .where(F.col("a") != F.col("b")).withColumn("similarity", F.lit(0.0)))
    cand = sims.unionByName(zeros).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    best = nearest(cand, k, [F.desc("similarity"), F.asc("b")])
    return best.select(F.col("a").alias("product_name"), "rank", F.col("b").alias("neighbor_name"),
                       F.least(F.col("similarity"), F.lit(1.0)).alias("similarity"))


def tfidf_profiles(t: Tables) -> DataFrame:
    """(product_id, term, weight) TF-IDF profiles of purchased products' text, L2-normalised."""
    purchased = grocery_rows(t).select("product_id").distinct()
    prods = t.grocery_products.join(purchased, "product_id", "left_semi")
    text = F.lower(F.concat_ws(" ", "product_name", "aisle", "department"))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    tokens = (prods.select("product_id", F.explode(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)).alias("term"))
              .where((F.length("term") >= 2) & ~F.array_contains(stop, F.col("term"))))
    tf = tokens.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n = prods.count()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = tf.join(df, "term").withColumn(
        "w", F.col("tf") * (F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)))
    # Squares are added in the order of terms, so that equal profiles get equal weights.
    squares = F.aggregate(F.array_sort(F.collect_list(F.struct("term", "w"))), F.lit(0.0), lambda s, x: s + x["w"] * x["w"])
    norm = raw.groupBy("product_id").agg(F.sqrt(squares).alias("norm"))
    return raw.join(norm, "product_id").select("product_id", "term", (F.col("w") / F.col("norm")).alias("weight"))


def tfidf_item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF term weights of each purchased grocery product's name, aisle and department."""
    return tfidf_profiles(Tables(spark, data_dir))


def content_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most similar TF-IDF profile (dot product of unit vectors)."""
    prof = tfidf_profiles(Tables(spark, data_dir))
    # Products form a fixed-size dimension, but terms such as department names are shared by
    # thousands of them; blocked scoring avoids materialising every sharing pair.
    best = top_k_dot_neighbors(prof, "product_id", "term", "weight", k, min_score=0.0)
    return best.select(F.col("a").alias("product_id"), "rank", F.col("b").alias("neighbor_id"),
                       F.least(F.col("score"), F.lit(1.0)).alias("similarity"))


def marketplace_purchases(t: Tables) -> DataFrame:
    """(customer_unique_id, order_id, product_id) rows of delivered orders."""
    return (t.orders.where(F.col("order_status") == "delivered").select("order_id", "customer_id")
            .join(t.buyers.select("customer_id", "customer_unique_id"), "customer_id")
            .join(t.lines.select("order_id", "product_id"), "order_id")
            .join(t.products.select("product_id"), "product_id")
            .select("customer_unique_id", "order_id", "product_id"))


def filtered_purchases(t: Tables, min_orders: int = 2, min_rows: int = 5, fallback_below: int = 100) -> DataFrame:
    """Purchase rows of active persons (>= ``min_orders`` orders) and popular products
    (>= ``min_rows`` rows); each threshold relaxes to 1 / 2 if fewer than 100 qualify."""
    rows = marketplace_purchases(t).transform(saved)
    persons = rows.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n"))
    person_min = min_orders if persons.where(F.col("n") >= min_orders).count() >= fallback_below else 1
    products = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    product_min = min_rows if products.where(F.col("n") >= min_rows).count() >= fallback_below else 2
    active = persons.where(F.col("n") >= person_min).select("customer_unique_id")
    popular = products.where(F.col("n") >= product_min).select("product_id")
    return rows.join(active, "customer_unique_id", "left_semi").join(popular, "product_id", "left_semi")


def item_similarity(spark: SparkSession, data_dir: str, k: int = 10, min_similarity: float = 0.05) -> DataFrame:
    """For each product, up to ``k`` other products bought by the same persons (binary cosine);
    rank_idx is the position before similarities <= ``min_similarity`` are dropped."""
    f = filtered_purchases(Tables(spark, data_dir)).select("customer_unique_id", "product_id").distinct()
    vectors = f.withColumn("v", F.lit(1.0))
    sims = cosine_pairs(vectors, "customer_unique_id", "product_id", "v")
    best = nearest(sims, k, [F.desc("similarity"), F.asc("b")], rank_col="rank_idx")
    return (best.where(F.col("similarity") > min_similarity)
            .select(F.col("a").alias("product_id"), "rank_idx", F.col("b").alias("similar_product_id"),
                    F.least(F.col("similarity"), F.lit(1.0)).alias("similarity")))


def _marketplace_ratings(t: Tables) -> DataFrame:
    f = filtered_purchases(t)
    return f.groupBy(F.col("customer_unique_id").alias("user"), F.col("product_id").alias("item")).agg(
        F.count(F.lit(1)).alias("rating"))


def _fit_marketplace_model(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    ratings = _marketplace_ratings(t).transform(saved)
    top = ratings.agg(F.max("rating")).first()[0] or 1
    model = fit_factor_model(ratings.select("user", "item", F.col("rating").cast("double").alias("rating")),
                             scale=(1.0, float(max(2, top))))
    return t, ratings, model


def _model_name(spark: SparkSession, data_dir: str) -> str:
    return f"factor_ratings-{data_tag(spark, data_dir)}"


def factor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent-factor model of purchase counts per (person, product); clipped prediction for
    every observed pair. The fitted model is saved in a new run folder of the work folder."""
    _, ratings, model = _fit_marketplace_model(spark, data_dir)
    model.save(new_run_dir(spark, "models", _model_name(spark, data_dir)))
    return model.predict_pairs(ratings).select(
        F.col("user").alias("customer_unique_id"), F.col("item").alias("product_id"),
        F.col("rating").cast("bigint"), "predicted")


def saved_factor_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """The newest model of factor_ratings for these tables; fits and saves one if there is none."""
    name = _model_name(spark, data_dir)
    path = latest_run_dir(spark, "models", name, marker="params/_SUCCESS")
    if path is None:
        path = new_run_dir(spark, "models", name)
        _fit_marketplace_model(spark, data_dir)[2].save(path)
    return FactorModel.load(spark, path)


def recommendations_for(spark: SparkSession, data_dir: str, persons: DataFrame | None = None, k: int = 10) -> DataFrame:
    """user_recommendations, for all persons of the model or only those listed (customer_unique_id)."""
    t = Tables(spark, data_dir)
    bought = _marketplace_ratings(t).select("user", "item")
    if persons is not None:
        bought = bought.join(persons.select(F.col("customer_unique_id").alias("user")), "user", "left_semi")
    best = saved(saved_factor_model(spark, data_dir).best_unseen(bought, k))
    info = (t.products.select(F.col("product_id").alias("item"), "product_category_name")
            .join(t.category_names, "product_category_name", "left")
            .join(t.lines.groupBy(F.col("product_id").alias("item")).agg(F.min("price").alias("price")), "item", "left"))
    return (best.join(info, "item", "left")
            .select(F.col("user").alias("customer_unique_id"), "rank", F.col("item").alias("product_id"),
                    F.col("predicted").alias("score"), F.col("product_category_name_english").alias("category"),
                    "price"))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best unbought products per person by the saved latent-factor model, with English category and a price."""
    return recommendations_for(spark, data_dir)


def last_products(history: DataFrame) -> DataFrame:
    """(customer_unique_id, last_product_id): the most recent product each person received."""
    return history.groupBy("customer_unique_id").agg(
        F.max_by("product_id", F.struct("purchase_date", "order_id", "product_id")).alias("last_product_id"))


def similar_to_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person, the similarity list of the most recent product they received."""
    last = last_products(purchase_history(spark, data_dir))
    sims = item_similarity(spark, data_dir)
    return (last.join(sims, last.last_product_id == sims.product_id)
            .select("customer_unique_id", "last_product_id", "rank_idx", "similar_product_id", "similarity"))


def _grocery_counts(t: Tables) -> DataFrame:
    return grocery_rows(t).groupBy(F.col("user_id").alias("user"), F.col("product_name").alias("item")).agg(
        F.count(F.lit(1)).cast("double").alias("rating"))


def _grocery_split(counts: DataFrame) -> DataFrame:
    """80/20 split of (user, item) pairs by an md5 hash of the pair."""
    return counts.withColumn("bucket", md5_bucket(F.concat_ws("|", F.col("user").cast("string"), "item")))


def hybrid_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five unbought grocery names per user by 0.7 clamped latent score + 0.3 popularity."""
    t = Tables(spark, data_dir)
    g = grocery_rows(t)
    counts = _grocery_split(_grocery_counts(t)).transform(saved)
    top_order = t.basket_orders.agg(F.max("order_number")).first()[0] or 1
    max_count = counts.agg(F.max("rating")).first()[0] or 1.0
    model = fit_factor_model(counts.where(F.col("bucket") < 80).select("user", "item", "rating"),
                             scale=(1.0, float(top_order)))
    per_name = g.groupBy(F.col("product_name").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    lo, hi = per_name.agg(F.min("n"), F.max("n")).first()
    popularity = per_name.select("item", (F.when(F.lit(hi) == F.lit(lo), F.lit(0.0)).otherwise(
        (F.col("n") - F.lit(lo)) / F.lit(float((hi or 0) - (lo or 0)) or 1.0))).alias("popularity"))
    best = saved(model.best_unseen(counts.select("user", "item"), k, popularity.withColumn("extra", 0.3 * F.col("popularity")),
                                   weight=0.7 / max_count, cap=max_count))
    return best.join(popularity, "item").select(
        F.col("user").alias("user_id"), "rank", F.col("item").alias("product_name"),
        F.least("score", F.lit(1.0)).alias("hybrid_score"), "popularity")


def recommendation_eval(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Precision and recall at ``k`` of the grocery latent-factor model on the held-out 20% of
    (user, name) pairs: relevant = true count >= 2, hit = relevant and predicted >= 2."""
    t = Tables(spark, data_dir)
    counts = _grocery_split(_grocery_counts(t)).transform(saved)
    top_order = t.basket_orders.agg(F.max("order_number")).first()[0] or 1
    model = fit_factor_model(counts.where(F.col("bucket") < 80).select("user", "item", "rating"),
                             scale=(1.0, float(top_order)))
    test = model.predict_pairs(counts.where(F.col("bucket") >= 80).select("user", "item", "rating"))
    w = Window.partitionBy("user").orderBy(F.desc("predicted"), F.asc("item"))
    ranked = test.withColumn("pos", F.row_number().over(w))
    per_user = ranked.groupBy("user").agg(
        F.count_if((F.col("pos") <= k) & (F.col("rating") >= 2) & (F.col("predicted") >= 2)).alias("hits"),
        F.count_if(F.col("rating") >= 2).alias("relevant"))
    return per_user.select(F.col("user").alias("user_id"), (F.col("hits") / F.lit(float(k))).alias("precision_at_5"),
                           F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("relevant")),
                                      F.lit(0.0)).alias("recall_at_5"))
