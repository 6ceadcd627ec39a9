"""Recommendation pages of single buyers, put together from marts by key.

A page needs a person's few rows out of tables over all persons. The marts are laid out by their keys, so each lookup
reads only the parts that can hold them, and the saved latent-factor model scores only the persons asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.plans.recommend import last_products, recommendations_for
from shopmetrics.plans.refresh import ensure_marts
from shopmetrics.session import saved
from shopmetrics.sources.marts import lookup_many, read_mart
from shopmetrics.sources.tables import Tables

PERSON = "customer_unique_id"


def _lists(rows: DataFrame, name: str, order: list[str], fields: list[str], newest_first: bool = False) -> DataFrame:
    """(person, name): each person's rows as an array of ``fields``, sorted by ``order``."""
    packed = F.sort_array(F.collect_list(F.struct(F.struct(*order).alias("order"), F.struct(*fields).alias("row"))), not newest_first)
    return rows.groupBy(PERSON).agg(F.transform(packed, lambda entry: entry["row"]).alias(name))


def pages_of(spark: SparkSession, data_dir: str, persons: DataFrame) -> DataFrame:
    """One page per distinct ``customer_unique_id`` of ``persons``: history (latest first), recommended and similar products
    (best first). Lists of unknown persons are empty."""
    root = ensure_marts(spark, data_dir, ["purchase_history", "item_similarity"])
    keys = saved(persons.select(PERSON).distinct())
    history = saved(lookup_many(spark, root, "purchase_history", keys, PERSON))
    last = saved(last_products(history))
    near = lookup_many(spark, root, "item_similarity", last.withColumnRenamed("last_product_id", "product_id"), "product_id")
    t = Tables(spark, data_dir)
    category = t.products.join(t.category_names, "product_category_name").select(
        F.col("product_id").alias("similar_product_id"), F.col("product_category_name_english").alias("category"))
    similar = last.join(near, F.col("last_product_id") == F.col("product_id")).drop("product_id").join(
        category, "similar_product_id", "left").withColumnRenamed("similar_product_id", "product_id")
    pages = (keys.join(_lists(history, "history", ["purchase_date", "order_id", "product_id"],
                              ["order_id", "product_id", "product_category", "price", "purchase_date"], True), PERSON, "left")
             .join(_lists(recommendations_for(spark, data_dir, keys), "recommended", ["rank"],
                          ["product_id", "score", "category", "price"]), PERSON, "left")
             .join(_lists(similar, "similar", ["rank_idx"], ["product_id", "category"]), PERSON, "left"))
    return pages.select(PERSON, *[F.coalesce(name, F.array().cast(pages.schema[name].dataType)).alias(name)
                                  for name in ("history", "recommended", "similar")])


def buyer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page of every listed repeat buyer."""
    root = ensure_marts(spark, data_dir, ["repeat_buyers"])
    return pages_of(spark, data_dir, read_mart(spark, root, "repeat_buyers"))
