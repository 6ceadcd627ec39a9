"""Batch job that rebuilds the twenty marketplace marts from the raw tables.

Each mart is written as a new version and becomes visible only when complete (see
``shopmetrics.sources.marts``); a rerun rebuilds every mart from the start. The lookup marts
(purchase history, repeat buyers) are laid out by person for keyed reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import clv, customers, delivery, forecast, marketplace, products, recommend, sellers
from shopmetrics.session import data_tag, work_dir
from shopmetrics.sources.marts import new_run_id, publish, published_versions

# Mart name -> (job, column the files are laid out by).
MARTS = {
    "executive_kpis": (marketplace.executive_kpis, None),
    "monthly_sales": (marketplace.monthly_sales, None),
    "weekday_sales": (marketplace.weekday_sales, None),
    "payment_methods": (marketplace.payment_methods, None),
    "order_status": (marketplace.order_status, None),
    "state_kpis": (marketplace.state_kpis, None),
    "rfm_segments": (customers.rfm_segments, None),
    "customer_clusters": (customers.customer_clusters, None),
    "pca_projection": (customers.pca_projection, None),
    "delivery_buckets": (delivery.delivery_buckets, None),
    "rating_vs_delay": (delivery.rating_vs_delay, None),
    "seller_pareto_curve": (sellers.seller_pareto_curve, None),
    "seller_health": (sellers.seller_health, None),
    "category_kpis": (products.category_kpis, None),
    "clv_model": (clv.clv_model, None),
    "clv_predictions": (clv.clv_predictions, None),
    "sales_forecast_30d": (forecast.sales_forecast_30d, None),
    "item_similarity": (recommend.item_similarity, "product_id"),
    "purchase_history": (customers.purchase_history, "customer_unique_id"),
    "repeat_buyers": (customers.repeat_buyers, "customer_unique_id"),
}


def refresh_all(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Rebuild every mart under ``root``; one row per mart with the rows written."""
    run_id = new_run_id()
    rows = []
    for name, (job, key) in MARTS.items():
        rows.append((name, publish(job(spark, data_dir), root, name, run_id, key)))
    return spark.createDataFrame(rows, "mart string, row_count bigint")


def mart_root(spark: SparkSession, data_dir: str) -> str:
    """Where the marts of the tables in ``data_dir`` are kept in the work folder."""
    return work_dir(spark, f"marts-{data_tag(spark, data_dir)}")


def ensure_marts(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Builds those of the named marts that have no published version yet; returns their root."""
    root = mart_root(spark, data_dir)
    for name in names:
        if not published_versions(spark, root, name):
            job, key = MARTS[name]
            publish(job(spark, data_dir), root, name, new_run_id(), key)
    return root


def missing_marts(spark: SparkSession, root: str) -> list[str]:
    return [name for name in MARTS if not published_versions(spark, root, name)]


def refresh_if_missing(spark: SparkSession, data_dir: str, root: str) -> DataFrame | None:
    """Run the refresh when any mart has no published version; None when all exist."""
    return refresh_all(spark, data_dir, root) if missing_marts(spark, root) else None


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all marts under the work folder's ``marts`` directory."""
    return refresh_all(spark, data_dir, mart_root(spark, data_dir))


def main(argv: list[str] | None = None) -> None:
    """``spark-submit --py-files shopmetrics.zip shopmetrics/plans/refresh.py DATA_DIR OUT_ROOT [--if-missing]``"""
    import argparse

    from shopmetrics.session import submitted_session

    parser = argparse.ArgumentParser(description="Rebuild the marketplace marts.")
    parser.add_argument("data_dir")
    parser.add_argument("out_root")
    parser.add_argument("--if-missing", action="store_true", help="only run when a mart is missing")
    args = parser.parse_args(argv)
    spark = submitted_session("shopmetrics-refresh")
    result = (refresh_if_missing(spark, args.data_dir, args.out_root) if args.if_missing
              else refresh_all(spark, args.data_dir, args.out_root))
    if result is not None:
        result.show(len(MARTS), truncate=False)


if __name__ == "__main__":
    main()
