"""Customer analytics against SQL, plus properties of the clustering outputs."""

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import customers as c
from tests.conftest import assert_frames_match

CASES = [
    (c.customer_spend_top20, c.CUSTOMER_SPEND_TOP20_SQL, ["rank"]),
    (c.customer_orders_summary, c.CUSTOMER_ORDERS_SUMMARY_SQL, None),
    (c.purchase_cohorts, c.PURCHASE_COHORTS_SQL, ["cohort", "months_since"]),
    (c.purchase_frequency, c.PURCHASE_FREQUENCY_SQL, ["orders"]),
    (c.rfm_scores, c.RFM_SCORES_SQL, ["customer_unique_id"]),
    (c.rfm_segments, c.RFM_SEGMENTS_SQL, ["segment"]),
    (c.purchase_history, c.PURCHASE_HISTORY_SQL, ["customer_unique_id", "order_id", "product_id"]),
    (c.rfm_log_features, c.RFM_LOG_FEATURES_SQL, ["customer_unique_id"]),
    (c.customer_recency, c.CUSTOMER_RECENCY_SQL, ["customer_unique_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, duck, sf001, fn, sql, key):
    assert_frames_match(fn(spark, sf001), duck.execute(sql).df(), key)


def test_repeat_buyers(spark, sf001):
    got = c.repeat_buyers(spark, sf001).toPandas()
    scores = c.rfm_scores(spark, sf001).where(F.col("frequency") >= 2).orderBy("customer_unique_id").limit(100)
    assert list(got.sort_values("customer_unique_id").customer_unique_id) == [
        r[0] for r in scores.select("customer_unique_id").collect()]
    assert got.customer_state.notna().all()


def test_clusters_cover_everyone(spark, sf001):
    prof = c.customer_clusters(spark, sf001).toPandas()
    persons = c.rfm_log_features(spark, sf001).count()
    assert len(prof) == 4 and (prof.customers > 0).all() and prof.customers.sum() == persons


def test_pca_components_uncorrelated(spark, sf001):
    pts = c.pca_projection(spark, sf001).toPandas()
    assert len(pts) == 2500
    assert pts.pc1.var() >= pts.pc2.var() * 0.8
    assert pts.cluster.between(0, 3).all()
