"""Delivery analytics against SQL over the same tables."""

import pytest

from shopmetrics.plans import delivery as d
from tests.conftest import assert_frames_match

CASES = [
    (d.delivery_buckets, d.DELIVERY_BUCKETS_SQL, ["days_bucket"]),
    (d.rating_vs_delay, d.RATING_VS_DELAY_SQL, ["delay_days"]),
    (d.delivery_summary, d.DELIVERY_SUMMARY_SQL, None),
    (d.delivery_status, d.DELIVERY_STATUS_SQL, ["status"]),
    (d.delivery_by_state, d.DELIVERY_BY_STATE_SQL, ["customer_state"]),
    (d.seller_delivery, d.SELLER_DELIVERY_SQL, ["seller_id"]),
    (d.review_distribution, d.REVIEW_DISTRIBUTION_SQL, ["review_score"]),
    (d.delivery_corr, d.DELIVERY_CORR_SQL, ["col_a", "col_b"]),
    (d.category_delivery_rating, d.CATEGORY_DELIVERY_RATING_SQL, ["category"]),
    (d.seller_delivery_score, d.SELLER_DELIVERY_SCORE_SQL, ["seller_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, duck, sf001, fn, sql, key):
    assert_frames_match(fn(spark, sf001), duck.execute(sql).df(), key)


def test_approx_quantiles_within_rank_error(spark, duck, sf001):
    got = d.approx_delivery_quantiles(spark, sf001).toPandas().set_index("customer_state")
    exact = duck.execute("""
      SELECT b.customer_state, list(floor(date_diff('microsecond', order_purchase_timestamp,
             order_delivered_customer_date) / 86400000000.0)::INT ORDER BY 1) AS v
      FROM shop_orders o JOIN shop_buyers b ON b.customer_id = o.customer_id
      WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1""").df().set_index("customer_state")
    for state, row in exact.iterrows():
        vals = sorted(row.v)
        n = len(vals)
        assert got.loc[state, "orders"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            x = got.loc[state, col]
            ranks = [i + 1 for i, v in enumerate(vals) if v == x]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
