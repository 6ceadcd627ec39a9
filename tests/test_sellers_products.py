"""Seller and product analyses against SQL over the same tables."""

import pytest

from shopmetrics.plans import places
from shopmetrics.plans import products as p
from shopmetrics.plans import sellers as s
from tests.conftest import assert_frames_match

CASES = [
    (s.seller_leaderboard, s.SELLER_LEADERBOARD_SQL, ["seller_id"]),
    (s.seller_rating_leaders, s.SELLER_RATING_LEADERS_SQL, ["rank"]),
    (places.zip_locations, places.ZIP_LOCATIONS_SQL, ["geolocation_zip_code_prefix"]),
    (places.shipping_lanes, places.SHIPPING_LANES_SQL, ["seller_state", "customer_state"]),
    (s.sellers_by_state, s.SELLERS_BY_STATE_SQL, ["seller_state"]),
    (s.seller_pareto_curve, s.SELLER_PARETO_CURVE_SQL, ["rank"]),
    (s.seller_pareto_80, s.SELLER_PARETO_80_SQL, None),
    (s.seller_health, s.SELLER_HEALTH_SQL, ["rank"]),
    (p.category_kpis, p.CATEGORY_KPIS_SQL, ["category"]),
    (p.top_products, p.TOP_PRODUCTS_SQL, ["rank"]),
    (p.category_revenue, p.CATEGORY_REVENUE_SQL, ["rank"]),
    (p.category_price_freight, p.CATEGORY_PRICE_FREIGHT_SQL, ["metric", "rank"]),
    (p.monthly_top5_categories, p.MONTHLY_TOP5_CATEGORIES_SQL, ["month", "category"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, duck, sf001, fn, sql, key):
    assert_frames_match(fn(spark, sf001), duck.execute(sql).df(), key)


def test_pareto_curve_monotone(spark, sf001):
    pts = s.seller_pareto_curve(spark, sf001).orderBy("rank").toPandas()
    assert pts.revenue_share.is_monotonic_increasing and pts.seller_percentile.is_monotonic_increasing
