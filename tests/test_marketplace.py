"""Marketplace KPIs against independent SQL over the same tables."""

import pytest

from shopmetrics.plans import marketplace as m
from tests.conftest import assert_frames_match

CASES = [
    (m.executive_kpis, m.EXECUTIVE_KPIS_SQL, None),
    (m.kpi_list, m.KPI_LIST_SQL, ["metric"]),
    (m.monthly_sales, m.MONTHLY_SALES_SQL, ["month"]),
    (m.weekday_sales, m.WEEKDAY_SALES_SQL, ["weekday"]),
    (m.payment_methods, m.PAYMENT_METHODS_SQL, ["payment_type"]),
    (m.payment_type_rows, m.PAYMENT_TYPE_ROWS_SQL, ["payment_type"]),
    (m.order_status, m.ORDER_STATUS_SQL, ["order_status"]),
    (m.state_kpis, m.STATE_KPIS_SQL, ["customer_state"]),
    (m.delivered_revenue_by_place, m.DELIVERED_REVENUE_BY_PLACE_SQL, ["level", "rank"]),
    (m.customers_by_state, m.CUSTOMERS_BY_STATE_SQL, ["customer_state"]),
    (m.weekday_mean_revenue, m.WEEKDAY_MEAN_REVENUE_SQL, ["weekday"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, fn, sql, key):
    assert_frames_match(fn(spark, sf001), duck.execute(sql).df(), key)


def test_approximate_buyers_are_near_the_exact_count(spark, duck, sf001):
    exact = duck.execute("""SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS orders,
                                   count(DISTINCT customer_unique_id) AS buyers
                            FROM shop_orders JOIN shop_buyers USING (customer_id) GROUP BY 1""").df().set_index("month")
    got = m.approx_buyers_by_month(spark, sf001).toPandas().set_index("month").loc[exact.index]
    assert (got.orders == exact.orders).all() and ((got.buyers - exact.buyers).abs() <= 0.02 * exact.buyers).all()
