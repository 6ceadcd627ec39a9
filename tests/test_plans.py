"""Physical plan checks: no Python evaluation in SQL-expressible jobs, fixed-size dimensions
broadcast, and column pruning / filter push-down reaching the Parquet scans."""

import pytest

from shopmetrics.operators.ranking import running_within_partitions
from shopmetrics.plans import customers, delivery, grocery, marketplace, sellers
from shopmetrics.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [marketplace.executive_kpis, marketplace.state_kpis, customers.rfm_scores,
                                delivery.delivery_by_state, sellers.seller_health, grocery.grocery_kpis,
                                grocery.top_aisles], ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_grocery_product_dimension_is_broadcast(spark, sf001):
    plan = plan_of(grocery.department_breadth(spark, sf001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = marketplace.monthly_sales(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    orders_scan = next(s for s in scans if "shop_orders" in s)
    assert "order_purchase_timestamp" in orders_scan and "customer_id" not in orders_scan
    pay_scan = next(s for s in scans if "shop_payments" in s)
    assert "payment_type" not in pay_scan


def test_status_filter_pushed_to_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = delivery.delivery_summary(spark, sf001)
    scans = [line for line in plan_of(df).splitlines() if "FileScan" in line and "shop_orders" in line]
    assert any("EqualTo(order_status,delivered)" in s for s in scans)


def test_basket_lines_are_shuffled_once_for_repeats_and_orders(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = Tables(spark, sf001)
        plan = plan_of(t.basket_lines.join(t.basket_orders, "order_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2


def test_global_ranks_take_one_shuffle(spark):
    rows = running_within_partitions(spark.range(1000).selectExpr("id % 7 AS v", "id"), ["v", "id"], [None], 4)
    assert plan_of(rows).count("Exchange") == 1


def test_shuffles_start_with_partitions_by_table_size(spark, tmp_path):
    from shopmetrics.session import BYTES_PER_PARTITION, SHUFFLE_PARTITIONS
    before = spark.conf.get(SHUFFLE_PARTITIONS, None)
    spark.conf.unset(SHUFFLE_PARTITIONS)
    try:
        for name, partitions in (("small", 3), ("large", 40)):
            (tmp_path / name).mkdir()
            with open(tmp_path / name / "basket_lines.parquet", "wb") as file:
                file.truncate(partitions * BYTES_PER_PARTITION)
        Tables(spark, str(tmp_path / "small"))
        assert spark.conf.get(SHUFFLE_PARTITIONS, None) is None
        Tables(spark, str(tmp_path / "large"))
        Tables(spark, str(tmp_path / "small"))
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before) if before else spark.conf.unset(SHUFFLE_PARTITIONS)


def test_buyers_are_sketched_per_month_and_not_per_order(spark, sf001):
    sketches = [line for line in plan_of(marketplace.approx_buyers_by_month(spark, sf001)).splitlines()
                if "approx_count_distinct(" in line]
    assert sketches and not any("order_id" in line.split("functions=")[0] for line in sketches)


def test_joined_shuffle_partitions_stay_small(spark, sf001):
    from shopmetrics.session import JOINED_BYTES
    before = spark.conf.get(JOINED_BYTES, None)
    try:
        for own, expected in ((None, "8m"), ("32m", "32m")):
            spark.conf.set(JOINED_BYTES, own) if own else spark.conf.unset(JOINED_BYTES)
            Tables(spark, sf001)
            assert spark.conf.get(JOINED_BYTES) == expected
    finally:
        spark.conf.set(JOINED_BYTES, before) if before else spark.conf.unset(JOINED_BYTES)


def test_tasks_read_small_parts_of_large_files(spark, sf001):
    from shopmetrics.session import SCANNED_BYTES
    before = spark.conf.get(SCANNED_BYTES, None)
    try:
        for own, expected in ((None, "16m"), ("64m", "64m")):
            spark.conf.set(SCANNED_BYTES, own) if own else spark.conf.unset(SCANNED_BYTES)
            Tables(spark, sf001)
            assert spark.conf.get(SCANNED_BYTES) == expected
    finally:
        spark.conf.set(SCANNED_BYTES, before) if before else spark.conf.unset(SCANNED_BYTES)
