"""Typed load, streaming maintenance, forecasting and model jobs."""

import os
import tempfile
import threading

import numpy as np
import pandas as pd

from shopmetrics.plans import forecast
from shopmetrics.sources import typed_load
from shopmetrics.streaming import daily_revenue as stream
from tests.conftest import assert_frames_match


def test_typed_source_load_matches_sql(spark, duck, sf001):
    out = tempfile.mkdtemp(prefix="typed-test-")
    got = typed_load.load_typed_sources(spark, sf001, out)
    assert_frames_match(got, duck.execute(typed_load.TYPED_SOURCE_LOAD_SQL).df(), ["source"])
    assert spark.read.parquet(os.path.join(out, "typed", "telecom_accounts")).schema["TotalCharges"].dataType.typeName() == "double"


def test_stream_survives_restart_and_any_order(spark, duck, sf001):
    # Input rows are the real tables cut into shuffled files that arrive in two rounds.
    src = tempfile.mkdtemp(prefix="stream-src-")
    rng = np.random.default_rng(7)
    parts = {}
    for name in ("shop_orders", "shop_payments"):
        pdf = pd.read_parquet(f"{sf001}/{name}.parquet")
        pdf = pdf.iloc[rng.permutation(len(pdf))]
        if name == "shop_payments":
            pdf = pd.concat([pdf, pdf.iloc[:25]])  # repeated rows count once
        os.makedirs(os.path.join(src, name))
        cuts = np.linspace(0, len(pdf), 5).astype(int)
        parts[name] = [pdf.iloc[cuts[i]:cuts[i + 1]] for i in range(4)]
    root = tempfile.mkdtemp(prefix="stream-root-")

    def deliver(idx):
        for name in ("shop_orders", "shop_payments"):
            for i in idx:
                parts[name][i].to_parquet(os.path.join(src, name, f"part-{i}.parquet"), index=False)

    deliver([3, 0])
    stream.run_daily_revenue_stream(spark, os.path.join(src, "shop_orders"), os.path.join(src, "shop_payments"), root)
    deliver([2, 1])
    stream.run_daily_revenue_stream(spark, os.path.join(src, "shop_orders"), os.path.join(src, "shop_payments"), root)
    got = stream.read_daily_revenue(spark, root)
    assert_frames_match(got, duck.execute(stream.DAILY_REVENUE_SQL).df(), ["purchase_date"])


def test_forecast_band_and_horizon(spark, sf001):
    fc = forecast.sales_forecast_30d(spark, sf001).toPandas()
    assert (fc.lower_bound <= fc.predicted + 1e-9).all() and (fc.predicted <= fc.upper_bound + 1e-9).all()
    future = fc[fc.actual.isna()]
    assert len(future) == 30
    assert pd.to_datetime(future.date).min() > pd.to_datetime(fc[fc.actual.notna()].date).max()


def test_forecast_baselines_match_sql(spark, duck, sf001):
    assert_frames_match(forecast.forecast_baselines(spark, sf001), duck.execute(forecast.FORECAST_BASELINES_SQL).df(),
                        ["model"])


def test_backtest_windows_expand(spark, sf001):
    bt = forecast.forecast_backtest(spark, sf001).toPandas()
    assert set(bt.model) == {"mean", "naive", "seasonal_naive", "linear_trend"}
    assert (bt.test_days > 0).all() and (bt.mae >= 0).all()


def test_stream_path_of_single_file(sf001):
    assert stream.stream_path(f"{sf001}/shop_orders.parquet").endswith("shop_orders.parque[t]")


def test_refresh_publishes_every_mart(spark, sf001, tmp_path):
    from shopmetrics.plans import refresh
    from shopmetrics.sources import marts
    root = str(tmp_path / "marts")
    assert len(refresh.missing_marts(spark, root)) == 20
    out = {r["mart"]: r["row_count"] for r in refresh.refresh_if_missing(spark, sf001, root).collect()}
    assert set(out) == set(refresh.MARTS) and len(out) == 20
    assert refresh.missing_marts(spark, root) == [] and refresh.refresh_if_missing(spark, sf001, root) is None
    assert marts.read_mart(spark, root, "executive_kpis").count() == out["executive_kpis"] == 1
    assert out["monthly_sales"] == refresh.MARTS["monthly_sales"][0](spark, sf001).count()
