"""Feature tables against SQL over the same tables."""

import pytest

from shopmetrics.plans import features as f
from tests.conftest import assert_frames_match

CASES = [
    (f.customer_features, f.CUSTOMER_FEATURES_SQL, ["customer_unique_id"]),
    (f.customer_feature_corr, f.CUSTOMER_FEATURE_CORR_SQL, ["col_a", "col_b"]),
    (f.reorder_dataset, f.REORDER_DATASET_SQL, ["user_id", "product_id"]),
    (f.daily_features, f.DAILY_FEATURES_SQL, ["date"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, duck, sf001, fn, sql, key):
    assert_frames_match(fn(spark, sf001), duck.execute(sql).df(), key)
