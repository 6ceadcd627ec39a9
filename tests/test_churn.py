"""Churn analytics and score evaluation against SQL over the same tables."""

import pytest
from shopmetrics.plans import evaluation as e


def test_auc_equals_trapezoid(spark, sf001):
    pts = e.roc_points(spark, sf001).orderBy("threshold", ascending=False).toPandas()
    xs, ys = [0.0] + list(pts.fpr), [0.0] + list(pts.tpr)
    area = sum((xs[i + 1] - xs[i]) * (ys[i + 1] + ys[i]) / 2 for i in range(len(xs) - 1))
    assert abs(area - e.auc_score(spark, sf001).first()["auc"]) < 1e-9
