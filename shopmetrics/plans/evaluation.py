"""Classifier evaluation on the account table with a fixed logistic stand-in score
p = 1 / (1 + exp(-(MonthlyCharges / 20 - tenure / 12 - 1))) against the churn label, so the
curves and metrics can be checked exactly without a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators import scores
from shopmetrics.sources.tables import Tables


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customerID, label, score) for every account."""
    a = Tables(spark, data_dir).accounts
    z = F.col("MonthlyCharges") / 20.0 - F.col("tenure") / 12.0 - 1.0
    return a.select("customerID", (F.col("Churn") == "Yes").cast("int").alias("label"),
                    (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("score"))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.roc_points(stand_in_scores(spark, data_dir))


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.pr_points(stand_in_scores(spark, data_dir))


def auc_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.auc(stand_in_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.confusion_counts(spark, stand_in_scores(spark, data_dir), [0.5, 0.2])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.classification_report(stand_in_scores(spark, data_dir), 0.5)


SCORED_SQL = """
s AS (SELECT (Churn = 'Yes')::INTEGER AS label,
             1.0 / (1.0 + exp(-(MonthlyCharges / 20.0 - tenure / 12.0 - 1.0))) AS score FROM telecom_accounts),
c AS (SELECT score AS threshold, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY 1),
r AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c)"""

ROC_POINTS_SQL = "WITH " + SCORED_SQL + """
SELECT threshold, coalesce(fp / nullif(N, 0), 0) AS fpr, coalesce(tp / nullif(P, 0), 0) AS tpr FROM r
"""

PR_POINTS_SQL = "WITH " + SCORED_SQL + """
SELECT threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(P, 0), 0) AS recall FROM r
"""

AUC_SCORE_SQL = """
WITH s AS (SELECT (Churn = 'Yes')::INTEGER AS label,
                  1.0 / (1.0 + exp(-(MonthlyCharges / 20.0 - tenure / 12.0 - 1.0))) AS score FROM telecom_accounts)
SELECT count(*)::BIGINT AS accounts, sum(label)::BIGINT AS positives,
       (SELECT (count(*) FILTER (WHERE a.score > b.score) + 0.5 * count(*) FILTER (WHERE a.score = b.score))
               / nullif(count(*), 0)
        FROM s a, s b WHERE a.label = 1 AND b.label = 0) AS auc
FROM s
"""

CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT (Churn = 'Yes')::INTEGER AS label,
                  1.0 / (1.0 + exp(-(MonthlyCharges / 20.0 - tenure / 12.0 - 1.0))) AS score FROM telecom_accounts),
cells AS (SELECT t.t AS threshold, a.a AS actual, p.p AS predicted
          FROM (VALUES (0.5), (0.2)) t(t), (VALUES (0), (1)) a(a), (VALUES (0), (1)) p(p))
SELECT c.threshold::DOUBLE AS threshold, c.actual::INTEGER AS actual, c.predicted::INTEGER AS predicted,
       count(s.label)::BIGINT AS count
FROM cells c LEFT JOIN s ON s.label = c.actual AND (s.score >= c.threshold)::INTEGER = c.predicted
GROUP BY 1, 2, 3
"""

CLASSIFICATION_REPORT_SQL = """
WITH s AS (SELECT (Churn = 'Yes')::INTEGER AS y,
                  (1.0 / (1.0 + exp(-(MonthlyCharges / 20.0 - tenure / 12.0 - 1.0))) >= 0.5)::INTEGER AS p
           FROM telecom_accounts),
k AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM s),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             tp + fn AS s1, tn + fp AS s0 FROM k),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             (tp + tn) / nullif(s0 + s1, 0) AS acc FROM m)
SELECT '0' AS "row", p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), (s0 + s1)::BIGINT FROM f
"""
