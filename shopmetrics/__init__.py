"""shopmetrics: retail, marketplace, grocery-basket and subscription-churn analytics on Spark.

Every job takes a SparkSession and the folder that holds the raw Parquet tables, declares its
logical plan with DataFrame / SQL expressions and MLlib, and returns a DataFrame. Nothing is
collected to the driver except small model parameters and scalar thresholds.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
