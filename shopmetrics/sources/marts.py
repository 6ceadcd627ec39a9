"""Versioned result tables (marts) with atomic publication.

A mart lives under ``<root>/<name>/run=<run id>/``. A version counts as published once Spark's
commit has written its ``_SUCCESS`` marker, and readers take the newest published version, so
a refresh that stops midway leaves every reader on the complete previous version. Run ids
start with a UTC timestamp, so they sort by time. Old versions are kept: retention belongs to
the storage owner, not to the job.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.session import new_run_id

LOOKUP_LAYOUT = {"parquet.block.size": str(8 << 20), "parquet.page.row.count.limit": "1000"}
KEY_RANGES = 16

__all__ = ["new_run_id", "publish", "published_versions", "read_mart", "lookup", "lookup_many"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def published_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Run ids of the complete versions of a mart, oldest first."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    runs = []
    for status in fs.listStatus(base):
        leaf = status.getPath().getName()
        if leaf.startswith("run=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            runs.append(leaf[len("run="):])
    return sorted(runs)


def publish(df: DataFrame, root: str, name: str, run_id: str, layout_key: str | None = None) -> int:
    """Write a new version of a mart and return its row count.

    ``layout_key`` range-partitions and sorts the files by that column, in small row groups and pages, so that
    keyed lookups read few of them (Parquet min/max statistics prune the rest)."""
    path = f"{root.rstrip('/')}/{name}/run={run_id}"
    if layout_key:
        df.repartitionByRange(layout_key).sortWithinPartitions(layout_key).write.mode("errorifexists").options(
            **LOOKUP_LAYOUT).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of a mart."""
    runs = published_versions(spark, root, name)
    if not runs:
        raise FileNotFoundError(f"mart {name} has no published version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/run={runs[-1]}")


def lookup(spark: SparkSession, root: str, name: str, key: str, value, order_by: list | None = None,
           limit: int | None = None) -> DataFrame:
    """Rows of a mart for one key value. Marts laid out by the key keep the value in a few row
    groups, so the pushed-down equality filter skips the rest of the files."""
    df = read_mart(spark, root, name).where(F.col(key) == F.lit(value))
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(limit) if limit else df


def lookup_many(spark: SparkSession, root: str, name: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of a mart for every key in a DataFrame of keys.

    The keys themselves stay distributed. Only the ends of up to KEY_RANGES ranges that hold them all reach the driver; as
    filters they let the scan skip what lies between, and a semi-join picks the exact keys."""
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranges = wanted.repartitionByRange(KEY_RANGES, key).groupBy(F.spark_partition_id().alias("part")).agg(
        F.min(key).alias("first"), F.max(key).alias("last")).collect()
    near = reduce(or_, [F.col(key).between(r["first"], r["last"]) for r in ranges], F.lit(False))
    return read_mart(spark, root, name).where(near).join(wanted, key, "left_semi")
