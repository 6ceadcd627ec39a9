"""Typed load of the raw tables: declared schema, exact repeats removed, rows without their
identifying columns quarantined with a reason, one typed table and one quarantine table per
source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.session import data_tag, new_run_dir
from shopmetrics.sources.tables import RAW_SCHEMAS, RAW_TABLES, read_raw


def identifying_columns(name: str) -> list[str]:
    """First column, plus order_id where the table has one, plus product_id for grocery lines."""
    cols = [RAW_SCHEMAS[name].fields[0].name]
    names = [f.name for f in RAW_SCHEMAS[name].fields]
    if "order_id" in names and "order_id" not in cols:
        cols.append("order_id")
    if name == "basket_lines":
        cols.append("product_id")
    return cols


def typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw table with declared types; TotalCharges text becomes a double (blank or bad -> null)."""
    df = read_raw(spark, data_dir, name)
    if name == "telecom_accounts":
        df = df.withColumn("TotalCharges", F.expr("try_cast(TotalCharges AS DOUBLE)"))
    return df


def load_typed_sources(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``out_dir/typed/<table>`` and ``out_dir/quarantine/<table>`` (new folders; existing
    output is never replaced); return per-source counts."""
    rows = []
    for name in RAW_TABLES:
        df = typed(spark, data_dir, name)
        ids = identifying_columns(name)
        missing = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in ids]
        distinct = df.distinct().withColumn("_reason", F.concat_ws("; ", *missing))
        distinct = distinct.persist()
        good = distinct.where(F.col("_reason") == "").drop("_reason")
        bad = distinct.where(F.col("_reason") != "").withColumnRenamed("_reason", "quarantine_reason")
        good.write.mode("errorifexists").parquet(os.path.join(out_dir, "typed", name))
        bad.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine", name))
        read = df.count()
        written = spark.read.parquet(os.path.join(out_dir, "typed", name)).count()
        quarantined = spark.read.parquet(os.path.join(out_dir, "quarantine", name)).count()
        distinct.unpersist()
        rows.append((name, read, read - written - quarantined, quarantined, written))
    return spark.createDataFrame(rows, "source string, rows_read bigint, repeats_removed bigint, "
                                       "rows_quarantined bigint, rows_written bigint")


def typed_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load into a new run folder of the work folder; one row of counts per source table."""
    return load_typed_sources(spark, data_dir, new_run_dir(spark, f"typed_sources-{data_tag(spark, data_dir)}"))


def _sql_for(name: str) -> str:
    ids = identifying_columns(name)
    cols = [f.name for f in RAW_SCHEMAS[name].fields]
    select = ", ".join("TRY_CAST(TotalCharges AS DOUBLE) AS TotalCharges" if c == "TotalCharges" else f'"{c}"'
                       for c in cols)
    null_any = " OR ".join(f'"{c}" IS NULL' for c in ids)
    return f"""SELECT '{name}' AS source, (SELECT count(*) FROM {name})::BIGINT AS rows_read,
       ((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT {select} FROM {name})))::BIGINT AS repeats_removed,
       (SELECT count(*) FROM (SELECT DISTINCT {select} FROM {name}) WHERE {null_any})::BIGINT AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT {select} FROM {name}) WHERE NOT ({null_any}))::BIGINT AS rows_written"""


TYPED_SOURCE_LOAD_SQL = " UNION ALL ".join(_sql_for(n) for n in RAW_TABLES)
