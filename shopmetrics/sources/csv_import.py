"""Import of raw tables from CSV files, with faulty records kept apart.

Every field is read as text first and then cast to its declared type, so one bad value costs only its own record, and the
reason names the column. Fields in quotes may hold commas, doubled quotes, backslashes and line breaks; a file is
therefore read by one task, and large tables should come in many files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.session import saved
from shopmetrics.sources.tables import RAW_SCHEMAS

RECORD = "_record"  # filled by the reader if a record has too few or too many fields
READ_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD,
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def parse_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One row per record of the CSV files at ``path``: the columns of raw table ``name``, and reason.

    reason is null for good records, 'fields' if the number of fields is wrong, else the first column whose value doesn't parse.
    Such values are null, as are missing and empty ones. Text is kept as it is, outer blanks included."""
    fields = RAW_SCHEMAS[name].fields
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields] + [T.StructField(RECORD, T.StringType())])
    records = spark.read.schema(text).options(**READ_OPTIONS).csv(path)
    given = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in fields}
    value = {f.name: given[f.name].try_cast(f.dataType) for f in fields}
    reason = F.coalesce(F.when(F.col(RECORD).isNotNull(), F.lit("fields")),
                        *[F.when(given[c].isNotNull() & value[c].isNull(), F.lit(c)) for c in value])
    return records.select(*[value[c].alias(c) for c in value], reason.alias("reason"))


def import_csv(spark: SparkSession, path: str, name: str, out_dir: str) -> DataFrame:
    """Writes good records to ``out_dir``/typed/<name> and faulty ones, with their reason, to ``out_dir``/quarantine/<name>;
    both folders must be new. Returns all records as parse_csv does, read back from there."""
    records = saved(parse_csv(spark, path, name))
    typed, quarantine = (os.path.join(out_dir, kind, name) for kind in ("typed", "quarantine"))
    records.where("reason IS NULL").drop("reason").write.parquet(typed)
    records.where("reason IS NOT NULL").write.parquet(quarantine)
    return spark.read.parquet(typed).withColumn("reason", F.lit(None).cast("string")).unionByName(spark.read.parquet(quarantine))
