"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.session import saved

# Words are runs of anything but ASCII white space.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACES = "[ \\t-\\r]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


# A join side of at most this many narrow rows, a few dozen bytes each, is sent to all executors.
BROADCAST_ROWS = 1_000_000


def counted(df: DataFrame, rows: int | None = None) -> DataFrame:
    """A join side with its strategy decided by its number of rows (counted here unless given): broadcast up to
    BROADCAST_ROWS, beyond that joined by partition. Spark can't tell the size of saved rows by itself."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value evaluated once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """All words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES, -1), "")


def shingle_hashes(words: Column, length: int) -> Column:
    """64-bit hash of every run of ``length`` words, by start position; empty if there are fewer."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(0), F.size(words) - length),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]),
    )).otherwise(F.array().cast("array<bigint>"))


def running_totals(values: Column, block: int = 500) -> Column:
    """Cumulative sums of a non-empty array<bigint>. Sums are appended within blocks, so the cost
    stays linear in the array's length."""
    def extend(state: Column, part: Column) -> Column:
        sums = F.aggregate(part, F.array(state["total"]),
                           lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))
        return let(sums, lambda s: F.struct(
            F.element_at(s, -1).alias("total"),
            F.concat(state["parts"], F.array(F.slice(s, 2, F.size(part)))).alias("parts")))

    def totals(v: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.size(v), F.lit(block)), lambda k: F.slice(v, k, block))
        start = F.struct(F.lit(0).cast("bigint").alias("total"),
                         F.array().cast("array<array<bigint>>").alias("parts"))
        return F.flatten(F.aggregate(parts, start, extend, lambda state: state["parts"]))

    return let(values, totals)
