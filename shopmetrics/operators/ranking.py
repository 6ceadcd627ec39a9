"""Global order statistics computed in parallel.

A window with ORDER BY but no PARTITION BY (a running total or row_number over a whole
table) moves every row into one task. The operators here compute the same values with a
range partitioning instead:

1. range-partition the rows on the sort key (Spark samples the key to balance partitions),
2. number the rows within each sorted range partition, which needs no further shuffle, or sum them in a window,
3. add the total of all earlier partitions, taken from a table with one row per partition.

Step 3 joins a table whose size is the number of partitions, so it is broadcast safely.
The result equals the single-task window exactly, at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.session import work_dir


def _order_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def running_within_partitions(df: DataFrame, order_by: list, weights: list, partitions: int) -> DataFrame:
    """Rows in sorted range partitions, with _pid and, for each weight number i, _w{i} and its running sum _in{i} within the
    partition. A weight of None counts rows: their places in the sorted partition are read off, so counts take one shuffle."""
    order_cols = _order_cols(order_by)
    staged = df
    for i, weight in enumerate(weights):
        staged = staged.withColumn(f"_w{i}", F.lit(1) if weight is None else F.col(weight) if isinstance(weight, str) else weight)
    # The id holds the partition in its upper bits and the row's place in the lower 33.
    staged = staged.repartitionByRange(partitions, *order_cols).sortWithinPartitions(*order_cols).withColumn(
        "_id", F.monotonically_increasing_id())
    staged = staged.withColumn("_pid", F.shiftright("_id", 33).cast("int")).withColumn(
        "_place", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_id")
    frame = Window.partitionBy("_pid").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    for i, weight in enumerate(weights):
        staged = staged.withColumn(f"_in{i}", F.col("_place") if weight is None else F.sum(f"_w{i}").over(frame))
    return staged.drop("_place")


def global_running(df: DataFrame, order_by: list, sums: dict, partitions: int | None = None) -> DataFrame:
    """For each ``name -> weight`` in ``sums`` add ``name`` = running sum of weight in ``order_by``
    order (inclusive of the row) and ``name + '_total'`` = its sum over all rows. A weight of None counts rows.

    ``order_by`` must be a total order (add a unique tie key) for a deterministic result.
    The range-partitioned rows with their in-partition sums are checkpointed to the shared
    checkpoint folder: range bounds come from a sample of rows whose arrival order varies
    between runs, so both consumers (partition totals and the final join) must read one
    materialised copy. The checkpoint also cuts the lineage for recovery.
    """
    spark = df.sparkSession
    work_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = running_within_partitions(df, order_by, list(sums.values()), parts)
    within = staged.checkpoint(eager=True)
    # One row per range partition: its totals, then the totals of all earlier partitions.
    offsets = within.groupBy("_pid").agg(*[F.sum(f"_w{i}").alias(f"_pt{i}") for i in range(len(sums))])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    keep = ["_pid"]
    for i, name in enumerate(sums):
        offsets = (offsets.withColumn(f"_off{i}", F.coalesce(F.sum(f"_pt{i}").over(earlier), F.lit(0)))
                   .withColumn(f"{name}_total", F.sum(f"_pt{i}").over(Window.partitionBy())))
        keep += [f"_off{i}", f"{name}_total"]
    out = within.join(F.broadcast(offsets.select(*keep)), "_pid")
    for i, name in enumerate(sums):
        out = out.withColumn(name, F.col(f"_off{i}") + F.col(f"_in{i}"))
    drop = ["_pid"] + [f"_{p}{i}" for i in range(len(sums)) for p in ("w", "in", "off")]
    return out.drop(*drop)


def global_cumsum(df: DataFrame, order_by: list, weight: str | Column | None = None,
                  out: str = "cum", total: str = "total", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = running sum of ``weight`` (1 per row if None) in ``order_by`` order and
    ``total`` = the sum over all rows (see ``global_running``)."""
    res = global_running(df, order_by, {out: weight}, partitions)
    return res.withColumnRenamed(f"{out}_total", total)


def global_rank(df: DataFrame, order_by: list, out: str = "position", total: str = "n",
                partitions: int | None = None) -> DataFrame:
    """1-based row position in ``order_by`` order (a total order), plus the row count ``total``."""
    return global_cumsum(df, order_by, None, out=out, total=total, partitions=partitions)


def exact_percentiles(df: DataFrame, value: str | Column, probs: list[float],
                      partitions: int | None = None) -> DataFrame:
    """One row with the exact linearly interpolated percentiles of ``value`` (nulls skipped).

    Same definition as SQL ``percentile`` / pandas ``quantile``: with sorted values x[0..n-1]
    and h = (n-1)p, the result is x[floor h] + (h - floor h)(x[ceil h] - x[floor h]).
    Distinct values are counted first, so the sort moves one row per distinct value; no
    task ever holds more than one range partition of them. Columns: p0, p1, ... and n.
    """
    v = F.col(value) if isinstance(value, str) else value
    counts = df.select(v.cast("double").alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).alias("c"))
    cum = global_cumsum(counts, ["v"], "c", out="cum_end", total="n", partitions=partitions)
    first_pos = F.col("cum_end") - F.col("c")   # 0-based position of the first copy of v
    last_pos = F.col("cum_end") - 1
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when((first_pos <= lo) & (lo <= last_pos), F.col("v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((first_pos <= hi) & (hi <= last_pos), F.col("v"))).alias(f"_hi{i}"))
        aggs.append(F.max(h - lo).alias(f"_fr{i}"))
    picked = cum.agg(*aggs)
    return picked.select(
        "n", *[(F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"p{i}")
               for i in range(len(probs))])


def percentile_values(df: DataFrame, value: str | Column, probs: list[float]) -> list[float | None]:
    """Exact percentiles as Python floats (a single small row reaches the driver)."""
    row = exact_percentiles(df, value, probs).first()
    return [row[f"p{i}"] for i in range(len(probs))]


def grouped_percentiles(df: DataFrame, group: str, value: str, probs: list[float],
                        partitions: int | None = None) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per ``group`` (nulls skipped), for a small
    number of groups (e.g. several columns stacked as (column, value) rows) in ONE sort.

    Rows are ordered by (group, value); a group's positions are the global running count
    minus the rows of all earlier groups. Columns: group, n, p0, p1, ..."""
    counts = (df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
              .where(F.col("v").isNotNull()).groupBy("g", "v").agg(F.count(F.lit(1)).alias("c")))
    cum = global_running(counts, ["g", "v"], {"cum_end": F.col("c")}, partitions)
    # Group sizes from the materialised running sums (one row per group).
    sizes = cum.groupBy("g").agg(F.sum("c").alias("n"))
    starts = sizes.withColumn("start", F.coalesce(F.sum("n").over(
        Window.orderBy("g").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = (cum.join(F.broadcast(starts), "g")
             .withColumn("last_pos", F.col("cum_end") - F.col("start") - 1)
             .withColumn("first_pos", F.col("last_pos") - F.col("c") + 1))
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when((F.col("first_pos") <= lo) & (lo <= F.col("last_pos")), F.col("v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("first_pos") <= hi) & (hi <= F.col("last_pos")), F.col("v"))).alias(f"_hi{i}"))
        aggs.append(F.max(h - lo).alias(f"_fr{i}"))
    picked = local.groupBy("g").agg(*aggs)
    return picked.select(
        F.col("g").alias(group), "n",
        *[(F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"p{i}")
          for i in range(len(probs))])


def column_percentiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact percentiles of several numeric columns with one distributed sort; small result."""
    stacked = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "_col", "_val")
    rows = {r["_col"]: r for r in grouped_percentiles(stacked, "_col", "_val", probs).collect()}
    return {c: ([rows[c][f"p{i}"] for i in range(len(probs))] if c in rows else [None] * len(probs))
            for c in columns}


def top_k(df: DataFrame, k: int, order_by: list, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order_by`` order with a 1-based rank (TakeOrderedAndProject: each
    task keeps only its k best rows, so only k rows per task cross the shuffle)."""
    order_cols = _order_cols(order_by)
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order_by: list,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group (row_number <= k), rank 1..k.

    Spark plans this with a per-partition group limit before the window (rank-limit
    push-down), so a large group is cut to k rows on the map side.
    """
    order_cols = _order_cols(order_by)
    w = Window.partitionBy(*group).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
