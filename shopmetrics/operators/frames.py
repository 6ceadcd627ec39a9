"""General DataFrame operators with the semantics the analyses rely on: value counts,
quantile labels, fixed-width histograms with empty bins, scaling, summaries, splits,
samples, pivots, tagged unions and label roll-ups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.functions.numeric import bin_by_edges, md5_bucket, md5_order_key, right_closed_bin
from shopmetrics.operators.ranking import column_percentiles, global_rank


def value_counts(df: DataFrame, col: str, normalize: bool = False) -> DataFrame:
    """Rows per non-null value, largest first (ties by value); share in percent if ``normalize``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if normalize:
        counts = counts.withColumn("share", F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy()))
    return counts.orderBy(F.desc("count"), F.asc(col))


def qcut_labels(df: DataFrame, col: str, q: int, labels: list[str] | None = None, out: str = "bin") -> DataFrame:
    """Quantile bins with exact interpolated edges: bin = 1 + edges strictly below the value.
    Equal values share a bin; repeated edges collapse into one. ``labels`` name bins 1..q."""
    probs = [i / q for i in range(1, q)]
    edges = sorted(set(e for e in column_percentiles(df, [col], probs)[col] if e is not None))
    binned = df.withColumn(out, bin_by_edges(col, edges))
    if labels:
        binned = binned.withColumn(out, F.element_at(F.array(*[F.lit(x) for x in labels]), F.col(out)))
    return binned


def histogram(spark: SparkSession, df: DataFrame, col: str, low: float, width: float, bins: int,
              by: str | None = None) -> DataFrame:
    """Counts per right-closed bin (low + i w, low + (i + 1) w], empty bins kept; values at
    ``low`` or outside all bins are not counted. With ``by``, rows are (bin, by value, count)
    for every bin and every value of ``by``."""
    b = right_closed_bin(col, low, width, bins)
    keys = ["b"] + ([by] if by else [])
    counts = df.select(b.alias("b"), *([F.col(by)] if by else [])).where(F.col("b").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"))
    spine = spark.createDataFrame([(i, float(low + i * width), float(low + (i + 1) * width)) for i in range(bins)],
                                  "b int, bin_left double, bin_right double")
    if by:
        levels = df.select(by).distinct().withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        spine = levels.join(F.broadcast(spine), "b")
    return (spine.join(counts, keys, "left")
            .select("bin_left", "bin_right", *([by] if by else []),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def minmax_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - min) / (max - min) per column; a constant column maps to 0."""
    b = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = df
    for c in cols:
        lo, hi = b[f"lo_{c}"], b[f"hi_{c}"]
        out = out.withColumn(c, F.lit(0.0) if lo is None or hi == lo else (F.col(c) - F.lit(lo)) / F.lit(hi - lo))
    return out


def zscore(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population std per column; a zero std divides by 1."""
    s = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        out = out.withColumn(c, (F.col(c) - F.lit(s[f"m_{c}"])) / F.lit(s[f"s_{c}"] or 1.0))
    return out


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column (exact percentiles)."""
    qs = column_percentiles(df, cols, [0.25, 0.5, 0.75])
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        parts.append(df.agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                            F.min(x).alias("min"), F.max(x).alias("max")).select(
            F.lit(c).alias("column"), "count", "mean", "std", "min", F.lit(qs[c][0]).alias("p25"),
            F.lit(qs[c][1]).alias("median"), F.lit(qs[c][2]).alias("p75"), "max"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Box-plot figures: quartiles, 1.5 IQR whiskers clipped to the data, outlier count."""
    q1, med, q3 = column_percentiles(df, [col], [0.25, 0.5, 0.75])[col]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col(col)
    return df.agg(F.min(F.when(x >= lo, x)).alias("whisker_low"), F.max(F.when(x <= hi, x)).alias("whisker_high"),
                  F.count_if((x < lo) | (x > hi)).alias("outliers")).select(
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"), "whisker_low", "whisker_high",
        "outliers")


def regression_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares slope, intercept and R squared of y on x (pairs with both values)."""
    return df.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                  F.regr_r2(y, x).alias("r2"), F.regr_count(y, x).alias("n"))


def mode_per_group(df: DataFrame, group: str, col: str, out: str = "mode") -> DataFrame:
    """Most frequent non-null value per group, smallest value on ties."""
    counts = df.where(F.col(col).isNotNull()).groupBy(group, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(group).agg(F.min_by(col, F.struct(-F.col("_n"), F.col(col))).alias(out))


def first_non_null(df: DataFrame, group: str, col: str, order: str, out: str | None = None) -> DataFrame:
    """Per group, the value of ``col`` on the earliest row (by ``order``) where it is not null."""
    return df.where(F.col(col).isNotNull()).groupBy(group).agg(F.min_by(col, order).alias(out or col))


def latest_per_entity(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The row with the largest ``order_cols`` per key (a total order gives one row)."""
    w = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order_cols])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def pivot_counts(df: DataFrame, row: str, col: str, values: list) -> DataFrame:
    """Count table with one column per listed value of ``col`` (zeros filled). The value list
    is explicit, so the width never depends on the data."""
    return df.groupBy(row).pivot(col, values).count().fillna(0)


def hash_split(df: DataFrame, key: str, train_pct: int = 80, out: str = "split") -> DataFrame:
    """'train' when md5 bucket (0-99) of the key is below ``train_pct``; same key, same side."""
    return df.withColumn(out, F.when(md5_bucket(key) < train_pct, "train").otherwise("test"))


def stratified_split(df: DataFrame, label: str, key: str, train_share: float = 0.8, out: str = "split") -> DataFrame:
    """Within each label, the first floor(share * n) rows in md5 order of ``key`` train.
    Positions come from one parallel global rank over (label, md5, key)."""
    ranked = global_rank(df.withColumn("_h", md5_order_key(key)), [label, "_h", key], out="_pos", total="_n")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(
        Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per label value: a small broadcast.
    placed = ranked.join(F.broadcast(starts), label)
    inside = F.col("_pos") - F.col("_start")
    return placed.withColumn(out, F.when(inside <= F.floor(F.col("_size") * F.lit(train_share)), "train")
                             .otherwise("test")).drop("_h", "_pos", "_n", "_size", "_start")


def systematic_sample(df: DataFrame, order_by: list, points: int = 100) -> DataFrame:
    """Every s-th row in ``order_by`` order, s = max(1, n // points), starting with the first."""
    ranked = global_rank(df, order_by, out="_pos", total="_n")
    step = F.greatest(F.lit(1), F.floor(F.col("_n") / F.lit(points)))
    return ranked.where((F.col("_pos") - 1) % step == 0).drop("_n")


def tagged_union(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union by column name with a column naming each input."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def rollup_others(df: DataFrame, col: str, keep: list[str], value: str, label: str = "Others") -> DataFrame:
    """Sum ``value`` per label, folding every label outside ``keep`` into ``label``."""
    folded = F.when(F.col(col).isin(keep), F.col(col)).otherwise(F.lit(label))
    return df.groupBy(folded.alias(col)).agg(F.sum(value).alias(value))


def tier(c: Column | str, bounds: list[tuple[float, str]], otherwise: str, inclusive: bool = False) -> Column:
    """Label from ordered thresholds, first match wins: value > bound (>= if ``inclusive``)."""
    x = F.col(c) if isinstance(c, str) else c
    out = None
    for bound, name in bounds:
        cond = x >= bound if inclusive else x > bound
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.otherwise(otherwise)
