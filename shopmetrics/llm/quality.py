"""Quality rules: fixed limits per document, then outliers among documents of the same kind.

Every document gets a vector of transformed statistics. Per language and source, the minimum
covariance determinant is approached by concentration steps: estimate centre and covariance from
the half of the documents that lie closest to the present estimate, and repeat until it settles.
Frequent junk can attract such a search, so several run side by side from different starts, and the
one with the smallest determinant counts. Each estimate is
blended with that of the whole language, which counts as a fixed number of documents: it decides in
tiny groups and hardly matters in large ones. Documents whose Mahalanobis distance from the blended
centre is too large are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopmetrics.llm.common import SPACE_CHARS, counted, let, read_table, saved, shingle_hashes, words_of

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
FEATURES = ("word_length", "symbol_share", "line_repeats", "word_repeats")
# Least standard deviations of the features: in most groups nearly all documents have no repeats at
# all, and an estimate of zero spread would reject every document that repeats one line.
LEAST_SPREAD = {"word_length": 0.05, "symbol_share": 0.25, "line_repeats": 0.5, "word_repeats": 1.0}
# Median of a chi-squared variable with four degrees of freedom; scales the half's covariance.
CHI2_4_MEDIAN = 3.3567
# Distance of a standard normal variable's quartiles from its median.
NORMAL_QUARTILE = 0.6745
# Searches per pool, and the change of a determinant's logarithm below which one has settled.
STARTS = 6
SETTLED = 0.005
# Places of a covariance's lower triangle, and the columns of an estimate.
LOWER = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
PARAMETERS = [f"m_{i}" for i in range(len(FEATURES))] + [f"c_{i}{j}" for i, j in LOWER]


def repeated_words(hashes: Column, length: int) -> Column:
    """Number of words covered by windows whose hash occurs twice or more in the array."""
    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda v, i: F.struct(v.alias("hash"), i.alias("at"))))
        repeats = let(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i + 1)["hash"] == x["hash"]) | (i > 0) & (F.get(s, i - 1)["hash"] == x["hash"]),
            (i > 0) & (F.get(s, i - 1)["hash"] == x["hash"]), F.lit(False))))
        return F.aggregate(
            F.sort_array(F.transform(repeats, lambda x: x["at"])),
            F.struct(F.lit(-length).alias("last"), F.lit(0).alias("total")),
            lambda done, at: F.struct(at.alias("last"), (
                done["total"] + F.least(at - done["last"], F.lit(length))).alias("total")),
            lambda done: done["total"])

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    repeats = lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    with_words = lambda lines: F.filter(lines, lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    # Most texts repeat no line at all, so that blank lines needn't be told apart.
    return let(F.split(text, "\n", -1), lambda lines: F.when(repeats(lines) == 0, F.lit(0)).otherwise(
        let(with_words(lines), repeats)))


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text."""
    text = F.coalesce(text, F.lit(""))
    counts = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_words(shingle_hashes(w, REPEAT_WINDOW), REPEAT_WINDOW).cast("bigint").alias("n_repeat_words")))
    return let(counts, lambda c: F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
        (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("bigint").alias("n_symbols"),
        repeated_lines(text).cast("bigint").alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words")))


def _features(stats: DataFrame) -> DataFrame:
    """Shares on a log scale; the added constants damp the noise of short texts."""
    per_hundred = lambda count, base: F.log1p(100 * F.col(count) / (F.col(base) + 50))
    return stats.withColumns({
        "word_length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)),
        "symbol_share": per_hundred("n_symbols", "word_chars"),
        "line_repeats": per_hundred("n_dup_lines", "n_words"),
        "word_repeats": per_hundred("n_repeat_words", "n_words")})


def _factored(sums: DataFrame, least: float = 1.0) -> DataFrame:
    """Replaces covariances c_ij by their Cholesky factor l_ij, whose diagonal is kept above ``least`` times the
    least spread."""
    for i, j in LOWER:
        rest = F.col(f"c_{i}{j}") - sum((F.col(f"l_{i}{n}") * F.col(f"l_{j}{n}") for n in range(j)), F.lit(0.0))
        floor = (least * LEAST_SPREAD[FEATURES[i]]) ** 2
        sums = sums.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(rest, F.lit(floor))) if i == j else rest / F.col(f"l_{j}{j}"))
    return sums.drop(*[f"c_{i}{j}" for i, j in LOWER])


def _starts(members: DataFrame) -> DataFrame:
    """First estimates per pool and start: around the medians, and around a few documents chosen by hash."""
    n = range(len(FEATURES))
    found = members.groupBy("pool").agg(
        *[F.percentile_approx(f, [0.25, 0.5, 0.75], 10000).alias(f"q_{i}") for i, f in enumerate(FEATURES)],
        *[F.min_by(F.array(*FEATURES), F.xxhash64(F.lit(k), *FEATURES)).alias(f"document_{k}") for k in range(1, STARTS)])
    centres = F.array(F.array(*[F.get(f"q_{i}", F.lit(1)) for i in n]), *[F.col(f"document_{k}") for k in range(1, STARTS)])
    # Junk mostly lies to one side and widens only that one.
    spread = lambda i: F.least(F.get(f"q_{i}", F.lit(1)) - F.get(f"q_{i}", F.lit(0)),
                               F.get(f"q_{i}", F.lit(2)) - F.get(f"q_{i}", F.lit(1))) / NORMAL_QUARTILE
    return _factored(found.select("*", F.posexplode(centres).alias("start", "centre")).select(
        "pool", "start", *[F.get("centre", F.lit(i)).alias(f"m_{i}") for i in n],
        *[(spread(i) * spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}{j}") for i, j in LOWER])).withColumn(
        "volume", F.lit(float("inf")))


def _distances(rows: DataFrame, estimates: DataFrame, *more: str) -> DataFrame:
    """Adds the squared Mahalanobis distance from the estimate of the row's pool, null without a pool, and the
    estimate's columns ``more``."""
    joined = rows.join(estimates, "pool", "left")
    for i, feature in enumerate(FEATURES):
        known = sum((F.col(f"l_{i}{j}") * F.col(f"z_{j}") for j in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", (F.col(feature) - F.col(f"m_{i}") - known) / F.col(f"l_{i}{i}"))
    squared = reduce(lambda a, b: a + b, [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(FEATURES))])
    return joined.select(*rows.columns, *more, squared.alias("distance"))


def _medians(members: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per pool: number of documents and median distance."""
    return _distances(members, estimates).groupBy("pool").agg(
        F.count("*").alias("size"), F.percentile_approx("distance", 0.5, 10000).alias("median"))


def _closest_half(members: DataFrame, estimates: DataFrame) -> DataFrame:
    """The next estimates: centre and covariance of the half of each pool that is closest to the present ones.

    Moments are summed up per narrow ring of distances, so that one pass is enough; the ring in which the half
    ends counts in part. ``volume`` is the logarithm of the determinant's root, and ``moving`` says that it still shrinks."""
    ring = F.floor(16 * F.log2(F.col("distance") + 0.001))
    key = ["pool", "start", "volume"]
    rings = _distances(members, estimates, "start", "volume").groupBy(*key, ring.alias("ring")).agg(
        F.count("*").alias("n"), *[F.sum(f).alias(f"s_{i}") for i, f in enumerate(FEATURES)],
        *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"s_{i}{j}") for i, j in LOWER])
    pool = Window.partitionBy(*key)
    total, until = F.sum("n").over(pool), F.sum("n").over(pool.orderBy("ring"))
    half = F.least(total, (total + len(FEATURES) + 1) / 2)
    inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (half - until + F.col("n")) / F.col("n")))
    mean = lambda c: F.sum(F.col("inside") * F.col(c)) / F.sum(F.col("inside") * F.col("n"))
    sums = rings.withColumn("inside", inside).groupBy(*key).agg(
        *[mean(f"s_{i}").alias(f"m_{i}") for i in range(len(FEATURES))],
        *[(mean(f"s_{i}{j}") - mean(f"s_{i}") * mean(f"s_{j}")).alias(f"c_{i}{j}") for i, j in LOWER])
    volume = sum((F.log(f"l_{i}{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return _factored(sums).withColumn("moving", volume < F.col("volume") - SETTLED).withColumn("volume", volume)


def _concentrated(members: DataFrame, pools: int) -> DataFrame:
    """Robust estimate per pool: the one with the smallest determinant of all starts."""
    estimates = saved(_closest_half(members, counted(saved(_starts(members)), pools * STARTS)))
    # Ends, as each round shrinks a determinant that has a lower limit.
    while moving := estimates.filter("moving").count():
        estimates = saved(_closest_half(members, counted(estimates.filter("moving"), moving)).unionByName(
            estimates.filter(~F.col("moving"))))
    names = [c for c in estimates.columns if c[:2] in ("m_", "l_")]
    best = estimates.groupBy("pool").agg(F.min_by(F.struct(*names), F.struct("volume", "start")).alias("best"))
    return counted(saved(best.select("pool", "best.*")), pools)


def _blended(groups: DataFrame, estimates: DataFrame, language_weight: float) -> DataFrame:
    """Per group (pool, language): its own estimate and its language's as one, weighted by the group's size.

    The distance between both centres adds to the covariance. A group that is unlike its language as a whole thus
    isn't rejected as a whole, unless it is tiny."""
    own = estimates.select("pool", "size", *[F.col(c).alias(f"own_{c}") for c in PARAMETERS])
    rest = estimates.select(F.col("pool").alias("language"), *[F.col(c).alias(f"all_{c}") for c in PARAMETERS])
    share = F.col("size") / (F.col("size") + language_weight)
    mean = lambda c: share * F.col(f"own_{c}") + (1 - share) * F.col(f"all_{c}")
    apart = lambda i: F.col(f"own_m_{i}") - F.col(f"all_m_{i}")
    return _factored(groups.join(own, "pool").join(rest, "language").select(
        "pool", *[mean(f"m_{i}").alias(f"m_{i}") for i in range(len(FEATURES))],
        *[(mean(f"c_{i}{j}") + share * (1 - share) * apart(i) * apart(j)).alias(f"c_{i}{j}") for i, j in LOWER]), 0.5)


def robust_distances(rows: DataFrame, groups: DataFrame, n_groups: int, language_weight: float) -> DataFrame:
    """Adds ``distance`` to rows with a pool, its language and features: squared Mahalanobis distance under the blended
    estimate, scaled so that the median of a large pool is that of normally distributed data. ``groups`` has
    the ``n_groups`` pairs of pool and language; rows without a pool take no part and get null."""
    members = rows.filter(F.col("pool").isNotNull()).select(F.explode(F.array("pool", "language")).alias("pool"), *FEATURES)
    estimates = _concentrated(members, 2 * n_groups)
    scale = F.greatest(F.col("median") / CHI2_4_MEDIAN, F.lit(0.25))
    scaled = saved(estimates.join(_medians(members, estimates), "pool").select(
        "pool", "size", *[f"m_{i}" for i in range(len(FEATURES))],
        *[(scale * sum((F.col(f"l_{i}{n}") * F.col(f"l_{j}{n}") for n in range(j + 1)), F.lit(0.0))).alias(f"c_{i}{j}")
          for i, j in LOWER]))
    return _distances(rows, counted(saved(_blended(groups, scaled, language_weight)), n_groups))


def document_key() -> Column:
    """Identifies a document by all that its verdict depends on."""
    return F.xxhash64("doc_id", "text", "lang", "source")


def quality_verdicts(docs: DataFrame, max_distance: float = 60.0, language_weight: float = 100.0) -> DataFrame:
    """Statistics and verdict of every document row of (doc_id, text, lang, source).

    Returns doc_id, key (see document_key), the statistics, base_failed, distance and kept.
    A null text counts as empty and fails. Null languages and sources form groups of their own.
    Repeated rows are judged one by one. In the estimate of a group, its language counts as
    ``language_weight`` documents. ``max_distance`` is a squared distance far beyond the spread of normal data,
    so that only texts unlike the rest of their group go.
    """
    stats = docs.select("doc_id", document_key().alias("key"), F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("source", F.lit("")).alias("source"), text_statistics(F.col("text")).alias("stats"))
    flat = saved(stats.select("doc_id", "key", "lang", "source", "stats.*").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    # A group's name starts with a digit, a language's doesn't.
    pool, language = F.concat_ws("\x1f", F.length("lang"), "lang", "source"), F.concat(F.lit("\x1f"), "lang")
    pooled = _features(flat.withColumns({"pool": F.when(~F.col("base_failed"), pool), "language": language}))
    groups = saved(pooled.filter(F.col("pool").isNotNull()).select("pool", "language").distinct())
    return robust_distances(pooled, groups, groups.count(), language_weight).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)).drop(
        "lang", "source", "pool", "language", *FEATURES)


def good_documents(docs: DataFrame, max_distance: float = 60.0, language_weight: float = 100.0) -> DataFrame:
    """The rows of ``docs`` that pass, with all columns."""
    rejected = saved(quality_verdicts(docs, max_distance, language_weight).filter(~F.col("kept")).select("key").distinct())
    return docs.join(counted(rejected), document_key() == rejected["key"], "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
