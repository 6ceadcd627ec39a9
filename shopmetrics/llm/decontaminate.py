"""Find passages of benchmark items in documents.

An item's windows are its runs of ``window`` consecutive words (a shorter item is one window).
A window can only occur where all of its word shingles occur, so it is enough to look for one of
them: the rarest in the corpus. Steps:

1. Documents are cut into shingles and kept only where an item has the same shingle. This gives
   the shingles' frequencies over all documents and an index of (document, position, shingle).
2. Shingles of each window are ordered by rarity. Windows with a shingle that never occurs drop
   out; of the others the first one, the necessary prefix for full containment, is joined.
3. A joined position fixes where the window would start. It must fit into the document, and
   every other shingle of the window must stand at its own place.

Shingles are compared by 64-bit hashes. As shingles of a window overlap, a false match would need
hash collisions at the very place where all neighbours match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.common import counted, let, read_table, saved, shingle_hashes

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
NO_SHINGLE = 0  # stands for the document itself, so that documents without a match stay


def document_key() -> Column:
    """Identifies a document by its content, so that decisions find their way back to all its rows."""
    return F.xxhash64("doc_id", "text")


def plain_words(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits and of any other characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), LETTERS, LETTERS.lower())
    return F.filter(F.split(lower, SEPARATORS, -1), lambda w: w != "")


def item_windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Distinct windows of all items as (window_id, item_id, length, width, shingles): ``width`` is
    the words per shingle, which is less than ``shingle`` only in items shorter than that."""
    words = items.select("item_id", plain_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    runs = words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))),
        lambda i: F.slice("words", i, window))).alias("run")).distinct()
    sized = runs.select("item_id", F.xxhash64("run").alias("window_id"), F.size("run").alias("length"),
                        F.least(F.size("run"), F.lit(shingle)).alias("width"), "run")
    hashes = F.lit(None).cast("array<bigint>")
    for k in range(1, shingle + 1):
        hashes = F.when(F.col("width") == k, shingle_hashes(F.col("run"), k)).otherwise(hashes)
    return sized.select("item_id", "window_id", "length", "width", hashes.alias("shingles"))


def _matched_shingles(docs: DataFrame, known: DataFrame, widths: list[int]) -> DataFrame:
    """Positions (row, doc_id, key, n_words, at, shingle) of all document shingles found in ``known``,
    and one row with NO_SHINGLE for every document."""
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", document_key().alias("key"),
                        plain_words(F.col("text")).alias("words"))
    found = F.array(F.array(F.lit(NO_SHINGLE).cast("bigint")), *[shingle_hashes(F.col("words"), k) for k in widths])
    lists = words.select("row", "doc_id", "key", F.size("words").alias("n_words"), F.explode(found).alias("hashes"))
    return lists.select("row", "doc_id", "key", "n_words", F.posexplode("hashes").alias("at", "shingle")).join(
        known, "shingle", "left_semi")


def passage_hits(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> tuple[DataFrame, DataFrame]:
    """Occurrences of item windows in documents.

    Returns two frames: all documents as (row, doc_id, key, n_words), and every occurrence as (row,
    start, length, item_id), positions counted in words. Items and documents without words match
    nothing, equal items are all reported, and repeated document rows are searched one by one.
    """
    windows = saved(item_windows(items, window, shingle))
    widths = sorted(r.width for r in windows.select("width").distinct().collect())
    known = saved(windows.select(F.explode("shingles").alias("shingle")).union(
        windows.sparkSession.range(1).select(F.lit(NO_SHINGLE).cast("bigint").alias("shingle"))).distinct())
    matched = saved(_matched_shingles(docs, counted(known, known.count()), widths))
    documents = matched.filter(F.col("shingle") == NO_SHINGLE).select("row", "doc_id", "key", "n_words")
    index = matched.filter(F.col("shingle") != NO_SHINGLE).select("row", "n_words", "at", "shingle")

    frequency = index.groupBy("shingle").agg(F.count("*").alias("occurs"))
    distinct = windows.select("window_id", "length", "shingles").dropDuplicates(["window_id"])
    ordered = distinct.select("window_id", "length", F.size("shingles").alias("parts"),
                              F.posexplode("shingles").alias("offset", "shingle")).join(frequency, "shingle")
    prefixes = saved(ordered.groupBy("window_id", "length", "parts").agg(
        F.count("*").alias("present"), F.min(F.struct("occurs", "offset", "shingle")).alias("rarest"),
        F.collect_list(F.struct("offset", "shingle")).alias("tokens")).filter("present = parts").select(
        "window_id", "length", "parts", F.col("rarest.offset").alias("offset"),
        F.col("rarest.shingle").alias("shingle"), "tokens"))
    n_prefixes, n_windows = prefixes.count(), windows.count()

    start = F.col("at") - F.col("offset")
    candidates = index.join(counted(prefixes.drop("tokens"), n_prefixes), "shingle").filter(
        (start >= 0) & (start + F.col("length") <= F.col("n_words"))).select(
        "row", start.alias("start"), "window_id", "length", "parts")
    expected = candidates.join(counted(prefixes.select("window_id", F.explode("tokens").alias("token")), n_prefixes * window),
                               "window_id").select(
        "row", "start", "window_id", "length", "parts", (F.col("start") + F.col("token.offset")).alias("at"),
        F.col("token.shingle").alias("shingle"))
    held = expected.join(index.select("row", "at", "shingle"), ["row", "at", "shingle"]).groupBy(
        "row", "start", "window_id", "length", "parts").count().filter("count = parts")
    owners = windows.select("window_id", "item_id")
    return documents, held.select("row", "start", "length", "window_id").join(
        counted(owners, n_windows), "window_id").select("row", "start", "length", "item_id")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """Per document row: doc_id, key, n_words, n_hit (words inside any occurrence of an item window),
    n_items and item_ids (items with an occurrence, as text in order). Items without an id count
    as hits but are not listed."""
    documents, hits = passage_hits(docs, items, window, shingle)
    covered = lambda spans: F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda done, s: let(F.greatest(done["end"], s["start"] + s["length"]), lambda end: F.struct(
            end.alias("end"), (done["total"] + end - F.greatest(done["end"], s["start"])).alias("total"))),
        lambda done: done["total"])
    by_row = hits.groupBy("row").agg(
        covered(F.sort_array(F.collect_set(F.struct("start", "length")))).alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return documents.join(by_row, "row", "left").select(
        "doc_id", "key", F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"), ids.alias("item_ids"))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` without any item window, with all columns."""
    found = saved(contamination(docs, items, window, shingle).filter("n_hit > 0").select("key").distinct())
    return docs.join(counted(found), document_key() == found["key"], "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of benchmark items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
