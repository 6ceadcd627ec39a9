"""Training shards of nearly equal size that keep all copies of a text together.

Texts are ordered by a 64-bit hash; all rows with the same text form one group that is never
split. The smallest capacity that fits the ordered groups into the wanted number of shards is
found by binary search with a greedy check, and the order is cut there. The result is one
threshold hash per shard, so rows are placed without a join or a sort.

The search runs over summed sizes of hash ranges. Ranges that a cut may fall into are summed
again in finer ranges until every possible cut lies between two groups: each pass is one
grouped sum, and what the planner holds is bounded by shards and range counts, not by rows.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.common import read_table, saved

FIRST_BITS, MORE_BITS = 12, 6


@dataclass(frozen=True)
class HashRange:
    """Groups whose hash, shifted right by ``shift`` bits, equals ``prefix``."""
    prefix: int
    shift: int
    size: int
    single: bool

    @property
    def first_hash(self) -> int:
        return self.prefix << self.shift


def _range_sizes(rows: DataFrame, shift: int, within: Column | None = None) -> list[HashRange]:
    """Summed sizes per hash range, in order."""
    picked = rows if within is None else rows.filter(within)
    sums = picked.groupBy(F.shiftright("text_hash", shift).alias("prefix")).agg(
        F.sum("size").alias("size"), (F.min("text_hash") == F.max("text_hash")).alias("single"))
    return sorted((HashRange(r.prefix, shift, r.size, r.single) for r in sums.collect()),
                  key=lambda r: r.first_hash)


def _reach(ranges: list[HashRange], ends: list[int], capacity: int, shards: int, within_ranges: bool) -> list[int]:
    """Summed size that 1, 2, ... shards hold when each is filled up to the capacity. With
    ``within_ranges`` a cut may fall anywhere in a range of several groups (a bound from above)."""
    reached, at = [], 0
    for _ in range(shards):
        k = bisect_right(ends, at + capacity)
        whole = ends[k - 1] if k else 0
        open_range = within_ranges and k < len(ranges) and not ranges[k].single
        at = at + capacity if open_range else max(at, whole)
        reached.append(at)
    return reached


def _least_capacity(ranges: list[HashRange], ends: list[int], shards: int, within_ranges: bool) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _reach(ranges, ends, middle, shards, within_ranges)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def shard_starts(rows: DataFrame, shards: int) -> list[int]:
    """First hash of the second, third, ... shard, for rows of (text_hash, size). A shard that
    stays empty has no threshold, so there may be fewer than ``shards - 1``."""
    ranges = _range_sizes(rows, 64 - FIRST_BITS)
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        low = _least_capacity(ranges, ends, shards, True)
        high = _least_capacity(ranges, ends, shards, False)
        spans = list(zip(_reach(ranges, ends, low, shards, False), _reach(ranges, ends, high, shards, True)))
        unclear = [r for r, end in zip(ranges, ends)
                   if not r.single and any(end > a and end - r.size <= b for a, b in spans if a < ends[-1])]
        if not unclear:
            cuts = _reach(ranges, ends, high, shards, False)
            return [ranges[bisect_right(ends, at)].first_hash for at in cuts if at < ends[-1]]
        finer = []
        for shift in sorted({r.shift for r in unclear}):
            prefixes = [r.prefix for r in unclear if r.shift == shift]
            finer += _range_sizes(rows, max(0, shift - MORE_BITS), F.shiftright("text_hash", shift).isin(prefixes))
        ranges = sorted([r for r in ranges if r not in set(unclear)] + finer, key=lambda r: r.first_hash)
    return []


def shard_documents(docs: DataFrame, shards: int = 24, row_bytes: int = 8, slot_blocks: int = 1024) -> DataFrame:
    """Place every row of (doc_id, text) in a shard.

    Returns doc_id, size, text_crc32, shard (0 to shards - 1) and slot, a gapless number within
    the shard. size is the text's UTF-8 bytes plus ``row_bytes``. A null text has no bytes and
    forms its own group; repeated rows are placed one by one, in the same shard. Other columns
    are ignored. An empty table gives an empty result.

    Slots are numbered in ``slot_blocks`` blocks per shard that rows join by a random draw made
    once, so neither a large shard nor a text with many copies is numbered in one task.
    """
    text = F.col("text")
    rows = saved(docs.select(
        F.col("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + row_bytes).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(slot_blocks)).cast("int").alias("block")))
    starts = shard_starts(rows, shards)
    shard = sum(((F.col("text_hash") >= F.lit(s)).cast("int") for s in starts), F.lit(0))
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"), "block")
    before = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.expr("sum(count) OVER (PARTITION BY shard ORDER BY block) - count").alias("before"))
    numbered = placed.withColumn("place", F.expr(
        "row_number() OVER (PARTITION BY shard, block ORDER BY doc_id, text_crc32) - 1"))
    return numbered.join(before, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by nearly equal bytes over 24 shards."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
