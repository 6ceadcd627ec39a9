"""Remove passages that repeat earlier text, word by word.

A passage of ``window`` words repeats if the same words also start earlier, in a document with a
smaller id or earlier in the same one. Repeats are found in three steps:

1. Every document is cut into non-overlapping blocks of half a window, and every rolling run of that
   length is a probe. Any window contains a whole block, so wherever a window repeats, a block of one
   occurrence equals a probe of the other. Only places with such a hit go on.
2. Hits are extended: all windows around them are compared over the corpus, and all but the first
   occurrence are marked. Neighbouring marks make up the maximal repeats.
3. Marked words are cut out of the documents.

Probes and windows travel as packed arrays of hashes and positions, a few bytes for each. A task first
settles repeats among its own documents and passes on one occurrence of each hash, so a passage that a
third of all documents share arrives as one entry per task, not per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shopmetrics.llm.common import SPACE_CHARS, SPACES, read_table, saved

SEGMENT_WORDS = 1_000_000
BUCKET_BYTES = 6_000_000  # of text, about a million words, whose probes meet in one task
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LAST_ID = 2**63 - 1  # documents without an id come after all others

SPANS = "row bigint, start int, end int"
PACKED = "bucket int, settled boolean, hashes binary, rows binary, ids binary, at binary"


def _mixed(total: np.ndarray) -> np.ndarray:
    total = (total ^ total >> np.uint64(32)) * FACTOR
    return total ^ total >> np.uint64(29)


def run_hashes(text: str, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by start."""
    words = text.encode().split()  # splits at ASCII white space only
    n = max(0, len(words) - length + 1)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(n, np.uint64)
    for k in range(length if n else 0):
        total = total * FACTOR + each[k:k + n]
    return _mixed(total)


def _segments(batches: Iterator[pd.DataFrame], entries_of: Callable[..., tuple]) -> Iterator[tuple]:
    """Arrays of entries_of(document), joined over documents up to about SEGMENT_WORDS entries."""
    held, size = [], 0
    for batch in batches:
        for document in batch.itertuples(index=False):
            held.append(entries_of(*document))
            size += len(held[-1][0])
            if size >= SEGMENT_WORDS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours starts."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def _spans(rows: np.ndarray, at: np.ndarray, length: int) -> pd.DataFrame:
    """Runs of ``length`` words at these places, merged where they touch."""
    if not len(rows):
        return pd.DataFrame({"row": rows, "start": at, "end": at})
    order = np.lexsort((at, rows))
    rows, at = rows[order], at[order]
    new = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (at[1:] > at[:-1] + length))))
    return pd.DataFrame({"row": rows[new], "start": at[new], "end": at[np.append(new[1:], len(at)) - 1] + length})


def _packed(bucket: np.ndarray, settled: bool, **arrays: np.ndarray) -> pd.DataFrame:
    """One row per bucket with its part of each array."""
    order = np.argsort(bucket, kind="stable")
    starts = _group_starts(bucket[order]) if len(order) else order
    parts = {name: [p.tobytes() for p in np.split(a[order], starts[1:])] if len(order) else []
             for name, a in arrays.items()}
    return pd.DataFrame({"bucket": bucket[order][starts].astype(np.int32), "settled": settled, "hashes": b"",
                         "ids": b"", "rows": b"", "at": b""} | parts)


def _settled(spans: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Spans that need no comparison with other tasks, packed so that they take the same way."""
    rows = spans["row"].to_numpy(np.int64)
    return _packed(rows % buckets, True, rows=rows, at=spans["start"].to_numpy(np.int32),
                   hashes=spans["end"].to_numpy(np.int32))


def _unpacked(packed: pd.DataFrame, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(packed[name]), kind) for name, kind in kinds.items()]


def _compared(sent: DataFrame, buckets: int, compare: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Spans per document: those settled before, and what ``compare`` finds in the rest of each bucket. There are as many
    tasks as buckets, so what a task reads doesn't grow with the corpus."""
    def meet(packed: pd.DataFrame) -> pd.DataFrame:
        rows, start, end = _unpacked(packed[packed["settled"]], rows=np.int64, at=np.int32, hashes=np.int32)
        before = pd.DataFrame({"row": rows, "start": start, "end": end})
        rest = packed[~packed["settled"]]
        return pd.concat([before, compare(rest)]) if len(rest) else before

    spans = saved(sent.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(meet, SPANS))
    by_row = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return saved(by_row.select("row", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")))


def _block_hits(docs: DataFrame, block: int, buckets: int) -> DataFrame:
    """Where probes equal a block elsewhere, and where those blocks are. The hashes sent are short: a few
    places too many cost time in the next step, but change no result."""
    def probes(row: int, text: str) -> tuple:
        hashes = run_hashes(text, block)
        return hashes, np.full(len(hashes), row), np.arange(len(hashes), dtype=np.int32)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hashes, rows, at in _segments(batches, probes):
            order = np.argsort(hashes, kind="stable")
            starts = _group_starts(hashes[order])
            again = np.repeat(np.diff(np.append(starts, len(order))) > 1, np.diff(np.append(starts, len(order))))
            yield _settled(_spans(rows[order[again]], at[order[again]], block), buckets)
            is_block = np.maximum.reduceat((at[order] % block == 0).astype(np.uint32), starts)
            # Back in document order, where rows and positions compress well.
            place = np.argsort(order[starts])
            first, is_block = order[starts][place], is_block[place]
            yield _packed((hashes[first] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets), False, rows=rows[first],
                          at=at[first], hashes=(hashes[first] >> np.uint64(33)).astype(np.uint32) << 1 | is_block)

    def compare(packed: pd.DataFrame) -> pd.DataFrame:
        hashes, rows, at = _unpacked(packed, hashes=np.uint32, rows=np.int64, at=np.int32)
        order = np.argsort(hashes, kind="stable")
        starts = _group_starts(hashes[order] >> 1)
        sizes = np.diff(np.append(starts, len(order)))
        hit = order[np.repeat((sizes > 1) & (np.maximum.reduceat(hashes[order] & 1, starts) > 0), sizes)]
        return _spans(rows[hit], at[hit], block)

    return _compared(docs.select("row", "text").mapInPandas(send, PACKED), buckets, compare)


def _later_windows(docs: DataFrame, block: int, buckets: int) -> DataFrame:
    """Words of all windows around hits whose words also start earlier, for rows of (row, id, text,
    starts, ends). Windows are dealt out by the smallest hash of their runs, which neighbours often share,
    so that marks of neighbours meet and travel back as one span."""
    def windows(row: int, doc_id: int, text: str, starts: np.ndarray, ends: np.ndarray) -> tuple:
        runs = run_hashes(text, block)
        n = max(0, len(runs) - block)
        edges = np.zeros(n + 1, np.int32)
        np.add.at(edges, np.clip(starts - block, 0, n), 1)
        np.add.at(edges, np.clip(ends - block + 1, 0, n), -1)
        at = np.flatnonzero(np.cumsum(edges[:n]) > 0).astype(np.int32)
        if not len(at):
            return runs[:0], runs[:0], np.zeros(0, np.int64), np.zeros(0, np.int64), at
        least = np.lib.stride_tricks.sliding_window_view(runs, block + 1).min(axis=1)
        return (_mixed(runs[:n] * FACTOR + runs[block:])[at], least[at], np.full(len(at), row),
                np.full(len(at), doc_id), at)

    def in_order(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries by hash and place; for each, whether it lies later than the first of its hash; the firsts."""
        order = np.lexsort((at, ids, hashes))
        starts = _group_starts(hashes[order])
        first = np.repeat(order[starts], np.diff(np.append(starts, len(order))))
        return order, (ids[order] != ids[first]) | (at[order] != at[first]), order[starts]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hashes, least, rows, ids, at in _segments(batches, windows):
            order, later, first = in_order(hashes, ids, at)
            yield _settled(_spans(rows[order[later]], at[order[later]], 2 * block), buckets)
            # Rows that repeat a document entirely share its places, so one entry stands for all of them.
            first = np.sort(first)
            yield _packed(least[first] % np.uint64(buckets), False, hashes=hashes[first], rows=rows[first],
                          ids=ids[first], at=at[first])

    def compare(packed: pd.DataFrame) -> pd.DataFrame:
        hashes, rows, ids, at = _unpacked(packed, hashes=np.uint64, rows=np.int64, ids=np.int64, at=np.int32)
        order, later, _ = in_order(hashes, ids, at)
        return _spans(rows[order[later]], at[order[later]], 2 * block)

    return _compared(docs.select("row", "id", "text", "starts", "ends").mapInPandas(send, PACKED), buckets, compare)


@pandas_udf(StringType())
def _without_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Words outside the spans, joined by one space; null where there are no spans."""
    def cut(text: str | None, first: np.ndarray | None, last: np.ndarray | None) -> str | None:
        if first is None:
            return None
        words = text.encode().split()
        kept, at = [], 0
        for start, end in zip(first, last):
            kept += words[at:start]
            at = max(at, end)
        return b" ".join(kept + words[at:]).decode()

    return pd.Series([cut(*each) for each in zip(texts, starts, ends)], dtype=object)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the words of repeated windows: doc_id, n_words, n_removed and text, the kept words
    joined by one space.

    Null texts have no words, texts shorter than a window stay whole. Rows with the same doc_id and text are
    the same document: they repeat earlier ones alike and not each other. Rows with the same doc_id and
    different texts are compared by position. Documents without an id come last. Other columns are left out, and an empty
    table gives no rows. ``window`` must be even.
    """
    if window % 2:
        raise ValueError("the window must have two whole blocks")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // BUCKET_BYTES))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id",
                       F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), text.alias("text"))
    hits = _block_hits(rows, window // 2, buckets)
    repeats = _later_windows(rows.join(hits, "row"), window // 2, buckets)
    plain = F.regexp_replace(F.btrim("text", F.lit(SPACE_CHARS)), SPACES, " ")
    count = lambda words: F.when(words == "", 0).otherwise(
        F.length(words) - F.length(F.translate(words, " ", "")) + 1).cast("bigint")
    cut = rows.join(repeats, "row", "left").select(
        "doc_id", plain.alias("plain"),
        _without_spans(F.when(F.col("starts").isNotNull(), F.col("text")), "starts", "ends").alias("cut"))
    kept = cut.select("doc_id", count(F.col("plain")).alias("n_words"), F.coalesce("cut", "plain").alias("text"))
    return kept.select("doc_id", "n_words", (F.col("n_words") - count(F.col("text"))).alias("n_removed"), "text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words or more that appeared before are gone."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
