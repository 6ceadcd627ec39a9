"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most two bits have at least six of their eight bytes in common,
position by position. The index therefore has a posting list for each choice of six byte positions
and their values: fingerprints meet in a list exactly if their tally of shared positional bytes
reaches six, and pairs with less never meet. Lists of single bytes would hold 1/256 of all
fingerprints each, and their pairs grow with the square of the corpus.

Only distinct fingerprints are indexed, so a list holds at most 65,536 of them, one for each value
of the two free bytes, whatever the corpus. Within a list the exact bit distance is verified by
looking up every value one or two bits away, and each cluster is reported as a star instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from shopmetrics.llm.common import counted, read_table, saved
from shopmetrics.llm.graph import connected_components

SEED = 42
FREE_BYTES = list(combinations(range(8), 2))
# Of each choice, the mask of the six other bytes as a signed number.
KEPT_BITS = [int(~np.int64(0) ^ np.uint64(255 << 8 * a | 255 << 8 * b).astype(np.int64)) for a, b in FREE_BYTES]
COUNT_ROWS = 65_536


def simhash(text: str | None, length: int) -> int:
    """Signed 64-bit fingerprint over shingles of ``length`` words; zero for a text without words."""
    # bytes.lower and bytes.split know ASCII letters and ASCII white space only, as wanted here.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - length + 1)
    bounds = zip(starts[:n].tolist(), ends[min(length, len(words)) - 1:].tolist())
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[a:b], SEED) for a, b in bounds), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, COUNT_ROWS):
        octets = hashes[k:k + COUNT_ROWS].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def _flips(bits: int) -> np.ndarray:
    """All 16-bit masks with one to ``bits`` bits set."""
    return np.array([sum(1 << b for b in chosen) for k in range(1, bits + 1) for chosen in combinations(range(16), k)])


def cluster_list(free: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """For distinct 16-bit values: index of the first member of each one's cluster, where values are
    linked if they differ by one of the flips."""
    place = np.full(65_536, -1, np.int32)
    place[free] = np.arange(len(free))
    near = place[free[:, None] ^ flips[None, :]]
    labels = np.arange(len(free))
    near = np.where(near < 0, labels[:, None], near)
    while True:
        lower = np.minimum(labels, labels[near].min(axis=1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other, directly or
    through others of the same posting list."""
    if not 0 <= max_bits <= 2:
        raise ValueError("six shared bytes are guaranteed for at most two differing bits")
    keys = F.array(*[F.struct(F.lit(no).alias("free"), F.col("fingerprint").bitwiseAND(
        F.lit(mask).cast("bigint")).alias("rest")) for no, mask in enumerate(KEPT_BITS)])
    lists = fingerprints.select("fingerprint", F.explode(keys).alias("key")).groupBy("key").agg(
        F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1).select("key.free", "members")
    flips = _flips(max_bits) if max_bits else np.zeros(0, np.int64)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stars = []
            for free, members in zip(batch["free"], batch["members"]):
                members = np.asarray(members, np.int64)
                a, b = FREE_BYTES[free]
                if len(members) == 2:
                    if np.bitwise_count((members[:1] ^ members[1:]).view(np.uint64))[0] <= max_bits:
                        stars.append(members[None, :])
                    continue
                values = (members >> 8 * a & 255) << 8 | members >> 8 * b & 255
                first = cluster_list(values, flips)
                stars.append(np.stack([members, members[first]], axis=1)[first != np.arange(len(first))])
            yield pd.DataFrame(np.concatenate(stars) if stars else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return lists.mapInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of every row of (doc_id, text).

    Returns doc_id, fingerprint (bigint) and component_id, the smallest doc_id that is reachable over
    links of at most ``max_bits`` differing bits. Null and blank texts have fingerprint zero and are linked
    like any other; repeated rows stay and share a component; null ids are never a component's id
    unless it has no other. An empty table gives an empty result.
    """
    @pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    marked = saved(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = saved(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    groups = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    components = saved(rooted.join(groups, "root").select("fingerprint", "component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their group of near-duplicates, with all
    columns. Of rows that share this id, one is kept."""
    groups = saved(near_duplicates(docs, shingle, max_bits))
    later = ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    shared = saved(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(later).alias("later")).filter("rows > 1"))
    dropped = saved(groups.filter(later).select("doc_id").union(shared.select("doc_id")).distinct())
    kept = docs.join(counted(dropped), docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
    firsts = shared.filter("not later").select("doc_id")
    n_firsts = firsts.count()
    if not n_firsts:
        return kept
    return kept.union(docs.join(counted(firsts, n_firsts), docs["doc_id"].eqNullSafe(firsts["doc_id"]), "left_semi")
                      .dropDuplicates(["doc_id"]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
