"""Hard negatives for contrastive training: rows of another label that score almost as well as an anchor's positives.

Anchors meet all rows in pairs of blocks, each in a task of its own. In a block, threshold searches find the
rows whose inner product with an anchor reaches a bound:

- The index lists the rows by dimension, in groups of a few. A row is not listed for its last dimensions if their
  part of any score, at most the product of both suffix norms, stays below the bound on its own.
- Partial scores are added up group by group. A row goes once its partial score and the product of the remaining norms
  together stay below the bound for every anchor at hand.
- The bound starts high, and falls for the anchors whose lists or score windows are not full yet.

Each block returns its best rows per anchor and window, which are merged by rank. Vectors hold whole numbers, so
scores are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.common import read_table, saved
from shopmetrics.llm.whitening import complete_vectors, fixed_point
from shopmetrics.operators.ranking import top_k_per_group

BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 16_384
GROUP = 8  # dimensions of an index list
BATCH = 64  # anchors searched together
SLACK = 1 + 1e-9  # norms are rounded, scores are not
STEPS = (0.8, 0.6, 0.4, 0.2)


class SuffixIndex:
    """Rows of a block with the norms of their last dimensions. Dimensions that vary most come first."""

    def __init__(self, x: np.ndarray):
        self.order = np.argsort(-(x ** 2).sum(axis=0), kind="stable")
        self.x = np.ascontiguousarray(x[:, self.order])
        self.cuts = [*range(0, x.shape[1], GROUP), x.shape[1]]
        self.norms = self.suffix_norms(self.x)

    def suffix_norms(self, x: np.ndarray) -> np.ndarray:
        """Norm of what is left of each row from each cut on; 0 at the last."""
        squares = np.add.reduceat(x ** 2, self.cuts[:-1], axis=1)
        return np.pad(np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1]), ((0, 0), (0, 1)))

    def reaching(self, anchors: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor the rows that score at least its bound, and their scores."""
        q = anchors[:, self.order]
        q_norms = self.suffix_norms(q) * SLACK
        # A row is listed up to the first cut from which on no anchor can reach its bound.
        most = (q_norms / np.maximum(bounds, 1e-300)[:, None]).max(axis=0)
        listed = (self.norms * most >= 1).sum(axis=1) if (bounds > 0).all() else np.full(len(self.x), len(self.cuts) - 1)
        rows = np.argsort(-listed, kind="stable")
        ends = np.searchsorted(-listed[rows], -np.arange(len(self.cuts)), side="left")
        rows = rows[:ends[0]]
        partial = np.zeros((len(q), len(rows)))
        for k, (start, end) in enumerate(zip(self.cuts, self.cuts[1:])):
            size = np.searchsorted(-listed[rows], -k, side="left")  # rows listed for this group come first
            if not size:
                break
            partial[:, :size] += q[:, start:end] @ self.x[rows[:size], start:end].T
            # What a row lacks is at most the product of the norms from the next cut on.
            alive = (partial + q_norms[:, k + 1, None] * self.norms[rows, k + 1] >= bounds[:, None]).any(axis=0)
            alive[size:] = True  # judged when their own last group was added
            if alive.mean() < 0.8:
                rows, partial = rows[alive], partial[:, alive]
        left = np.minimum(listed[rows], len(self.cuts) - 1)
        possible = partial + q_norms[:, left] * self.norms[rows, left] >= bounds[:, None]
        for anchor, bound, chosen in zip(q, bounds, possible):
            near = rows[chosen]
            scores = self.x[near] @ anchor
            yield near[scores >= bound], scores[scores >= bound]


def _lowered(index: SuffixIndex, anchors: np.ndarray, bounds: np.ndarray,
             take: Callable[[int, np.ndarray, np.ndarray, float], bool]) -> None:
    """Searches with falling bounds, a column each, until take(anchor, rows, scores, bound) says that an anchor has
    all it needs. The last column has to be low enough for everyone."""
    for first in range(0, len(anchors), BATCH):
        open_ones = np.arange(first, min(first + BATCH, len(anchors)))
        for column in bounds.T:
            found = index.reaching(anchors[open_ones], column[open_ones])
            full = [take(a, rows, scores, column[a]) for a, (rows, scores) in zip(open_ones, found)]
            open_ones = open_ones[~np.array(full, dtype=bool)]
            if not len(open_ones):
                break


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties by smaller id."""
    if len(rows) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        rows, scores = rows[at], scores[at]
    else:
        at = np.arange(len(rows))
    return at[np.lexsort((ids[rows], -scores))[:k]]


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block."""
    x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1).astype(float)
    return table["id"].to_numpy(), table["label"].to_numpy(), x


def _blocks(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """search(anchors, rows) for every pair of a block of anchors and a block of rows."""
    across, down = (max(1, -(-frame.count() // size)) for frame, size in ((anchors, BLOCK_ANCHORS), (rows, BLOCK_ROWS)))

    def placed(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    anchors = anchors.select(*[F.col(name).alias(name) for name in anchors.columns])  # apart from the rows they came from
    return placed(anchors, "_a", across, "_r", down).groupBy("_a", "_r").cogroup(
        placed(rows, "_r", down, "_a", across).groupBy("_a", "_r")).applyInArrow(search, schema)


def best_positives(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """anchor_id, positive_id, score and rank: the k best other rows of each anchor's label."""
    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("score", pa.float64())])

    def search(asking: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(asked):
            (own, own_labels, q), (ids, labels, x) = _columns(asking), _columns(asked)
            index = SuffixIndex(x)

            def take(a: int, near: np.ndarray, scores: np.ndarray, bound: float) -> bool:
                same = (labels[near] == own_labels[a]) & (ids[near] != own[a])
                near, scores = near[same], scores[same]
                if len(near) < k and bound > -np.inf:
                    return False
                best = _best(near, scores, ids, k)
                found.extend(zip([own[a]] * k, ids[near[best]], scores[best]))
                return True

            top = np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
            _lowered(index, q, np.column_stack([*(top * s for s in STEPS), np.full(len(q), -np.inf)]), take)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)] if found else
                                    [pa.array([], f.type) for f in schema], schema=schema)

    near = _blocks(rows, anchors, search, "anchor_id long, positive_id long, score double")
    return top_k_per_group(near, ["anchor_id"], k, [F.desc("score"), "positive_id"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The best ``negatives`` rows of another label for each anchor and each of its ``positives`` best rows of its own
    label, among those that score from ``least_percent`` to ``most_percent`` of the positive.

    ``vectors`` holds id and label (whole numbers) and x (array of whole numbers, equally long), without nulls. Of rows
    that share an id, the least by label, then vector, counts. Higher scores come first, ties by smaller id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score; a positive whose window is empty has no rows,
    as has every positive with a negative score. Scores are exact up to 2^53 / 100.
    """
    rows = saved(vectors.groupBy("id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "x")).alias("row"))
                 .select(F.col("id").cast("long").alias("id"), "row.*"))
    anchors = rows.where(is_anchor)
    pairs = saved(best_positives(rows, anchors, positives))
    wanted = pairs.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("score", "positive_id")).alias("wanted"))
    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("negative_id", pa.int64()),
                        ("positive_score", pa.int64()), ("negative_score", pa.int64())])

    def search(asking: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(asked):
            (own, own_labels, q), (ids, labels, x) = _columns(asking), _columns(asked)
            windows = [[(w["score"], w["positive_id"]) for w in row] for row in asking["wanted"].to_pylist()]

            def take(a: int, near: np.ndarray, scores: np.ndarray, bound: float) -> bool:
                other = labels[near] != own_labels[a]
                near, scores = near[other], scores[other]
                rows_of = []
                for score, positive in windows[a]:
                    fits = np.flatnonzero((100 * scores >= least_percent * score) & (100 * scores <= most_percent * score))
                    if len(fits) < negatives and 100 * bound > least_percent * score:
                        return False
                    best = fits[_best(near[fits], scores[fits], ids, negatives)]
                    rows_of += [(own[a], positive, ids[near[b]], int(score), int(scores[b])) for b in best]
                found.extend(rows_of)
                return True

            lowest = np.array([min(row)[0] for row in windows])
            floor, top = lowest * least_percent / 100, lowest * most_percent / 100
            _lowered(SuffixIndex(x), q, np.column_stack([*(floor + (top - floor) * s for s in STEPS), floor]), take)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)] if found else
                                    [pa.array([], f.type) for f in schema], schema=schema)

    near = _blocks(rows, anchors.join(wanted, "id"), search, "anchor_id long, positive_id long, negative_id long, "
                                                             "positive_score long, negative_score long")
    return top_k_per_group(near, ["anchor_id", "positive_id"], negatives, [F.desc("negative_score"), "negative_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every 50th embedding against all embeddings.

    To have labels that disagree with their neighbours, every 7th row takes the next of the ten labels. Rows without a
    label or with an incomplete vector (null, empty, shorter than the longest, or with null or non-finite entries) take no part.
    Without embeddings there are no rows.
    """
    rows = complete_vectors(read_table(spark, data_dir, "embeddings").where("label IS NOT NULL AND vec_id IS NOT NULL")
                            .select("vec_id", "embedding", "label"), "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select(F.col("vec_id").alias("id"), label.alias("label"), fixed_point(F.col("embedding"), 256).alias("x"))
    return mine_hard_negatives(vectors, F.col("id") % 50 == 0)
