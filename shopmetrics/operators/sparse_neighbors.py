"""Exact top-k neighbours by dot product of sparse vectors whose terms many items share.

A self-join on the term would emit every pair of items that share a common term. Instead, items are cut into
blocks; each pair of blocks is scored in a task of its own, which keeps the k best of each item, and these
are merged. A task holds two blocks of entries, whatever the number of items.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.session import saved

BLOCK_ENTRIES = 200_000


def _score_blocks(k: int, min_score: float):
    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["i", "t"])  # fixes the order of additions, so that ties stay ties
        ours, theirs = rows[rows["asks"]], rows[~rows["asks"]]
        items, item_no = np.unique(theirs["i"].to_numpy(), return_inverse=True)
        by_term = {t: (item_no[at], theirs["w"].to_numpy()[at]) for t, at in theirs.groupby("t").indices.items()}
        found = []
        for own, entries in ours.groupby("i"):
            scores = np.zeros(len(items))
            for term, weight in zip(entries["t"], entries["w"]):
                if term in by_term:
                    members, weights = by_term[term]
                    scores[members] += weight * weights
            scores = scores.round(12)  # equal but for the last digits: a tie
            scores[items == own] = -np.inf
            near = np.flatnonzero(scores > min_score)
            best = near[np.argsort(-scores[near], kind="stable")][:k]
            found.append(pd.DataFrame({"a": own, "b": items[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"a": items[:0], "b": items[:0], "score": np.zeros(0)})
    return score


def top_k_dot_neighbors(vectors: DataFrame, item: str, term: str, weight: str, k: int,
                        min_score: float = 0.0, blocks: int | None = None) -> DataFrame:
    """(a, rank, b, score): for each item a the k items b != a with the highest sum of
    weight_a * weight_b over shared terms, only score > ``min_score``, ties by b ascending."""
    entries = saved(vectors.select(F.col(item).alias("i"), F.col(term).cast("string").alias("t"),
                                   F.col(weight).cast("double").alias("w")))
    n = blocks or max(1, -(-entries.count() // BLOCK_ENTRIES))
    placed = entries.withColumn("block", F.pmod(F.xxhash64("i"), F.lit(n)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = placed.select(F.col("block").alias("x"), others.alias("y"), "i", "t", "w", F.lit(True).alias("asks"))
    asked = placed.select(others.alias("x"), F.col("block").alias("y"), "i", "t", "w", F.lit(False).alias("asks"))
    i_type = entries.schema["i"].dataType.simpleString()
    near = asking.union(asked).groupBy("x", "y").applyInPandas(
        _score_blocks(k, min_score), f"a {i_type}, b {i_type}, score double")
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("a", "rank", "b", "score")
