"""Latent-factor rating model: global mean + user bias + item bias + dot product of factors.

Biases are shrunken means fitted with two aggregations; the factors are MLlib ALS fitted on
the residual ratings. Predictions are clipped to the rating scale. The best unseen items of a user are searched
with upper bounds on their scores, so most pairs of users and items are never scored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.ranking import global_rank, top_k_per_group
from shopmetrics.session import saved

BLOCK_ITEMS = 20_000
STEP_ITEMS = 256  # scored together
GROUP_USERS = 5_000
ROUNDING = 1e-9


class FactorModel:
    """Fitted model: ``mu`` (float), ``user_bias`` (user, b_u), ``item_bias`` (item, b_i) and the
    ALS model on residuals, whose user / item ids are integer indexes."""

    def __init__(self, mu, user_bias, item_bias, als: ALSModel, users, items, scale):
        self.mu, self.user_bias, self.item_bias, self.als = mu, user_bias, item_bias, als
        self.users, self.items, self.scale = users, items, scale

    def factors(self):
        """(user, b_u, uf) and (item, b_i, if_) tables with factor arrays."""
        uf = (self.als.userFactors.withColumnRenamed("id", "uidx")
              .join(self.users, "uidx").join(self.user_bias, "user", "left")
              .select("user", F.coalesce("b_u", F.lit(0.0)).alias("b_u"), F.col("features").alias("uf")))
        itf = (self.als.itemFactors.withColumnRenamed("id", "iidx")
               .join(self.items, "iidx").join(self.item_bias, "item", "left")
               .select("item", F.coalesce("b_i", F.lit(0.0)).alias("b_i"), F.col("features").alias("if_")))
        return uf, itf

    def predict_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` (clipped) to (user, item) pairs; unknown sides fall back to biases / mean."""
        uf, itf = self.factors()
        return self._score(pairs.join(uf, "user", "left").join(itf, "item", "left"))

    def _score(self, df: DataFrame) -> DataFrame:
        dot = F.coalesce(F.aggregate(F.zip_with("uf", "if_", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x),
                         F.lit(0.0))
        raw = F.lit(self.mu) + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0)) + dot
        lo, hi = self.scale
        return df.withColumn("predicted", F.least(F.greatest(raw, F.lit(float(lo))), F.lit(float(hi)))).drop(
            "uf", "if_", "b_u", "b_i")

    def best_unseen(self, seen: DataFrame, k: int, extra: DataFrame | None = None, weight: float = 1.0,
                    cap: float = float("inf")) -> DataFrame:
        """(user, rank, item, predicted, score): for each user of ``seen`` the k best items not seen, ties by item.

        ``seen`` holds (user, item) pairs. score = weight * min(predicted, cap) + extra. Candidates are the rows of
        ``extra`` (item, extra) when given, else the model's items without any extra. Items are searched in order of promise, in
        blocks; a user meets a later block only if its best possible score reaches the user's k-th best so far."""
        uf, itf = self.factors()
        items = itf.withColumn("extra", F.lit(0.0)) if extra is None else extra.select("item", "extra").join(itf, "item", "left")
        zeros = F.array(*[F.lit(0.0)] * self.als.rank)
        floats = lambda name: F.coalesce(F.col(name).cast("array<double>"), zeros)
        users = saved(seen.groupBy("user").agg(F.collect_set("item").alias("seen")).join(uf, "user", "left").select(
            "user", "seen", F.coalesce("b_u", F.lit(0.0)).alias("bias"), floats("uf").alias("f")))
        norm = F.sqrt(F.aggregate("f", F.lit(0.0), lambda total, x: total + x * x))
        usual = users.agg(F.avg(norm)).first()[0] or 0.0
        promise = F.lit(weight) * (F.col("bias") + norm * usual) + F.col("extra")
        items = items.select("item", "extra", F.coalesce("b_i", F.lit(0.0)).alias("bias"), floats("if_").alias("f"))
        placed = saved(global_rank(items.withColumn("promise", promise), [F.desc("promise"), "item"]).withColumn(
            "block", F.floor((F.col("position") - 1) / BLOCK_ITEMS)).drop("n", "promise"))
        limits = placed.groupBy("block").agg(F.max("bias").alias("bias"), F.max(norm).alias("norm"), F.max("extra").alias("extra")
                                             ).orderBy("block").toPandas()
        rule = Scoring(self.mu, *self.scale, weight, cap)
        found = saved(_search_blocks(users.withColumn("block", F.lit(0).cast("long")), placed, k, rule))
        if len(limits) > 1:
            reached = found.groupBy("user").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
            asking = users.join(reached.where(F.col("n") == k), "user", "left").drop("n")
            found = found.unionByName(_search_blocks(_promising(asking, limits[1:], rule), placed, k, rule))
        return top_k_per_group(found, ["user"], k, [F.desc("score"), F.asc("item")]).select(
            "user", "rank", "item", "predicted", "score")

    def save(self, path: str) -> None:
        """Save to a new folder (existing output is never replaced); the mean is written last."""
        self.als.write().save(os.path.join(path, "als"))
        for name, df in (("user_bias", self.user_bias), ("item_bias", self.item_bias), ("users", self.users),
                         ("items", self.items)):
            df.write.mode("errorifexists").parquet(os.path.join(path, name))
        spark = self.user_bias.sparkSession
        spark.createDataFrame([(float(self.mu), float(self.scale[0]), float(self.scale[1]))],
                              "mu double, lo double, hi double").write.mode("errorifexists").parquet(
            os.path.join(path, "params"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """The model that save() wrote to ``path``."""
        table = lambda name: spark.read.parquet(os.path.join(path, name))
        mu, lo, hi = table("params").first()
        return cls(mu, table("user_bias"), table("item_bias"), ALSModel.load(os.path.join(path, "als")), table("users"),
                   table("items"), (lo, hi))


@dataclass
class Scoring:
    """Scores from biases and dot products; they rise with both, so a bound on these bounds the score."""

    mean: float
    low: float
    high: float
    weight: float
    cap: float

    def predicted(self, biases: np.ndarray, dots: np.ndarray) -> np.ndarray:
        return np.clip(self.mean + biases + dots, self.low, self.high)

    def score(self, predicted: np.ndarray, extra: np.ndarray) -> np.ndarray:
        return self.weight * np.minimum(predicted, self.cap) + extra

    def limit(self, biases: np.ndarray, norms: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """No score is above this, given the largest biases, products of norms and extras."""
        return self.score(self.predicted(biases, norms), extra) + ROUNDING


def _promising(users: DataFrame, limits: pd.DataFrame, rule: Scoring) -> DataFrame:
    """Each user once per block whose best possible score reaches ``least``; users without it meet every block."""
    blocks, bias, norm, extra = (limits[c].to_numpy() for c in ("block", "bias", "norm", "extra"))

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = np.array([np.linalg.norm(f) for f in frame["f"]])
            most = rule.limit(frame["bias"].to_numpy()[:, None] + bias, own[:, None] * norm, extra)
            wanted = most >= frame["least"].fillna(-np.inf).to_numpy()[:, None]
            row, block = np.nonzero(wanted)
            yield frame.drop(columns="least").iloc[row].assign(block=blocks[block])

    kinds = ", ".join(f"{name} {kind}" for name, kind in users.drop("least").dtypes)
    return users.mapInPandas(choose, f"{kinds}, block long")


def best_of_block(users: pd.DataFrame, items: pd.DataFrame, k: int, rule: Scoring) -> tuple[pd.DataFrame, int]:
    """The k best unseen items of each user among ``items``, which come in order of promise, and how many pairs were scored.

    Items are scored a few hundred at a time. A user is done once nothing that follows can reach the k-th best score."""
    names, bias, extra, factors = items["item"].to_numpy(), items["bias"].to_numpy(), items["extra"].to_numpy(), np.stack(items["f"])
    order = np.empty(len(names), int)
    order[np.argsort(names, kind="stable")] = np.arange(len(names))
    place = {name: at for at, name in enumerate(names)}
    seen = [np.sort([place[i] for i in row if i in place]).astype(int) for row in users["seen"]]
    own_bias, own = users["bias"].to_numpy(), np.stack(users["f"])
    own_norm = np.linalg.norm(own, axis=1)
    rest = lambda values: np.maximum.accumulate(values[::-1])[::-1]
    most_bias, most_norm, most_extra = rest(bias), rest(np.linalg.norm(factors, axis=1)), rest(extra)
    best, best_score = np.full((len(own), k), -1), np.full((len(own), k), -np.inf)
    active, scored = np.arange(len(own)), 0
    for start in range(0, len(names), STEP_ITEMS):
        limit = rule.limit(own_bias[active] + most_bias[start], own_norm[active] * most_norm[start], most_extra[start])
        active = active[limit >= best_score[active, -1]]
        if not len(active):
            break
        part = slice(start, start + STEP_ITEMS)
        found = rule.score(rule.predicted(own_bias[active, None] + bias[part], own[active] @ factors[part].T), extra[part])
        scored += found.size
        for row, user in enumerate(active):
            first, last = np.searchsorted(seen[user], (start, start + STEP_ITEMS))
            found[row, seen[user][first:last] - start] = -np.inf
        scores = np.hstack([best_score[active], found])
        at = np.hstack([best[active], np.broadcast_to(np.arange(start, start + found.shape[1]), found.shape)])
        chosen = np.lexsort((order[at], -scores))[:, :k]
        best[active], best_score[active] = (np.take_along_axis(a, chosen, axis=1) for a in (at, scores))
    user, rank = np.nonzero(best_score > -np.inf)
    item = best[user, rank]
    predicted = rule.predicted(own_bias[user] + bias[item], (own[user] * factors[item]).sum(axis=1))
    return pd.DataFrame({"user": users["user"].to_numpy()[user], "item": names[item], "predicted": predicted,
                         "score": best_score[user, rank]}), scored


def _search_blocks(users: DataFrame, items: DataFrame, k: int, rule: Scoring) -> DataFrame:
    """best_of_block for users and the items of their ``block``. Each group of users meets one block of items in a task."""
    parts = max(1, -(-users.count() // GROUP_USERS))
    asking = users.withColumn("part", F.pmod(F.xxhash64("user"), F.lit(parts)))
    asked = items.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    kinds = dict(users.dtypes)["user"], dict(items.dtypes)["item"]

    def search(group: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(block):
            return pd.DataFrame({"user": pd.Series(dtype=object), "item": pd.Series(dtype=object),
                                 "predicted": pd.Series(dtype=float), "score": pd.Series(dtype=float)})
        return best_of_block(group, block.sort_values("position"), k, rule)[0]

    return asking.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        search, f"user {kinds[0]}, item {kinds[1]}, predicted double, score double")


def _index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Dense integer index 0..n-1 for the distinct values of ``col`` (ALS needs int ids),
    numbered per range partition in parallel."""
    distinct = df.select(F.col(col)).distinct()
    return global_rank(distinct, [col], out="_pos", total="_n").select(col, (F.col("_pos") - 1).cast("int").alias(out))


def fit_factor_model(ratings: DataFrame, scale: tuple[float, float], rank: int = 10, reg: float = 0.1,
                     max_iter: int = 10, shrink: float = 5.0, seed: int = 42) -> FactorModel:
    """Fit on (user, item, rating). ``shrink`` regularises the bias means toward 0."""
    ratings = ratings.transform(saved)
    mu = ratings.agg(F.avg("rating")).first()[0]
    user_bias = ratings.groupBy("user").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(shrink))).alias("b_u"))
    with_u = ratings.join(user_bias, "user")
    item_bias = with_u.groupBy("item").agg(
        (F.sum(F.col("rating") - F.lit(mu) - F.col("b_u")) / (F.count(F.lit(1)) + F.lit(shrink))).alias("b_i"))
    users = _index(ratings, "user", "uidx")
    items = _index(ratings, "item", "iidx")
    resid = (with_u.join(item_bias, "item")
             .withColumn("r", F.col("rating") - F.lit(mu) - F.col("b_u") - F.col("b_i"))
             .join(users, "user").join(items, "item"))
    als = ALS(rank=rank, regParam=reg, maxIter=max_iter, seed=seed, userCol="uidx", itemCol="iidx", ratingCol="r",
              nonnegative=False, coldStartStrategy="nan", checkpointInterval=5).fit(resid)
    return FactorModel(mu, user_bias, item_bias, als, users, items, scale)
