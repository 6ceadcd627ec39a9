"""Bounded search for the best unseen items, the saved factor model, keyed lookups, and the buyer pages built on them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopmetrics.operators import factors
from shopmetrics.plans import buyer_pages, customers, recommend
from shopmetrics.sources import marts


def made_up(items: int, users: int = 40, rank: int = 6):
    """Users and items whose norms fall off, as those of fitted models do; some users have seen some items."""
    rng = np.random.default_rng(items)
    norms = rng.pareto(2.0, items) * 0.2
    vectors = rng.standard_normal((items, rank))
    vectors *= (norms / np.linalg.norm(vectors, axis=1))[:, None]
    frame = pd.DataFrame({"item": [f"i{k:06d}" for k in rng.permutation(items)], "extra": rng.uniform(0, 0.1, items).round(2),
                          "bias": rng.normal(0, 0.05, items).round(2), "f": list(vectors)})
    people = pd.DataFrame({"user": range(users), "bias": rng.normal(0, 0.1, users), "f": list(rng.standard_normal((users, rank)) / 3),
                           "seen": [list(rng.choice(frame["item"], 5)) + ["unknown"] for _ in range(users)]})
    frame["promise"] = frame["bias"] + np.linalg.norm(vectors, axis=1) + frame["extra"]
    return people, frame.sort_values("promise", ascending=False).reset_index(drop=True)


def brute(people, items, k, rule):
    for user in people.itertuples():
        predicted = np.clip(rule.mean + user.bias + items["bias"] + np.stack(items["f"]) @ user.f, rule.low, rule.high)
        rows = pd.DataFrame({"item": items["item"], "score": rule.weight * np.minimum(predicted, rule.cap) + items["extra"]})
        best = rows[~rows["item"].isin(user.seen)].round(12).sort_values(["score", "item"], ascending=[False, True])[:k]
        yield from zip([user.user] * k, best["item"], best["score"])


@pytest.mark.parametrize("rule", [factors.Scoring(2.0, 1.0, 5.0, 1.0, np.inf), factors.Scoring(1.0, 1.0, 1.5, 0.7, 1.2)])
def test_search_equals_brute_force(rule):
    people, items = made_up(3000)
    got, _ = factors.best_of_block(people, items, 7, rule)
    expected = list(brute(people, items, 7, rule))
    assert list(zip(got["user"], got["item"])) == [row[:2] for row in expected]
    assert np.allclose(got["score"], [row[2] for row in expected])


def test_pairs_scored_grow_far_slower_than_items():
    rule = factors.Scoring(2.0, 0.0, 9.0, 1.0, np.inf)
    few, many = (factors.best_of_block(*made_up(n), 10, rule)[1] for n in (5_000, 80_000))
    assert many < 4 * few and many < 0.2 * 40 * 80_000


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(2)
    rows = {(f"u{rng.integers(30)}", f"i{int(rng.integers(200) ** 2 / 200)}"): float(rng.integers(1, 6)) for _ in range(1500)}
    ratings = spark.createDataFrame([(*pair, r) for pair, r in rows.items()], "user string, item string, rating double")
    return ratings, factors.fit_factor_model(ratings, (1.0, 5.0), max_iter=3)


def test_blocks_and_saved_model_give_the_same_lists(spark, fitted, tmp_path, monkeypatch):
    ratings, model = fitted
    monkeypatch.setattr(factors, "BLOCK_ITEMS", 25)
    monkeypatch.setattr(factors, "GROUP_USERS", 10)
    model.save(f"{tmp_path}/model")
    seen = ratings.select("user", "item")
    got = factors.FactorModel.load(spark, f"{tmp_path}/model").best_unseen(seen, 5).toPandas()
    pairs = seen.select("user").distinct().join(seen.select("item").distinct(), how="cross").join(seen, ["user", "item"], "left_anti")
    every = model.predict_pairs(pairs).toPandas().round(9).sort_values(["user", "predicted", "item"], ascending=[True, False, True])
    expected = every.groupby("user").head(5)
    got = got.sort_values(["user", "rank"])
    assert list(zip(got["user"], got["item"])) == list(zip(expected["user"], expected["item"]))
    assert np.allclose(got["predicted"], expected["predicted"])


def scanned_rows(frame) -> int:
    """Rows that the Parquet scan of an executed frame handed on."""
    frame.collect()
    nodes, rows = [frame._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith("Scan parquet"):
            rows += node.metrics().apply("numOutputRows").value()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return rows


def test_lookups_skip_most_of_a_mart(spark, tmp_path):
    table = spark.range(200_000).select(F.format_string("k%06d", F.col("id")).alias("key"), "id")
    marts.publish(table, str(tmp_path), "numbers", "1", "key")
    keys = spark.createDataFrame([("k000500",), ("k000700",), ("k150000",), ("missing",), (None,)], "key string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        one = marts.lookup(spark, str(tmp_path), "numbers", "key", "k150000")
        assert scanned_rows(one) <= 4_000 and [r.id for r in one.collect()] == [150_000]
        many = marts.lookup_many(spark, str(tmp_path), "numbers", keys, "key")
        assert scanned_rows(many) <= 10_000 and sorted(r.id for r in many.collect()) == [500, 700, 150_000]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert marts.lookup_many(spark, str(tmp_path), "numbers", keys.limit(0), "key").count() == 0


def test_pages_hold_the_rows_of_their_sources(spark, sf001):
    pages = {p.customer_unique_id: p for p in buyer_pages.buyer_pages(spark, sf001).collect()}
    people = [r.customer_unique_id for r in customers.repeat_buyers(spark, sf001).collect()]
    assert sorted(pages) == sorted(people)

    def rows(frame, order, reverse=False):
        found = {}
        for r in sorted(frame.where(F.col("customer_unique_id").isin(people)).collect(), key=order, reverse=reverse):
            found.setdefault(r.customer_unique_id, []).append(r)
        return found

    history = rows(customers.purchase_history(spark, sf001), lambda r: (r.purchase_date, r.order_id, r.product_id), True)
    recommended = rows(recommend.user_recommendations(spark, sf001), lambda r: r["rank"])
    similar = rows(recommend.similar_to_last_purchase(spark, sf001), lambda r: r.rank_idx)
    for person, page in pages.items():
        assert [tuple(h) for h in page.history] == [
            (r.order_id, r.product_id, r.product_category, r.price, r.purchase_date) for r in history.get(person, [])]
        assert [tuple(h) for h in page.recommended] == [
            (r.product_id, r.score, r.category, r.price) for r in recommended.get(person, [])]
        assert [h.product_id for h in page.similar] == [r.similar_product_id for r in similar.get(person, [])]
    assert any(p.recommended for p in pages.values())
    unknown = buyer_pages.pages_of(spark, sf001, spark.createDataFrame([("nobody",)], "customer_unique_id string")).collect()
    assert [tuple(r) for r in unknown] == [("nobody", [], [], [])]
