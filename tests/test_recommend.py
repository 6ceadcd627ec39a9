"""Similarity and recommendation jobs against brute-force computations in Python."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import recommend as r
from shopmetrics.plans.common import grocery_rows
from shopmetrics.sources.tables import Tables

STOP = set(r.STOP_WORDS)


@pytest.fixture(scope="module")
def grocery(spark, sf001):
    return grocery_rows(Tables(spark, sf001)).select("user_id", "product_id", "product_name", "aisle",
                                                     "department").toPandas()


def _cosine_top(vectors, k, keep_zero=True, names=None):
    norms = {p: math.sqrt(sum(v * v for v in vec.values())) for p, vec in vectors.items()}
    out = {}
    for a in vectors:
        sims = []
        for b in (names or vectors):
            if b == a:
                continue
            dot = sum(v * vectors[b].get(u, 0.0) for u, v in vectors[a].items())
            s = round(dot / (norms[a] * norms[b]), 12)  # equal but for the last digits: a tie
            if keep_zero or s > 0:
                sims.append((-s, b))
        out[a] = [(b, -s) for s, b in sorted(sims)[:k]]
    return out


def test_item_neighbors_counts_brute_force(spark, sf001, grocery):
    counts = grocery.groupby("product_name").size()
    top = sorted(counts.index, key=lambda n: (-counts[n], n))[:500]
    sub = grocery[grocery.product_name.isin(top)]
    vectors = defaultdict(dict)
    for (name, user), c in sub.groupby(["product_name", "user_id"]).size().items():
        vectors[name][user] = float(c)
    want = _cosine_top(vectors, 10, names=sorted(vectors))
    got = defaultdict(list)
    for row in r.item_neighbors_counts(spark, sf001).collect():
        got[row["product_name"]].append((row["rank"], row["neighbor_name"], row["similarity"]))
    assert set(got) == set(want)
    for a, lst in got.items():
        lst.sort()
        assert [x[1] for x in lst] == [b for b, _ in want[a]], a
        assert all(abs(x[2] - s) < 1e-9 for x, (_, s) in zip(lst, want[a]))


def _tfidf(grocery):
    prods = grocery.drop_duplicates("product_id")
    docs = {}
    for p in prods.itertuples():
        text = f"{p.product_name} {p.aisle} {p.department}".lower()
        terms = [t for t in re.findall(r"[^\W_]+", text) if len(t) >= 2 and t not in STOP]
        docs[p.product_id] = Counter(terms)
    n = len(docs)
    df = Counter(t for c in docs.values() for t in c)
    out = {}
    for pid, c in docs.items():
        w = {t: tf * (math.log((1 + n) / (1 + df[t])) + 1) for t, tf in c.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out[pid] = {t: v / norm for t, v in w.items()}
    return out


def test_tfidf_and_content_neighbors(spark, sf001, grocery):
    want = _tfidf(grocery)
    got = defaultdict(dict)
    for row in r.tfidf_item_profiles(spark, sf001).collect():
        got[row["product_id"]][row["term"]] = row["weight"]
    assert set(got) == set(want)
    for pid, w in want.items():
        assert set(got[pid]) == set(w) and all(abs(got[pid][t] - v) < 1e-9 for t, v in w.items())
    sample = sorted(want)[:40]
    neigh = defaultdict(list)
    for row in r.content_neighbors(spark, sf001).where(F.col("product_id").isin(sample)).collect():
        neigh[row["product_id"]].append((row["rank"], row["neighbor_id"], row["similarity"]))
    for a in sample:
        sims = sorted((-round(sum(v * want[b].get(t, 0.0) for t, v in want[a].items()), 12), b) for b in want if b != a)
        exp = [(b, -s) for s, b in sims if -s > 1e-12][:10]
        lst = sorted(neigh[a])
        assert [x[1] for x in lst] == [b for b, _ in exp], a
        assert all(abs(x[2] - s) < 1e-9 for x, (_, s) in zip(lst, exp))


def test_item_similarity_brute_force(spark, sf001):
    rows = r.filtered_purchases(Tables(spark, sf001)).select("customer_unique_id", "product_id").distinct().collect()
    vectors = defaultdict(dict)
    for row in rows:
        vectors[row["product_id"]][row["customer_unique_id"]] = 1.0
    want = _cosine_top(vectors, 10, keep_zero=False, names=sorted(vectors))
    got = defaultdict(list)
    for row in r.item_similarity(spark, sf001).collect():
        got[row["product_id"]].append((row["rank_idx"], row["similar_product_id"], row["similarity"]))
    for a, lst in want.items():
        exp = [(i + 1, b, s) for i, (b, s) in enumerate(lst) if s > 0.05]
        assert [(x[0], x[1]) for x in sorted(got.get(a, []))] == [(x[0], x[1]) for x in exp], a


def test_factor_model_beats_mean(spark, sf001):
    pdf = r.factor_ratings(spark, sf001).toPandas()
    mean = pdf.rating.mean()
    rmse = math.sqrt(((pdf.predicted - pdf.rating) ** 2).mean())
    rmse_mean = math.sqrt(((mean - pdf.rating) ** 2).mean())
    assert rmse <= rmse_mean
    assert pdf.predicted.between(1, max(2, pdf.rating.max())).all()


def test_user_recommendations_unbought_and_sorted(spark, sf001):
    recs = r.user_recommendations(spark, sf001).toPandas()
    bought = r._marketplace_ratings(Tables(spark, sf001)).toPandas()
    seen = set(zip(bought.user, bought.item))
    assert not any((u, p) in seen for u, p in zip(recs.customer_unique_id, recs.product_id))
    for _, grp in recs.groupby("customer_unique_id"):
        g = grp.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        assert g.score.is_monotonic_decreasing


def test_hybrid_and_eval_ranges(spark, sf001):
    h = r.hybrid_recommendations(spark, sf001).toPandas()
    assert h.hybrid_score.between(0, 1).all() and h.groupby("user_id").size().max() <= 5
    e = r.recommendation_eval(spark, sf001).toPandas()
    assert e.precision_at_5.between(0, 1).all() and e.recall_at_5.between(0, 1).all()
