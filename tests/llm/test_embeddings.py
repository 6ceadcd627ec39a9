"""Whitening and hard negatives against plain numpy on small vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from shopmetrics.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, id string"


def write(spark, folder, rows) -> str:
    # The last columns are named like inner ones.
    spark.createDataFrame([(*row, "x", "id") for row in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with copies, so that scores tie."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((10, 40)) / 4
    rows = [(i, (centres[i % 10] + rng.standard_normal(40) / 6).tolist(), int(i % 10)) for i in range(900)]
    copies = [(900 + i, rows[50][1], i % 3) for i in range(200)]
    return rows + copies


ODD = [(2000, None, 1), (2001, [], 1), (2002, [1.0, 2.0], 1), (2003, [float("nan")] * 40, 1), (2004, [float("inf")] * 40, 2),
       (2005, [None] + [0.0] * 39, 2)]


def quantised(vectors, scale):
    return np.floor(np.array([v for _, v, _ in vectors], np.float32).astype(float) * scale)


def test_whitened_vectors_equal_plain_eigenvectors(spark, vectors, tmp_path):
    got = whitening.whitened_embeddings(spark, write(spark, tmp_path, vectors + ODD)).toPandas()
    x = quantised(vectors, 1024) + 100_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-8
    assert got.identity_error.max() < 1e-9 and set(got.n) == {len(x)}
    shares = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, variances[::-1][:8] / variances.sum(), rtol=1e-9)
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    exact = {i: sum((len(x) * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(whole)}
    assert dict(zip(got.vec_id, got.deviation)) == exact


def test_components_without_variance_are_null(spark, tmp_path):
    rows = [(i, [float(i), 2.0 * i, 1.0], 0) for i in range(20)]
    got = whitening.whitened_embeddings(spark, write(spark, tmp_path, rows)).toPandas()
    assert got[got.component == 1].whitened.notna().all() and got[got.component > 1].whitened.isna().all()
    assert len(got) == 60 and got.identity_error.max() < 1e-9


def test_block_that_holds_all_variance_settles(spark, tmp_path):
    rng = np.random.default_rng(1)
    mixed = rng.standard_normal((200, 3)) @ rng.standard_normal((3, 50))
    rows = spark.createDataFrame([(i, np.round(v * 1000).astype(int).tolist()) for i, v in enumerate(mixed)], "k long, x array<long>")
    fitted = whitening.fit_whitening(rows)
    assert (fitted.variances[:3] > 1000).all() and (fitted.variances[3:] < 1).all()


@pytest.mark.parametrize("rows", [[], ODD[:2], [(1, [0.5, 0.25], 1)]])
def test_few_or_no_vectors(spark, tmp_path, rows):
    folder = write(spark, tmp_path, rows)
    assert whitening.whitened_embeddings(spark, folder).count() == (2 if rows and rows[0][0] == 1 else 0)
    assert hard_negatives.embedding_negatives(spark, folder).collect() == []


def brute_negatives(vectors):
    x, ids = quantised(vectors, 256), np.array([i for i, _, _ in vectors])
    labels = np.array([(label + (i % 7 == 0)) % 10 for i, _, label in vectors])
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        negatives = order[labels[order] != labels[a]]
        for p in [b for b in order if labels[b] == labels[a] and b != a][:5]:
            fits = [b for b in negatives if 50 * scores[p] <= 100 * scores[b] <= 95 * scores[p]][:3]
            yield from ((ids[a], ids[p], k, ids[b], scores[p], scores[b]) for k, b in enumerate(fits, 1))


def test_hard_negatives_equal_brute_force_over_many_blocks(spark, vectors, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    repeated = vectors + ODD + [(2006, vectors[0][1], None), vectors[3]]
    rows = hard_negatives.embedding_negatives(spark, write(spark, tmp_path, repeated)).collect()
    assert sorted(map(tuple, rows)) == sorted(tuple(map(int, row)) for row in brute_negatives(vectors))


def test_index_omits_dimensions_and_loses_no_row(vectors):
    x = quantised(vectors, 256)
    index = hard_negatives.SuffixIndex(x)
    anchors = x[:30]
    for share in (0.9, 0.5, 0.1, -1.0):
        bounds = share * np.linalg.norm(anchors, axis=1) * np.linalg.norm(x, axis=1).max()
        for anchor, bound, (rows, scores) in zip(anchors, bounds, index.reaching(anchors, bounds)):
            exact = x @ anchor
            assert sorted(rows) == np.flatnonzero(exact >= bound).tolist() and (exact[rows] == scores).all()
