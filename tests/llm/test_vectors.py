"""Hard negatives and whitening against brute force over small random vectors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import hard_negatives, queries, whitening

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
ROWS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random clusters, copies of one vector, and rows that are not whole."""
    rng = np.random.default_rng(5)
    spots = rng.normal(0, 0.3, (5, 6))
    rows = [(i, [float(x) for x in np.float32(spots[i % 5] + rng.normal(0, 0.1, 6))], i % 4) for i in range(600)]
    rows += [(600 + i, [0.25] * 6, i % 3) for i in range(200)]
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1), (901, [nan] * 6, 1), (902, [inf] * 6, 1), (903, [None] * 6, 1), (904, [0.5] * 6, None),
           (None, [0.5] * 6, 1), (905, [9.0] * 5, 1), (906, [], 1)]
    return spark.createDataFrame(rows + odd, ROWS), rows


def brute_negatives(rows, every, positives, negatives):
    ids = np.array([r[0] for r in rows])
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    labels = np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fits = [i for i in order if labels[i] != labels[a]
                    and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:negatives]
            out |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[i]), int(scores[p]), int(scores[i]))
                    for k, i in enumerate(fits)}
    return out


@pytest.mark.parametrize("tile,block,page", [(16384, 4096, 64), (150, 7, 8)])
def test_hard_negatives_match_brute_force(vectors, monkeypatch, tile, block, page):
    for name, value in (("TILE_ROWS", tile), ("BLOCK_ANCHORS", block), ("PAGE_ROWS", page)):
        monkeypatch.setattr(hard_negatives, name, value)
    df, rows = vectors
    found = hard_negatives.mine(df.unionByName(df.limit(9)), F.col("vec_id") % 20 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(rows, 20, 5, 3)


def test_hard_negatives_of_nothing(vectors):
    df, _ = vectors
    assert not hard_negatives.mine(df.where("false"), F.lit(True)).count()
    assert not hard_negatives.mine(df, F.lit(False)).count()


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1, 1, 1], [2, 1e-9, 0, 0], [7], [1e6, 1, 1 + 1e-9, 1e-3]])
def test_eigenvectors(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    a = q @ np.diag(values) @ q.T
    found, axes = whitening.eigen((a + a.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values), rtol=0)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    assert np.abs(a @ axes - axes * found).max() < 1e-13 * max(values)


def test_whitening_matches_a_plain_computation(vectors):
    df, rows = vectors
    rows = rows + [(904, [0.5] * 6, None), (None, [0.5] * 6, 1)]
    x = np.floor(np.array([r[1] for r in rows]) * 64).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    found = whitening.whiten(df, components=4).toPandas()
    assert len(found) == 4 * n and set(found.n) == {n}
    assert found.identity_error.max() < 1e-10
    for at, (vec_id, *_) in enumerate(rows):
        mine = found[found.vec_id == vec_id] if vec_id is not None else found[found.vec_id.isna()]
        mine = mine.sort_values("component")
        assert {int(v) for v in mine.deviation} == {int(((n * x[at] - total) ** 2).sum())}
        assert np.allclose(mine.explained, values[:4] / values.sum(), rtol=1e-12)
        assert np.allclose(np.abs(mine.whitened), np.abs(centred[at] @ axes[:, :4] / np.sqrt(values[:4])), atol=1e-9)


def test_whitening_without_variance_or_rows(vectors):
    df, _ = vectors
    assert not whitening.whiten(df.where("false")).count()
    assert not whitening.whiten(df.where("vec_id >= 600 and vec_id < 800")).count()
    flat = df.where("vec_id < 600").withColumn("embedding", F.expr("concat(embedding, array(float(1)))"))
    assert flat.count() * 6 == whitening.whiten(flat).count()


def test_whitened_embeddings_of_a_folder(spark):
    found = queries.whitened_embeddings(spark, DATA)
    assert dict(found.dtypes)["deviation"] == "bigint"
    row = found.agg(F.max("component"), F.max("identity_error"), F.count("*")).first()
    assert row[0] == 32 and row[1] < 1e-8 and row[2] == 32 * spark.read.parquet(f"{DATA}/embeddings.parquet").count()
