"""Whitened vectors against numpy's eigenvectors of the same whole numbers."""

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import whitening
from touchline.llm.whitening import whiten_vectors

KIND = "vec_id long, embedding array<float>"


def _rows(n, width, seed=5):
    rng = np.random.default_rng(seed)
    return rng.normal(0, 0.2, (n, width)) @ rng.normal(0, 1, (width, width)) + 3


def test_components_equal_those_of_one_machine(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)  # several blocks, added up in several tasks
    monkeypatch.setattr(whitening, "BLOCKS_TOGETHER", 3)
    data = _rows(700, 6).astype(np.float32)
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(data)] + odd, KIND).repartition(5)
    got = whiten_vectors(df.withColumn("row", F.lit("clash")), components=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * data.astype(float)).astype(int) + 100_000
    away = len(x) * x - x.sum(0)
    values, vectors = np.linalg.eigh((away / len(x)).T @ (away / len(x)) / len(x))
    expected = away / len(x) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = got.whitened.to_numpy().reshape(700, 4)
    found *= np.sign((found * expected).sum(0))  # an eigenvector may point either way
    assert np.abs(found - expected).max() < 1e-9
    assert [int(d) for d in got.deviation[::4]] == (away ** 2).sum(1).tolist()
    assert np.allclose(got.explained[:4], values[:-5:-1] / values.sum(), rtol=1e-9)
    assert set(got.n) == {700} and got.identity_error.max() < 1e-9


def test_lengths_repeats_and_constant_vectors(spark):
    three, two = _rows(40, 3), _rows(30, 2)
    rows = [(None, r.tolist()) for r in three] * 2 + [(i, r.tolist()) for i, r in enumerate(two)]
    got = whiten_vectors(spark.createDataFrame(rows, KIND)).toPandas()
    assert len(got[got.vec_id.isna()]) == 80 * 3 and len(got[got.vec_id.notna()]) == 30 * 2
    assert set(got.n) == {80, 30} and got.identity_error.max() < 1e-9
    for same in ([(1, [2.0, 2.0])] * 5, [(1, None)], []):
        assert whiten_vectors(spark.createDataFrame(same, KIND)).count() == 0
