"""Near-duplicate vectors against all pairs compared one by one, on vectors made up for the test."""

import numpy as np

from touchline.llm import vector_dedup
from touchline.llm.vector_dedup import near_duplicate_vectors


def brute_force(rows, threshold=0.93):
    def unit(v):
        if not v or any(c is None or not np.isfinite(c) for c in v) or not any(v):
            return None
        v = np.array(v, np.float64)
        return v / np.sqrt(v @ v)

    units = {i: unit(v) for i, v, label in rows}
    labels = {i: label for i, _, label in rows}
    near = {i: {j for j in units if i != j and labels[i] is not None and labels[i] == labels[j]
                and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
                and units[i] @ units[j] >= threshold} for i in units}
    component = {}
    for i in sorted(units):
        stack = [i]
        while stack:
            j = stack.pop()
            if j not in component:
                component[j] = i
                stack += near[j]
    return {(i, len(near[i]), component[i], component[i] == i) for i in units}


def made_up_vectors():
    rng = np.random.default_rng(3)
    rows = []
    for family in range(60):
        centre = rng.normal(size=12)
        for _ in range(rng.choice([1, 2, 9, 40])):
            rows.append((centre + rng.normal(size=12) * rng.choice([0, 0.1, 0.3])).astype(np.float32).tolist())
    rows += [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5, [2.0] * 5,
             [1e-30] * 12, [1e30] * 12]
    return [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(rows)]


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", 40)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 30)
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {tuple(r) for r in near_duplicate_vectors(df).collect()} == brute_force(rows)


def test_empty_table_and_null_ids(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0], 1), (4, [2.0, 0.0], 1), (None, [0.0, 1.0], 1)],
                               "vec_id long, embedding array<float>, label int")
    got = sorted((tuple(r) for r in near_duplicate_vectors(df).collect()), key=str)
    assert got == [(4, 1, 4, True), (None, 0, None, True), (None, 1, 4, False)]
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_are_not_copied_for_every_comparison(spark, monkeypatch, tmp_path):
    """Rows shuffled grow with the vectors, however many blocks they are compared with."""
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", 20)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(5)
    rows = [(i, v, 1) for i, v in enumerate(rng.normal(size=(800, 12)).astype(np.float32).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    plans = []
    keep = vector_dedup.saved

    def watched(part, name):
        plans.append((name, part._jdf.queryExecution().executedPlan().toString()))
        return keep(part, name)

    monkeypatch.setattr(vector_dedup, "saved", watched)
    assert near_duplicate_vectors(df).count() == 800
    comparison = dict(plans)["vector-links"]
    assert "MapInArrow" in comparison and "Exchange hash" not in comparison and "Exchange range" not in comparison
