"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from poststream.llm import similar_vectors as module


def brute_force(units: np.ndarray):
    near = units @ units.T >= 0.95
    label = np.arange(len(units))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return near.sum(1) - 1, label
        label = new


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF_VECTORS", 100)    # several levels and blocks
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((1500, 64))
    for i in range(0, 900, 3):      # near copies at and around the bound, and exact ones
        rows[i + 1] = rows[i] + rng.standard_normal(64) * rng.uniform(0.05, 0.4)
    rows[1000:1100] = rows[7]
    rows = rows.astype(np.float32).astype(np.float64)
    links, label = brute_force(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    odd = [None, [0.0] * 64, [float("nan")] * 64, [1.0] * 63 + [None], [], [1.0, 2.0]]
    data = [(i, r.tolist(), 1) for i, r in enumerate(rows)] + [
        (2000 + i, r, 1) for i, r in enumerate(odd)] + [(None, rows[7].tolist(), 1)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, component_id int")
    got = {r[0]: tuple(r)[1:] for r in module.similar_vectors(df).collect()}
    assert len(got) == len(data)
    want = {i: (int(links[i]), int(label[i]), bool(label[i] == i)) for i in range(len(rows))}
    wrong = [i for i in want if got[i] != want[i]]
    assert len(wrong) <= 0.005 * len(rows)
    assert all(got[i][0] <= want[i][0] for i in wrong)      # links may be missed, never made up
    assert all(got[2000 + i] == (0, 2000 + i, True) for i in range(len(odd)))
    assert got[None] == (0, None, True)
    assert module.similar_vectors(df.limit(0)).count() == 0
