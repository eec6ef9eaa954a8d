"""Scoring and training checked against a dense NumPy version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from poststream.operators import clustering
from poststream.operators.clustering import CenterModel
from poststream.plans import jobs, queries as q
from poststream.sources.tables import read_table


def dense_features(spark, base):
    feed = read_table(spark, base, "post_feed")
    rows = clustering.featurize(feed).select("post_id", "received_at", "text", "user",
                                              "features").collect()
    vecs = []
    for r in rows:
        if r["features"] is None:
            vecs.append(None)
            continue
        v = np.zeros(1000)
        for f in r["features"]:
            v[f["bucket"]] = f["tf"]
        vecs.append(v)
    return rows, vecs


def as_map(rows):
    return {r[0]: r[1] for r in rows}


def nearest(model: CenterModel, v):
    c = np.array(model.centers)
    d = ((c - v) ** 2).sum(axis=1)
    j = int(np.argmin(d))  # first minimum: the lowest cluster id
    return model.clusters[j], float(d[j])


@pytest.fixture(scope="module")
def scored(spark, sf001):
    model = q._model(spark, sf001)
    rows, vecs = dense_features(spark, sf001)
    expect = [None if v is None else nearest(model, v) for v in vecs]
    return model, rows, vecs, expect


def test_tie_goes_to_lowest_cluster(spark):
    centers = [[0.0] * 1000, [0.0] * 1000]
    centers[0][683] = 1.0
    centers[1][170] = 1.0
    model = CenterModel((0, 1), tuple(tuple(c) for c in centers), 1000)
    df = spark.createDataFrame([("ab",), ("abab",), ("a",), ("",), (None,)], "text string")
    got = [(r["cluster"], r["sq_distance"]) for r in clustering.assign_clusters(df, model).collect()]
    assert got == [(0, 0.0), (0, 2.0), (1, 0.0), (0, 1.0), (None, None)]


def test_innermost_scoring_steps_read_plain_numbers(spark):
    """Null, empty and repeated texts keep their scores, a centre that is no number is
    never the nearest, and no step per bucket and centre unpacks a struct."""
    centers = [[0.0] * 1000, [0.0] * 1000, [float("nan")] * 1000]
    centers[0][683] = 1.0
    centers[1][170] = 1.0
    model = CenterModel((7, 3, 1), tuple(tuple(c) for c in centers), 1000)
    texts = ["abab", "ab", "ab", "a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    scored = clustering.assign_clusters(df, model)
    assert scored.columns == ["text", "sq_distance", "cluster"]
    assert [(r["cluster"], r["sq_distance"]) for r in scored.collect()] == \
        [(7, 2.0), (7, 0.0), (7, 0.0), (3, 0.0), (3, 1.0), (None, None)]
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert ".tf" not in plan.split("inline(")[1].split("\n")[0]


def test_cluster_assign_matches_dense(spark, sf001, scored):
    model, rows, vecs, expect = scored
    got = q.cluster_assign(spark, sf001).collect()
    by_key = {}
    for r in got:
        by_key.setdefault((r["post_id"], r["received_at"]), []).append((r["cluster"], r["sq_distance"]))
    for r, e in zip(rows, expect):
        c, d = by_key[(r["post_id"], r["received_at"])].pop()
        if e is None:
            assert c is None and d is None
        else:
            assert c == e[0]
            assert d == pytest.approx(e[1], rel=1e-9, abs=1e-9)


def test_cluster_sizes_and_cost(spark, sf001, scored):
    model, rows, vecs, expect = scored
    sizes = {r["cluster"]: r["posts"] for r in q.cluster_sizes(spark, sf001).collect()}
    want = {c: 0 for c in model.clusters}
    for e in expect:
        key = None if e is None else e[0]
        want[key] = want.get(key, 0) + 1
    assert sizes == want
    cost = {r["cluster"]: (r["posts"], r["cost"], r["mean_cost"])
            for r in q.cluster_cost(spark, sf001).collect()}
    for c in model.clusters:
        ds = [e[1] for e in expect if e is not None and e[0] == c]
        assert cost[c][0] == len(ds)
        assert cost[c][1] == pytest.approx(sum(ds), rel=1e-9)
        assert (cost[c][2] is None) if not ds else cost[c][2] == pytest.approx(sum(ds) / len(ds))


def test_costs_of_several_models_in_one_reading(spark, sf001, scored):
    model, rows, vecs, expect = scored
    origin = CenterModel((0,), ((0.0,) * 1000,), 1000)
    one_bucket = CenterModel((0,), ((0.0,),), 1)
    posts = read_table(spark, sf001, "post_feed")
    texts, costs = clustering.total_costs(posts, model, origin, one_bucket, clustering.NO_MODEL)
    x = [v for v in vecs if v is not None]
    assert texts == len(x)
    assert costs == pytest.approx([sum(e[1] for e in expect if e is not None),
                                   sum((v ** 2).sum() for v in x), sum(v.sum() ** 2 for v in x), 0.0])


def test_language_mix_sums_to_sizes(spark, sf001):
    mix = q.cluster_language_mix(spark, sf001).groupBy("cluster").agg(F.sum("posts").alias("p"))
    sizes = q.cluster_sizes(spark, sf001).filter("posts > 0")
    assert as_map(mix.collect()) == {r["cluster"]: r["posts"] for r in sizes.collect()}


def test_representatives(spark, sf001, scored):
    model, rows, vecs, expect = scored
    first = {}
    for r, e in zip(rows, expect):
        if e is None:
            continue
        if r["post_id"] not in first or r["received_at"] < first[r["post_id"]][0]:
            first[r["post_id"]] = (r["received_at"], e)
    want = {}
    for pid, (_, (c, d)) in first.items():
        want.setdefault(c, []).append((d, pid))
    got = q.cluster_representatives(spark, sf001).collect()
    for c in model.clusters:
        best = sorted(want.get(c, []))[:10]
        mine = sorted((r["rank"], r["post_id"]) for r in got if r["cluster"] == c)
        assert [p for _, p in mine] == [p for _, p in best]


def test_examples_are_first_texts(spark, sf001, scored):
    model, rows, vecs, expect = scored
    with_text = sorted(((r["received_at"], r["post_id"]), e) for r, e in zip(rows, expect)
                       if r["text"] is not None)[:100]
    got = q.cluster_examples(spark, sf001).collect()
    assert sorted(((r["received_at"], r["post_id"]), r["cluster"]) for r in got) == \
        sorted((k, e[0]) for k, e in with_text)


def test_warm_start_matches_lloyd(spark, sf001, scored):
    model, rows, vecs, expect = scored
    x = np.array([v for v in vecs if v is not None])
    centers = np.array(model.centers)
    for _ in range(5):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        for j in range(len(centers)):
            if (a == j).any():
                centers[j] = x[a == j].mean(axis=0)
    got = {r["cluster"]: r for r in q.kmeans_warm_start(spark, sf001).collect()}
    assert sum(r["members"] for r in got.values()) == len(x)
    for j, c in enumerate(model.clusters):
        assert got[c]["members"] == int((a == j).sum())
        assert np.allclose(got[c]["center"], centers[j], rtol=1e-9, atol=1e-9)


def test_kmeans_train_laws(spark, sf001, scored):
    model, rows, vecs, expect = scored
    first = {r["cluster"]: r["center"] for r in q.kmeans_train(spark, sf001).collect()}
    assert sorted(first) == list(range(10))
    assert all(len(c) == 1000 and min(c) >= 0 for c in first.values())
    x = np.array([v for v in vecs if v is not None])
    fitted = np.array([first[i] for i in range(10)])
    cost = ((x[:, None, :] - fitted[None]) ** 2).sum(axis=2).min(axis=1).sum()
    saved = np.array(model.centers)
    saved_cost = ((x[:, None, :] - saved[None]) ** 2).sum(axis=2).min(axis=1).sum()
    assert cost <= saved_cost
    again = {r["cluster"]: r["center"] for r in q.kmeans_train(spark, sf001).collect()}
    assert all(np.allclose(first[i], again[i]) for i in range(10))


def test_cost_by_k_is_the_cost_of_each_fit(spark, sf001, scored):
    x = np.array([v for v in scored[2] if v is not None])
    posts = read_table(spark, sf001, "post_feed")
    vectors = clustering.training_vectors(posts)
    for k, clusters, cost in clustering.kmeans_cost_by_k(spark, posts, ks=(2, 5)).collect():
        centers = np.array(clustering.fit_kmeans(vectors, k)[0].centers)
        fitted = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2).min(axis=1).sum()
        assert clusters == k and cost == pytest.approx(fitted, rel=1e-6)


def test_fits_of_several_k_share_their_passes(spark, sf001, monkeypatch):
    vectors = clustering.training_vectors(read_table(spark, sf001, "post_feed").limit(2000))
    passes, reduce = [], RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", lambda rdd, *args: passes.append(1) or reduce(rdd, *args))
    alone, needed = [], []
    for k in (2, 3, 7):
        passes.clear()
        alone.append(clustering.fit_kmeans(vectors, k))
        needed.append(len(passes))
    passes.clear()
    together = clustering.fit_kmeans_each(vectors, (2, 3, 7))
    assert len(passes) == max(needed) > 1
    for (model, cost), (other, other_cost) in zip(alone, together):
        assert np.allclose(model.centers, other.centers) and cost == pytest.approx(other_cost)


def test_nearest_centres_do_not_depend_on_rounding():
    rng = np.random.default_rng(5)
    x = rng.poisson(0.1, (700, 50)) * rng.choice([1, 3000], (700, 1))
    weights = rng.choice([1.0, 2.0], 700)
    weights[600:] = 5e6
    rows = [{"buckets": np.repeat(np.arange(50), v).tolist(), "weight": w} for v, w in zip(x, weights)]
    near = x[:4] + 0.5
    fits = [np.concatenate([near, near + 1e-3]), near[:1]]
    want = np.zeros((9, 51))
    for part, fit in ((want[:8], fits[0]), (want[8:], fits[1])):
        nearest = ((fit ** 2).sum(axis=1) - 2 * (x @ fit.T)).argmin(axis=1)
        np.add.at(part, nearest, np.column_stack([x, np.ones(700)]) * weights[:, None])
    (got,) = clustering._sums_of_nearest(clustering._vector_blocks(iter(rows), 50), fits)
    assert np.array_equal(got[:, -1], want[:, -1]) and np.allclose(got, want, rtol=1e-12)


def test_model_save_is_save_if_absent(spark, sf001, tmp_path):
    model = q._model(spark, sf001)
    path = str(tmp_path / "model")
    assert clustering.save_model(spark, model, path) is True
    other = CenterModel(model.clusters, tuple(tuple(0.0 for _ in c) for c in model.centers), 1000)
    assert clustering.save_model(spark, other, path) is False
    assert clustering.load_model(spark, path) == model
    assert clustering.save_model(spark, other, path, overwrite=True) is True
    assert clustering.load_model(spark, path) == other


def test_model_load_rejects_bad_width(spark):
    bad = spark.createDataFrame([(0, [1.0, 2.0], 3)], "cluster int, center array<double>, num_features int")
    with pytest.raises(ValueError):
        clustering.model_from_frame(bad)


def test_score_stream_equals_batch_filter(spark, sf001, scored):
    model, rows, vecs, expect = scored
    got = sorted((r["post_id"], r["received_at"]) for r in jobs.score_stream_by_cluster(spark, sf001, 3).collect())
    want = sorted((r["post_id"], r["received_at"]) for r, e in zip(rows, expect)
                  if e is not None and e[0] == 3)
    assert got == want


def test_score_stream_rejects_unknown_cluster(spark, sf001):
    with pytest.raises(ValueError):
        jobs.score_stream_by_cluster(spark, sf001, 10)


def test_cluster_counts_stream_sums_to_sizes(spark, sf001):
    windows = jobs.cluster_counts_stream(spark, sf001).groupBy("cluster").agg(F.sum("posts").alias("p"))
    sizes = q.cluster_sizes(spark, sf001).filter("posts > 0")
    assert as_map(windows.collect()) == {r["cluster"]: r["posts"] for r in sizes.collect()}


def test_explore_and_train(spark, sf001):
    out = jobs.explore_and_train(spark, sf001).collect()
    assert [r["seq"] for r in out] == list(range(1, 101))
    assert all(0 <= r["cluster"] < 10 for r in out)
