"""K-means fits checked by their laws and against a brute-force Lloyd loop."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlift.operators.clustering import fit_kmeans, lloyd_refit, profile_drift
from cohortlift.plans import jobs, pipeline
from cohortlift.plans.config import DEFAULT_RUN


def _blobs(spark, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10], [5, 20]], float)
    pts = np.concatenate([c + rng.normal(0, 0.5, (40, 2)) for c in centres])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, x double, y double"), pts, centres


def test_kmeans_recovers_separated_groups(spark):
    df, pts, centres = _blobs(spark)
    fit = fit_kmeans(df.select("x", "y"), ["x", "y"], k=5, seed=42, starts=3, rows=len(pts))
    found = np.array([v for _, v in fit.centres])
    nearest = np.sqrt(((centres[:, None, :] - found[None, :, :]) ** 2).sum(-1)).min(1)
    assert (nearest < 0.5).all()
    assert [label for label, _ in fit.centres] == [0, 1, 2, 3, 4]
    assert sum(s["kept"] for s in fit.starts) == 1
    assert min(s["cost"] for s in fit.starts) == pytest.approx(next(s["cost"] for s in fit.starts if s["kept"]))


def _numpy_lloyd(pts, start, rounds=300):
    labels_prev = None
    centres = start.copy()
    for _ in range(rounds):
        d = np.sqrt(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
        labels = d.argmin(1)
        if labels_prev is not None and (labels == labels_prev).all():
            break
        for j in range(len(centres)):
            if (labels == j).any():
                centres[j] = pts[labels == j].mean(0)
        labels_prev = labels
    return centres


def test_lloyd_refit_matches_brute_force(spark):
    df, pts, _ = _blobs(spark, seed=7)
    start = np.array([[1.0, 1.0], [9.0, 1.0], [1.0, 9.0], [9.0, 9.0], [50.0, 50.0]])
    got, _ = lloyd_refit(df, ["x", "y"], [(i, list(v)) for i, v in enumerate(start)])
    want = _numpy_lloyd(pts, start.copy())
    assert np.allclose(np.array([v for _, v in got]), want)
    assert got[4][1] == [50.0, 50.0]  # a centre without points stays put


def test_segment_population_laws(spark, data_root):
    seg = pipeline.segment_population(
        pipeline.population_snapshot(jobs.Tables(spark, f"{data_root}/sf0.01").rides(), DEFAULT_RUN), DEFAULT_RUN
    )
    labelled = seg.labelled.toPandas()
    outliers = jobs.population_outliers(spark, f"{data_root}/sf0.01").toPandas()
    survivors = set(outliers.loc[~outliers.is_outlier, "customer_request_id"])
    assert set(labelled.customer_request_id) == survivors and labelled.customer_request_id.is_unique
    assert set(labelled.cluster) <= set(range(5))
    assert seg.dropped + seg.kept == len(outliers)
    z = jobs.standardized_features(spark, f"{data_root}/sf0.01").toPandas().merge(labelled[["customer_request_id", "cluster"]])
    cols = list(pipeline.Z_FEATURES)
    means = z.groupby("cluster")[cols].mean()
    d = np.sqrt(((z[cols].to_numpy()[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(-1))
    own = d[np.arange(len(z)), [list(means.index).index(c) for c in z.cluster]]
    assert (own <= d.min(1) + 1e-9).all()
    kept = next(s for s in seg.fit.starts if s["kept"])
    assert kept["cost"] <= seg.fit.starts[0]["cost"] + 1e-9


def test_warm_start_labels_are_nearest_final_centres(spark, data_root, store):
    tables = f"{data_root}/sf0.01"
    labels = jobs.segment_refit_warm_start(spark, tables, store=store).toPandas()
    z = jobs.standardized_features(spark, tables).toPandas().merge(labels)
    cols = list(pipeline.Z_FEATURES)
    means = z.groupby("cluster")[cols].mean()
    d = np.sqrt(((z[cols].to_numpy()[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(-1))
    own = d[np.arange(len(z)), [list(means.index).index(c) for c in z.cluster]]
    assert (own <= d.min(1) + 1e-9).all()
    assert set(labels.cluster) <= set(range(5))
    assert store.read("refit_profiles").count() == labels.cluster.nunique()


def test_profile_drift_of_moved_and_empty_segments(spark):
    labelled = spark.createDataFrame([(0, 1.0, 5.0), (0, 3.0, 5.0)], "cluster int, a double, b double")
    stored = spark.createDataFrame([(0, 1.5, 4.0), (1, 9.0, 5.0)], "cluster int, a double, b double")
    assert sorted(map(tuple, profile_drift(labelled, stored, ("a", "b")).collect())) == [
        (0, "a", 2, 1.5, 2.0, 0.5, 0.5),
        (0, "b", 2, 4.0, 5.0, 1.0, None),
        (1, "a", 0, 9.0, None, None, None),
        (1, "b", 0, 5.0, None, None, None),
    ]
