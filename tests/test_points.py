import numpy as np
import pytest
from tilth.operators.clustering import silhouette


def _brute_silhouette(xy, lab):
    d = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(xy)):
        own = lab == lab[i]
        n_own = own.sum()
        if n_own == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_silhouette_edges(spark):
    one = spark.createDataFrame([(0.0, 0.0, 0), (1.0, 0.0, 0)], "x double, y double, prediction int")
    with pytest.raises(ValueError):
        silhouette(one)
    df = spark.createDataFrame([(0.0, 0.0, 0), (1.0, 0.0, 0), (9.0, 9.0, 1), (3.0, 1.0, 2)], "x double, y double, prediction int")
    xy = np.array([(0, 0), (1, 0), (9, 9), (3, 1)], dtype=float)
    lab = np.array([0, 0, 1, 2])
    assert silhouette(df).first().silhouette == pytest.approx(_brute_silhouette(xy, lab), rel=1e-12)


def test_kmeans_runs_until_no_point_moves(spark):
    from tilth.operators.clustering import fit_kmeans

    # Evenly spread points shift the border between clusters a little per step.
    xs = np.sort(np.random.default_rng(2).uniform(0, 1, 4000) ** 3)
    df = spark.createDataFrame([(float(x), 0.0) for x in xs], "x double, y double").cache()
    centres = fit_kmeans(df, k=3, max_iter=1)
    own = np.abs(xs[:, None] - np.array(centres.coords)[:, 0]).argmin(1)
    assert [xs[own == i].mean() for i in range(3)] == pytest.approx([c[0] for c in centres.coords], rel=1e-12)
    assert np.bincount(own).tolist() == centres.sizes
    with pytest.raises(RuntimeError, match="still change"):
        fit_kmeans(df, k=3, max_iter=1, refine_iter=1)
