"""Neighbour searches against a comparison of all rows, on points made up for the tests."""

import os

import numpy as np
import pandas as pd
import pytest
from turnstile.plans.training import assemble_features, minority_neighbours


def frame(spark, points):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "uid long, features array<double>")


def all_distances(points):
    d = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    np.fill_diagonal(d, np.inf)
    return d


def clustered(seed, clusters=25, rows=1500, dims=6):
    rng = np.random.default_rng(seed)
    return rng.normal(scale=20, size=(clusters, dims))[rng.integers(0, clusters, rows)] + rng.normal(size=(rows, dims))


def lists(found):
    out = {}
    for r in found.orderBy("uid", "nn").collect():
        out.setdefault(r["uid"], []).append((r["d"], r["ruid"]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_minority_neighbours_of_employees(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [r for r in assemble_features(spark, path).collect() if r.label == 1]
    points = np.array([r.features for r in rows])
    expected = sorted((r.id_employee or 0, *np.sort(d)[:5]) for r, d in zip(rows, all_distances(points)))
    found = minority_neighbours(spark, path).collect()
    assert np.allclose(expected, sorted((r.id_employee or 0, *r.distances) for r in found), atol=1e-7)
    assert all(len(r.neighbour_ids) == len(r.distances) for r in found)
