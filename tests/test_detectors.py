"""Metrics, neighbours and detectors against brute force and planted outliers."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rxchain.operators import datasets as D

EXAMPLE = [(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 0), (0.1, 1)]


@pytest.fixture(scope="module")
def example(spark):
    rows = [("d", i, s, y) for i, (s, y) in enumerate(EXAMPLE)]
    return spark.createDataFrame(rows, "dataset string, row_id long, score double, label int")


def test_label_normalisation(spark):
    rows = [(1, "a", -1), (2, "a", 1), (3, "b", 2), (4, "b", 4), (5, "c", 0), (6, "c", 1)]
    df = spark.createDataFrame(rows, "row_id long, dataset string, y int")
    out = {r["row_id"]: r["label"] for r in D.normalize_labels(df).collect()}
    assert out == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0, 6: 1}
    bad = spark.createDataFrame([(1, "z", 0), (2, "z", 0)], "row_id long, dataset string, y int")
    with pytest.raises(Exception, match="not two-valued"):
        D.normalize_labels(bad).collect()


def test_contamination_is_clipped(spark):
    df = spark.createDataFrame([("a", 0), ("a", 0), ("b", 1)], "dataset string, label int")
    got = {r["dataset"]: r["contamination_used"] for r in D.resolve_contamination(df).collect()}
    assert got == {"a": 0.001, "b": 0.5}
    fixed = D.resolve_contamination(df, contamination=0.9).collect()
    assert all(r["contamination_used"] == 0.5 for r in fixed)


def _points(seed=0, n=120, d=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[0] = 8.0  # a planted outlier
    x[5] = x[6]  # identical rows are allowed
    return x


@pytest.fixture(scope="module")
def cloud(spark):
    x = _points()
    rows = [(int(i), "ds", [float(v) for v in row]) for i, row in enumerate(x)]
    return x, spark.createDataFrame(rows, "row_id long, dataset string, x array<double>")


def _brute_knn(x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    order = np.lexsort((np.tile(np.arange(len(x)), (len(x), 1)), d), axis=1)[:, :k]
    return d, order


def test_matrices_of_either_layout_become_observations(spark):
    from rxchain.operators.datasets import matrices_to_observations

    tall = [("tall", r, c, 10.0 * r + c) for r in (1, 2, 3) for c in (1, 2)]
    wide = [("wide", c, r, 10.0 * r + c) for r in (1, 2, 3) for c in (1, 2)]
    cells = spark.createDataFrame(tall + wide, "dataset string, row long, column long, value double")
    labels = spark.createDataFrame([(d, i, i % 2) for d in ("tall", "wide") for i in (1, 2, 3)],
                                   "dataset string, observation long, y int")
    rows = sorted(tuple(r) for r in matrices_to_observations(cells, labels).collect())
    assert rows == [(d, i, [10.0 * i + 1, 10.0 * i + 2], i % 2) for d in ("tall", "wide") for i in (1, 2, 3)]
    for wrong in (labels.where("dataset = 'tall'"), labels.where("observation < 3")):
        with pytest.raises(ValueError, match="observations"):
            matrices_to_observations(cells, wrong)


def test_detector_comparison_of_all_datasets(spark, small_dir):
    from rxchain.plans import detectors as det

    rows = det.compare_detectors(spark, small_dir).collect()
    datasets = {r.dataset for r in det.samples(spark, small_dir).select("dataset").distinct().collect()}
    assert {(r.dataset, r.model) for r in rows} == {(d, m) for d in datasets for m in det.MODELS}
    assert all(r.roc_auc > 0.5 and 0 <= r.precision_at_k <= 1 and 0.001 <= r.contamination_used <= 0.5 for r in rows)
