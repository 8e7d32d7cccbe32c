"""Labelled numeric datasets for outlier detectors: labels, profiles, scaling.

Several named datasets share one table (``dataset``, ``row_id``, ``x``
array<double>, raw label ``y``). Per-dataset statistics are small tables
(one row per dataset, or per dataset and feature position) joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAMINATION_MIN = 0.001
CONTAMINATION_MAX = 0.5
CONTAMINATION_DEFAULT = 0.01
FEATURE_ROWS_BELOW = 50


def normalize_labels(df: DataFrame, raw: str = "y", by: Sequence[str] = ("dataset",), out: str = "label") -> DataFrame:
    """Map each dataset's two-valued raw label to 0/1 with 1 the anomaly.

    {0, 1} is kept; for {-1, 1} the -1 is the anomaly; for any other pair the
    larger value is. A dataset with one value or more than two fails the job,
    naming the dataset.
    """
    stats = df.groupBy(*by).agg(
        F.min(raw).alias("_lo"), F.max(raw).alias("_hi"), F.count_distinct(raw).alias("_nv")
    )
    joined = df.join(F.broadcast(stats), list(by), "left")
    name = F.concat_ws("/", *[F.col(c).cast("string") for c in by])
    bad = F.raise_error(F.concat(F.lit("label of dataset '"), name, F.lit("' is not two-valued")))
    minus_one_pair = (F.col("_lo") == F.lit(-1)) & (F.col("_hi") == F.lit(1))
    mapped = F.when(minus_one_pair, (F.col(raw) == F.lit(-1)).cast("int")).otherwise(
        (F.col(raw) == F.col("_hi")).cast("int")
    )
    label = F.when(F.col("_nv") != F.lit(2), bad.cast("int")).otherwise(mapped)
    return joined.withColumn(out, label).drop("_lo", "_hi", "_nv")


def check_widths(df: DataFrame, features: str = "x", by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Fail the job when rows of one dataset have different feature lengths."""
    stats = df.groupBy(*by).agg(F.min(F.size(features)).alias("_wmin"), F.max(F.size(features)).alias("_wmax"))
    joined = df.join(F.broadcast(stats), list(by), "left")
    name = F.concat_ws("/", *[F.col(c).cast("string") for c in by])
    bad = F.raise_error(F.concat(F.lit("dataset '"), name, F.lit("' mixes feature lengths")))
    return joined.withColumn(features, F.when(F.col("_wmin") != F.col("_wmax"), bad.cast("array<double>"))
                             .otherwise(F.col(features))).drop("_wmin", "_wmax")


def matrices_to_observations(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled matrices as one row per observation: dataset, observation, features, y.

    ``cells`` has dataset, row, column, value and ``labels`` has dataset, observation, y, all
    counted from 1. Nothing marks the layout: a matrix with fewer rows than columns
    and fewer than ``FEATURE_ROWS_BELOW`` rows is taken to hold features as rows. Fails
    when a dataset lacks its matrix or labels, or has not one label per observation.
    """
    shapes = cells.groupBy("dataset").agg(F.max("row").alias("rows"), F.max("column").alias("columns"))
    turned = (F.col("rows") < F.col("columns")) & (F.col("rows") < FEATURE_ROWS_BELOW)
    shapes = shapes.select("dataset", turned.alias("turned"), F.when(turned, F.col("columns")).otherwise(F.col("rows")).alias("n"))
    counts = labels.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_labels"))
    for odd in shapes.join(counts, "dataset", "full").where("NOT n <=> n_labels").take(1):
        raise ValueError(f"dataset {odd['dataset']!r} has {odd['n'] or 'no'} observations and {odd['n_labels'] or 'no'} labels")
    place = lambda a, b: F.when(F.col("turned"), F.col(a)).otherwise(F.col(b)).cast("long")
    entry = F.struct(place("row", "column").alias("feature"), F.col("value").cast("double").alias("value"))
    rows = (cells.join(F.broadcast(shapes), "dataset")
            .groupBy("dataset", place("column", "row").alias("observation"))
            .agg(F.array_sort(F.collect_list(entry)).alias("entries")))
    return rows.join(labels, ["dataset", "observation"]).select(
        "dataset", "observation", F.col("entries.value").alias("features"), "y")


def dataset_profile(labelled: DataFrame, features: str = "x", label: str = "label",
                    by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Rows, feature count (largest length) and anomaly rate per dataset."""
    return labelled.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.max(F.size(features)).cast("int").alias("n_features"),
        F.avg(F.col(label).cast("double")).alias("anomaly_rate"),
    )


def feature_moments(fit: DataFrame, features: str = "x", by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Per group: arrays of feature means and population deviations (0 replaced by 1)."""
    long = fit.select(*by, F.posexplode(features).alias("_pos", "_v"))
    per_pos = long.groupBy(*by, "_pos").agg(F.avg("_v").alias("_mean"), F.stddev_pop("_v").alias("_sd"))
    per_pos = per_pos.withColumn("_sd", F.when(F.col("_sd") == F.lit(0.0), F.lit(1.0)).otherwise(F.col("_sd")))
    packed = per_pos.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_pos", "_mean", "_sd"))).alias("_m"))
    return packed.select(*by, F.col("_m._mean").alias("_means"), F.col("_m._sd").alias("_sds"))


def standard_scale(df: DataFrame, fit: DataFrame | None = None, features: str = "x", out: str = "scaled",
                   by: Sequence[str] = ("dataset",)) -> DataFrame:
    """(x - mean) / population std per group and position, fitted on ``fit`` (default: all rows).

    A constant feature is divided by 1. The moments table has one row per
    group holding two arrays of the feature width.
    """
    moments = feature_moments(fit if fit is not None else df, features, by)
    joined = df.join(F.broadcast(moments), list(by), "left")
    scaled = F.transform(
        F.col(features), lambda v, i: (v - F.element_at(F.col("_means"), i + 1)) / F.element_at(F.col("_sds"), i + 1)
    )
    return joined.withColumn(out, scaled).drop("_means", "_sds")


def clip_contamination(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(CONTAMINATION_MIN)), F.lit(CONTAMINATION_MAX))


def resolve_contamination(train: DataFrame, label: str | None = "label", by: Sequence[str] = ("dataset",),
                          contamination: float | str = "auto") -> DataFrame:
    """contamination_used per group: 'auto' is the train label rate (0.01 without a label);
    any value is clipped to [0.001, 0.5]."""
    if contamination == "auto":
        if label is not None and label in train.columns:
            raw = F.avg(F.col(label).cast("double"))
        else:
            raw = F.lit(CONTAMINATION_DEFAULT)
    else:
        raw = F.lit(float(contamination))
    return train.groupBy(*by).agg(clip_contamination(raw).alias("contamination_used"))
