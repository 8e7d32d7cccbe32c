"""The large-data code paths give the same answers as the direct ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from rxchain.operators import quantiles as Q
from rxchain.operators.series import frame, rolling_columns
from rxchain.operators.validation import latest_version


def test_exact_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=50_000).round(3)
    with_nulls = [(float(v) if i % 11 else None, float(v) * 2) for i, v in enumerate(values)]
    df = spark.createDataFrame(with_nulls, "a double, b double")
    a = np.array([v for v, _ in with_nulls if v is not None])
    wanted = [("a", 0.0), ("a", 0.5), ("a", 0.995), ("a", 1.0), ("b", 0.1)]
    got = Q.exact_quantiles(df, wanted)
    for c, q in wanted:
        assert got[(c, q)] == pytest.approx(np.quantile(a if c == "a" else values * 2, q))


@pytest.mark.parametrize("n", [1, 2, 3, 10, 101])
def test_exact_quantiles_of_few_rows(spark, n):
    df = spark.range(n).select((F.col("id") * F.col("id")).cast("double").alias("v"))
    wanted = [("v", q) for q in (0.0, 0.05, 0.3, 0.5, 0.95, 1.0)]
    got = Q.exact_quantiles(df, wanted)
    squares = np.arange(n) ** 2
    assert got == {(c, q): pytest.approx(np.quantile(squares, q)) for c, q in wanted}


def test_equal_values_are_counted_not_sorted(spark):
    df = spark.range(200_000).select((F.col("id") % 7).cast("double").alias("v"))
    wanted = [("v", 0.3), ("v", 0.5)]
    assert Q.exact_quantiles(df, wanted) == {("v", 0.3): 2.0, ("v", 0.5): 3.0}
    assert Q.value_counts(df, wanted, [(200_000, 0, None, None)] * 2).count() == 14


def test_all_null_column_has_no_quantile(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert Q.exact_quantiles(df, [("v", 0.5)]) == {("v", 0.5): None}


def test_long_series_are_cut_without_storing_or_sorting_all_rows(spark, monkeypatch):
    def stored(df):
        raise AssertionError("the rows are stored")

    monkeypatch.setattr("rxchain.operators.series.cut_lineage", stored)
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 > 0, F.lit("long")).when(F.col("id") % 20 > 0, F.col("id").cast("string")).alias("s"),
        F.when(F.col("id") > 40, F.col("id") % 977).alias("at"), "id", (F.col("id") * 7919 % 1009).alias("v"))
    total = [("total", lambda spec: F.sum("v").over(frame(spec, 30))), ("n", lambda spec: F.count("v").over(frame(spec, 30)))]
    plain = rolling_columns(df, ["s"], ["at", "id"], total, 29, max_series_rows=None)
    cut = rolling_columns(df, ["s"], ["at", "id"], total, 29, max_series_rows=100, chunk_rows=200, values=["v"])
    assert cut.columns == plain.columns
    assert sorted(cut.collect(), key=lambda r: r["id"]) == sorted(plain.collect(), key=lambda r: r["id"])
    assert "rangepartitioning" not in cut._jdf.queryExecution().toString()


def test_feed_is_shuffled_before_it_is_sorted(spark):
    # Made-up rows: order a was sent again with another quantity.
    feed = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("b", 1, 3), (None, 1, 1)], "order_id string, sent int, n int")
    latest = latest_version(feed, "order_id", "sent", ["order_id", "sent", "n"])
    above, below = latest._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert "Sort " in above and "Sort " not in below
    assert sorted(map(tuple, latest.collect())) == [("a", 2, 7), ("b", 1, 3)]
