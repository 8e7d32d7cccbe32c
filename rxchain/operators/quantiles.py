"""Exact global quantiles without one giant buffer or one sorted partition.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not survive billions of distinct doubles. Here
``percentile_approx`` first brackets the wanted ranks, so that only a thin slice
of the rows is shuffled. Rows of the slice are then counted per distinct value,
which makes any number of equal values a single row, and the values are spread
over tasks by range. Totals per range say which range holds a rank. All columns
share each pass. The result is the linearly interpolated quantile at position
q x (m - 1) of the m sorted non-null values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.session import scratch_dir

ACCURACY = 10_000
MARGIN = 3.0 / ACCURACY


def _slices(base: DataFrame, wanted: list[tuple[str, float]]) -> list[tuple[int, int, float | None, float | None]]:
    """(non-null count, rows below, low, high) per wanted quantile.

    The ranks it needs lie between low and high; both are None, for the whole
    column, where the approximate bounds miss them, as on few rows.
    """
    aggs = []
    for i, (c, q) in enumerate(wanted):
        around = [max(0.0, q - MARGIN), min(1.0, q + MARGIN)]
        aggs += [F.count(c).alias(f"n{i}"), F.percentile_approx(c, around, ACCURACY).alias(f"b{i}")]
    bounds = base.agg(*aggs).first()
    tallies = []
    for i, (c, _) in enumerate(wanted):
        low, high = bounds[f"b{i}"] or (0.0, 0.0)
        tallies += [F.count_if(F.col(c) < F.lit(low)).alias(f"below{i}"),
                    F.count_if(F.col(c) <= F.lit(high)).alias(f"through{i}")]
    found = base.agg(*tallies).first()
    out = []
    for i, (_, q) in enumerate(wanted):
        n, below, through = bounds[f"n{i}"], found[f"below{i}"], found[f"through{i}"]
        position = q * (n - 1)
        held = n and below <= math.floor(position) and math.ceil(position) < through
        out.append((n, below, *bounds[f"b{i}"]) if held else (n, 0, None, None))
    return out


def value_counts(base: DataFrame, wanted: list[tuple[str, float]],
                 slices: list[tuple[int, int, float | None, float | None]]) -> DataFrame:
    """(target, value, n, part): rows per distinct value of each slice, spread over parts by value."""
    inside = []
    for i, ((c, _), (_, _, low, high)) in enumerate(zip(wanted, slices)):
        value = F.col(c) if low is None else F.when(F.col(c).between(F.lit(low), F.lit(high)), F.col(c))
        inside.append(F.struct(F.lit(i).alias("target"), value.alias("value")))
    counts = base.select(F.inline(F.array(*inside))).where("value IS NOT NULL").groupBy("target", "value").agg(
        F.count(F.lit(1)).alias("n"))
    path = scratch_dir(base.sparkSession, "value_counts")
    counts.repartitionByRange("target", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    return base.sparkSession.read.schema("target int, value double, n long, part int").parquet(path)


def exact_quantiles(df: DataFrame, specs: Sequence[tuple[str, float]]) -> dict[tuple[str, float], float | None]:
    """Exact linearly interpolated quantiles of several columns.

    Returns {(column, q): value}; None when the column has no non-null value.
    """
    wanted = sorted(set(specs))
    base = df.select(*[F.col(c).cast("double").alias(c) for c in sorted({c for c, _ in wanted})])
    slices = _slices(base, wanted)
    counts = value_counts(base, wanted, slices)

    # One row per target and part: few enough for a single window.
    totals = counts.groupBy("target", "part").agg(F.sum("n").alias("total"))
    before = F.sum("total").over(Window.partitionBy("target").orderBy("part")) - F.col("total")
    parts = totals.select("target", "part", before.alias("before"), "total")
    ranks = [(i, below, q * (n - 1)) for i, ((_, q), (n, below, _, _)) in enumerate(zip(wanted, slices)) if n]
    if not ranks:
        return dict.fromkeys(specs)
    needed = df.sparkSession.createDataFrame(
        [(i, rank - below) for i, below, at in ranks for rank in {math.floor(at), math.ceil(at)}],
        "target int, rank long")
    holding = parts.join(F.broadcast(needed), "target").where("rank >= before AND rank < before + total")
    through = F.sum("n").over(Window.partitionBy("target", "part", "rank").orderBy("value")) + F.col("before")
    rows = (counts.join(F.broadcast(holding), ["target", "part"]).withColumn("through", through)
            .where("rank < through AND rank >= through - n").collect())
    values = {(r["target"], r["rank"]): r["value"] for r in rows}

    out: dict[tuple[str, float], float | None] = dict.fromkeys(specs)
    for i, below, at in ranks:
        low, high = values[i, math.floor(at) - below], values[i, math.ceil(at) - below]
        out[wanted[i]] = low if high == low else low + (high - low) * (at - math.floor(at))
    return out
