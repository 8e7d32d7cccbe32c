"""Row-count windows over ordered series, safe against hot series.

A rolling statistic over "the current row and up to k-1 before it" is a
``rowsBetween(-(k-1), 0)`` frame. Spark evaluates a window partition in one
task, so a series holding a large share of all rows (a hot supplier, a
hospital pharmacy) would serialise the job. ``rolling_columns`` first checks
the largest series; when it is within ``max_series_rows`` the plain window is
used. Otherwise long series are cut into chunks of about ``chunk_rows`` rows at
sort keys drawn from the series, and each chunk gets a copy of the last
``lookback`` rows of the chunk before it, so every frame is complete inside its
chunk and chunks of one series run in parallel. Rows are shuffled once, as for
the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxchain.session import cut_lineage

DEFAULT_MAX_SERIES_ROWS = 2_000_000
DEFAULT_CHUNK_ROWS = 500_000
DRAWN_PER_CHUNK = 100
_POS_MASK = (1 << 33) - 1

ColumnBuilder = Callable[[WindowSpec], Column]


def largest_group_sizes(df: DataFrame, groupings: Sequence[Sequence[str]]) -> list[int]:
    """Row count of the largest group for each grouping, in one job."""
    parts = []
    for i, cols in enumerate(groupings):
        parts.append(
            df.groupBy(*cols)
            .count()
            .agg(F.max("count").alias("m"))
            .select(F.lit(i).alias("g"), F.coalesce(F.col("m"), F.lit(0)).alias("m"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    sizes = {r["g"]: int(r["m"]) for r in out.collect()}
    return [sizes.get(i, 0) for i in range(len(groupings))]


def sequence_within(df: DataFrame, series: Sequence[str], order: Sequence[Column | str], name: str = "_idx") -> DataFrame:
    """Number rows 0, 1, ... within each series in ``order`` without a per-series task.

    A global sort range-partitions the rows (hot series are spread over many
    partitions by the later sort keys); ``monotonically_increasing_id`` then
    encodes (partition, position). The sorted rows are checkpointed so the ids
    are stable, and per-(series, partition) counts give each partition's offset.
    That count table has at most one row per series and partition.
    """
    keys = [F.col(c) for c in series] + [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = df.orderBy(*keys).withColumn("_mono", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    ordered = ordered.withColumn("_part", F.shiftrightunsigned(F.col("_mono"), 33)).withColumn(
        "_pos", F.col("_mono").bitwiseAND(F.lit(_POS_MASK))
    )
    stats = ordered.groupBy(*series, "_part").agg(
        F.min("_pos").alias("_p0"), F.count(F.lit(1)).alias("_n")
    )
    offsets = stats.withColumn(
        "_off",
        F.sum("_n").over(Window.partitionBy(*series).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
        - F.col("_n"),
    )
    o = offsets.alias("o")
    d = ordered.alias("d")
    cond = [F.col(f"d.{c}").eqNullSafe(F.col(f"o.{c}")) for c in series] + [F.col("d._part") == F.col("o._part")]
    joined = d.join(o, cond, "inner").select(
        "d.*", (F.col("o._off") + F.col("d._pos") - F.col("o._p0")).alias(name)
    )
    return joined.drop("_mono", "_part", "_pos")


def _chunk_starts(df: DataFrame, series: Sequence[str], order: Sequence[str], lookback: int, chunk_rows: int) -> DataFrame:
    """(series..., _starts): the sort keys at which the chunks of each long series begin, after the first.

    Keys are drawn by their hash, about ``DRAWN_PER_CHUNK`` for each chunk and always more than
    ``lookback``, so a chunk is never shorter than the frames that reach into it.
    """
    one_in = max(1, chunk_rows // max(DRAWN_PER_CHUNK, lookback + 1))
    step = chunk_rows // one_in
    drawn = df.where(F.pmod(F.xxhash64(*order), F.lit(one_in)) == 0).groupBy(*series).agg(
        F.sort_array(F.collect_set(F.struct(*order))).alias("_drawn"))
    starts = F.filter("_drawn", lambda _, i: (i > 0) & (i % step == 0))
    return drawn.select(*series, starts.alias("_starts")).where(F.size("_starts") > 0)


def rolling_columns(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    columns: Sequence[tuple[str, ColumnBuilder]],
    lookback: int,
    max_series_rows: int | None = DEFAULT_MAX_SERIES_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    largest: int | None = None,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Add window columns over each series ordered by ``order``.

    Each builder receives the base ``WindowSpec`` (partitioned and ordered)
    and applies its own ``rowsBetween`` frame reaching back at most
    ``lookback`` rows. ``largest`` may pass a known largest-series size, and
    ``values`` the columns that the builders read (all by default).
    """
    if max_series_rows is not None and largest is None:
        largest = largest_group_sizes(df, [series])[0]
    if max_series_rows is None or largest <= max_series_rows:
        spec = Window.partitionBy(*series).orderBy(*order)
        return df.select("*", *[build(spec).alias(name) for name, build in columns])

    if chunk_rows <= lookback:
        raise ValueError("chunk_rows must exceed the lookback")
    starts = F.broadcast(_chunk_starts(df, series, order, lookback, chunk_rows).toDF(*[f"_s{i}" for i in range(len(series))], "_starts"))
    same = [F.col(c).eqNullSafe(F.col(f"_s{i}")) for i, c in enumerate(series)]
    begun = F.size(F.filter("_starts", lambda start: start <= F.struct(*order)))
    own = df.join(starts, same, "left").select(
        *df.columns, F.when(F.col("_starts").isNull(), 0).otherwise(begun).alias("_chunk"), F.lit(False).alias("_halo"))

    read = list(dict.fromkeys([*series, *order, *(df.columns if values is None else values)]))
    from_end = Window.partitionBy(*series, "_chunk").orderBy(*[F.col(c).desc() for c in order])
    halo = (df.select(*read).join(starts, same).select(*read, begun.alias("_chunk"), F.size("_starts").alias("_last"))
            .where("_chunk < _last").withColumn("_from_end", F.row_number().over(from_end))
            .where(F.col("_from_end") <= lookback)
            .select(*read, (F.col("_chunk") + 1).alias("_chunk"), F.lit(True).alias("_halo")))
    spec = Window.partitionBy(*series, "_chunk").orderBy(*order)
    out = own.unionByName(halo, allowMissingColumns=True).select("*", *[build(spec).alias(name) for name, build in columns])
    return out.where(~F.col("_halo")).drop("_chunk", "_halo")


def frame(spec: WindowSpec, rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` rows before it."""
    return spec.rowsBetween(-(rows - 1), Window.currentRow)
