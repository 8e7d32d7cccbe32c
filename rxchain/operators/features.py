"""Per-order delivery, fulfilment and rolling features.

Two series carry the rolling statistics:

* quantity series: each (pharmacy_id, product_id) in date, order_id,
  shipment_id order;
* supplier series: each supplier_id in pharmacy_id, product_id, date,
  order_id, shipment_id order (the stored order of the feature table, which
  is not chronological), or in date order with ``chronological=True``.

Windows count rows, not days, and end at the current row. All statistics of
one series share one window pass.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rxchain.functions import clip01, flag
from rxchain.operators.quantiles import exact_quantiles
from rxchain.operators.series import (
    DEFAULT_CHUNK_ROWS,
    DEFAULT_MAX_SERIES_ROWS,
    frame,
    largest_group_sizes,
    rolling_columns,
)

QTY_SERIES = ["pharmacy_id", "product_id"]
QTY_ORDER = ["date", "order_id", "shipment_id"]
SUPPLIER_SERIES = ["supplier_id"]
SUPPLIER_ORDER = ["pharmacy_id", "product_id", "date", "order_id", "shipment_id"]
CHRONOLOGICAL_ORDER = ["date", "order_id", "shipment_id"]

Z_EPS = 1e-6
SPIKE_Q = 0.995

# The nine rolling statistics filled with their medians, then lead_time.
IMPUTED_COLUMNS = [
    "lead_time",
    "qty_mean_7d",
    "qty_mean_30d",
    "qty_std_30d",
    "qty_z_30d",
    "qty_q995_30d",
    "lt_mean_30d_supplier",
    "lt_std_30d_supplier",
    "lt_z_30d_supplier",
    "lt_q995_30d_supplier",
]

FEATURE_COLUMNS = [
    "lead_time",
    "on_time",
    "fill_rate",
    "backorder_flag",
    "cold_chain_breach",
    "qty_mean_7d",
    "qty_mean_30d",
    "qty_std_30d",
    "qty_z_30d",
    "qty_q995_30d",
    "qty_spike_flag",
    "lt_mean_30d_supplier",
    "lt_std_30d_supplier",
    "lt_z_30d_supplier",
    "lt_q995_30d_supplier",
    "late_flag_rule",
]


def raw_lead_time() -> Column:
    """Days from ship_date to delivery_date; null when either is null."""
    return F.datediff(F.col("delivery_date"), F.col("ship_date")).cast("long")


def delivery_features(df: DataFrame) -> DataFrame:
    """lead_time, on_time and late_flag; both flags are 0 without a delivery date."""
    return (
        df.withColumn("lead_time", raw_lead_time())
        .withColumn("on_time", flag(F.col("delivery_date") <= F.col("requested_delivery_date")))
        .withColumn("late_flag", flag(F.col("delivery_date") > F.col("requested_delivery_date")))
    )


def fulfilment_features(df: DataFrame) -> DataFrame:
    """fill_rate in [0, 1] (0 without a delivered quantity), backorder, cold-chain and damage flags."""
    ratio = F.try_divide(F.col("delivered_qty").cast("double"), F.col("order_qty").cast("double"))
    return (
        df.withColumn("fill_rate", clip01(F.coalesce(ratio, F.lit(0.0))))
        .withColumn("backorder_flag", flag(F.col("delivered_qty") < F.col("order_qty")))
        .withColumn("cold_chain_breach", flag(F.col("cold_chain_ok") == F.lit(0)))
        .withColumn("damage_flag", F.coalesce(F.col("damage_flag").cast("int"), F.lit(0)))
    )


def _min_count(value: str, spec: WindowSpec, rows: int, minimum: int, stat: Column) -> Column:
    w = frame(spec, rows)
    return F.when(F.count(F.col(value)).over(w) >= F.lit(minimum), stat.over(w))


def qty_window_columns(q: float = SPIKE_Q) -> list[tuple[str, object]]:
    v = "order_qty"
    return [
        ("qty_mean_7d", lambda s: _min_count(v, s, 7, 3, F.avg(v))),
        ("qty_mean_30d", lambda s: _min_count(v, s, 30, 7, F.avg(v))),
        ("qty_std_30d", lambda s: _min_count(v, s, 30, 7, F.stddev_samp(v))),
        ("qty_q995_30d", lambda s: _min_count(v, s, 30, 10, F.percentile(F.col(v).cast("double"), F.lit(q)))),
    ]


def lead_time_window_columns(q: float = SPIKE_Q) -> list[tuple[str, object]]:
    v = "lead_time"
    return [
        ("lt_mean_30d_supplier", lambda s: _min_count(v, s, 30, 10, F.avg(v))),
        ("lt_std_30d_supplier", lambda s: _min_count(v, s, 30, 10, F.stddev_samp(v))),
        ("lt_q995_30d_supplier", lambda s: _min_count(v, s, 30, 15, F.percentile(F.col(v).cast("double"), F.lit(q)))),
    ]


def qty_derived(df: DataFrame) -> DataFrame:
    """qty_z_30d and qty_spike_flag from the rolling quantity statistics."""
    return df.withColumn(
        "qty_z_30d", (F.col("order_qty") - F.col("qty_mean_30d")) / (F.col("qty_std_30d") + F.lit(Z_EPS))
    ).withColumn("qty_spike_flag", flag(F.col("order_qty") >= F.col("qty_q995_30d")))


def lead_time_derived(df: DataFrame) -> DataFrame:
    """lt_z_30d_supplier and late_flag_rule from the supplier statistics."""
    return df.withColumn(
        "lt_z_30d_supplier",
        (F.col("lead_time") - F.col("lt_mean_30d_supplier")) / (F.col("lt_std_30d_supplier") + F.lit(Z_EPS)),
    ).withColumn("late_flag_rule", flag(F.col("lead_time") >= F.col("lt_q995_30d_supplier")))


def qty_rolling_features(df: DataFrame, max_series_rows: int | None = DEFAULT_MAX_SERIES_ROWS,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS, largest: int | None = None) -> DataFrame:
    """Rolling quantity mean, deviation, 0.995 quantile, z-score and spike flag."""
    out = rolling_columns(df, QTY_SERIES, QTY_ORDER, qty_window_columns(), 29,
                          max_series_rows, chunk_rows, largest, ["order_qty"])
    return qty_derived(out)


def lead_time_rolling_features(df: DataFrame, chronological: bool = False,
                               max_series_rows: int | None = DEFAULT_MAX_SERIES_ROWS,
                               chunk_rows: int = DEFAULT_CHUNK_ROWS, largest: int | None = None) -> DataFrame:
    """Supplier lead-time mean, deviation, 0.995 quantile, z-score and late rule."""
    order = CHRONOLOGICAL_ORDER if chronological else SUPPLIER_ORDER
    out = rolling_columns(df, SUPPLIER_SERIES, order, lead_time_window_columns(), 29,
                          max_series_rows, chunk_rows, largest, ["lead_time"])
    return lead_time_derived(out)


def rolling_features(df: DataFrame, chronological: bool = False,
                     max_series_rows: int | None = DEFAULT_MAX_SERIES_ROWS,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Both series' statistics, flags and z-scores, before imputation.

    The input should be persisted: its largest series are measured first.
    """
    if max_series_rows is not None:
        qty_max, sup_max = largest_group_sizes(df, [QTY_SERIES, SUPPLIER_SERIES])
    else:
        qty_max = sup_max = None
    out = qty_rolling_features(df, max_series_rows, chunk_rows, qty_max)
    return lead_time_rolling_features(out, chronological, max_series_rows, chunk_rows, sup_max)


def feature_medians(stats: DataFrame, columns: list[str] = IMPUTED_COLUMNS) -> dict[str, float | None]:
    """Exact global median of each column's non-null values (None when all are null)."""
    q = exact_quantiles(stats, [(c, 0.5) for c in columns])
    return {c: q[(c, 0.5)] for c in columns}


def impute_medians(stats: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill each column's nulls with its median; the columns become doubles."""
    out = stats
    for c, m in medians.items():
        filled = F.col(c).cast("double")
        if m is not None:
            filled = F.coalesce(filled, F.lit(float(m)))
        out = out.withColumn(c, filled)
    return out


def build_features(joined: DataFrame, chronological: bool = False,
                   max_series_rows: int | None = DEFAULT_MAX_SERIES_ROWS,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS,
                   storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """The per-order feature table: features and flags on raw values, then median imputation.

    Flags and z-scores are computed before imputation; the nine statistics and
    lead_time are then filled with global exact medians over all joined rows.
    """
    base = fulfilment_features(delivery_features(joined)).persist(storage)
    stats = rolling_features(base, chronological, max_series_rows, chunk_rows).persist(storage)
    medians = feature_medians(stats)
    return impute_medians(stats, medians)
