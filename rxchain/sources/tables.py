"""Declared schemas of the input tables, and readers and writers for them.

Reading with a declared schema keeps the plan stable (no inference pass) and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PHARMACY_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("pharmacy_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_qty", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("requested_delivery_date", T.StringType()),
        T.StructField("order_channel", T.StringType()),
        T.StructField("is_priority", T.IntegerType()),
        T.StructField("anomaly_flag_gen", T.IntegerType()),
        T.StructField("anomaly_type_gen", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ORDER_SHIPMENTS = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("delivered_qty", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("cold_chain_ok", T.IntegerType()),
        T.StructField("damage_flag", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SHIPMENT_LEGS = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("leg_no", T.IntegerType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("carrier_id", T.StringType()),
        T.StructField("received_on", T.DateType()),
        T.StructField("left_on", T.DateType()),
        T.StructField("arrived_on", T.DateType()),
    ]
)

STOCK_MOVEMENTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("pharmacy_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("arrivals", T.LongType()),
        T.StructField("daily_sales", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

STOCK_OPENING = T.StructType(
    [
        T.StructField("pharmacy_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("opening_units", T.LongType()),
        T.StructField("counted_on", T.DateType()),
    ]
)

DETECTOR_SAMPLES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("x", T.ArrayType(T.DoubleType())),
        T.StructField("y", T.IntegerType()),
    ]
)

DETECTOR_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("anomaly_rate_test", T.DoubleType()),
        T.StructField("contamination_used", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("precision_at_k", T.DoubleType()),
        T.StructField("k", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
    ]
)

SHOCK_SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("shock_days", T.IntegerType()),
        T.StructField("lead_time_multiplier", T.DoubleType()),
        T.StructField("backorder_boost", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SUPPLIER_MASTER = T.StructType(
    [
        T.StructField("supplier_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("base_capacity_units_per_day", T.LongType()),
        T.StructField("quality_score_base", T.DoubleType()),
        T.StructField("onboarded_on", T.DateType()),
    ]
)

SUPPLIER_MASTER_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("therapy_class", T.StringType()),
        T.StructField("is_cold_chain", T.IntegerType()),
        T.StructField("shelf_life_days", T.LongType()),
        T.StructField("list_price", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "pharmacy_orders": PHARMACY_ORDERS,
    "order_shipments": ORDER_SHIPMENTS,
    "shipment_legs": SHIPMENT_LEGS,
    "stock_movements": STOCK_MOVEMENTS,
    "stock_opening": STOCK_OPENING,
    "detector_samples": DETECTOR_SAMPLES,
    "detector_runs": DETECTOR_RUNS,
    "shock_scenarios": SHOCK_SCENARIOS,
    "supplier_master": SUPPLIER_MASTER,
    "supplier_master_changes": SUPPLIER_MASTER_CHANGES,
    "product_catalog": PRODUCT_CATALOG,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one named table from ``base_dir`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    path = table_path(base_dir, name) if fmt == "parquet" else f"{base_dir.rstrip('/')}/{name}"
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def read_path(spark: SparkSession, path: str, fallback: str | None = None, fmt: str = "parquet",
              schema: T.StructType | None = None) -> DataFrame:
    """Read ``path``; if it does not exist and ``fallback`` is given, read that instead."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except Exception as exc:  # only a missing path falls back
        if fallback is None or "PATH_NOT_FOUND" not in str(exc):
            raise
        return reader.load(fallback)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df``; CSV output carries a header line."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True).option("emptyValue", '""')
    writer.format(fmt).save(path)
    return path
