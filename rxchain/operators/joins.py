"""Orders joined to their shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame

SHIPMENT_COLUMNS = [
    "shipment_id",
    "ship_date",
    "delivery_date",
    "delivered_qty",
    "route_id",
    "cold_chain_ok",
    "damage_flag",
]

JOINED_ORDER_COLUMNS = [
    "order_id",
    "shipment_id",
    "date",
    "pharmacy_id",
    "supplier_id",
    "product_id",
    "order_qty",
    "requested_delivery_date",
    "ship_date",
    "delivery_date",
    "delivered_qty",
    "route_id",
    "cold_chain_ok",
    "damage_flag",
]


def join_shipments(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Left join of orders (one row per order_id) to their distinct shipments.

    An order with two shipments gives two rows; one with none keeps a row
    with null shipment columns; shipments of unknown orders drop out.
    Shipments are hash-partitioned by order_id once; their exact repeats are
    removed inside that partitioning (a repeated shipment_id repeats the whole
    row, so it cannot span partitions) and the join reuses it.
    """
    ships = shipments.select("order_id", *SHIPMENT_COLUMNS).repartition("order_id").distinct()
    joined = orders.join(ships, "order_id", "left")
    order_cols = [c for c in orders.columns if c != "order_id"]
    return joined.select("order_id", "shipment_id", *order_cols, *[c for c in SHIPMENT_COLUMNS if c != "shipment_id"])
