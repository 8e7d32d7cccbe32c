"""Jobs that trace delays and stockouts to their sources, with DuckDB statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxchain.operators import tracing as T
from rxchain.operators.features import delivery_features
from rxchain.plans.inventory import ROLLED_CTE, rolled_stock
from rxchain.plans.orders import (BASE_WITH, CURRENT_ORDERS_CTE, JOINED_CTE, VALID_ORDERS_CTE, joined_orders,
                                  with_ctes)
from rxchain.sources.tables import read_table


def trace_delivery_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which warehouses and carriers hold up the late shipments of a route?"""
    shipped = delivery_features(joined_orders(spark, base_dir))
    return T.delivery_delays(shipped, read_table(spark, base_dir, "shipment_legs"))


TRACE_DELIVERY_DELAYS_SQL = BASE_WITH + """
SELECT route_id, warehouse_id, carrier_id, count(*)::BIGINT AS legs, sum(late_flag)::BIGINT AS late_legs,
  avg(left_on - received_on) FILTER (late_flag = 1) AS wait_days_late,
  avg(left_on - received_on) FILTER (late_flag = 0) AS wait_days_other,
  avg(arrived_on - left_on) FILTER (late_flag = 1) AS drive_days_late,
  avg(arrived_on - left_on) FILTER (late_flag = 0) AS drive_days_other
FROM base JOIN (SELECT DISTINCT * FROM shipment_legs) USING (shipment_id)
GROUP BY route_id, warehouse_id, carrier_id"""


def trace_stockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which overdue orders, and whose, stand behind each stockout?"""
    return T.overdue_orders(T.stockouts(rolled_stock(spark, base_dir)), joined_orders(spark, base_dir))


TRACE_STOCKOUTS_SQL = with_ctes(CURRENT_ORDERS_CTE, VALID_ORDERS_CTE, JOINED_CTE, ROLLED_CTE, """runs AS (
  SELECT *, sum((ending_inventory > 0)::INTEGER)
      OVER (PARTITION BY pharmacy_id, product_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM rolled)""",
    """stockouts AS (
  SELECT pharmacy_id, product_id, min(date) AS stockout_from, max(date) AS stockout_to,
    sum(greatest(0, coalesce(daily_sales, 0) - starting_inventory - coalesce(arrivals, 0)))::BIGINT AS lost_units
  FROM runs WHERE ending_inventory = 0 GROUP BY pharmacy_id, product_id, run)""",
    """stockout_days AS (
  SELECT pharmacy_id, product_id, stockout_from,
    unnest(generate_series(stockout_from, stockout_to, INTERVAL 1 DAY))::DATE AS day FROM stockouts)""",
    """overdue AS (
  SELECT pharmacy_id, product_id, stockout_from, order_id, shipment_id, supplier_id, count(*)::BIGINT AS days
  FROM stockout_days JOIN joined USING (pharmacy_id, product_id)
  WHERE requested_delivery_date <= day AND (delivery_date > day OR delivery_date IS NULL) GROUP BY ALL)""") + """
SELECT pharmacy_id, product_id, stockout_from, stockout_to, lost_units, order_id, shipment_id, supplier_id,
  coalesce(days, 0)::BIGINT AS overdue_days
FROM stockouts LEFT JOIN overdue USING (pharmacy_id, product_id, stockout_from)"""
