"""Stock jobs: day-by-day roll-forward and stockout summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.operators import inventory as I
from rxchain.operators.series import sequence_within
from rxchain.sources.tables import read_table


def rolled_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.inventory_rollforward(read_table(spark, base_dir, "stock_movements"),
                                   read_table(spark, base_dir, "stock_opening"))


def inventory_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolled_stock(spark, base_dir).select(
        "date", "pharmacy_id", "product_id", "starting_inventory", "ending_inventory", "stockout_flag")


ROLLED_CTE = """rolled AS (
  SELECT *, coalesce(lag(ending_inventory) OVER (PARTITION BY pharmacy_id, product_id ORDER BY date), open_units)
      AS starting_inventory
  FROM (SELECT *, s - least(0, min(s) OVER w) AS ending_inventory FROM (
      SELECT m.*, coalesce(o.opening_units, 0) AS open_units,
        coalesce(o.opening_units, 0) + sum(coalesce(arrivals, 0) - coalesce(daily_sales, 0)) OVER w AS s
      FROM (SELECT DISTINCT date, pharmacy_id, product_id, arrivals, daily_sales FROM stock_movements) m
      LEFT JOIN (SELECT DISTINCT pharmacy_id, product_id, opening_units FROM stock_opening) o
        USING (pharmacy_id, product_id)
      WINDOW w AS (PARTITION BY pharmacy_id, product_id ORDER BY date ROWS UNBOUNDED PRECEDING))
    WINDOW w AS (PARTITION BY pharmacy_id, product_id ORDER BY date ROWS UNBOUNDED PRECEDING)))"""

INVENTORY_ROLLFORWARD_SQL = "WITH " + ROLLED_CTE + """
SELECT date, pharmacy_id, product_id, starting_inventory::BIGINT AS starting_inventory,
  ending_inventory::BIGINT AS ending_inventory, (ending_inventory = 0)::INTEGER AS stockout_flag FROM rolled"""


def stockout_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.stockout_summary(rolled_stock(spark, base_dir))


STOCKOUT_SUMMARY_SQL = "WITH " + ROLLED_CTE + """
SELECT pharmacy_id, product_id, count(*)::BIGINT AS days,
  sum((ending_inventory = 0)::INTEGER)::BIGINT AS stockout_days,
  sum((ending_inventory = 0)::INTEGER)::DOUBLE / count(*)::DOUBLE AS stockout_rate,
  sum(greatest(0, coalesce(daily_sales, 0) - starting_inventory - coalesce(arrivals, 0)))::BIGINT AS lost_units
FROM rolled GROUP BY pharmacy_id, product_id"""


def stockout_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost demand per pharmacy and product valued at the catalogue list price, ranked by cost.

    The catalogue is a small fixed table, so it is broadcast to the summary.
    """
    catalog = read_table(spark, base_dir, "product_catalog").select("product_id", "list_price")
    summary = I.stockout_summary(rolled_stock(spark, base_dir))
    costed = summary.join(F.broadcast(catalog), "product_id", "left").withColumn(
        "lost_value", F.col("lost_units").cast("double") * F.col("list_price"))
    # The number of pairs grows with the data, so the rank comes from a global
    # range-partitioned sort rather than one window task.
    order = [F.col("lost_value").desc_nulls_last(), F.col("pharmacy_id"), F.col("product_id")]
    ranked = sequence_within(costed, [], order, name="_idx")
    return ranked.select("pharmacy_id", "product_id", "lost_units", "list_price", "lost_value",
                         (F.col("_idx") + F.lit(1)).cast("long").alias("cost_rank"))


STOCKOUT_COST_SQL = "WITH " + ROLLED_CTE + """,
lost AS (SELECT pharmacy_id, product_id,
    sum(greatest(0, coalesce(daily_sales, 0) - starting_inventory - coalesce(arrivals, 0)))::BIGINT AS lost_units
  FROM rolled GROUP BY pharmacy_id, product_id),
costed AS (SELECT l.*, c.list_price, l.lost_units::DOUBLE * c.list_price AS lost_value
  FROM lost l LEFT JOIN product_catalog c USING (product_id))
SELECT pharmacy_id, product_id, lost_units, list_price, lost_value,
  row_number() OVER (ORDER BY lost_value DESC NULLS LAST, pharmacy_id, product_id)::BIGINT AS cost_rank FROM costed"""
