"""Trace late deliveries and stockouts back to the warehouses, carriers, orders and suppliers behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxchain.operators.common import join_small
from rxchain.operators.inventory import PAIR, lost_units


def delivery_delays(shipped: DataFrame, legs: DataFrame) -> DataFrame:
    """Waiting and driving days per route, warehouse and carrier, for late and for other shipments.

    ``shipped`` has shipment_id, route_id, late_flag. Repeated legs count once. A
    leg still in transit has waited but not driven; unknown carriers form one group.
    """
    legs = legs.repartition("shipment_id").distinct()
    rows = shipped.select("shipment_id", "route_id", "late_flag").join(legs, "shipment_id")
    late = F.col("late_flag") == 1
    wait, drive = F.datediff("left_on", "received_on"), F.datediff("arrived_on", "left_on")
    mean = lambda days, which: F.avg(F.when(which, days).cast("double"))
    return rows.groupBy("route_id", "warehouse_id", "carrier_id").agg(
        F.count(F.lit(1)).cast("long").alias("legs"), F.count_if(late).cast("long").alias("late_legs"),
        mean(wait, late).alias("wait_days_late"), mean(wait, ~late).alias("wait_days_other"),
        mean(drive, late).alias("drive_days_late"), mean(drive, ~late).alias("drive_days_other"))


def stockouts(rolled: DataFrame) -> DataFrame:
    """Unbroken runs of stockout rows per pharmacy and product, with first and last day and lost units.

    Days without a row don't end a run. ``rolled`` comes from
    :func:`rxchain.operators.inventory.inventory_rollforward`.
    """
    so_far = Window.partitionBy(*PAIR).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rolled.withColumn("run", F.sum(1 - F.col("stockout_flag")).over(so_far)).where("stockout_flag = 1")
    return runs.groupBy(*PAIR, "run").agg(
        F.min("date").alias("stockout_from"), F.max("date").alias("stockout_to"),
        F.sum(lost_units()).cast("long").alias("lost_units")).drop("run")


def _months(first: Column, last: Column) -> Column:
    """The first days of all months that a span of days touches; none for an empty span."""
    month = lambda day: F.trunc(day, "month")
    return F.when(first <= last, F.sequence(month(first), month(last), F.expr("interval 1 month")))


def overdue_orders(outages: DataFrame, joined: DataFrame) -> DataFrame:
    """Each stockout with the orders of its product that were overdue during it.

    An order is overdue from its requested day to the day before delivery, or
    without end while it is in transit. A stockout without such orders keeps one
    row with 0 overdue days. Stockouts meet orders month by month, so a popular
    product of a large pharmacy spreads over many tasks; a pair that shares several
    months is taken in the month in which its overlap begins.
    """
    span = outages.agg(F.min("stockout_from").alias("first_day"), F.max("stockout_to").alias("last_day"))
    due = F.greatest("requested_delivery_date", "first_day")
    until = F.least(F.date_sub("delivery_date", 1), "last_day")  # skips the null of an open order
    late = (join_small(joined.select("order_id", "shipment_id", "supplier_id", *PAIR, "requested_delivery_date",
                                     "delivery_date"), span)
            .select("order_id", "shipment_id", "supplier_id", *PAIR, due.alias("due"), until.alias("until"))
            .withColumn("month", F.explode(_months(F.col("due"), F.col("until")))))
    spread = outages.drop("lost_units").withColumn("month", F.explode(_months(F.col("stockout_from"), F.col("stockout_to"))))
    begins, ends = F.greatest("stockout_from", "due"), F.least("stockout_to", "until")
    found = (spread.join(late, [*PAIR, "month"])
             .where((begins <= ends) & (F.trunc(begins, "month") == F.col("month")))
             .select(*PAIR, "stockout_from", "order_id", "shipment_id", "supplier_id",
                     (F.datediff(ends, begins) + 1).cast("long").alias("overdue_days")))
    return (outages.join(found, [*PAIR, "stockout_from"], "left")
            .select(*PAIR, "stockout_from", "stockout_to", "lost_units", "order_id", "shipment_id", "supplier_id",
                    F.coalesce("overdue_days", F.lit(0).cast("long")).alias("overdue_days")))
