"""Daily stock roll-forward per pharmacy and product, without recursion.

ending(t) = max(0, starting(t) + arrivals(t) - sales(t)) and starting(t) =
ending(t - 1) is a clipped running sum. With S(t) = opening + the running
sum of (arrivals - sales), the closed form is ending(t) = S(t) - min(0,
min over s <= t of S(s)), so two cumulative windows replace the day-by-day
loop. Unmet demand is lost, which is exactly what the clipping models.

A series holds one row per recorded day of a (pharmacy, product) pair, so its
length is bounded by the calendar span, not by the data volume; the window
per pair therefore never grows with scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["pharmacy_id", "product_id"]


def inventory_rollforward(movements: DataFrame, opening: DataFrame) -> DataFrame:
    """starting_inventory, ending_inventory and stockout_flag per movement row.

    Repeated movement rows count once; a null arrivals or daily_sales counts
    as 0; a pair without an opening row opens at 0.
    """
    # One shuffle by pair: repeats are removed inside it and the windows reuse it.
    moves = movements.select("date", *PAIR, "arrivals", "daily_sales").repartition(*PAIR).distinct()
    opens = opening.select(*PAIR, "opening_units").repartition(*PAIR).dropDuplicates(PAIR)
    rows = moves.join(opens, PAIR, "left").withColumn(
        "_open", F.coalesce(F.col("opening_units"), F.lit(0)).cast("long")
    )
    net = F.coalesce(F.col("arrivals"), F.lit(0)) - F.coalesce(F.col("daily_sales"), F.lit(0))
    w = Window.partitionBy(*PAIR).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_s", F.col("_open") + F.sum(net).over(w))
    rows = rows.withColumn("ending_inventory", (F.col("_s") - F.least(F.lit(0), F.min("_s").over(w))).cast("long"))
    prev = Window.partitionBy(*PAIR).orderBy("date")
    rows = rows.withColumn(
        "starting_inventory", F.coalesce(F.lag("ending_inventory").over(prev), F.col("_open")).cast("long")
    ).withColumn("stockout_flag", (F.col("ending_inventory") == F.lit(0)).cast("int"))
    return rows.select("date", *PAIR, "starting_inventory", "ending_inventory", "stockout_flag",
                       "arrivals", "daily_sales")


def lost_units() -> Column:
    """Demanded units of a rolled-forward row that neither stock nor arrivals could serve."""
    return F.greatest(
        F.lit(0),
        F.coalesce(F.col("daily_sales"), F.lit(0)) - F.col("starting_inventory") - F.coalesce(F.col("arrivals"), F.lit(0)),
    )


def stockout_summary(rolled: DataFrame) -> DataFrame:
    """Per pair: recorded days, stockout days and rate, and demanded units that went unserved."""
    return rolled.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.sum("stockout_flag").cast("long").alias("stockout_days"),
        (F.sum("stockout_flag") / F.count(F.lit(1))).cast("double").alias("stockout_rate"),
        F.sum(lost_units()).cast("long").alias("lost_units"),
    )
