"""What-if transforms of the order table and ranking comparisons.

A shock rewrites one supplier's delivery dates (stretched lead times) and
adds random backorders. It does not refresh stored lead_time, on_time,
fill_rate or anomaly flags, so only late rate, lead-time mean and variance and
backorder rate move in a re-ranking. ``days`` is only echoed: the supplier's
whole history is shocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxchain.functions import keyed_uniform, row_key


def _target(supplier_id: str | Column) -> Column:
    t = supplier_id if isinstance(supplier_id, Column) else F.lit(supplier_id)
    return F.coalesce(F.col("supplier_id").cast("string") == t.cast("string"), F.lit(False))


def shock_lead_time(df: DataFrame, supplier_id: str | Column, multiplier: float | Column = 1.5) -> DataFrame:
    """Target rows get delivery_date = ship_date + ceil(lead x multiplier) days.

    Lead is delivery minus ship date, a null lead counting as 0 (so a missing
    delivery date becomes the ship date). The product is taken in double
    precision. Skipped when either date column is absent.
    """
    if "ship_date" not in df.columns or "delivery_date" not in df.columns:
        return df
    m = multiplier if isinstance(multiplier, Column) else F.lit(float(multiplier))
    lead = F.coalesce(F.datediff(F.col("delivery_date"), F.col("ship_date")), F.lit(0)).cast("double")
    stretched = F.date_add(F.col("ship_date"), F.ceil(lead * m.cast("double")).cast("int"))
    return df.withColumn("delivery_date", F.when(_target(supplier_id), stretched).otherwise(F.col("delivery_date")))


def shock_backorders(df: DataFrame, supplier_id: str | Column, boost: float | Column = 0.10, seed: int = 42,
                     tag: str | Column = "shock", key: Column | None = None) -> DataFrame:
    """Each target row's backorder_flag becomes 1 with probability ``boost``; never cleared.

    The draw is a keyed hash of the row key, so it does not depend on
    partitioning or retries. Skipped when the column is absent.
    """
    if "backorder_flag" not in df.columns:
        return df
    b = boost if isinstance(boost, Column) else F.lit(float(boost))
    k = key if key is not None else row_key("order_id", "shipment_id")
    if isinstance(tag, Column):
        text = F.concat(F.lit(f"{seed}|"), tag, F.lit("|"), k)
        u = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    else:
        u = keyed_uniform(seed, tag, k)
    hit = _target(supplier_id) & (u < b.cast("double"))
    return df.withColumn("backorder_flag", F.when(hit, F.lit(1)).otherwise(F.col("backorder_flag")))


def apply_supplier_shock(scored: DataFrame, supplier_id: str | Column, days: int = 10,
                         lead_time_multiplier: float = 1.5, backorder_boost: float = 0.10,
                         seed: int = 42) -> DataFrame:
    """Both shocks, with scenario = 'shock', shock_supplier_id and shock_days on every row."""
    out = shock_lead_time(scored, supplier_id, lead_time_multiplier)
    out = shock_backorders(out, supplier_id, backorder_boost, seed)
    target = supplier_id if isinstance(supplier_id, Column) else F.lit(supplier_id)
    return (
        out.withColumn("scenario", F.lit("shock"))
        .withColumn("shock_supplier_id", target.cast("string"))
        .withColumn("shock_days", F.lit(int(days)).cast("int"))
    )


def scenario_delta(before: DataFrame, after: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Inner join of two rankings on supplier_id: scores, ranks and their changes (after - before).

    A negative rank delta means riskier. Sorted by score delta descending.
    """
    keys = [*(by or []), "supplier_id"]
    b = before.select(*keys, F.col("risk_score").alias("risk_score_before"), F.col("risk_rank").alias("risk_rank_before"))
    a = after.select(*keys, F.col("risk_score").alias("risk_score_after"), F.col("risk_rank").alias("risk_rank_after"))
    return (
        b.join(a, keys, "inner")
        .withColumn("risk_score_delta", F.col("risk_score_after") - F.col("risk_score_before"))
        .withColumn("risk_rank_delta", (F.col("risk_rank_after") - F.col("risk_rank_before")).cast("long"))
        .select(*keys, "risk_score_before", "risk_rank_before", "risk_score_after", "risk_rank_after",
                "risk_score_delta", "risk_rank_delta")
        .orderBy(F.col("risk_score_delta").desc_nulls_last(), F.col("supplier_id"))
    )
