"""Explainable rule flags and reason codes.

Reason codes are rules, not model explanations: they appear on unflagged rows
too (a damage-only order carries DAMAGE but is not rule-flagged).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxchain.functions import flag, join_codes
from rxchain.operators.features import raw_lead_time

# Reason codes, in the order they are listed.
REASON_CODES = ["COLD_CHAIN", "DAMAGE", "BACKORDER", "QTY_SPIKE", "LATE_DELIVERY"]

STAND_IN_THRESHOLD = 120.0


def _is_one(df: DataFrame, col: str) -> Column:
    """``col = 1``; an absent column counts as 0."""
    if col not in df.columns:
        return F.lit(False)
    return F.coalesce(F.col(col) == F.lit(1), F.lit(False))


def rule_anomaly_flag(df: DataFrame) -> DataFrame:
    """1 when a quantity spike, rule-late delivery, cold-chain breach or backorder occurs."""
    hit = (
        _is_one(df, "qty_spike_flag")
        | _is_one(df, "late_flag_rule")
        | _is_one(df, "cold_chain_breach")
        | _is_one(df, "backorder_flag")
    )
    return df.withColumn("anomaly_flag_rule", flag(hit))


def rule_reason_codes(df: DataFrame) -> DataFrame:
    """``reason_codes_rule``: the rule conditions that hold, pipe-joined in a fixed order."""
    return df.withColumn(
        "reason_codes_rule",
        join_codes(
            [
                (_is_one(df, "cold_chain_breach"), REASON_CODES[0]),
                (_is_one(df, "damage_flag"), REASON_CODES[1]),
                (_is_one(df, "backorder_flag"), REASON_CODES[2]),
                (_is_one(df, "qty_spike_flag"), REASON_CODES[3]),
                (_is_one(df, "late_flag_rule"), REASON_CODES[4]),
            ]
        ),
    )


def reason_codes(df: DataFrame, z: float = 3.0) -> DataFrame:
    """``reason_codes`` shown beside model scores: rule codes, plus large z-scores.

    QTY_SPIKE also fires on |qty_z_30d| >= z and LATE_DELIVERY on
    lt_z_30d_supplier >= z (one-sided); a null z-score counts as 0.
    """
    qz = F.coalesce(F.col("qty_z_30d"), F.lit(0.0)) if "qty_z_30d" in df.columns else F.lit(0.0)
    lz = F.coalesce(F.col("lt_z_30d_supplier"), F.lit(0.0)) if "lt_z_30d_supplier" in df.columns else F.lit(0.0)
    return df.withColumn(
        "reason_codes",
        join_codes(
            [
                (_is_one(df, "cold_chain_breach"), REASON_CODES[0]),
                (_is_one(df, "damage_flag"), REASON_CODES[1]),
                (_is_one(df, "backorder_flag"), REASON_CODES[2]),
                (_is_one(df, "qty_spike_flag") | (F.abs(qz) >= F.lit(z)), REASON_CODES[3]),
                (_is_one(df, "late_flag_rule") | (lz >= F.lit(z)), REASON_CODES[4]),
            ]
        ),
    )


def severity_score() -> Column:
    """A transparent severity score for an order, usable where no model has run.

    order_qty + 10 x lead time from the dates (0 when unknown) + 40 x
    backorder + 60 x cold-chain breach + 20 x damage, as a double.
    """
    return (
        F.col("order_qty").cast("double")
        + F.lit(10.0) * F.coalesce(raw_lead_time(), F.lit(0)).cast("double")
        + F.lit(40.0) * F.col("backorder_flag").cast("double")
        + F.lit(60.0) * F.col("cold_chain_breach").cast("double")
        + F.lit(20.0) * F.col("damage_flag").cast("double")
    )


def with_severity_flag(df: DataFrame, threshold: float = STAND_IN_THRESHOLD) -> DataFrame:
    """Adds ``anomaly_score`` (severity) and ``anomaly_flag`` = score >= threshold."""
    return df.withColumn("anomaly_score", severity_score()).withColumn(
        "anomaly_flag", flag(F.col("anomaly_score") >= F.lit(threshold))
    )
