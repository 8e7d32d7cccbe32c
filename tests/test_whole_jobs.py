"""The scoring job and the rankings built on it, run whole over the sample tables."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import duckdb_frame
from rxchain.plans import orders as od
from rxchain.plans import risk as rk


def test_backtest_sees_only_what_had_arrived(spark, small_dir, tmp_path):
    cutoff = "2025-01-01"
    for table, rows in (("pharmacy_orders", od.order_feed(spark, small_dir)),
                        ("order_shipments", od.shipment_feed(spark, small_dir))):
        rows.where(F.col("ingested_at") < cutoff).write.parquet(f"{tmp_path}/{table}.parquet")
    known = rk.rule_based_supplier_risk(spark, str(tmp_path)).toPandas()
    outcome = duckdb_frame(small_dir, od.BASE_WITH + f"""SELECT supplier_id, count(*) AS orders,
        avg(late_flag) AS late, avg(backorder_flag) AS backorder FROM base
        WHERE date_trunc('quarter', date) = DATE '{cutoff}' GROUP BY supplier_id""")
    got = rk.backtest_supplier_risk(spark, small_dir, [cutoff]).toPandas()
    both = got.merge(known, on="supplier_id", suffixes=("", "_known")).merge(outcome, on="supplier_id", how="left")
    assert len(both) == len(got) == len(known) > 0
    assert (both.risk_rank == both.risk_rank_known).all()
    assert (both.next_orders == both.orders.fillna(0)).all()
    for ours, theirs in (("risk_score", "risk_score_known"), ("next_late_rate", "late"), ("next_backorder_rate", "backorder")):
        pd.testing.assert_series_equal(both[ours], both[theirs], check_names=False)
