"""Small hand-built cases for validation, features, rules, risk and shocks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxchain.functions import keyed_uniform
from rxchain.operators import features as feat
from rxchain.operators.inventory import inventory_rollforward
from rxchain.operators.rules import reason_codes, rule_anomaly_flag, rule_reason_codes
from rxchain.operators.scenario import shock_backorders, shock_lead_time
from rxchain.operators.validation import current_orders, validate_orders
from rxchain.sources.tables import ORDER_SHIPMENTS, PHARMACY_ORDERS

D = dt.date
TS = dt.datetime


def order(order_id="O1", date="2024-01-01", pharmacy="P1", supplier="S1", product="D1", qty=5, price=2.0,
          requested="2024-01-03", ingested=TS(2024, 1, 1, 8)):
    return (order_id, date, pharmacy, supplier, product, qty, price, requested, "web", 0, 0, "", ingested)


def test_validation_codes_in_order(spark):
    rows = [
        order("A", qty=0, price=None, product=""),
        order("B", requested="2024-01-01"),  # requested on the order day is fine
        order("C", pharmacy=" "),  # one space is a value, not missing
        order("D", date="2024-02-30"),  # not a real day
        order("E", date="2024/05/06"),
        order("F", requested="2023-12-31"),  # requested before the order day
        order(None, supplier=None),
    ]
    out = {r["order_id"]: r for r in validate_orders(spark.createDataFrame(rows, PHARMACY_ORDERS)).collect()}
    assert out["A"]["validation_errors"] == "NEG_OR_ZERO_QTY|NON_POSITIVE_PRICE|MISSING_PRODUCT_ID"
    assert out["B"]["is_valid"] and out["C"]["is_valid"]
    assert out["D"]["validation_errors"] == "INVALID_REQUESTED_DATE"
    assert out["E"]["validation_errors"] == "INVALID_REQUESTED_DATE"
    assert out["F"]["validation_errors"] == "INVALID_REQUESTED_DATE"
    assert out[None]["validation_errors"] == "MISSING_ORDER_ID|MISSING_SUPPLIER_ID"


def test_latest_version_wins_and_ties_break_on_columns(spark):
    rows = [
        order("A", qty=5, ingested=TS(2024, 1, 1, 8)),
        order("A", qty=9, ingested=TS(2024, 1, 2, 8)),  # a later correction
        order("A", qty=9, ingested=TS(2024, 1, 2, 8)),  # an exact repeat
        order("B", qty=3, ingested=TS(2024, 1, 1, 8)),
        order("B", qty=4, ingested=TS(2024, 1, 1, 8)),  # same time: the greater row wins
        order("C", date=None, ingested=TS(2024, 1, 1, 8)),
        order("C", date="2024-01-01", ingested=TS(2024, 1, 1, 8)),  # nulls are lowest
    ]
    out = {r["order_id"]: r for r in current_orders(spark.createDataFrame(rows, PHARMACY_ORDERS)).collect()}
    assert len(out) == 3
    assert out["A"]["order_qty"] == 9
    assert out["B"]["order_qty"] == 4
    assert out["C"]["date"] == "2024-01-01"


def _joined(spark, rows):
    schema = ("order_id string, shipment_id string, date date, pharmacy_id string, supplier_id string, "
              "product_id string, order_qty long, requested_delivery_date date, ship_date date, delivery_date date, "
              "delivered_qty long, route_id string, cold_chain_ok int, damage_flag int")
    return spark.createDataFrame(rows, schema)


def test_unshipped_order_is_neither_late_nor_backordered(spark):
    rows = [
        ("O1", None, D(2024, 1, 1), "P", "S", "D", 10, D(2024, 1, 3), None, None, None, None, None, None),
        ("O2", "SH2", D(2024, 1, 1), "P", "S", "D", 10, D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 5), 12, "R", 0, None),
        ("O3", "SH3", D(2024, 1, 1), "P", "S", "D", 0, D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2), 5, "R", 1, 1),
    ]
    df = feat.fulfilment_features(feat.delivery_features(_joined(spark, rows)))
    out = {r["order_id"]: r for r in df.collect()}
    assert (out["O1"]["on_time"], out["O1"]["late_flag"], out["O1"]["fill_rate"], out["O1"]["backorder_flag"],
            out["O1"]["cold_chain_breach"], out["O1"]["damage_flag"]) == (0, 0, 0.0, 0, 0, 0)
    assert out["O1"]["lead_time"] is None
    assert out["O2"]["fill_rate"] == 1.0 and out["O2"]["late_flag"] == 1 and out["O2"]["lead_time"] == 4
    assert out["O2"]["cold_chain_breach"] == 1 and out["O2"]["damage_flag"] == 0
    assert out["O3"]["fill_rate"] == 0.0  # delivered 5 of 0


def _series(spark, qtys):
    rows = [(f"O{i:02d}", f"SH{i:02d}", D(2024, 1, 1) + dt.timedelta(days=i), "P", "S", "D", q, D(2024, 3, 1),
             D(2024, 1, 1), D(2024, 1, 2), q, "R", 1, 0) for i, q in enumerate(qtys)]
    return _joined(spark, rows)


@pytest.mark.parametrize("max_series_rows", [None, 1])
def test_rolling_quantity_statistics(spark, max_series_rows):
    df = feat.qty_rolling_features(_series(spark, list(range(1, 11))), max_series_rows=max_series_rows,
                                   chunk_rows=40)
    rows = sorted(df.collect(), key=lambda r: r["order_id"])
    last = rows[-1]
    assert last["qty_mean_7d"] == pytest.approx(7.0)
    assert last["qty_mean_30d"] == pytest.approx(5.5)
    assert last["qty_std_30d"] == pytest.approx(3.027650, abs=1e-6)
    assert last["qty_z_30d"] == pytest.approx(1.486301, abs=1e-6)
    assert last["qty_q995_30d"] == pytest.approx(9.955)
    assert last["qty_spike_flag"] == 1
    assert [r["qty_mean_7d"] is None for r in rows[:3]] == [True, True, False]
    assert all(r["qty_mean_30d"] is None for r in rows[:6]) and rows[6]["qty_mean_30d"] is not None
    assert all(r["qty_spike_flag"] == 0 for r in rows[:9])


def test_equal_quantities_give_zero_z_and_a_spike(spark):
    last = sorted(feat.qty_rolling_features(_series(spark, [4] * 10)).collect(), key=lambda r: r["order_id"])[-1]
    assert last["qty_z_30d"] == 0.0
    assert last["qty_spike_flag"] == 1


def test_chunked_windows_match_plain_windows(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        supplier = "S0" if i % 3 else f"S{i % 5}"  # one hot supplier holds most rows
        delivery = None if i % 17 == 0 else D(2024, 1, 2) + dt.timedelta(days=rnd.randint(0, 9))
        rows.append((f"O{i:04d}", f"SH{i:04d}", D(2024, 1, 1) + dt.timedelta(days=i % 50), f"P{i % 4}", supplier,
                     f"D{i % 3}", rnd.randint(1, 40), D(2024, 3, 1), D(2024, 1, 2), delivery, 5, "R", 1, 0))
    base = feat.delivery_features(_joined(spark, rows)).persist()
    plain = feat.rolling_features(base, max_series_rows=None)
    split = feat.rolling_features(base, max_series_rows=10, chunk_rows=45)
    cols = ["order_id", "qty_mean_7d", "qty_std_30d", "qty_q995_30d", "lt_mean_30d_supplier",
            "lt_std_30d_supplier", "lt_q995_30d_supplier", "late_flag_rule", "qty_spike_flag"]
    a = sorted(tuple(r) for r in plain.select(*cols).collect())
    b = sorted(tuple(r) for r in split.select(*cols).collect())
    assert len(a) == len(b) == 400
    for x, y in zip(a, b):
        assert x[0] == y[0]
        for u, v in zip(x[1:], y[1:]):
            assert (u is None and v is None) or u == pytest.approx(v)


def test_damage_only_has_reason_but_no_rule_flag(spark):
    df = spark.createDataFrame(
        [(1, 0, 0, 1, 0, 0, -3.5, -3.5), (2, 0, 0, 0, 0, 0, -3.5, -3.5)],
        "id int, cold_chain_breach int, backorder_flag int, damage_flag int, qty_spike_flag int, "
        "late_flag_rule int, qty_z_30d double, lt_z_30d_supplier double",
    )
    out = {r["id"]: r for r in rule_reason_codes(rule_anomaly_flag(reason_codes(df))).collect()}
    assert out[1]["anomaly_flag_rule"] == 0 and out[1]["reason_codes_rule"] == "DAMAGE"
    assert out[2]["reason_codes"] == "QTY_SPIKE"  # |qty z| >= 3 counts, a negative lead z does not
    assert out[2]["reason_codes_rule"] == ""


def test_lead_time_shock(spark):
    rows = [
        ("O1", "SH1", D(2024, 1, 1), "P", "S0", "D", 5, D(2024, 1, 9), D(2024, 1, 1), D(2024, 1, 4), 5, "R", 1, 0),
        ("O2", "SH2", D(2024, 1, 1), "P", "S0", "D", 5, D(2024, 1, 9), D(2024, 1, 1), D(2024, 2, 20), 5, "R", 1, 0),
        ("O3", "SH3", D(2024, 1, 1), "P", "S0", "D", 5, D(2024, 1, 9), D(2024, 1, 1), None, 5, "R", 1, 0),
        ("O4", "SH4", D(2024, 1, 1), "P", "S1", "D", 5, D(2024, 1, 9), D(2024, 1, 1), D(2024, 1, 4), 5, "R", 1, 0),
    ]
    df = _joined(spark, rows)
    out = {r["order_id"]: r["delivery_date"] for r in shock_lead_time(df, "S0", 1.5).collect()}
    assert out["O1"] == D(2024, 1, 6)  # 3 days x 1.5 -> 5
    assert out["O3"] == D(2024, 1, 1)  # no delivery date: the ship date
    assert out["O4"] == D(2024, 1, 4)  # another supplier is untouched
    fifty = {r["order_id"]: r["delivery_date"] for r in shock_lead_time(df, "S0", 1.1).collect()}
    assert (fifty["O2"] - D(2024, 1, 1)).days == 56  # 50 x 1.1 in double precision


def test_backorder_shock_limits(spark):
    rows = [(f"O{i}", f"SH{i}", "S0" if i % 2 else "S1", 0) for i in range(200)]
    df = spark.createDataFrame(rows, "order_id string, shipment_id string, supplier_id string, backorder_flag int")
    none = shock_backorders(df, "S0", 0.0).agg(F.sum("backorder_flag")).first()[0]
    every = shock_backorders(df, "S0", 1.0).where("supplier_id = 'S0'").agg(F.min("backorder_flag")).first()[0]
    others = shock_backorders(df, "S0", 1.0).where("supplier_id = 'S1'").agg(F.max("backorder_flag")).first()[0]
    assert none == 0 and every == 1 and others == 0


def test_keyed_uniform_vector(spark):
    value = spark.range(1).select(keyed_uniform(42, "split", F.lit("1-1-1-1")).alias("u")).first()["u"]
    assert value == pytest.approx(0.6037738132290542, abs=1e-15)


def test_inventory_example(spark):
    moves = spark.createDataFrame(
        [(D(2024, 1, d), "P", "D", a, s, TS(2024, 1, d)) for d, (a, s) in enumerate([(0, 1), (0, 3), (2, 0), (0, 2)], 1)]
        + [(D(2024, 1, 2), "P", "D", 0, 3, TS(2024, 1, 2))],  # an exact repeat counts once
        "date date, pharmacy_id string, product_id string, arrivals long, daily_sales long, recorded_at timestamp",
    )
    opening = spark.createDataFrame([("P", "D", 2, D(2023, 12, 31))],
                                    "pharmacy_id string, product_id string, opening_units long, counted_on date")
    rows = sorted(inventory_rollforward(moves, opening).collect(), key=lambda r: r["date"])
    assert [r["ending_inventory"] for r in rows] == [1, 0, 2, 0]
    assert [r["stockout_flag"] for r in rows] == [0, 1, 0, 1]
    assert [r["starting_inventory"] for r in rows] == [2, 1, 0, 2]


def test_feed_schemas_cover_join_inputs():
    assert "delivery_date" in ORDER_SHIPMENTS.fieldNames()


def test_thinning_keeps_about_the_target_share(spark, small_dir):
    import math

    from rxchain.plans import orders as od

    df = od._label_input(spark, small_dir).persist()
    labelled = od.label_anomalies(df, *od.label_thresholds(df)).persist()
    positives = labelled.agg(F.sum("weak_label")).first()[0]
    rate = positives / labelled.count()
    thinned = od.thin_labels(labelled)
    kept = thinned.agg(F.sum("weak_label")).first()[0]
    if rate <= 0.01:
        assert kept == positives
        return
    p = 0.01 / (rate + 1e-9)
    band = 4 * math.sqrt(positives * p * (1 - p))
    assert positives * p - band <= kept <= positives * p + band
    assert thinned.count() == labelled.count()
    cleared = thinned.where("weak_label = 0 AND weak_type <> ''").count()
    assert cleared == 0


def test_approximate_thresholds_fall_in_the_rank_band(spark, small_dir):
    from oracle import duckdb_frame

    from rxchain.plans import orders as od

    got = {r["column_name"]: r for r in od.approx_label_thresholds(spark, small_dir).collect()}
    values = duckdb_frame(small_dir, od.BASE_WITH + "SELECT order_qty::DOUBLE AS order_qty, lead_time::DOUBLE AS lead_time FROM base")
    for col in ("order_qty", "lead_time"):
        col_values = sorted(v for v in values[col].dropna())
        m = len(col_values)
        assert got[col]["m"] == m
        value = got[col]["value"]
        ranks = [i + 1 for i, v in enumerate(col_values) if v == value]
        assert ranks and min(abs(r - 0.995 * m) for r in ranks) <= 0.001 * m + 1
