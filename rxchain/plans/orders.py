"""Order-side jobs: feed merge, validation, shipment join and per-order features.

Every function here takes (spark, base_dir) where ``base_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame. Functions that
must also write tables put them under a fresh folder in the shared
checkpoint folder (see ``rxchain.session``) unless ``out_dir`` is given.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.functions import keyed_uniform, row_key, seasonality_factor
from rxchain.operators import features as feat
from rxchain.operators.joins import JOINED_ORDER_COLUMNS, join_shipments
from rxchain.operators.quantiles import exact_quantiles
from rxchain.operators.split import split_by_quota
from rxchain.operators.validation import (
    ORDER_COLUMNS,
    current_orders,
    parse_order_dates,
    quarantine_input,
    split_valid_invalid,
    valid_orders,
    validate_orders,
)
from rxchain.session import scratch_dir
from rxchain.sources.feeds import order_table, shipment_table
from rxchain.sources.tables import read_table, write_table

# ---------------------------------------------------------------------------
# Shared inputs


def order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pharmacy_orders")


def shipment_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_shipments")


def valid_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_orders(current_orders(order_feed(spark, base_dir)))


def joined_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid current orders left-joined to their distinct shipments."""
    return join_shipments(valid_order_rows(spark, base_dir), shipment_feed(spark, base_dir))


def feature_rows(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The full feature table: build_features over the joined orders, or over some of their ``columns``."""
    joined = joined_orders(spark, base_dir)
    return feat.build_features(joined.select(*columns or joined.columns))


def unfilled_feature_rows(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The feature table before median filling, for jobs that read only dates and flags.

    ``columns`` of the joined orders (all by default) are kept, as the rows are cached.
    """
    joined = joined_orders(spark, base_dir)
    base = feat.fulfilment_features(feat.delivery_features(joined.select(*columns or joined.columns)))
    return feat.rolling_features(base.persist())


KEY = ["order_id", "shipment_id"]

# ---------------------------------------------------------------------------
# DuckDB statements of the same results. Building blocks first.

ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)


def _iso(c: str) -> str:
    return ISO_DATE_SQL.format(c=c)


VALIDATION_ERRORS_SQL = f"""concat_ws('|',
    CASE WHEN order_qty IS NULL OR order_qty < 1 THEN 'NEG_OR_ZERO_QTY' END,
    CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'NON_POSITIVE_PRICE' END,
    CASE WHEN {_iso('date')} IS NULL OR {_iso('requested_delivery_date')} IS NULL
              OR {_iso('requested_delivery_date')} < {_iso('date')} THEN 'INVALID_REQUESTED_DATE' END,
    CASE WHEN order_id IS NULL OR order_id = '' THEN 'MISSING_ORDER_ID' END,
    CASE WHEN pharmacy_id IS NULL OR pharmacy_id = '' THEN 'MISSING_PHARMACY_ID' END,
    CASE WHEN supplier_id IS NULL OR supplier_id = '' THEN 'MISSING_SUPPLIER_ID' END,
    CASE WHEN product_id IS NULL OR product_id = '' THEN 'MISSING_PRODUCT_ID' END)"""

_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ORDER_COLUMNS if c not in ("order_id", "ingested_at"))

CURRENT_ORDERS_CTE = f"""current_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, {_TIE_ORDER}) AS _rn
    FROM pharmacy_orders WHERE order_id IS NOT NULL) WHERE _rn = 1)"""

VALID_ORDERS_CTE = f"""valid_orders AS (
  SELECT order_id, {_iso('date')} AS date, pharmacy_id, supplier_id, product_id, order_qty, unit_price,
         {_iso('requested_delivery_date')} AS requested_delivery_date, order_channel, is_priority,
         anomaly_flag_gen, anomaly_type_gen, ingested_at
  FROM current_orders WHERE {VALIDATION_ERRORS_SQL} = '')"""

JOINED_CTE = """joined AS (
  SELECT o.order_id, s.shipment_id, o.date, o.pharmacy_id, o.supplier_id, o.product_id, o.order_qty,
         o.requested_delivery_date, s.ship_date, s.delivery_date, s.delivered_qty, s.route_id,
         s.cold_chain_ok, s.damage_flag, o.unit_price, o.anomaly_flag_gen
  FROM valid_orders o
  LEFT JOIN (SELECT DISTINCT shipment_id, order_id, ship_date, delivery_date, delivered_qty, route_id,
                    cold_chain_ok, damage_flag FROM order_shipments) s
    ON o.order_id = s.order_id)"""

BASE_FEATURES_CTE = """base AS (
  SELECT *,
    date_diff('day', ship_date, delivery_date)::BIGINT AS lead_time,
    CASE WHEN delivery_date <= requested_delivery_date THEN 1 ELSE 0 END AS on_time,
    CASE WHEN delivery_date > requested_delivery_date THEN 1 ELSE 0 END AS late_flag,
    least(greatest(coalesce(delivered_qty::DOUBLE / nullif(order_qty, 0)::DOUBLE, 0.0), 0.0), 1.0) AS fill_rate,
    CASE WHEN delivered_qty < order_qty THEN 1 ELSE 0 END AS backorder_flag,
    CASE WHEN cold_chain_ok = 0 THEN 1 ELSE 0 END AS cold_chain_breach,
    coalesce(damage_flag, 0)::INTEGER AS damage_flag_filled
  FROM joined)"""

QTY_WINDOWS = """WINDOW
  q7 AS (PARTITION BY pharmacy_id, product_id ORDER BY date NULLS FIRST, order_id NULLS FIRST,
         shipment_id NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  q30 AS (PARTITION BY pharmacy_id, product_id ORDER BY date NULLS FIRST, order_id NULLS FIRST,
          shipment_id NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""


def _supplier_window(chronological: bool) -> str:
    order = "date NULLS FIRST, order_id NULLS FIRST, shipment_id NULLS FIRST"
    if not chronological:
        order = "pharmacy_id NULLS FIRST, product_id NULLS FIRST, " + order
    return f"""WINDOW s30 AS (PARTITION BY supplier_id ORDER BY {order}
          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""


QTY_STATS_CTE = f"""qstats AS (
  SELECT *,
    CASE WHEN count(order_qty) OVER q7 >= 3 THEN avg(order_qty) OVER q7 END AS qty_mean_7d,
    CASE WHEN count(order_qty) OVER q30 >= 7 THEN avg(order_qty) OVER q30 END AS qty_mean_30d,
    CASE WHEN count(order_qty) OVER q30 >= 7 THEN stddev_samp(order_qty) OVER q30 END AS qty_std_30d,
    CASE WHEN count(order_qty) OVER q30 >= 10 THEN quantile_cont(order_qty::DOUBLE, 0.995) OVER q30 END AS qty_q995_30d
  FROM base {QTY_WINDOWS})"""


def _lt_stats_cte(source: str, chronological: bool) -> str:
    return f"""lstats AS (
  SELECT *,
    CASE WHEN count(lead_time) OVER s30 >= 10 THEN avg(lead_time) OVER s30 END AS lt_mean_30d_supplier,
    CASE WHEN count(lead_time) OVER s30 >= 10 THEN stddev_samp(lead_time) OVER s30 END AS lt_std_30d_supplier,
    CASE WHEN count(lead_time) OVER s30 >= 15 THEN quantile_cont(lead_time::DOUBLE, 0.995) OVER s30 END
      AS lt_q995_30d_supplier
  FROM {source} {_supplier_window(chronological)})"""


DERIVED_CTE = """derived AS (
  SELECT *,
    (order_qty - qty_mean_30d) / (qty_std_30d + 0.000001) AS qty_z_30d,
    CASE WHEN order_qty >= qty_q995_30d THEN 1 ELSE 0 END AS qty_spike_flag,
    (lead_time - lt_mean_30d_supplier) / (lt_std_30d_supplier + 0.000001) AS lt_z_30d_supplier,
    CASE WHEN lead_time >= lt_q995_30d_supplier THEN 1 ELSE 0 END AS late_flag_rule
  FROM lstats)"""

_IMPUTED = feat.IMPUTED_COLUMNS

MEDIANS_CTE = "medians AS (SELECT " + ", ".join(f"median({c}) AS m_{c}" for c in _IMPUTED) + " FROM derived)"

FEATURES_CTE = (
    "features AS (SELECT d.* EXCLUDE (" + ", ".join(_IMPUTED) + ", damage_flag, damage_flag_filled), "
    "d.damage_flag_filled AS damage_flag, "
    + ", ".join(f"coalesce(d.{c}::DOUBLE, m.m_{c}) AS {c}" for c in _IMPUTED)
    + " FROM derived d, medians m)"
)

ORDER_PIPELINE_CTES = ",\n".join(
    [CURRENT_ORDERS_CTE, VALID_ORDERS_CTE, JOINED_CTE, BASE_FEATURES_CTE, QTY_STATS_CTE,
     _lt_stats_cte("qstats", False), DERIVED_CTE, MEDIANS_CTE, FEATURES_CTE]
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FEATURES_WITH = "WITH " + ORDER_PIPELINE_CTES + "\n"
JOINED_WITH = with_ctes(CURRENT_ORDERS_CTE, VALID_ORDERS_CTE, JOINED_CTE)
BASE_WITH = with_ctes(CURRENT_ORDERS_CTE, VALID_ORDERS_CTE, JOINED_CTE, BASE_FEATURES_CTE)

# ---------------------------------------------------------------------------
# Feed merge and validation


def merge_order_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the raw order feed into a persistent table of current orders."""
    table = order_table(spark, out_dir or scratch_dir(spark, "orders_current"))
    table.merge(order_feed(spark, base_dir), "pharmacy_orders")
    return table.current().select(*ORDER_COLUMNS)


MERGE_ORDER_FEED_SQL = with_ctes(CURRENT_ORDERS_CTE) + "SELECT * FROM current_orders"


def merge_shipment_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the raw shipment feed into a persistent table keyed by shipment_id."""
    table = shipment_table(spark, out_dir or scratch_dir(spark, "shipments_current"))
    table.merge(shipment_feed(spark, base_dir), "order_shipments")
    return table.current()


MERGE_SHIPMENT_FEED_SQL = "SELECT DISTINCT * FROM order_shipments"


def validate_orders_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every feed row with its broken rules; writes the full table as orders_validated."""
    checked = validate_orders(order_feed(spark, base_dir))
    out = out_dir or scratch_dir(spark, "validate")
    write_table(checked, f"{out}/orders_validated")
    validated = spark.read.parquet(f"{out}/orders_validated")
    return validated.select("order_id", "ingested_at", "date", "requested_delivery_date", "validation_errors", "is_valid")


VALIDATE_ORDERS_SQL = f"""SELECT order_id, ingested_at, date, requested_delivery_date,
  {VALIDATION_ERRORS_SQL} AS validation_errors, {VALIDATION_ERRORS_SQL} = '' AS is_valid
FROM pharmacy_orders"""


def valid_orders_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders that pass validation, dates typed."""
    return valid_order_rows(spark, base_dir).drop("ingested_at")


VALID_ORDERS_SQL = with_ctes(CURRENT_ORDERS_CTE, VALID_ORDERS_CTE) + "SELECT * EXCLUDE (ingested_at) FROM valid_orders"


def parse_order_dates_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and requested dates of each current order, null when not a real ISO day."""
    parsed = parse_order_dates(current_orders(order_feed(spark, base_dir)))
    return parsed.select("order_id", F.col("date").alias("order_date"),
                         F.col("requested_delivery_date").alias("requested_date"))


PARSE_ORDER_DATES_SQL = with_ctes(CURRENT_ORDERS_CTE) + (
    f"SELECT order_id, {_iso('date')} AS order_date, {_iso('requested_delivery_date')} AS requested_date "
    "FROM current_orders"
)


def quarantine_invalid_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows to the clean table and invalid ones, with codes, to quarantine."""
    valid, invalid = split_valid_invalid(quarantine_input(order_feed(spark, base_dir)))
    out = out_dir or scratch_dir(spark, "quarantine")
    write_table(valid, f"{out}/orders_clean")
    write_table(invalid, f"{out}/orders_quarantine")
    return spark.read.parquet(f"{out}/orders_quarantine").select("order_id", "ingested_at", "validation_errors")


QUARANTINE_INVALID_ORDERS_SQL = with_ctes(CURRENT_ORDERS_CTE) + f"""
SELECT order_id, ingested_at, v AS validation_errors FROM (
  SELECT order_id, ingested_at, {VALIDATION_ERRORS_SQL} AS v FROM (
    SELECT * FROM current_orders
    UNION ALL
    SELECT * FROM (SELECT DISTINCT * FROM pharmacy_orders WHERE order_id IS NULL)))
WHERE v <> ''"""

# ---------------------------------------------------------------------------
# Join and per-order features


def join_shipments_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined orders: one row per valid order and matching shipment."""
    return joined_orders(spark, base_dir).select(*JOINED_ORDER_COLUMNS)


JOIN_SHIPMENTS_SQL = JOINED_WITH + "SELECT * EXCLUDE (unit_price, anomaly_flag_gen) FROM joined"


def delivery_features_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.delivery_features(joined_orders(spark, base_dir)).select(*KEY, "lead_time", "on_time", "late_flag")


DELIVERY_FEATURES_SQL = BASE_WITH + "SELECT order_id, shipment_id, lead_time, on_time, late_flag FROM base"


def fulfilment_features_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.fulfilment_features(joined_orders(spark, base_dir)).select(
        *KEY, "fill_rate", "backorder_flag", "cold_chain_breach", "damage_flag"
    )


FULFILMENT_FEATURES_SQL = BASE_WITH + (
    "SELECT order_id, shipment_id, fill_rate, backorder_flag, cold_chain_breach, "
    "damage_flag_filled AS damage_flag FROM base"
)


def _qty_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.qty_rolling_features(joined_orders(spark, base_dir))


def qty_rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _qty_stats(spark, base_dir).select(*KEY, "qty_mean_7d", "qty_mean_30d", "qty_std_30d")


QTY_ROLLING_STATS_SQL = BASE_WITH.rstrip() + ",\n" + QTY_STATS_CTE + (
    "\nSELECT order_id, shipment_id, qty_mean_7d, qty_mean_30d, qty_std_30d FROM qstats"
)


def qty_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return _qty_stats(spark, base_dir).select(*KEY, "qty_z_30d")


QTY_ZSCORE_SQL = BASE_WITH.rstrip() + ",\n" + QTY_STATS_CTE + (
    "\nSELECT order_id, shipment_id, (order_qty - qty_mean_30d) / (qty_std_30d + 0.000001) AS qty_z_30d FROM qstats"
)


def qty_spike(spark: SparkSession, base_dir: str) -> DataFrame:
    return _qty_stats(spark, base_dir).select(*KEY, "qty_q995_30d", "qty_spike_flag")


QTY_SPIKE_SQL = BASE_WITH.rstrip() + ",\n" + QTY_STATS_CTE + (
    "\nSELECT order_id, shipment_id, qty_q995_30d, "
    "CASE WHEN order_qty >= qty_q995_30d THEN 1 ELSE 0 END AS qty_spike_flag FROM qstats"
)


def _lt_stats(spark: SparkSession, base_dir: str, chronological: bool = False) -> DataFrame:
    base = feat.delivery_features(joined_orders(spark, base_dir))
    return feat.lead_time_rolling_features(base, chronological=chronological)


def _lt_sql(select: str, chronological: bool = False) -> str:
    return BASE_WITH.rstrip() + ",\n" + _lt_stats_cte("base", chronological) + "\n" + select


def lead_time_rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lt_stats(spark, base_dir).select(*KEY, "lt_mean_30d_supplier", "lt_std_30d_supplier")


LEAD_TIME_ROLLING_STATS_SQL = _lt_sql(
    "SELECT order_id, shipment_id, lt_mean_30d_supplier, lt_std_30d_supplier FROM lstats"
)


def lead_time_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lt_stats(spark, base_dir).select(*KEY, "lt_z_30d_supplier")


LEAD_TIME_ZSCORE_SQL = _lt_sql(
    "SELECT order_id, shipment_id, (lead_time - lt_mean_30d_supplier) / (lt_std_30d_supplier + 0.000001) "
    "AS lt_z_30d_supplier FROM lstats"
)


def late_delivery_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lt_stats(spark, base_dir).select(*KEY, "lt_q995_30d_supplier", "late_flag_rule")


LATE_DELIVERY_RULE_SQL = _lt_sql(
    "SELECT order_id, shipment_id, lt_q995_30d_supplier, "
    "CASE WHEN lead_time >= lt_q995_30d_supplier THEN 1 ELSE 0 END AS late_flag_rule FROM lstats"
)


def chronological_late_delivery_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier lead-time statistics and late rule over each supplier's orders in time order."""
    return _lt_stats(spark, base_dir, chronological=True).select(
        *KEY, "lt_mean_30d_supplier", "lt_std_30d_supplier", "lt_z_30d_supplier", "lt_q995_30d_supplier",
        "late_flag_rule",
    )


CHRONOLOGICAL_LATE_DELIVERY_RULE_SQL = _lt_sql(
    "SELECT order_id, shipment_id, lt_mean_30d_supplier, lt_std_30d_supplier, "
    "(lead_time - lt_mean_30d_supplier) / (lt_std_30d_supplier + 0.000001) AS lt_z_30d_supplier, "
    "lt_q995_30d_supplier, CASE WHEN lead_time >= lt_q995_30d_supplier THEN 1 ELSE 0 END AS late_flag_rule "
    "FROM lstats",
    chronological=True,
)

BUILD_FEATURE_COLUMNS = [
    "order_id", "shipment_id", "supplier_id", "lead_time", "on_time", "fill_rate", "backorder_flag",
    "cold_chain_breach", "damage_flag", "qty_mean_7d", "qty_mean_30d", "qty_std_30d", "qty_z_30d",
    "qty_q995_30d", "qty_spike_flag", "lt_mean_30d_supplier", "lt_std_30d_supplier", "lt_z_30d_supplier",
    "lt_q995_30d_supplier", "late_flag_rule",
]


def build_features_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write orders_features (all joined columns plus features)."""
    features = feature_rows(spark, base_dir)
    out = out_dir or scratch_dir(spark, "features")
    write_table(features, f"{out}/orders_features")
    return spark.read.parquet(f"{out}/orders_features").select(*BUILD_FEATURE_COLUMNS)


BUILD_FEATURES_SQL = FEATURES_WITH + "SELECT " + ", ".join(BUILD_FEATURE_COLUMNS) + " FROM features"


def impute_feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """The median used to fill each imputed column, and how many nulls it fills."""
    base = feat.fulfilment_features(feat.delivery_features(joined_orders(spark, base_dir))).persist()
    stats = feat.rolling_features(base).persist()
    medians = feat.feature_medians(stats)
    nulls = stats.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in _IMPUTED]).first()
    rows = [(c, medians[c], int(nulls[c])) for c in _IMPUTED]
    return spark.createDataFrame(rows, "column_name string, median_value double, filled bigint")


IMPUTE_FEATURE_MEDIANS_SQL = (
    "WITH " + ",\n".join([CURRENT_ORDERS_CTE, VALID_ORDERS_CTE, JOINED_CTE, BASE_FEATURES_CTE, QTY_STATS_CTE,
                           _lt_stats_cte("qstats", False), DERIVED_CTE]) + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, median({c})::DOUBLE AS median_value, "
        f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS filled FROM derived"
        for c in _IMPUTED
    )
)


def seasonality_factor_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid orders per order day next to that day's seasonal demand factor."""
    days = valid_order_rows(spark, base_dir).groupBy("date").agg(F.count(F.lit(1)).alias("n_orders"))
    doy = F.dayofyear("date")
    return days.select("date", doy.alias("day_of_year"), "n_orders", seasonality_factor(doy).alias("seasonality_factor"))


SEASONALITY_FACTOR_SQL = with_ctes(CURRENT_ORDERS_CTE, VALID_ORDERS_CTE) + """
SELECT date, dayofyear(date)::INTEGER AS day_of_year, count(*)::BIGINT AS n_orders,
  (1 + 0.20 * sin(2 * pi() * dayofyear(date) / 365.0)) * (1 + 0.08 * sin(2 * pi() * (dayofyear(date) % 7) / 7.0))
    AS seasonality_factor
FROM valid_orders GROUP BY date"""

# Model inputs of an order, in this order.
ORDER_MODEL_FEATURES = [
    "order_qty", "unit_price", "lead_time", "fill_rate", "backorder_flag", "cold_chain_breach", "damage_flag",
    "qty_z_30d", "lt_z_30d_supplier", "qty_spike_flag", "late_flag_rule",
]


def assemble_features(df: DataFrame, cols: list[str] = ORDER_MODEL_FEATURES, out: str = "features") -> DataFrame:
    """The model inputs as one array<double>; fails clearly if one is still null."""
    values = [F.col(c).cast("double") for c in cols]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    vec = F.when(any_null, F.raise_error(F.lit("a model feature is null after imputation: " + ", ".join(cols))))
    return df.withColumn(out, F.coalesce(vec.cast("array<double>"), F.array(*values)))


def order_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return assemble_features(feature_rows(spark, base_dir, [*JOINED_ORDER_COLUMNS, "unit_price"])).select(*KEY, "features")


ORDER_FEATURE_VECTORS_SQL = FEATURES_WITH + (
    "SELECT order_id, shipment_id, [" + ", ".join(f"{c}::DOUBLE" for c in ORDER_MODEL_FEATURES)
    + "] AS features FROM features"
)

# ---------------------------------------------------------------------------
# Weak labels and the train/test split


def _label_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.delivery_features(joined_orders(spark, base_dir))


def label_thresholds(df: DataFrame, q: float = 0.995) -> tuple[float | None, float | None]:
    qs = exact_quantiles(df, [("order_qty", q), ("lead_time", q)])
    return qs[("order_qty", q)], qs[("lead_time", q)]


def label_anomalies(df: DataFrame, q_qty: float | None, q_lt: float | None) -> DataFrame:
    """weak_label and weak_type from the global quantity and lead-time thresholds.

    Strictly above a threshold, a cold-chain break or a short delivery; the
    type is the first of COLD_CHAIN, LATE_DELIVERY, QTY_SPIKE, BACKORDER.
    """
    qty_hi = (F.col("order_qty") > F.lit(q_qty)) if q_qty is not None else F.lit(False)
    lt_hi = (F.col("lead_time") > F.lit(q_lt)) if q_lt is not None else F.lit(False)
    cold = F.col("cold_chain_ok") == F.lit(0)
    short = F.col("delivered_qty") < F.col("order_qty")
    conds = [F.coalesce(c, F.lit(False)) for c in (cold, lt_hi, qty_hi, short)]
    label = conds[0] | conds[1] | conds[2] | conds[3]
    kind = (
        F.when(conds[0], "COLD_CHAIN").when(conds[1], "LATE_DELIVERY").when(conds[2], "QTY_SPIKE")
        .when(conds[3], "BACKORDER").otherwise("")
    )
    return df.withColumn("weak_label", label.cast("int")).withColumn("weak_type", kind)


def label_order_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _label_input(spark, base_dir).persist()
    q_qty, q_lt = label_thresholds(df)
    return label_anomalies(df, q_qty, q_lt).select(*KEY, "weak_label", "weak_type")


LABEL_ORDER_ANOMALIES_SQL = BASE_WITH.rstrip() + """,
th AS (SELECT quantile_cont(order_qty::DOUBLE, 0.995) AS q_qty, quantile_cont(lead_time::DOUBLE, 0.995) AS q_lt FROM base),
l AS (SELECT b.order_id, b.shipment_id,
    coalesce(b.cold_chain_ok = 0, false) AS c1, coalesce(b.lead_time > th.q_lt, false) AS c2,
    coalesce(b.order_qty > th.q_qty, false) AS c3, coalesce(b.delivered_qty < b.order_qty, false) AS c4
  FROM base b, th)
SELECT order_id, shipment_id, (c1 OR c2 OR c3 OR c4)::INTEGER AS weak_label,
  CASE WHEN c1 THEN 'COLD_CHAIN' WHEN c2 THEN 'LATE_DELIVERY' WHEN c3 THEN 'QTY_SPIKE' WHEN c4 THEN 'BACKORDER'
       ELSE '' END AS weak_type
FROM l"""


def thin_labels(labelled: DataFrame, target: float = 0.01, seed: int = 42,
                label: str = "weak_label", kind: str = "weak_type") -> DataFrame:
    """Keep each positive with probability target / (rate + 1e-9) when the rate exceeds target.

    Dropped positives get label 0 and type ''. No row is removed. The draw is
    keyed by (order_id, shipment_id).
    """
    rate = labelled.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if rate is None or rate <= target:
        return labelled
    p = target / (rate + 1e-9)
    u = keyed_uniform(seed, "thin", row_key("order_id", "shipment_id"))
    # Decide once per row, before either column changes.
    marked = labelled.withColumn("_drop", (F.col(label) == F.lit(1)) & (u >= F.lit(p)))
    return (
        marked.withColumn(label, F.when(F.col("_drop"), F.lit(0)).otherwise(F.col(label)))
        .withColumn(kind, F.when(F.col("_drop"), F.lit("")).otherwise(F.col(kind)))
        .drop("_drop")
    )


def thin_anomaly_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _label_input(spark, base_dir).persist()
    q_qty, q_lt = label_thresholds(df)
    labelled = label_anomalies(df, q_qty, q_lt).persist()
    return thin_labels(labelled).select(*KEY, "weak_label", "weak_type")


def approx_label_thresholds(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.995 quantiles of order_qty and lead_time (rank error at most m / accuracy)."""
    df = _label_input(spark, base_dir)
    q = 0.995
    return df.select(
        F.explode(
            F.array(
                F.struct(F.lit("order_qty").alias("column_name"), F.col("order_qty").cast("double").alias("v")),
                F.struct(F.lit("lead_time").alias("column_name"), F.col("lead_time").cast("double").alias("v")),
            )
        ).alias("p")
    ).groupBy(F.col("p.column_name").alias("column_name")).agg(
        F.lit(q).alias("q"),
        F.count(F.col("p.v")).cast("long").alias("m"),
        F.percentile_approx(F.col("p.v"), q, accuracy).cast("double").alias("value"),
    )


def stratified_split(df: DataFrame, label: str = "anomaly_flag_gen", test_size: float = 0.3, seed: int = 42,
                     key: list[str] | None = None, bracket_limit: int = 200_000) -> DataFrame:
    """Adds ``split``: 'test' on ceil(test_size x n) rows, shared between classes by largest remainder.

    Within a class the test rows are the ones with the smallest keyed draws
    u('split', key), ties broken by the key text, so the split does not depend
    on partitioning.
    """
    return split_by_quota(df, label, test_size, seed, key or KEY, bracket_limit)


def stratified_split_table(spark: SparkSession, base_dir: str) -> DataFrame:
    joined = joined_orders(spark, base_dir).persist()
    return stratified_split(joined).select(*KEY, "anomaly_flag_gen", "split")


# ---------------------------------------------------------------------------
# Supplier master


def current_suppliers(master: DataFrame, changes: DataFrame) -> DataFrame:
    """The supplier_ids of the master after its latest 'add' or 'remove' changes."""
    latest = (changes.where(F.col("change").isin("add", "remove")).groupBy("supplier_id")
              .agg(F.max(F.struct("changed_at", "change_id", "change"))["change"].alias("change")))
    removed = latest.where("change = 'remove'")
    added = latest.where("change = 'add'").select("supplier_id")
    return (master.select("supplier_id").join(removed, "supplier_id", "left_anti").union(added)
            .where("supplier_id IS NOT NULL").distinct())


def supplier_master_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders whose supplier is not in the master, and master suppliers without any order."""
    suppliers = current_suppliers(read_table(spark, base_dir, "supplier_master"),
                                  read_table(spark, base_dir, "supplier_master_changes"))
    orders = current_orders(order_feed(spark, base_dir)).select("order_id", "supplier_id")
    unknown = orders.join(suppliers, "supplier_id", "left_anti").select(
        F.lit("UNKNOWN_SUPPLIER").alias("finding"), "order_id", "supplier_id")
    idle = suppliers.join(orders.select("supplier_id").distinct(), "supplier_id", "left_anti").select(
        F.lit("NO_ORDERS").alias("finding"), F.lit(None).cast("string").alias("order_id"), "supplier_id")
    return unknown.union(idle)


SUPPLIER_MASTER_CHECK_SQL = with_ctes(CURRENT_ORDERS_CTE, """latest AS (
  SELECT supplier_id, change FROM supplier_master_changes WHERE change IN ('add', 'remove')
  QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)""",
    """suppliers AS (
  SELECT supplier_id FROM supplier_master WHERE supplier_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.supplier_id = supplier_master.supplier_id AND change = 'remove')
  UNION SELECT supplier_id FROM latest WHERE change = 'add' AND supplier_id IS NOT NULL)""") + """
SELECT 'UNKNOWN_SUPPLIER' AS finding, order_id, supplier_id FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = o.supplier_id)
UNION ALL SELECT 'NO_ORDERS', NULL, supplier_id FROM suppliers s
WHERE NOT EXISTS (SELECT 1 FROM current_orders o WHERE s.supplier_id = o.supplier_id)"""
