"""Supplier risk jobs: KPIs, ranking, dashboards, what-if shocks and stress tests.

The scored order rows used here are the feature table with two flags: the
rule baseline ``anomaly_flag_rule`` and a model flag ``anomaly_flag``. Where
no detector output is passed in, the model flag is the transparent severity
rule of ``rxchain.operators.rules.with_severity_flag`` (severity >= 120).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.operators import risk as R
from rxchain.operators.features import delivery_features, fulfilment_features, rolling_features
from rxchain.operators.joins import JOINED_ORDER_COLUMNS, join_shipments
from rxchain.operators.quantiles import exact_quantiles
from rxchain.operators.rules import reason_codes, rule_anomaly_flag, rule_reason_codes, with_severity_flag
from rxchain.operators.scenario import apply_supplier_shock, scenario_delta, shock_backorders, shock_lead_time
from rxchain.operators.validation import current_orders, valid_orders
from rxchain.plans.orders import (
    FEATURES_WITH,
    JOINED_WITH,
    feature_rows,
    joined_orders,
    order_feed,
    shipment_feed,
    unfilled_feature_rows,
    valid_order_rows,
    CURRENT_ORDERS_CTE,
    VALID_ORDERS_CTE,
    with_ctes,
)
from rxchain.session import scratch_dir
from rxchain.sources.tables import read_table, write_table

KEY = ["order_id", "shipment_id"]
SIX_KPIS = list(R.DEFAULT_WEIGHTS)


def scored_rows(spark: SparkSession, base_dir: str, filled: bool = False,
                columns: list[str] | None = None) -> DataFrame:
    """Feature rows with the severity model flag and the rule flag.

    Flags, KPIs and rankings need no median-filled statistics; ``filled`` adds them.
    ``columns`` of the joined orders are kept, all by default.
    """
    rows = feature_rows if filled else unfilled_feature_rows
    return rule_anomaly_flag(with_severity_flag(rows(spark, base_dir, columns)))


# ---------------------------------------------------------------------------
# SQL building blocks

SCORED_CTE = """scored AS (
  SELECT *,
    order_qty::DOUBLE + 10.0 * coalesce(date_diff('day', ship_date, delivery_date), 0)::DOUBLE
      + 40.0 * backorder_flag + 60.0 * cold_chain_breach + 20.0 * damage_flag AS anomaly_score,
    CASE WHEN order_qty::DOUBLE + 10.0 * coalesce(date_diff('day', ship_date, delivery_date), 0)::DOUBLE
      + 40.0 * backorder_flag + 60.0 * cold_chain_breach + 20.0 * damage_flag >= 120 THEN 1 ELSE 0 END
      AS anomaly_flag,
    CASE WHEN qty_spike_flag = 1 OR late_flag_rule = 1 OR cold_chain_breach = 1 OR backorder_flag = 1
      THEN 1 ELSE 0 END AS anomaly_flag_rule
  FROM features)"""

SCORED_WITH = FEATURES_WITH.rstrip() + ",\n" + SCORED_CTE + "\n"


def kpi_sql(name: str, source: str, model: str = "anomaly_flag", rule: str = "anomaly_flag_rule",
            by: str = "") -> str:
    lt = "date_diff('day', ship_date, delivery_date)::DOUBLE"
    gb = f"{by}, " if by else ""
    return f"""{name} AS (
  SELECT {gb}supplier_id, count(*)::BIGINT AS n_orders,
    avg({model}::DOUBLE) AS anomaly_rate_model, avg({rule}::DOUBLE) AS anomaly_rate_rule,
    avg(CASE WHEN delivery_date > requested_delivery_date THEN 1.0 ELSE 0.0 END) AS late_rate,
    avg({lt}) AS mean_lead_time, coalesce(var_samp({lt}), 0.0) AS var_lead_time,
    avg(backorder_flag::DOUBLE) AS backorder_rate, avg(cold_chain_breach::DOUBLE) AS cold_chain_rate,
    avg(damage_flag::DOUBLE) AS damage_rate, avg(fill_rate::DOUBLE) AS mean_fill_rate
  FROM {source} WHERE supplier_id IS NOT NULL GROUP BY {gb}supplier_id)"""


def rank_sql(name: str, source: str, weights: Mapping[str, float] | None = None, by: str = "") -> str:
    w = R.resolve_weights(weights)
    part = f"PARTITION BY {by} " if by else ""
    stats = ", ".join(f"min({k}) AS lo_{k}, max({k}) AS hi_{k}" for k in w)
    norms = ", ".join(
        f"CASE WHEN s.hi_{k} - s.lo_{k} IS NULL OR s.hi_{k} - s.lo_{k} < 1e-9 THEN 0.0 "
        f"ELSE (k.{k} - s.lo_{k}) / (s.hi_{k} - s.lo_{k}) END AS {k}_norm"
        for k in w
    )
    score = " + ".join(f"{float(v)!r} * {k}_norm" for k, v in w.items())
    if by:
        join = f"JOIN (SELECT {by}, {stats} FROM {source} GROUP BY {by}) s USING ({by})"
    else:
        join = f", (SELECT {stats} FROM {source}) s"
    return f"""{name}_n AS (SELECT k.*, {norms} FROM {source} k {join}),
{name}_s AS (SELECT *, {score} AS risk_score FROM {name}_n),
{name} AS (SELECT *, row_number() OVER ({part}ORDER BY risk_score DESC NULLS LAST, supplier_id)::BIGINT
  AS risk_rank FROM {name}_s)"""


RANKED_WITH = SCORED_WITH.rstrip() + ",\n" + kpi_sql("kpis", "scored") + ",\n" + rank_sql("ranked", "kpis") + "\n"

KPI_COLUMNS = ["supplier_id", *R.KPI_COLUMNS]
RANK_COLUMNS = ["supplier_id", "n_orders", *SIX_KPIS, "risk_score", "risk_rank"]

# ---------------------------------------------------------------------------
# KPIs and ranking


def supplier_kpis_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-supplier KPIs over the scored rows; writes supplier_kpis."""
    kpis = R.supplier_kpis(scored_rows(spark, base_dir, columns=JOINED_ORDER_COLUMNS))
    out = out_dir or scratch_dir(spark, "kpis")
    write_table(kpis, f"{out}/supplier_kpis")
    return spark.read.parquet(f"{out}/supplier_kpis").select(*KPI_COLUMNS)


SUPPLIER_KPIS_SQL = SCORED_WITH.rstrip() + ",\n" + kpi_sql("kpis", "scored") + "\nSELECT * FROM kpis"


def normalize_supplier_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    kpis = R.supplier_kpis(scored_rows(spark, base_dir, columns=JOINED_ORDER_COLUMNS))
    return R.minmax_normalize(kpis, SIX_KPIS).select("supplier_id", *[f"{k}_norm" for k in SIX_KPIS])


NORMALIZE_SUPPLIER_KPIS_SQL = RANKED_WITH + (
    "SELECT supplier_id, " + ", ".join(f"{k}_norm" for k in SIX_KPIS) + " FROM ranked"
)


def supplier_risk_rank(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default-weight risk ranking; writes supplier_risk_rank with KPIs, norms, score and rank."""
    ranked = R.supplier_risk_ranking(scored_rows(spark, base_dir, columns=JOINED_ORDER_COLUMNS))
    out = out_dir or scratch_dir(spark, "risk")
    write_table(ranked, f"{out}/supplier_risk_rank")
    return spark.read.parquet(f"{out}/supplier_risk_rank").select(*RANK_COLUMNS)


SUPPLIER_RISK_RANK_SQL = RANKED_WITH + "SELECT " + ", ".join(RANK_COLUMNS) + " FROM ranked"

# User-chosen weights of the custom ranking, used as given.
CUSTOM_WEIGHTS = {"late_rate": 0.5, "mean_lead_time": 0.3, "cold_chain_rate": 0.2}


def custom_weight_risk_rank(spark: SparkSession, base_dir: str,
                            weights: Mapping[str, float] = CUSTOM_WEIGHTS) -> DataFrame:
    """Risk ranking with user weights over KPIs that need no model flag."""
    features = unfilled_feature_rows(spark, base_dir, JOINED_ORDER_COLUMNS)
    ranked = R.risk_rank(R.supplier_kpis(features), weights)
    return ranked.select("supplier_id", *[f"{k}_norm" for k in weights], "risk_score", "risk_rank")


CUSTOM_WEIGHT_RISK_RANK_SQL = (
    SCORED_WITH.rstrip() + ",\n" + kpi_sql("kpis", "scored") + ",\n" + rank_sql("ranked", "kpis", CUSTOM_WEIGHTS)
    + "\nSELECT supplier_id, " + ", ".join(f"{k}_norm" for k in CUSTOM_WEIGHTS) + ", risk_score, risk_rank FROM ranked"
)


def rule_based_ranking(features: DataFrame) -> DataFrame:
    rows = rule_anomaly_flag(features)
    return R.supplier_risk_ranking(rows.withColumn("anomaly_flag", F.col("anomaly_flag_rule")))


def rule_based_supplier_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk ranking with the rule flag standing in for the model flag."""
    return rule_based_ranking(unfilled_feature_rows(spark, base_dir, JOINED_ORDER_COLUMNS)).select(*RANK_COLUMNS)


RULE_BASED_SUPPLIER_RISK_SQL = (
    SCORED_WITH.rstrip() + ",\n" + kpi_sql("kpis", "scored", model="anomaly_flag_rule") + ",\n"
    + rank_sql("ranked", "kpis") + "\nSELECT " + ", ".join(RANK_COLUMNS) + " FROM ranked"
)


def top_risk_suppliers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n riskiest suppliers; rank one is the default what-if target."""
    ranked = R.supplier_risk_ranking(scored_rows(spark, base_dir, columns=JOINED_ORDER_COLUMNS))
    return ranked.where(F.col("risk_rank") <= n).select("supplier_id", "risk_score", "risk_rank")


TOP_RISK_SUPPLIERS_SQL = RANKED_WITH + "SELECT supplier_id, risk_score, risk_rank FROM ranked WHERE risk_rank <= 10"


def yearly_scenario_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supplier's risk change from the 2024 ranking to the 2025 ranking."""
    rows = scored_rows(spark, base_dir, columns=JOINED_ORDER_COLUMNS).persist()
    before = R.supplier_risk_ranking(rows.where(F.year("date") == 2024))
    after = R.supplier_risk_ranking(rows.where(F.year("date") == 2025))
    return scenario_delta(before, after)


_YEAR_RANKS = (
    SCORED_WITH.rstrip() + ",\n"
    + kpi_sql("kb", "(SELECT * FROM scored WHERE year(date) = 2024)") + ",\n" + rank_sql("rb", "kb") + ",\n"
    + kpi_sql("ka", "(SELECT * FROM scored WHERE year(date) = 2025)") + ",\n" + rank_sql("ra", "ka") + ",\n"
    + """delta AS (SELECT b.supplier_id, b.risk_score AS risk_score_before, b.risk_rank AS risk_rank_before,
    a.risk_score AS risk_score_after, a.risk_rank AS risk_rank_after,
    a.risk_score - b.risk_score AS risk_score_delta, (a.risk_rank - b.risk_rank)::BIGINT AS risk_rank_delta
  FROM rb b JOIN ra a USING (supplier_id))
"""
)

SCENARIO_DELTA_SQL = _YEAR_RANKS + "SELECT * FROM delta"


def top_scenario_changes(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    delta = yearly_scenario_delta(spark, base_dir)
    return (
        delta.orderBy(F.col("risk_score_delta").desc_nulls_last(), F.col("supplier_id"))
        .limit(n)
        .select("supplier_id", "risk_score_before", "risk_score_after", "risk_score_delta", "risk_rank_delta")
    )


TOP_SCENARIO_CHANGES_SQL = _YEAR_RANKS + (
    "SELECT supplier_id, risk_score_before, risk_score_after, risk_score_delta, risk_rank_delta FROM delta "
    "ORDER BY risk_score_delta DESC NULLS LAST, supplier_id LIMIT 10"
)

# ---------------------------------------------------------------------------
# Dashboard queries


def dashboard_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures: scored rows, distinct suppliers, model and rule anomaly rates."""
    rows = scored_rows(spark, base_dir, columns=JOINED_ORDER_COLUMNS)
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("supplier_id").cast("long").alias("n_suppliers"),
        F.avg(F.col("anomaly_flag").cast("double")).alias("anomaly_rate_model"),
        F.avg(F.col("anomaly_flag_rule").cast("double")).alias("anomaly_rate_rule"),
    )


DASHBOARD_OVERVIEW_SQL = SCORED_WITH + (
    "SELECT count(*)::BIGINT AS n_rows, count(DISTINCT supplier_id)::BIGINT AS n_suppliers, "
    "avg(anomaly_flag::DOUBLE) AS anomaly_rate_model, avg(anomaly_flag_rule::DOUBLE) AS anomaly_rate_rule FROM scored"
)


def distinct_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier ids of valid orders, in text order, for the supplier picker."""
    return valid_order_rows(spark, base_dir).select("supplier_id").distinct().orderBy("supplier_id")


DISTINCT_SUPPLIERS_SQL = with_ctes(CURRENT_ORDERS_CTE, VALID_ORDERS_CTE) + (
    "SELECT DISTINCT supplier_id FROM valid_orders ORDER BY supplier_id"
)

TOP_ANOMALY_COLUMNS = ["date", "order_id", "shipment_id", "pharmacy_id", "supplier_id", "product_id",
                       "anomaly_score", "anomaly_flag", "reason_codes"]


def top_anomalies(scored: DataFrame, n: int = 200, only_flagged: bool = True) -> DataFrame:
    """The n highest anomaly scores (optionally flagged rows only), ties to the smaller ids."""
    rows = scored.where(F.col("anomaly_flag") == 1) if only_flagged else scored
    present = [c for c in TOP_ANOMALY_COLUMNS if c in rows.columns]
    return rows.orderBy(
        F.col("anomaly_score").desc_nulls_last(), F.col("order_id").asc(), F.col("shipment_id").asc_nulls_first()
    ).limit(n).select(*present)


def top_anomalies_table(spark: SparkSession, base_dir: str, n: int = 200) -> DataFrame:
    return top_anomalies(reason_codes(scored_rows(spark, base_dir, filled=True, columns=JOINED_ORDER_COLUMNS)), n)


_REASON_SQL = """concat_ws('|',
    CASE WHEN cold_chain_breach = 1 THEN 'COLD_CHAIN' END, CASE WHEN damage_flag = 1 THEN 'DAMAGE' END,
    CASE WHEN backorder_flag = 1 THEN 'BACKORDER' END,
    CASE WHEN qty_spike_flag = 1 OR abs(coalesce(qty_z_30d, 0)) >= 3 THEN 'QTY_SPIKE' END,
    CASE WHEN late_flag_rule = 1 OR coalesce(lt_z_30d_supplier, 0) >= 3 THEN 'LATE_DELIVERY' END)"""

_RULE_REASON_SQL = """concat_ws('|',
    CASE WHEN cold_chain_breach = 1 THEN 'COLD_CHAIN' END, CASE WHEN damage_flag = 1 THEN 'DAMAGE' END,
    CASE WHEN backorder_flag = 1 THEN 'BACKORDER' END, CASE WHEN qty_spike_flag = 1 THEN 'QTY_SPIKE' END,
    CASE WHEN late_flag_rule = 1 THEN 'LATE_DELIVERY' END)"""

TOP_ANOMALIES_SQL = SCORED_WITH + (
    f"SELECT date, order_id, shipment_id, pharmacy_id, supplier_id, product_id, anomaly_score, anomaly_flag, "
    f"{_REASON_SQL} AS reason_codes FROM scored WHERE anomaly_flag = 1 "
    "ORDER BY anomaly_score DESC, order_id, shipment_id NULLS FIRST LIMIT 200"
)


def rule_anomalies(scored: DataFrame, n: int = 300) -> DataFrame:
    """The first n rule-flagged rows in stored series order (not ranked by severity)."""
    return (
        scored.where(F.col("anomaly_flag_rule") == 1)
        .orderBy("pharmacy_id", "product_id", "date", "order_id", F.col("shipment_id").asc_nulls_first())
        .limit(n)
        .select("date", "order_id", "shipment_id", "pharmacy_id", "supplier_id", "product_id",
                "anomaly_flag_rule", "reason_codes_rule")
    )


def rule_anomalies_table(spark: SparkSession, base_dir: str, n: int = 300) -> DataFrame:
    return rule_anomalies(rule_reason_codes(rule_anomaly_flag(feature_rows(spark, base_dir, JOINED_ORDER_COLUMNS))), n)


RULE_ANOMALIES_SQL = SCORED_WITH + (
    "SELECT date, order_id, shipment_id, pharmacy_id, supplier_id, product_id, anomaly_flag_rule, "
    f"{_RULE_REASON_SQL} AS reason_codes_rule FROM scored WHERE anomaly_flag_rule = 1 "
    "ORDER BY pharmacy_id NULLS FIRST, product_id NULLS FIRST, date NULLS FIRST, order_id NULLS FIRST, "
    "shipment_id NULLS FIRST LIMIT 300"
)


def rule_anomaly_flag_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return rule_anomaly_flag(unfilled_feature_rows(spark, base_dir, JOINED_ORDER_COLUMNS)).select(*KEY, "anomaly_flag_rule")


RULE_ANOMALY_FLAG_SQL = SCORED_WITH + "SELECT order_id, shipment_id, anomaly_flag_rule FROM scored"


def rule_reason_codes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = rule_reason_codes(rule_anomaly_flag(feature_rows(spark, base_dir, JOINED_ORDER_COLUMNS)))
    return rows.select(*KEY, "anomaly_flag_rule", "reason_codes_rule")


RULE_REASON_CODES_SQL = SCORED_WITH + (
    f"SELECT order_id, shipment_id, anomaly_flag_rule, {_RULE_REASON_SQL} AS reason_codes_rule FROM scored"
)


def reason_codes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return reason_codes(feature_rows(spark, base_dir, JOINED_ORDER_COLUMNS)).select(*KEY, "reason_codes")


REASON_CODES_SQL = FEATURES_WITH + f"SELECT order_id, shipment_id, {_REASON_SQL} AS reason_codes FROM features"

# ---------------------------------------------------------------------------
# Flag quality and thresholds


def flag_metrics(df: DataFrame, flags: Mapping[str, str], truth: str = "anomaly_flag_gen") -> DataFrame:
    """Precision, recall and overlap of each named flag column against ``truth``.

    precision = tp / max(1, predicted); recall = tp / max(1, actual);
    overlap = tp / max(1, rows). All flags come from one aggregate pass.
    """
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(F.col(truth) == 1).alias("_actual")]
    for name, col in flags.items():
        aggs.append(F.count_if((F.col(col) == 1) & (F.col(truth) == 1)).alias(f"_tp_{name}"))
        aggs.append(F.count_if(F.col(col) == 1).alias(f"_pred_{name}"))
    one = df.agg(*aggs)
    parts = []
    for name in flags:
        tp, pred = F.col(f"_tp_{name}").cast("long"), F.col(f"_pred_{name}").cast("long")
        actual, n = F.col("_actual").cast("long"), F.col("_n").cast("long")
        parts.append(one.select(
            F.lit(name).alias("flag"), tp.alias("tp"), pred.alias("predicted"), actual.alias("actual"),
            n.alias("n_rows"),
            (tp / F.greatest(pred, F.lit(1))).alias("precision"),
            (tp / F.greatest(actual, F.lit(1))).alias("recall"),
            (tp / F.greatest(n, F.lit(1))).alias("overlap"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_metrics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_metrics(scored_rows(spark, base_dir), {"model": "anomaly_flag", "rule": "anomaly_flag_rule"})


FLAG_METRICS_SQL = SCORED_WITH + """, m AS (
  SELECT 'model' AS flag, count(*) FILTER (WHERE anomaly_flag = 1 AND anomaly_flag_gen = 1) AS tp,
    count(*) FILTER (WHERE anomaly_flag = 1) AS predicted FROM scored
  UNION ALL
  SELECT 'rule', count(*) FILTER (WHERE anomaly_flag_rule = 1 AND anomaly_flag_gen = 1),
    count(*) FILTER (WHERE anomaly_flag_rule = 1) FROM scored),
t AS (SELECT count(*) FILTER (WHERE anomaly_flag_gen = 1) AS actual, count(*) AS n_rows FROM scored)
SELECT flag, tp::BIGINT AS tp, predicted::BIGINT AS predicted, actual::BIGINT AS actual, n_rows::BIGINT AS n_rows,
  tp / greatest(predicted, 1)::DOUBLE AS precision, tp / greatest(actual, 1)::DOUBLE AS recall,
  tp / greatest(n_rows, 1)::DOUBLE AS overlap
FROM m, t"""


def threshold_scores(df: DataFrame, score: str, contamination: float, fit: DataFrame | None = None) -> DataFrame:
    """threshold_train = exact (1 - contamination) quantile of ``score`` over ``fit``;
    anomaly_flag = score >= threshold on every row."""
    q = 1.0 - contamination
    fit_rows = fit if fit is not None else df
    threshold = exact_quantiles(fit_rows, [(score, q)])[(score, q)]
    return df.withColumn("threshold_train", F.lit(threshold).cast("double")).withColumn(
        "anomaly_flag", F.when(F.col(score) >= F.col("threshold_train"), 1).otherwise(0)
    )


def threshold_scores_table(spark: SparkSession, base_dir: str, contamination: float = 0.01) -> DataFrame:
    rows = with_severity_flag(feature_rows(spark, base_dir, JOINED_ORDER_COLUMNS)).drop("anomaly_flag").persist()
    return threshold_scores(rows, "anomaly_score", contamination).select(
        *KEY, "anomaly_score", "threshold_train", "anomaly_flag"
    )


THRESHOLD_SCORES_SQL = SCORED_WITH + """, th AS (SELECT quantile_cont(anomaly_score, 0.99) AS t FROM scored)
SELECT order_id, shipment_id, anomaly_score, th.t AS threshold_train,
  CASE WHEN anomaly_score >= th.t THEN 1 ELSE 0 END AS anomaly_flag FROM scored, th"""

# ---------------------------------------------------------------------------
# What-if shocks

SHOCK_TARGET = "S0000000"

_U_SQL = "('0x' || substr(md5({text}), 1, 8))::UBIGINT / 4294967296.0"


def _u_sql(tag_sql: str) -> str:
    return _U_SQL.format(text=f"'42|' || {tag_sql} || '|' || order_id || '|' || coalesce(shipment_id, '')")


def shock_lead_time_table(spark: SparkSession, base_dir: str, supplier_id: str = SHOCK_TARGET,
                          multiplier: float = 1.5) -> DataFrame:
    shocked = shock_lead_time(joined_orders(spark, base_dir), supplier_id, multiplier)
    return shocked.select(*KEY, "supplier_id", "delivery_date")


def _shock_delivery_sql(target_sql: str, mult: str) -> str:
    return (
        f"CASE WHEN supplier_id = {target_sql} THEN ship_date + CAST(ceil(coalesce(date_diff('day', ship_date, "
        f"delivery_date), 0)::DOUBLE * {mult}) AS INTEGER) ELSE delivery_date END"
    )


SHOCK_LEAD_TIME_SQL = JOINED_WITH + (
    f"SELECT order_id, shipment_id, supplier_id, {_shock_delivery_sql(repr(SHOCK_TARGET), '1.5::DOUBLE')} "
    "AS delivery_date FROM joined"
)


def shock_backorders_table(spark: SparkSession, base_dir: str, supplier_id: str = SHOCK_TARGET,
                           boost: float = 0.10) -> DataFrame:
    rows = fulfilment_features(joined_orders(spark, base_dir))
    return shock_backorders(rows, supplier_id, boost).select(*KEY, "supplier_id", "backorder_flag")


SHOCK_BACKORDERS_SQL = JOINED_WITH + (
    "SELECT order_id, shipment_id, supplier_id, CASE WHEN supplier_id = 'S0000000' AND "
    + _u_sql("'shock'") + " < 0.10 THEN 1 WHEN delivered_qty < order_qty THEN 1 ELSE 0 END AS backorder_flag "
    "FROM joined"
)


def apply_supplier_shock_table(spark: SparkSession, base_dir: str, supplier_id: str = SHOCK_TARGET,
                               days: int = 10, multiplier: float = 1.5, boost: float = 0.10) -> DataFrame:
    shocked = apply_supplier_shock(feature_rows(spark, base_dir), supplier_id, days, multiplier, boost)
    return shocked.select(*KEY, "supplier_id", "delivery_date", "backorder_flag", "lead_time", "scenario",
                          "shock_supplier_id", "shock_days")


APPLY_SUPPLIER_SHOCK_SQL = FEATURES_WITH + (
    f"SELECT order_id, shipment_id, supplier_id, {_shock_delivery_sql(repr(SHOCK_TARGET), '1.5::DOUBLE')} "
    "AS delivery_date, CASE WHEN supplier_id = 'S0000000' AND " + _u_sql("'shock'")
    + " < 0.10 THEN 1 ELSE backorder_flag END AS backorder_flag, lead_time, 'shock' AS scenario, "
    "'S0000000' AS shock_supplier_id, 10::INTEGER AS shock_days FROM features"
)


def supplier_stress_test(scored: DataFrame, supplier_id: str | None = None, days: int = 10,
                         lead_time_multiplier: float = 1.5, backorder_boost: float = 0.10, seed: int = 42,
                         weights: Mapping[str, float] | None = None, out_dir: str | None = None) -> DataFrame:
    """Rank, shock one supplier (default: the riskiest), rank again, compare.

    Writes supplier_kpis, supplier_risk_rank, the stamped shocked rows and
    scenario_before_after (sorted by score delta descending) when ``out_dir``
    is given. Each ranking normalises within its own scenario.
    """
    base = scored.withColumn("scenario", F.lit("base")).persist()
    kpis = R.supplier_kpis(base).persist()
    ranked = R.risk_rank(kpis, weights)
    if supplier_id is None:
        top = ranked.where(F.col("risk_rank") == 1).select("supplier_id").first()
        supplier_id = top["supplier_id"] if top else None
    shocked = apply_supplier_shock(base.drop("scenario"), supplier_id, days, lead_time_multiplier,
                                   backorder_boost, seed)
    if out_dir:
        write_table(kpis, f"{out_dir}/supplier_kpis")
        write_table(ranked, f"{out_dir}/supplier_risk_rank")
        write_table(shocked, f"{out_dir}/orders_shocked")
        shocked = scored.sparkSession.read.parquet(f"{out_dir}/orders_shocked")
        ranked = scored.sparkSession.read.parquet(f"{out_dir}/supplier_risk_rank")
    after = R.supplier_risk_ranking(shocked, weights)
    delta = scenario_delta(ranked, after)
    if out_dir:
        write_table(delta.coalesce(1).sortWithinPartitions(F.col("risk_score_delta").desc_nulls_last(),
                                                           "supplier_id"),
                    f"{out_dir}/scenario_before_after")
    return delta


def supplier_stress_test_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "stress")
    supplier_stress_test(scored_rows(spark, base_dir), out_dir=out)
    return spark.read.parquet(f"{out}/scenario_before_after")


_DELTA_COLUMNS = """b.supplier_id, b.risk_score AS risk_score_before, b.risk_rank AS risk_rank_before,
    a.risk_score AS risk_score_after, a.risk_rank AS risk_rank_after,
    a.risk_score - b.risk_score AS risk_score_delta, (a.risk_rank - b.risk_rank)::BIGINT AS risk_rank_delta"""

SUPPLIER_STRESS_TEST_SQL = RANKED_WITH.rstrip() + """,
target AS (SELECT supplier_id AS t FROM ranked WHERE risk_rank = 1),
shocked AS (SELECT s.* REPLACE (
    """ + _shock_delivery_sql("target.t", "1.5::DOUBLE") + """ AS delivery_date,
    CASE WHEN supplier_id = target.t AND """ + _u_sql("'shock'") + """ < 0.10 THEN 1 ELSE backorder_flag END
      AS backorder_flag)
  FROM scored s, target),
""" + kpi_sql("kpis2", "shocked") + ",\n" + rank_sql("ranked2", "kpis2") + f"""
SELECT {_DELTA_COLUMNS} FROM ranked b JOIN ranked2 a USING (supplier_id)"""


def batch_stress_scenarios(scored: DataFrame, scenarios: DataFrame, seed: int = 42,
                           weights: Mapping[str, float] | None = None, out_dir: str | None = None) -> DataFrame:
    """Run every what-if request against one shared base ranking.

    Only the target supplier's rows are re-aggregated per scenario: a shock
    touches no other supplier's rows, so their KPIs are the base KPIs. The
    scenarios table is small and fixed, so it is broadcast. A request with a
    null supplier targets the base rank-1 supplier; backorder draws are keyed
    by scenario and row.
    """
    base = scored.persist()
    kpis = R.supplier_kpis(base).persist()
    ranked = R.risk_rank(kpis, weights).persist()
    rank1 = ranked.where(F.col("risk_rank") == 1).select(F.col("supplier_id").alias("_rank1"))
    reqs = R.attach_group_stats(scenarios, rank1, ()).select(
        "scenario_id", "shock_days", "lead_time_multiplier", "backorder_boost",
        F.coalesce(F.col("supplier_id"), F.col("_rank1")).alias("target_supplier_id"),
    )
    reqs = F.broadcast(reqs)
    hits = base.join(reqs, base["supplier_id"] == reqs["target_supplier_id"], "inner")
    tag = F.concat(F.lit("shock/"), F.col("scenario_id"))
    hits = shock_lead_time(hits, F.col("target_supplier_id"), F.col("lead_time_multiplier"))
    hits = shock_backorders(hits, F.col("target_supplier_id"), F.col("backorder_boost"), seed, tag=tag)
    target_kpis = R.supplier_kpis(hits, by=["scenario_id"])
    ids = reqs.select("scenario_id")
    spread = kpis.withColumn("_g", F.lit(0)).join(ids.withColumn("_g", F.lit(0)), "_g").drop("_g")
    after_kpis = spread.join(target_kpis.select("scenario_id", "supplier_id"), ["scenario_id", "supplier_id"],
                             "left_anti").unionByName(target_kpis)
    after = R.risk_rank(after_kpis, weights, by=["scenario_id"])
    before = ranked.withColumn("_g", F.lit(0)).join(ids.withColumn("_g", F.lit(0)), "_g").drop("_g")
    delta = scenario_delta(before, after, by=["scenario_id"])
    out = delta.join(reqs.select("scenario_id", "target_supplier_id", "shock_days"), "scenario_id").select(
        "scenario_id", "supplier_id", "target_supplier_id", "shock_days", "risk_score_before", "risk_rank_before",
        "risk_score_after", "risk_rank_after", "risk_score_delta", "risk_rank_delta",
    )
    if out_dir:
        write_table(out.withColumn("folder", F.col("scenario_id")), f"{out_dir}/scenario_before_after",
                    partition_by=["folder"])
        return scored.sparkSession.read.parquet(f"{out_dir}/scenario_before_after").select(*out.columns)
    return out


def batch_stress_scenarios_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    scen = read_table(spark, base_dir, "shock_scenarios")
    scored = scored_rows(spark, base_dir, columns=JOINED_ORDER_COLUMNS)
    return batch_stress_scenarios(scored, scen, out_dir=out_dir or scratch_dir(spark, "batch"))


BATCH_STRESS_SCENARIOS_SQL = RANKED_WITH.rstrip() + """,
reqs AS (SELECT scenario_id, shock_days, lead_time_multiplier, backorder_boost,
    coalesce(supplier_id, (SELECT supplier_id FROM ranked WHERE risk_rank = 1)) AS target_supplier_id
  FROM shock_scenarios),
shocked AS (SELECT r.scenario_id, s.* REPLACE (
    """ + _shock_delivery_sql("r.target_supplier_id", "r.lead_time_multiplier") + """ AS delivery_date,
    CASE WHEN s.supplier_id = r.target_supplier_id AND """ + _u_sql("'shock/' || r.scenario_id") + """
      < r.backorder_boost THEN 1 ELSE backorder_flag END AS backorder_flag)
  FROM scored s, reqs r),
""" + kpi_sql("kpis2", "shocked", by="scenario_id") + ",\n" + rank_sql("ranked2", "kpis2", by="scenario_id") + """
SELECT a.scenario_id, b.supplier_id, r.target_supplier_id, r.shock_days,
    b.risk_score AS risk_score_before, b.risk_rank AS risk_rank_before,
    a.risk_score AS risk_score_after, a.risk_rank AS risk_rank_after,
    a.risk_score - b.risk_score AS risk_score_delta, (a.risk_rank - b.risk_rank)::BIGINT AS risk_rank_delta
FROM ranked b JOIN ranked2 a USING (supplier_id) JOIN reqs r ON r.scenario_id = a.scenario_id"""

# ---------------------------------------------------------------------------
# Export


def export_dashboard_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the risk ranking and scored orders as header CSV folders; read the ranking back."""
    from rxchain.sources.export import export_csv, read_csv_export

    scored = rule_reason_codes(reason_codes(scored_rows(spark, base_dir, filled=True)))
    ranked = R.supplier_risk_ranking(scored)
    out = out_dir or scratch_dir(spark, "export")
    export_csv(ranked, f"{out}/supplier_risk_rank")
    export_csv(scored, f"{out}/orders_scored")
    back = read_csv_export(spark, f"{out}/supplier_risk_rank", ranked.schema)
    return back.select("supplier_id", "risk_score", "risk_rank")


EXPORT_DASHBOARD_CSV_SQL = RANKED_WITH + "SELECT supplier_id, risk_score, risk_rank FROM ranked"



# ---------------------------------------------------------------------------
# Trends


def supplier_lead_time_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier and order month: joined orders, mean and sample deviation of lead time, late and backorder rates.

    Shows a disruption building up and recovering rather than only its
    average. The late rate is among delivered orders (an order still in
    transit is neither late nor on time yet). One hash aggregate with partial
    aggregation; months with no delivered order have null lead-time figures.
    """
    rows = fulfilment_features(joined_orders(spark, base_dir))
    lt = F.datediff(F.col("delivery_date"), F.col("ship_date")).cast("double")
    return (
        rows.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_orders"),
            F.avg(lt).alias("mean_lead_time"),
            F.stddev_samp(lt).alias("std_lead_time"),
            F.avg((F.col("delivery_date") > F.col("requested_delivery_date")).cast("double")).alias("late_rate"),
            F.avg(F.col("backorder_flag").cast("double")).alias("backorder_rate"),
        )
    )


SUPPLIER_LEAD_TIME_TREND_SQL = JOINED_WITH + """
SELECT supplier_id, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS n_orders,
  avg(date_diff('day', ship_date, delivery_date)::DOUBLE) AS mean_lead_time,
  stddev_samp(date_diff('day', ship_date, delivery_date)::DOUBLE) AS std_lead_time,
  avg(CASE WHEN delivery_date > requested_delivery_date THEN 1.0 WHEN delivery_date IS NULL THEN NULL ELSE 0.0 END)
    AS late_rate,
  avg(CASE WHEN delivered_qty < order_qty THEN 1.0 ELSE 0.0 END) AS backorder_rate
FROM joined WHERE supplier_id IS NOT NULL GROUP BY supplier_id, date_trunc('month', date)"""


def route_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route: shipments of valid orders, late rate among delivered ones, mean lead time, damage and
    cold-chain breach rates. Routes carry shipments of many suppliers, so this separates route trouble
    from supplier trouble."""
    rows = fulfilment_features(joined_orders(spark, base_dir)).where(F.col("route_id").isNotNull())
    lt = F.datediff(F.col("delivery_date"), F.col("ship_date")).cast("double")
    return rows.groupBy("route_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_shipments"),
        F.avg((F.col("delivery_date") > F.col("requested_delivery_date")).cast("double")).alias("late_rate"),
        F.avg(lt).alias("mean_lead_time"),
        F.avg(F.col("damage_flag").cast("double")).alias("damage_rate"),
        F.avg(F.col("cold_chain_breach").cast("double")).alias("cold_chain_rate"),
    )


ROUTE_DELAY_REPORT_SQL = JOINED_WITH + """
SELECT route_id, count(*)::BIGINT AS n_shipments,
  avg(CASE WHEN delivery_date > requested_delivery_date THEN 1.0 WHEN delivery_date IS NULL THEN NULL ELSE 0.0 END)
    AS late_rate,
  avg(date_diff('day', ship_date, delivery_date)::DOUBLE) AS mean_lead_time,
  avg(coalesce(damage_flag, 0)::DOUBLE) AS damage_rate,
  avg(CASE WHEN cold_chain_ok = 0 THEN 1.0 ELSE 0.0 END) AS cold_chain_rate
FROM joined WHERE route_id IS NOT NULL GROUP BY route_id"""


# ---------------------------------------------------------------------------
# Backtest

QUARTER_STARTS = ["2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01", "2025-04-01", "2025-07-01", "2025-10-01"]


def backtest_supplier_risk(spark: SparkSession, base_dir: str, cutoffs: Sequence[str] = QUARTER_STARTS,
                           out_dir: str | None = None) -> DataFrame:
    """Does the ranking predict trouble? Suppliers ranked at each quarter start, beside their next quarter.

    A ranking sees only the orders, corrections and shipments that had arrived
    before its cutoff (midnight UTC). Each ranking, one row per supplier, is written
    before the next starts.
    """
    feed, shipments = order_feed(spark, base_dir), shipment_feed(spark, base_dir)
    out = out_dir or scratch_dir(spark, "backtest")
    for cutoff in cutoffs:
        known = F.col("ingested_at") < F.lit(f"{cutoff} 00:00:00+00:00").cast("timestamp")
        joined = join_shipments(valid_orders(current_orders(feed.where(known))), shipments.where(known))
        base = fulfilment_features(delivery_features(joined)).persist()
        ranking = rule_based_ranking(rolling_features(base)).select("supplier_id", "risk_score", "risk_rank")
        write_table(ranking, f"{out}/rankings/cutoff={cutoff}")
        base.unpersist()
    schema = "supplier_id string, risk_score double, risk_rank long, cutoff date"
    rankings = spark.read.schema(schema).parquet(f"{out}/rankings")
    outcome = (fulfilment_features(delivery_features(joined_orders(spark, base_dir)))
               .groupBy(F.trunc("date", "quarter").alias("cutoff"), "supplier_id")
               .agg(F.count(F.lit(1)).alias("next_orders"), F.avg("late_flag").alias("next_late_rate"),
                    F.avg("backorder_flag").alias("next_backorder_rate")))
    return rankings.join(outcome, ["cutoff", "supplier_id"], "left").select(
        "cutoff", "supplier_id", "risk_score", "risk_rank", F.coalesce("next_orders", F.lit(0)).alias("next_orders"),
        "next_late_rate", "next_backorder_rate")
