"""Every query with an exact SQL statement matches DuckDB over the same tables."""

import os

import pytest

from oracle import assert_same_rows, duckdb_frame
from rxchain.plans import detectors as det
from rxchain.plans import inventory as inv
from rxchain.plans import orders as od
from rxchain.plans import risk as rk
from rxchain.plans import tracing as tr

CASES = [
    (od.merge_order_feed, od.MERGE_ORDER_FEED_SQL),
    (od.merge_shipment_feed, od.MERGE_SHIPMENT_FEED_SQL),
    (od.quarantine_invalid_orders, od.QUARANTINE_INVALID_ORDERS_SQL),
    (od.validate_orders_report, od.VALIDATE_ORDERS_SQL),
    (od.valid_orders_table, od.VALID_ORDERS_SQL),
    (od.parse_order_dates_table, od.PARSE_ORDER_DATES_SQL),
    (od.join_shipments_table, od.JOIN_SHIPMENTS_SQL),
    (od.delivery_features_table, od.DELIVERY_FEATURES_SQL),
    (od.fulfilment_features_table, od.FULFILMENT_FEATURES_SQL),
    (od.build_features_table, od.BUILD_FEATURES_SQL),
    (od.impute_feature_medians, od.IMPUTE_FEATURE_MEDIANS_SQL),
    (od.seasonality_factor_table, od.SEASONALITY_FACTOR_SQL),
    (od.order_feature_vectors, od.ORDER_FEATURE_VECTORS_SQL),
    (od.qty_rolling_stats, od.QTY_ROLLING_STATS_SQL),
    (od.qty_zscore, od.QTY_ZSCORE_SQL),
    (od.qty_spike, od.QTY_SPIKE_SQL),
    (od.lead_time_rolling_stats, od.LEAD_TIME_ROLLING_STATS_SQL),
    (od.lead_time_zscore, od.LEAD_TIME_ZSCORE_SQL),
    (od.late_delivery_rule, od.LATE_DELIVERY_RULE_SQL),
    (od.chronological_late_delivery_rule, od.CHRONOLOGICAL_LATE_DELIVERY_RULE_SQL),
    (od.label_order_anomalies, od.LABEL_ORDER_ANOMALIES_SQL),
    (rk.rule_based_supplier_risk, rk.RULE_BASED_SUPPLIER_RISK_SQL),
    (rk.supplier_stress_test_table, rk.SUPPLIER_STRESS_TEST_SQL),
    (rk.batch_stress_scenarios_table, rk.BATCH_STRESS_SCENARIOS_SQL),
    (rk.rule_anomaly_flag_table, rk.RULE_ANOMALY_FLAG_SQL),
    (rk.rule_reason_codes_table, rk.RULE_REASON_CODES_SQL),
    (rk.reason_codes_table, rk.REASON_CODES_SQL),
    (rk.supplier_kpis_table, rk.SUPPLIER_KPIS_SQL),
    (rk.normalize_supplier_kpis, rk.NORMALIZE_SUPPLIER_KPIS_SQL),
    (rk.supplier_risk_rank, rk.SUPPLIER_RISK_RANK_SQL),
    (rk.custom_weight_risk_rank, rk.CUSTOM_WEIGHT_RISK_RANK_SQL),
    (rk.top_risk_suppliers, rk.TOP_RISK_SUPPLIERS_SQL),
    (rk.yearly_scenario_delta, rk.SCENARIO_DELTA_SQL),
    (rk.top_scenario_changes, rk.TOP_SCENARIO_CHANGES_SQL),
    (rk.shock_lead_time_table, rk.SHOCK_LEAD_TIME_SQL),
    (rk.shock_backorders_table, rk.SHOCK_BACKORDERS_SQL),
    (rk.apply_supplier_shock_table, rk.APPLY_SUPPLIER_SHOCK_SQL),
    (rk.dashboard_overview, rk.DASHBOARD_OVERVIEW_SQL),
    (rk.distinct_suppliers, rk.DISTINCT_SUPPLIERS_SQL),
    (rk.top_anomalies_table, rk.TOP_ANOMALIES_SQL),
    (rk.rule_anomalies_table, rk.RULE_ANOMALIES_SQL),
    (rk.flag_metrics_table, rk.FLAG_METRICS_SQL),
    (rk.threshold_scores_table, rk.THRESHOLD_SCORES_SQL),
    (rk.export_dashboard_csv, rk.EXPORT_DASHBOARD_CSV_SQL),
    (rk.supplier_lead_time_trend, rk.SUPPLIER_LEAD_TIME_TREND_SQL),
    (rk.route_delay_report, rk.ROUTE_DELAY_REPORT_SQL),
    (det.normalize_labels, det.NORMALIZE_LABELS_SQL),
    (det.dataset_profile, det.DATASET_PROFILE_SQL),
    (det.convert_detector_datasets, det.CONVERT_DETECTOR_DATASETS_SQL),
    (det.standard_scale, det.STANDARD_SCALE_SQL),
    (det.resolve_contamination, det.RESOLVE_CONTAMINATION_SQL),
    (det.roc_auc, det.ROC_AUC_SQL),
    (det.average_precision, det.AVERAGE_PRECISION_SQL),
    (det.precision_at_k, det.PRECISION_AT_K_SQL),
    (det.pr_curve, det.PR_CURVE_SQL),
    (det.model_macro_mean_table, det.MODEL_MACRO_MEAN_SQL),
    (det.dataset_best_metrics, det.DATASET_BEST_METRICS_SQL),
    (det.summarize_detector_runs, det.SUMMARIZE_DETECTOR_RUNS_SQL),
    (det.knn_join_table, det.KNN_JOIN_SQL),
    (det.lof_scores, det.LOF_SCORES_SQL),
    (inv.inventory_rollforward, inv.INVENTORY_ROLLFORWARD_SQL),
    (inv.stockout_summary, inv.STOCKOUT_SUMMARY_SQL),
    (inv.stockout_cost, inv.STOCKOUT_COST_SQL),
    (det.detector_drift, det.DETECTOR_DRIFT_SQL),
    (od.supplier_master_check, od.SUPPLIER_MASTER_CHECK_SQL),
    (tr.trace_delivery_delays, tr.TRACE_DELIVERY_DELAYS_SQL),
    (tr.trace_stockouts, tr.TRACE_STOCKOUTS_SQL),
]

# Queries whose input cleaning is exercised hardest by the table copy with
# nulls, repeated rows and repeated keys.
DIRTY = {
    od.merge_order_feed, od.merge_shipment_feed, od.quarantine_invalid_orders, od.valid_orders_table,
    od.join_shipments_table, od.build_features_table, rk.supplier_risk_rank, rk.batch_stress_scenarios_table,
    det.summarize_detector_runs, det.model_macro_mean_table, inv.inventory_rollforward,
    det.detector_drift, od.supplier_master_check,
    tr.trace_delivery_delays, tr.trace_stockouts,
}


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir).toPandas(), duckdb_frame(small_dir, sql))


@pytest.mark.parametrize("query, sql", [c for c in CASES if c[0] in DIRTY],
                         ids=[q.__name__ for q, _ in CASES if q in DIRTY])
def test_query_matches_sql_on_dirty_tables(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(query(spark, odd).toPandas(), duckdb_frame(odd, sql))
