"""CSV exports, ranges over columns without values, and the fit of the one-class SVM."""

from rxchain.operators.joins import JOINED_ORDER_COLUMNS
from rxchain.plans import detectors, orders, risk
from rxchain.sources.export import export_csv, read_csv_export


def test_csv_export_keeps_text(spark, tmp_path):
    texts = [" P1 ", "two\nlines", 'a "quoted" word', "\\N", "", None, "007", "a,b", "ends in \\"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    back = read_csv_export(spark, export_csv(df, str(tmp_path / "out")), df.schema)
    assert [r.t for r in back.orderBy("n").collect()] == texts


def test_one_class_svm_ranks_labelled_anomalies_first(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = detectors.labelled_samples(spark, folder).select("row_id", "label")
    rows = detectors.one_class_svm_scores(spark, folder).join(labels, "row_id").toPandas()
    for name, one in rows.groupby("dataset"):
        ranks = one["anomaly_score"].rank()
        bad = one["label"] == 1
        auc = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
        assert auc > 0.95, (name, auc)


def test_scored_rows_keep_only_the_columns_asked_for(spark, small_dir):
    columns = orders.unfilled_feature_rows(spark, small_dir, JOINED_ORDER_COLUMNS).columns
    assert {"order_id", "requested_delivery_date", "qty_spike_flag"} <= set(columns)
    assert not {"ingested_at", "unit_price", "order_channel"} & set(columns)


def test_stress_scenarios_cache_no_unread_columns(spark, small_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(risk, "batch_stress_scenarios", lambda scored, scenarios, out_dir: scored)
    columns = risk.batch_stress_scenarios_table(spark, small_dir, str(tmp_path)).columns
    assert {"order_id", "anomaly_flag", "anomaly_flag_rule"} <= set(columns)
    assert not {"ingested_at", "unit_price", "order_channel"} & set(columns)
