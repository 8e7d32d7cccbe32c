"""Keyed feed tables and CSV export."""

import datetime as dt

from pyspark.sql import functions as F

from rxchain.sources.export import export_csv, read_csv_export

TS = dt.datetime


def _order(order_id, qty, hour):
    return (order_id, "2024-01-01", "P", "S", "D", qty, 1.0, "2024-01-02", "web", 0, 0, "", TS(2024, 1, 1, hour))


def test_csv_export_reads_back_the_same_rows(spark, tmp_path):
    # Made-up supplier names for the test, with non-ASCII letters and an empty code string.
    df = spark.createDataFrame([("S1", "Åkerlund Farmacéutica", "", 0.25, 3), ("S2", "plain", "LATE", None, 1)],
                               "supplier_id string, name string, codes string, risk_score double, risk_rank long")
    path = str(tmp_path / "export")
    export_csv(df, path)
    export_csv(df, path)  # overwriting gives the same files
    back = read_csv_export(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.where(F.col("codes") == "").count() == 1


def test_read_datasets_names_files_by_stem(spark, tmp_path):
    from rxchain.sources.datasets import read_datasets

    (tmp_path / "narrow.csv").write_text("a,b,label\n1,2,0\n3,4,1\n")
    (tmp_path / "wide.csv").write_text("a,b,c,label\n1,2,3,1\n")
    rows = read_datasets(spark, str(tmp_path)).collect()
    widths = {r["dataset"]: len(r["features"]) for r in rows}
    assert widths == {"narrow": 2, "wide": 3}
    assert sorted(r["label"] for r in rows) == [0, 1, 1]


def test_read_datasets_row_ids_do_not_depend_on_splits(spark, tmp_path):
    from rxchain.sources.datasets import read_datasets

    for name, start in (("a", 0), ("b", 500)):
        (tmp_path / f"{name}.csv").write_text("v,label\n" + "".join(f"{start + i},0\n" for i in range(500)))
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (default, "700"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_datasets(spark, str(tmp_path)).collect()
            assert sorted((r["row_id"], r["features"][0]) for r in rows) == [(i, float(i)) for i in range(1000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_feature_major_matrix_is_turned(spark):
    from rxchain.sources.datasets import matrix_to_table

    labels = [0, 1, 0, 0]
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0], labels), ([5.0, 6.0, None, 8.0], labels)],
                               "X array<double>, y array<int>")
    out = matrix_to_table(df)
    assert out.columns == ["x1", "x2", "label"]
    assert sorted(tuple(r) for r in out.collect()) == [(1.0, 5.0, 0.0), (2.0, 6.0, 1.0), (3.0, None, 0.0), (4.0, 8.0, 0.0)]


def test_matrix_to_table_by_alias(spark):
    from rxchain.sources.datasets import matrix_to_table

    df = spark.createDataFrame([([1.0, 2.0], 0), ([3.0, 4.0], 1)], "X array<double>, y int")
    out = sorted(tuple(r) for r in matrix_to_table(df).collect())
    assert out == [(1.0, 2.0, 0.0), (3.0, 4.0, 1.0)]
