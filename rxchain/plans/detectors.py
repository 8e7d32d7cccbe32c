"""Detector jobs over labelled sensor datasets and the log of detector runs.

``detector_samples`` holds several named datasets (``dataset``, ``row_id``,
features ``x``, raw label ``y``). Each job treats every dataset separately
inside one Spark plan (grouping by ``dataset``) rather than looping over them.
Where a result is exact, a ``*_SQL`` constant states it in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxchain.operators import datasets as D
from rxchain.operators import metrics as M
from rxchain.operators.detectors.forest import fit_isolation_forest
from rxchain.operators.detectors.neighbors import approx_knn_join, knn_join, lof_from_neighbors
from rxchain.operators.detectors.svm import fit_one_class_svm
from rxchain.operators.split import split_by_quota
from rxchain.session import cut_lineage, scratch_dir
from rxchain.sources.tables import read_table, write_table

BY = ["dataset"]
N_NEIGHBORS = 35
FOREST_TREES = 300
MODELS = ["IsolationForest", "LOF", "OneClassSVM"]


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "detector_samples")


def labelled_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.normalize_labels(samples(spark, base_dir))


def detector_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "detector_runs")


LABELLED_CTE = """labelled AS (
  SELECT s.*, CASE WHEN st.lo = -1 AND st.hi = 1 THEN (s.y = -1)::INTEGER ELSE (s.y = st.hi)::INTEGER END AS label
  FROM detector_samples s JOIN (SELECT dataset, min(y) AS lo, max(y) AS hi FROM detector_samples GROUP BY dataset) st
  USING (dataset))"""
LABELLED_WITH = "WITH " + LABELLED_CTE + "\n"

# ---------------------------------------------------------------------------
# Labels, profiles and conversion


def normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_samples(spark, base_dir).select("row_id", "dataset", "label")


NORMALIZE_LABELS_SQL = LABELLED_WITH + "SELECT row_id, dataset, label FROM labelled"


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dataset_profile(labelled_samples(spark, base_dir))


DATASET_PROFILE_SQL = LABELLED_WITH + (
    "SELECT dataset, count(*)::BIGINT AS n_rows, max(len(x))::INTEGER AS n_features, "
    "avg(label::DOUBLE) AS anomaly_rate FROM labelled GROUP BY dataset"
)


def convert_detector_datasets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean per-dataset tables (features, 0/1 label), one folder per dataset, plus a profile.

    Fails on a dataset whose label is not two-valued or whose rows differ in width.
    """
    clean = D.check_widths(labelled_samples(spark, base_dir)).select(
        "dataset", "row_id", F.col("x").alias("features"), "label")
    out = out_dir or scratch_dir(spark, "datasets")
    # Folder names cannot hold every name, so the name stays a column as well.
    write_table(clean.withColumn("folder", F.col("dataset")), f"{out}/datasets", partition_by=["folder"])
    back = spark.read.parquet(f"{out}/datasets")
    write_table(D.dataset_profile(back, features="features"), f"{out}/dataset_profile")
    return back.select("dataset", "row_id", "features", "label")


CONVERT_DETECTOR_DATASETS_SQL = LABELLED_WITH + "SELECT dataset, row_id, x AS features, label FROM labelled"


def convert_matrices(cells: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write labelled matrices as a table of observations with 0/1 labels, and a profile per dataset."""
    clean = D.normalize_labels(D.matrices_to_observations(cells, labels)).drop("y")
    write_table(clean, f"{out_dir}/observations")
    back = cells.sparkSession.read.parquet(f"{out_dir}/observations")
    write_table(D.dataset_profile(back, features="features"), f"{out_dir}/dataset_profile")
    return back


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features standardised per dataset with moments fitted on all of its rows."""
    return D.standard_scale(samples(spark, base_dir)).select("row_id", "dataset", "scaled")


STANDARD_SCALE_SQL = """WITH e AS (SELECT row_id, dataset, unnest(x) AS v, generate_subscripts(x, 1) AS i
  FROM detector_samples),
m AS (SELECT dataset, i, avg(v) AS mu, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS sd
  FROM e GROUP BY dataset, i)
SELECT e.row_id, e.dataset, list((e.v - m.mu) / m.sd ORDER BY e.i) AS scaled
FROM e JOIN m USING (dataset, i) GROUP BY e.row_id, e.dataset"""


def resolve_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.resolve_contamination(labelled_samples(spark, base_dir))


RESOLVE_CONTAMINATION_SQL = LABELLED_WITH + (
    "SELECT dataset, least(greatest(avg(label::DOUBLE), 0.001), 0.5) AS contamination_used FROM labelled "
    "GROUP BY dataset"
)

# ---------------------------------------------------------------------------
# Metrics with the first feature used as the score, against the label


def _first_feature_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_samples(spark, base_dir).withColumn("score", F.element_at("x", 1))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.roc_auc(_first_feature_scores(spark, base_dir))


_SCORE_GROUPS = LABELLED_WITH.rstrip() + """,
g AS (SELECT dataset, x[1] AS score, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg
  FROM labelled GROUP BY dataset, x[1])
"""

ROC_AUC_SQL = _SCORE_GROUPS.rstrip() + """,
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY dataset ORDER BY score
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT dataset, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
    THEN sum(pos::DOUBLE * (below::DOUBLE + 0.5 * neg::DOUBLE)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc
FROM c GROUP BY dataset"""


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.average_precision(_first_feature_scores(spark, base_dir))


_PR_POINTS = _SCORE_GROUPS.rstrip() + """,
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY dataset) AS P,
    sum(pos + neg) OVER (PARTITION BY dataset) AS n
  FROM g WINDOW w AS (PARTITION BY dataset ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
"""

AVERAGE_PRECISION_SQL = _PR_POINTS + """SELECT dataset,
  CASE WHEN max(P) > 0 THEN sum((pos::DOUBLE / P::DOUBLE) * (tp::DOUBLE / (tp + fp)::DOUBLE)) END AS pr_auc
FROM c GROUP BY dataset"""


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.pr_curve(_first_feature_scores(spark, base_dir))


PR_CURVE_SQL = _PR_POINTS + """SELECT dataset, score::DOUBLE AS threshold, tp::DOUBLE / (tp + fp)::DOUBLE AS precision,
  CASE WHEN P > 0 THEN tp::DOUBLE / P::DOUBLE END AS recall, P::DOUBLE / n::DOUBLE AS prevalence FROM c
UNION ALL
SELECT dataset, NULL::DOUBLE, 1.0, 0.0, avg(label::DOUBLE) FROM labelled GROUP BY dataset"""


def precision_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.precision_at_k(_first_feature_scores(spark, base_dir))


PRECISION_AT_K_SQL = LABELLED_WITH.rstrip() + """,
r AS (SELECT dataset, label, row_number() OVER (PARTITION BY dataset ORDER BY x[1] DESC, row_id) AS rn,
    count(*) OVER (PARTITION BY dataset) AS n, sum(label) OVER (PARTITION BY dataset) AS P FROM labelled),
k AS (SELECT dataset, greatest(10, max(P))::BIGINT AS k, least(greatest(greatest(10, max(P)), 1), max(n)) AS kc
  FROM r GROUP BY dataset)
SELECT k.dataset, k.k, sum(CASE WHEN r.rn <= k.kc THEN r.label ELSE 0 END)::DOUBLE / k.kc::DOUBLE AS precision_at_k
FROM r JOIN k USING (dataset) GROUP BY k.dataset, k.k, k.kc"""

# ---------------------------------------------------------------------------
# The run log


def _distinct_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector_runs(spark, base_dir).dropDuplicates(["run_id"])


def model_macro_mean(runs: DataFrame) -> DataFrame:
    """Plain means of PR AUC, ROC AUC and precision at k per model (nulls ignored)."""
    return runs.groupBy("model").agg(
        F.count_distinct("run_id").cast("long").alias("n_runs"),
        F.avg("pr_auc").alias("pr_auc"),
        F.avg("roc_auc").alias("roc_auc"),
        F.avg("precision_at_k").alias("precision_at_k"),
    )


def model_macro_mean_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "macro")
    macro = model_macro_mean(_distinct_runs(spark, base_dir))
    write_table(macro.orderBy(F.col("pr_auc").desc_nulls_last()).coalesce(1), f"{out}/model_macro_mean")
    return spark.read.parquet(f"{out}/model_macro_mean")


MODEL_MACRO_MEAN_SQL = """SELECT model, count(DISTINCT run_id)::BIGINT AS n_runs, avg(pr_auc) AS pr_auc,
  avg(roc_auc) AS roc_auc, avg(precision_at_k) AS precision_at_k
FROM (SELECT DISTINCT * FROM detector_runs) GROUP BY model"""


def dataset_best_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best PR AUC and best ROC AUC per dataset, each taken independently."""
    return detector_runs(spark, base_dir).groupBy("dataset").agg(
        F.max("pr_auc").alias("best_pr_auc"), F.max("roc_auc").alias("best_roc_auc"))


DATASET_BEST_METRICS_SQL = (
    "SELECT dataset, max(pr_auc) AS best_pr_auc, max(roc_auc) AS best_roc_auc FROM detector_runs GROUP BY dataset"
)


def best_model_per_dataset(runs: DataFrame) -> DataFrame:
    """The run with the highest PR AUC per dataset; ties to higher ROC AUC, then the smaller run_id.

    A window per dataset keeps only its best row; Spark's group-limit
    optimisation trims each partition to its best row before the shuffle.
    """
    w = Window.partitionBy("dataset").orderBy(F.col("pr_auc").desc(), F.col("roc_auc").desc_nulls_last(),
                                              F.col("run_id").asc())
    return (
        runs.where(F.col("pr_auc").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("dataset", "model", "anomaly_rate_test", "pr_auc", "roc_auc", "precision_at_k", "k", "run_id")
    )


def detector_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of PR AUC from each logged run of a model on a dataset to its next, to notice decline.

    Runs without a PR AUC are passed over; the first run of a series has no change.
    """
    series = Window.partitionBy("dataset", "model").orderBy("run_at", "run_id")
    runs = _distinct_runs(spark, base_dir).where("pr_auc IS NOT NULL")
    return runs.select("run_id", "dataset", "model", "run_at", "pr_auc",
                       F.lag("run_id").over(series).alias("previous_run_id"),
                       F.lag("pr_auc").over(series).alias("previous_pr_auc")).withColumn(
        "pr_auc_change", F.col("pr_auc") - F.col("previous_pr_auc"))


DETECTOR_DRIFT_SQL = """SELECT run_id, dataset, model, run_at, pr_auc, lag(run_id) OVER series AS previous_run_id,
  lag(pr_auc) OVER series AS previous_pr_auc, pr_auc - lag(pr_auc) OVER series AS pr_auc_change
FROM (SELECT DISTINCT * FROM detector_runs) WHERE pr_auc IS NOT NULL
WINDOW series AS (PARTITION BY dataset, model ORDER BY run_at NULLS FIRST, run_id)"""


def summarize_detector_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write best_models (best run per dataset) and model_macro_mean; return best_models."""
    runs = _distinct_runs(spark, base_dir).persist()
    out = out_dir or scratch_dir(spark, "summary")
    write_table(best_model_per_dataset(runs), f"{out}/best_models")
    write_table(model_macro_mean(runs).orderBy(F.col("pr_auc").desc_nulls_last()).coalesce(1),
                f"{out}/model_macro_mean")
    return spark.read.parquet(f"{out}/best_models")


SUMMARIZE_DETECTOR_RUNS_SQL = """SELECT dataset, model, anomaly_rate_test, pr_auc, roc_auc, precision_at_k, k, run_id
FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY pr_auc DESC, roc_auc DESC NULLS LAST, run_id) AS rn
      FROM (SELECT DISTINCT * FROM detector_runs) WHERE pr_auc IS NOT NULL) WHERE rn = 1"""

# ---------------------------------------------------------------------------
# Neighbours and detectors


def knn_join_table(spark: SparkSession, base_dir: str, k: int = N_NEIGHBORS) -> DataFrame:
    rows = samples(spark, base_dir)
    return knn_join(rows, rows, k, exclude_self=True).select("row_id", "neighbor_id", "distance", "rank")


_PAIRS = """pairs AS (SELECT a.dataset, a.row_id, b.row_id AS neighbor_id, list_distance(a.x, b.x) AS distance
  FROM detector_samples a JOIN detector_samples b ON a.dataset = b.dataset AND a.row_id <> b.row_id),
sizes AS (SELECT dataset, count(*) AS n FROM detector_samples GROUP BY dataset),
knn AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY p.row_id ORDER BY p.distance, p.neighbor_id)
    AS rank, s.n FROM pairs p JOIN sizes s USING (dataset)) WHERE rank <= least(35, n - 1))"""

KNN_JOIN_SQL = "WITH " + _PAIRS + "\nSELECT row_id, neighbor_id, distance, rank::INTEGER AS rank FROM knn"


def lof_scores(spark: SparkSession, base_dir: str, k: int = N_NEIGHBORS) -> DataFrame:
    """LOF of every row against the other rows of its dataset."""
    rows = samples(spark, base_dir)
    knn = cut_lineage(knn_join(rows, rows, k, exclude_self=True))
    return lof_from_neighbors(knn).select("row_id", "dataset", "lof")


LOF_SCORES_SQL = "WITH " + _PAIRS + """,
kd AS (SELECT row_id AS neighbor_id, max(distance) AS kdist FROM knn GROUP BY row_id),
lrd AS (SELECT k.row_id, 1.0 / (avg(greatest(kd.kdist, k.distance)) + 1e-10) AS lrd
  FROM knn k JOIN kd USING (neighbor_id) GROUP BY k.row_id)
SELECT k.row_id, k.dataset, avg(n.lrd) / max(p.lrd) AS lof
FROM knn k JOIN lrd n ON n.row_id = k.neighbor_id JOIN lrd p ON p.row_id = k.row_id
GROUP BY k.row_id, k.dataset"""


def approx_lof_scores(spark: SparkSession, base_dir: str, k: int = N_NEIGHBORS) -> DataFrame:
    """LOF from approximate neighbours (random-projection candidates), for datasets too big for exact search."""
    rows = samples(spark, base_dir)
    knn = cut_lineage(approx_knn_join(rows, k))
    return lof_from_neighbors(knn).select("row_id", "dataset", "lof")


def isolation_forest_scores(spark: SparkSession, base_dir: str, n_trees: int = FOREST_TREES) -> DataFrame:
    """A forest per dataset fitted on all its rows; every row scored."""
    rows = samples(spark, base_dir)
    forest = fit_isolation_forest(rows, "x", "row_id", BY, n_trees=n_trees)
    return forest.transform(rows).select("row_id", "dataset", "anomaly_score")


def one_class_svm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """An RBF one-class SVM per dataset (nu = contamination clipped to [0.01, 0.5]); every row scored."""
    rows = labelled_samples(spark, base_dir)
    scaled = D.standard_scale(rows).persist()
    nu = D.resolve_contamination(rows).select(
        "dataset", F.least(F.greatest("contamination_used", F.lit(0.01)), F.lit(0.5)).alias("nu"))
    svm = fit_one_class_svm(scaled, "scaled", "row_id", nu, BY)
    return svm.transform(scaled).select("row_id", "dataset", "anomaly_score")


# ---------------------------------------------------------------------------
# Detector comparison


def detector_test_scores(labelled: DataFrame, seed: int = 42, test_size: float = 0.3,
                         n_trees: int = FOREST_TREES, k: int = N_NEIGHBORS) -> tuple[DataFrame, DataFrame]:
    """Fit the three detectors per dataset on a stratified train split and score the test rows.

    Returns (scores: dataset, model, row_id, label, score; settings: dataset,
    contamination_used, anomaly_rate_test).
    """
    split = split_by_quota(labelled, "label", test_size, seed, ["row_id"], by=BY)
    train = split.where(F.col("split") == "train")
    moments_fit = train
    # Checkpoints bound the plan (three detectors reuse these tables) and survive executor loss.
    scaled = cut_lineage(D.standard_scale(split, fit=moments_fit))
    train_s = scaled.where(F.col("split") == "train")
    test_s = scaled.where(F.col("split") == "test")
    contamination = cut_lineage(D.resolve_contamination(train_s))

    forest = fit_isolation_forest(train_s, "scaled", "row_id", BY, n_trees=n_trees, seed=seed)
    if_scores = forest.transform(test_s.select("dataset", "row_id", "label", "scaled")).select("dataset", F.lit("IsolationForest").alias("model"), "row_id",
                                                "label", F.col("anomaly_score").alias("score"))

    ref = cut_lineage(knn_join(train_s, train_s, k, features="scaled", exclude_self=True))
    qry = cut_lineage(knn_join(test_s, train_s, k, features="scaled", exclude_self=False))
    lof = lof_from_neighbors(ref, qry)
    lof_scores_ = lof.join(test_s.select("dataset", "row_id", "label"), ["dataset", "row_id"]).select(
        "dataset", F.lit("LOF").alias("model"), "row_id", "label", F.col("lof").alias("score"))

    nu = contamination.select("dataset", F.least(F.greatest("contamination_used", F.lit(0.01)), F.lit(0.5)).alias("nu"))
    svm = fit_one_class_svm(train_s, "scaled", "row_id", nu, BY, seed=seed)
    svm_scores = svm.transform(test_s.select("dataset", "row_id", "label", "scaled")).select("dataset", F.lit("OneClassSVM").alias("model"), "row_id", "label",
                                              F.col("anomaly_score").alias("score"))
    scores = cut_lineage(if_scores.unionByName(lof_scores_).unionByName(svm_scores))
    settings = test_s.groupBy("dataset").agg(F.avg(F.col("label").cast("double")).alias("anomaly_rate_test")).join(
        contamination, "dataset")
    return scores, settings


def compare_detectors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per dataset and detector: test anomaly rate, contamination, ROC AUC, PR AUC, precision at k."""
    labelled = labelled_samples(spark, base_dir)
    scores, settings = detector_test_scores(labelled)
    by = ["dataset", "model"]
    results = (
        M.roc_auc(scores, by=by).select(*by, "roc_auc")
        .join(M.average_precision(scores, by=by), by)
        .join(M.precision_at_k(scores, by=by), by)
        .join(F.broadcast(settings), "dataset")
        .select("dataset", "model", "anomaly_rate_test", "contamination_used", "roc_auc", "pr_auc",
                "precision_at_k", "k")
    )
    out = out_dir or scratch_dir(spark, "compare")
    write_table(results.orderBy("dataset", F.col("pr_auc").desc_nulls_last()).coalesce(1), f"{out}/results")
    return spark.read.parquet(f"{out}/results")


def pr_curve_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall points of each refitted detector on each dataset's test rows."""
    scores, _ = detector_test_scores(labelled_samples(spark, base_dir))
    return M.pr_curve(scores, by=["dataset", "model"])
