"""Labelled datasets from files: one CSV per dataset, or a matrix-shaped table.

``read_datasets`` reads every ``*.csv`` of a folder (listed by Spark, so any
file system works), names each dataset by its file stem, and stacks them as
(dataset, row_id, features, label) rows. Files may differ in width, so each
file is scanned with its own header and the scans are unioned by name. A row's
id is its position in the files taken in order of their paths, so it is the same
however Spark divides the files.

``matrix_to_table`` turns a table holding a feature matrix and a label vector
as array columns into one row per observation with ``x1..xd`` and ``label``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Names under which a feature matrix or a label vector may be stored.
FEATURE_ALIASES = ["X", "x", "data", "Data"]
LABEL_ALIASES = ["y", "Y", "label", "Label", "labels", "gt", "target"]
TRANSPOSE_BELOW = 50


def _stem(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[:-4] if name.lower().endswith(".csv") else name


def read_datasets(spark: SparkSession, folder: str, label: str = "label") -> DataFrame:
    """Every ``*.csv`` in ``folder`` as (dataset, row_id, features array<double>, label int)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path")
    paths = sorted(r["path"] for r in listing.collect())
    if not paths:
        raise FileNotFoundError(f"no CSV datasets in {folder}")
    parts = []
    for number, path in enumerate(paths):
        raw = spark.read.option("header", True).option("inferSchema", True).csv(path)
        feats = [c for c in raw.columns if c != label]
        parts.append(
            raw.select(
                F.struct(F.lit(number).alias("file"), F.col("_metadata.file_block_start").alias("start")).alias("split"),
                F.monotonically_increasing_id().alias("at"),
                F.lit(_stem(path)).alias("dataset"),
                F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
                F.col(label).cast("int").alias("label"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # One row per split of a file: few enough for a single window.
    before = F.sum("count").over(Window.orderBy("split")) - F.col("count")
    splits = out.groupBy("split").count().select("split", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("split").orderBy("at"))
    return (out.withColumn("place", place).join(splits, "split")
            .select("dataset", (F.col("before") + F.col("place") - 1).alias("row_id"), "features", "label"))


def _pick(columns: list[str], aliases: list[str], kind: str, fallback: str | None) -> str:
    for name in aliases:
        if name in columns:
            return name
    if fallback is None:
        raise ValueError(f"no {kind} column among {columns}")
    return fallback


def matrix_to_table(df: DataFrame, features: str | None = None, label: str | None = None) -> DataFrame:
    """Explode a matrix-shaped table into observations with ``x1..xd`` and ``label``.

    ``df`` holds rows of a feature matrix (array<double> per row) and the label
    as a scalar column, or it holds feature-major rows (one array per feature)
    when there are fewer rows than columns and fewer than 50 rows; then the
    matrix is transposed, and the label array, given on one row or repeated on
    all, holds one label per observation. Features are found by alias, else the first array column; the label likewise, else the first
    numeric column.
    """
    arrays = [f.name for f in df.schema.fields if f.dataType.typeName() == "array"]
    numbers = [f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float")]
    fcol = features or _pick(arrays, FEATURE_ALIASES, "feature", arrays[0] if arrays else None)
    lcol = label or _pick(df.columns, LABEL_ALIASES, "label", numbers[0] if numbers else None)
    shape = df.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size(fcol)).alias("cols")).first()
    rows, cols = int(shape["rows"]), int(shape["cols"] or 0)
    if rows < cols and rows < TRANSPOSE_BELOW:
        # Fewer than 50 rows, numbered before they are taken apart.
        numbered = df.withColumn("at", F.monotonically_increasing_id())
        feature = F.row_number().over(Window.orderBy("at")).alias("feature")
        values = numbered.select(feature, fcol).select("feature", F.posexplode(fcol).alias("observation", "value"))
        out = values.groupBy("observation").agg(
            *[F.max(F.when(F.col("feature") == i + 1, F.col("value"))).cast("double").alias(f"x{i + 1}")
              for i in range(rows)])
        if lcol in arrays:
            labels = df.select(F.posexplode(lcol).alias("observation", "label")).groupBy("observation").agg(
                F.max("label").cast("double").alias("label"))
            out = out.join(labels, "observation")
        return out.drop("observation")
    width = cols
    return df.select(
        *[F.element_at(F.col(fcol), i + 1).cast("double").alias(f"x{i + 1}") for i in range(width)],
        F.col(lcol).cast("double").alias("label"),
    )
