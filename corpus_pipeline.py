"""Prepare a training corpus: from raw documents to a deduplicated, clean mix of sources.

Each stage takes and returns a table of documents. Its result is written before
the next stage starts, so a stage reads plain files and can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.contamination import find_contamination
from rxchain.llm.exact_duplicates import drop_exact_duplicates
from rxchain.llm.language_id import fit_languages, identify_language
from rxchain.llm.mixing import copies_as_rows, mix_sources
from rxchain.llm.near_duplicates import drop_near_duplicates
from rxchain.llm.text import stored
from rxchain.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or far from every language that the labels name."""
    found = identify_language(docs.withColumnRenamed("language", "_language"), fit_languages(docs))
    return (found.where(~F.col("language.rejected")).drop("language").withColumnRenamed("_language", "language")
            .select(*[f"`{c}`" for c in docs.columns]))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = find_contamination(docs.withColumnRenamed("leaks", "_leaks"), items)
    return (found.where(F.size("leaks") == 0).drop("leaks").withColumnRenamed("_leaks", "leaks")
            .select(*[f"`{c}`" for c in docs.columns]))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per copy of a document in the mix, in which each source has its target share of words."""
    return copies_as_rows(mix_sources(docs))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, in order."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
