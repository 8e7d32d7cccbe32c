"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm import exact_duplicates as exact
from rxchain.llm import collocations, contamination, language_id, language_model, mixing, quality, repeated_passages, secrets, warc
from rxchain.llm import near_duplicates as near
from rxchain.llm.text import fold_part
from rxchain.session import scratch_dir
from rxchain.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def exact_text_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.exact_duplicates(_table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans, and a digest of those in known forms."""
    docs = secrets.find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"))
    found = F.col("secrets")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter(found, lambda s: s["kind"] != "entropy")
    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(written(base), 256).alias("base_sha256"), written(found).alias("spans"),
                       count("entropy"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    segments = warc.record_segments(_table(spark, base_dir, "pages"))
    return warc.read_archives(spark, warc.write_archives(segments, scratch_dir(spark, "archives")))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near.near_duplicates(_table(spark, base_dir, "documents")).drop("mark")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in each document, and how much of the worst one."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    leaks = contamination.find_contamination(docs, _table(spark, base_dir, "benchmark"))
    return leaks.select("doc_id", (F.size("leaks") > 0).alias("contaminated"),
                        F.transform("leaks", lambda x: x["item_id"]).alias("item_ids"),
                        F.coalesce(F.array_max(F.transform("leaks", lambda x: x["containment"])), F.lit(0.0))
                        .alias("containment"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = fold_part(F.col("doc_id"), 5) == 0
    labels = _table(spark, base_dir, "labels").select("doc_id", "quality").where(~held_out)
    # Labels grow with the documents, so they are joined by a sorted merge at any size.
    model = quality.fit_quality(docs.where(~held_out).join(labels.hint("merge"), "doc_id"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from training."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold_part(F.col("doc_id"), 3) == 1, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.rejected")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth of the documents is held out from training."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_part(F.col("doc_id"), 10) == 0, F.lit(False))
    model = language_model.train_language_model(docs.where(~held_out))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what is left without it."""
    found = repeated_passages.find_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    kept = repeated_passages.without_repeats(found)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of two and three words that most belong together, per language."""
    return collocations.find_collocations(_table(spark, base_dir, "documents"))
