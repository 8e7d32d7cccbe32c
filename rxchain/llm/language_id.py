"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed three-byte n-grams, in lower case and of length
one. Each language has a few centroids, found by clustering its training vectors
by cosine, so that headlines, tables and prose need not share one. A text takes the
language of the centroid at the smallest angle. It is rejected when it lies
much further from that centroid than the centroid's own texts do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.text import byte_trigrams, stored

FEATURES = 4096
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 2000
REJECT_BELOW = 0.25  # of the cosine that all but 1 % of a centroid's own texts reach
UNKNOWN = "und"


def _vector(text: str, idf: np.ndarray) -> np.ndarray:
    counts = np.bincount(byte_trigrams(text.lower(), FEATURES), minlength=FEATURES) if len(text) > 2 else 0
    vector = (np.log1p(counts) * idf).astype(np.float32)
    return vector / max(float(np.sqrt(vector @ vector)), 1e-12)


def _seen_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts each feature occurs."""
    seen, rows = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen[np.unique(byte_trigrams(text.lower(), FEATURES)) if len(text) > 2 else []] += 1
            rows += 1
    yield pd.DataFrame({"feature": [*range(FEATURES), -1], "n": [*seen, rows]})


def _cluster(idf: Broadcast) -> Callable:
    """Spherical k-means over the bounded sample of one language."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "text"])
        vectors = np.stack([_vector(text, idf.value) for text in rows["text"]])
        centres = vectors[[0]]
        while len(centres) < min(CENTROIDS, len(vectors)):  # the vector furthest from all centres so far
            centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
        for _ in range(10):
            nearest = (vectors @ centres.T).argmax(1)
            sums = np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else centres[k]
                             for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        cosine = vectors @ centres.T
        nearest = cosine.argmax(1)
        used = [k for k in range(len(centres)) if (nearest == k).any()]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [centres[k].tolist() for k in used],
                             "floor": [float(np.quantile(cosine[nearest == k, k], 0.01)) for k in used]})

    return fit


@dataclass
class LanguageCentroids:
    languages: list[str]
    centres: np.ndarray
    floors: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  sample: int = SAMPLE_PER_LANGUAGE) -> LanguageCentroids:
    """Centroids for every language of ``labelled``; rows with a null text or language are left out.

    About ``sample`` different texts per language, chosen by hash, are clustered, so each
    language takes one task of bounded size. How many texts have each feature is counted
    over all rows. Only centroids and feature statistics reach the driver.
    """
    spark = labelled.sparkSession
    rows = (labelled.select(F.col(f"`{text_col}`").cast("string").alias("text"), F.col(f"`{lang_col}`").alias("lang"))
            .where("text is not null and lang is not null"))
    sizes = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("count"))
    place = F.shiftrightunsigned(F.xxhash64("text", F.lit(11)), 11) / F.lit(float(1 << 53))
    chosen = stored(rows.join(F.broadcast(sizes), "lang").withColumn("place", place)
                    .where(F.col("place") * F.col("count") < sample).dropDuplicates(["lang", "text"])
                    .select("lang", "text", "place"), "language-sample")
    seen = rows.select("text").mapInPandas(_seen_in, "feature int, n long").groupBy("feature").agg(F.sum("n")).collect()
    counts = np.zeros(FEATURES + 1)
    for feature, n in seen:
        counts[feature] = n  # -1, the last place, holds the number of texts
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1
    fitted = (chosen.groupBy("lang").applyInPandas(_cluster(spark.sparkContext.broadcast(idf)),
                                                   "lang string, centre array<float>, floor double")
              .orderBy("lang", "floor").collect())
    return LanguageCentroids([r["lang"] for r in fitted], np.array([r["centre"] for r in fitted], np.float32),
                             np.array([r["floor"] for r in fitted]), idf)


def _nearest(model: Broadcast) -> Callable:
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m: LanguageCentroids = model.value
        for batch in texts:
            rows = []
            for text in batch:
                if not text or not m.languages or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0, True))
                    continue
                cosine = m.centres @ _vector(text, m.idf)
                best = int(cosine.argmax())
                rows.append((m.languages[best], float(np.clip(cosine[best], 0, 1)),
                             bool(cosine[best] < REJECT_BELOW * m.floors[best])))
            yield pd.DataFrame(rows, columns=["lang", "score", "rejected"])

    return predict


def identify_language(docs: DataFrame, model: LanguageCentroids, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: struct of lang, score and rejected.

    score is the cosine with the nearest centroid, 0 to 1. Texts that are null or have
    no letter get the language ``und`` and are rejected, and so are all texts if the
    model saw no labelled text. Other rejected texts still name their nearest
    language. A column of the input that is called ``language`` is replaced.
    """
    predict = F.pandas_udf(_nearest(docs.sparkSession.sparkContext.broadcast(model)),
                           "lang string, score double, rejected boolean")
    return docs.withColumn("language", predict(F.col(f"`{text_col}`").cast("string")))
