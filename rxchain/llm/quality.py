"""Quality classifier: support vectors on Naive Bayes features.

A text is the set of its hashed three-byte n-grams, and of two n-grams over the
pattern of repeated words. Each indicator is scaled by the log ratio of its
frequency in good and bad texts; a linear model is then fitted to the scaled
indicators with hinge loss, by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import and_, eq

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.text import byte_trigrams, stored

GRAMS = 1 << 16
FEATURES = GRAMS + 2
SAMPLE = 8000
COST = 0.1
PASSES = 15


def indicators(text: str | None) -> np.ndarray:
    """Sorted distinct features of a text; none for null and empty texts."""
    if not text:
        return np.zeros(0, np.int64)
    flags = np.zeros(FEATURES, bool)
    if len(text) > 2:
        flags[byte_trigrams(text, GRAMS)] = True
    words = text.split()
    again = list(map(eq, words, words[1:]))
    flags[GRAMS] = any(again)
    flags[GRAMS + 1] = any(map(and_, again, again[1:]))
    return np.flatnonzero(flags)


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label)][indicators(text)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": used, "bad": counts[0][used], "good": counts[1][used]})


def _fit(ratios: Broadcast) -> Callable:
    """Dual coordinate descent over the bounded sample, then a sigmoid over the margins."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"text": [], "label": [], "place": []})]).sort_values(["place", "text"])
        ratio = ratios.value
        sets = [indicators(text) for text in rows["text"]]
        sign = np.where(rows["label"].to_numpy(float) > 0, 1.0, -1.0)
        weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(sets))
        # Both classes count alike, however rare one is.
        cost = COST * np.where(sign > 0, 0.5 / max((sign > 0).mean(), 1e-9), 0.5 / max((sign < 0).mean(), 1e-9)) if len(sets) else dual
        norm = [float((ratio[s] ** 2).sum()) + 1 for s in sets]
        order = np.random.default_rng(3)
        for _ in range(PASSES):
            for i in order.permutation(len(sets)):
                own = sets[i]
                slack = sign[i] * (weights[own] @ ratio[own] + bias) - 1
                new = min(max(dual[i] - slack / norm[i], 0.0), cost[i])
                if new != dual[i]:
                    step = (new - dual[i]) * sign[i]
                    weights[own] += step * ratio[own]
                    bias += step
                    dual[i] = new
        weights *= ratio
        margins = np.array([weights[s].sum() + bias for s in sets])
        slope, shift = _sigmoid(margins, sign, cost)
        yield pd.DataFrame({"weights": [(weights * slope).tolist()], "bias": [bias * slope + shift]})

    return fit


def _sigmoid(margins: np.ndarray, sign: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton steps with a small penalty."""
    at = np.array([1.0, 0.0])
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(25 if len(margins) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (p - (sign > 0))) + 1e-3 * (at - [1, 0])
        at = at - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return max(float(at[0]), 1e-3), float(at[1])


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Learn from rows labelled 1 (good) or 0 (bad); rows without label are left out.

    Feature frequencies cover all labelled rows. The linear model is fitted in one task
    on about ``sample`` of them, chosen by hash. Without labelled rows every score is 0.5.
    """
    rows = labelled.select(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
                           F.col(f"`{label_col}`").cast("int").alias("label")).where("label in (0, 1)")
    rows = rows.withColumn("place", F.shiftrightunsigned(F.xxhash64("text", F.lit(5)), 11) / F.lit(float(1 << 53)))
    rows = stored(rows, "labelled-texts")
    counts = np.ones((2, FEATURES))
    sums = rows.mapInPandas(_count_features, "feature int, bad long, good long").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    counts[0][sums["feature"]] += sums["bad"]
    counts[1][sums["feature"]] += sums["good"]
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = labelled.sparkSession.sparkContext.broadcast(np.log(shares[1] / shares[0]))
    total = max(rows.count(), 1)
    fitted = (rows.where(F.col("place") * total < sample).dropDuplicates(["text", "label"]).repartition(1)
              .mapInPandas(_fit(ratios), "weights array<double>, bias double").first())
    if fitted is None:
        return QualityModel(np.zeros(FEATURES), 0.0)
    return QualityModel(np.array(fitted["weights"]), fitted["bias"])


def _scorer(model: Broadcast) -> Callable:
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m: QualityModel = model.value
        for batch in texts:
            yield pd.Series([1 / (1 + np.exp(-np.clip(m.weights[indicators(t)].sum() + m.bias, -30, 30))) for t in batch],
                            dtype=float)

    return score


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``, 0 to 1: how likely the text is good, if both classes are alike frequent.

    Null and empty texts have no features and get the score of the bias alone. A
    column of the input that is called ``quality_score`` is replaced.
    """
    score = F.pandas_udf(_scorer(docs.sparkSession.sparkContext.broadcast(model)), "double")
    return docs.withColumn("quality_score", score(F.col(f"`{text_col}`").cast("string")))
