"""Word n-gram language model, applied as a backoff automaton.

A state is a context that the model knows. A word that the state can read leads to
the next state and adds its smoothed log-probability. Otherwise the state's
failure arc drops the oldest word of the context and adds its backoff weight. So a
text is scored in one pass from left to right.

Every word, pair and triple of the training texts counts, however rare. The log-probability
of a text is a sum of one weight for each of its n-grams, so the n-grams can be looked up
apart from each other. Words with at least a millionth of all tokens, and n-grams with a
hundred-thousandth, are held in the automaton: those shares bound its size by 1,000,000
words and 100,000 n-grams of each order at any corpus size. The weights of all others stay
in a table and are added by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.text import mixed, stored, word_key, words_of

END = b"\n"  # no word can hold it
WORD_SHARE, GRAM_SHARE = 1e-6, 1e-5
ORDER = 3
DISCOUNT, ADDED = 0.5, 0.1
_BITS = 20  # of a word's number; WORD_SHARE allows no more than 2**20 words


class _Keys(dict):
    """Hashes of words by their bytes; filled as words are met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        key = self[word] = word_key(word)
        return key


@dataclass
class Automaton:
    """Arcs by state and word number. State 0 has no context; it reads every word."""

    numbers: dict[int, int]
    single: list[float]  # log10 probability of each frequent word without context
    start: list[int] = field(default_factory=list)  # the state after such a word
    arcs: dict[int, tuple[int, float]] = field(default_factory=dict)
    fail: list[int] = field(default_factory=lambda: [0])
    backoff: list[float] = field(default_factory=lambda: [0.0])
    held: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # sorted keys of its pairs and triples

    def lacks(self, grams: np.ndarray) -> np.ndarray:
        """Those of the pairs or triples that have no arc."""
        if not len(self.held):
            return grams
        return grams[self.held[np.minimum(np.searchsorted(self.held, grams), len(self.held) - 1)] != grams]

    def read(self, numbers: list[int]) -> float:
        """log10 probability of the words, without the single-word part of those numbered -1."""
        total, state, arcs, fail, backoff = 0.0, 0, self.arcs, self.fail, self.backoff
        for word in numbers:
            arc = None
            if word >= 0:
                while state and (arc := arcs.get(state << _BITS | word)) is None:
                    total += backoff[state]
                    state = fail[state]
                if arc:
                    state = arc[0]
                    total += arc[1]
                else:
                    state = self.start[word]
                    total += self.single[word]
            else:
                while state:
                    total += backoff[state]
                    state = fail[state]
        return total


@dataclass
class LanguageModel:
    """Weights of all n-grams (key, known, base, weight), the number of tokens and of words, and the automaton.

    A key can have several rows, which add up. known is 1 in one row of each word; base
    and weight are what the n-gram adds to both scores beyond an unseen one.
    """

    weights: DataFrame
    tokens: int
    distinct: int
    automaton: Broadcast


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        keys = pa.array(map(word_key, counts), pa.int64(), size=len(counts))
        return pa.RecordBatch.from_arrays([keys, pa.array(counts.values(), pa.int64(), size=len(counts))], ["key", "c"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            counts[END] += 1
            if len(counts) > 1_000_000:
                yield flush()
                counts.clear()
    yield flush()


def _gram_counter(order: int) -> Callable:
    """Counts n-grams by key, with the keys of all but their last and all but their first word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, end = _Keys(), word_key(END)
        ids: list[int] = []

        def flush() -> pa.RecordBatch:
            each = np.array(ids, np.int64)
            whole = each[:-1] != end  # n-grams do not reach into the next text
            if order == 3:
                each, whole = mixed(each[:-1], each[1:]), whole[:-1] & whole[1:]
            heads, tails = each[:-1][whole], each[1:][whole]
            keys, first, counts = np.unique(mixed(heads, tails), return_index=True, return_counts=True)
            ids.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (keys, heads[first], tails[first], counts)],
                                              ["key", "head", "tail", "c"])

        for batch in batches:
            for text in batch.column(0):
                ids.extend(map(key.__getitem__, words_of(text.as_py())))
                ids.append(end)
                if len(ids) > 1_000_000:
                    yield flush()
        yield flush()

    return count


def _automaton(words: pd.DataFrame, orders: list[tuple[pd.DataFrame, pd.DataFrame]], tokens: int,
               distinct: int) -> Automaton:
    """States and arcs from frequent words (key, c), and for orders 2 and 3 frequent n-grams and contexts."""
    below = log10(tokens + ADDED * (distinct + 1))
    numbers = {k: n for n, k in enumerate(words["key"].tolist())}
    out = Automaton(numbers, [log10(c + ADDED) - below for c in words["c"].tolist()])
    state_of: dict[int, int] = {}  # by key of the context
    tail_of: dict[int, int] = {}
    last = dict(numbers)  # number of the last word, by key
    arcs: list[tuple[int, int, float]] = []  # arc, key of the longest context after it, log10 probability
    for longer, (grams, contexts) in enumerate(orders):
        total_of = dict(zip(contexts["head"].tolist(), contexts["total"].tolist()))
        for head, backoff in zip(contexts["head"].tolist(), contexts["backoff"].tolist()):
            state_of[head] = len(out.fail)
            out.fail.append(state_of[tail_of[head]] if longer else 0)
            out.backoff.append(backoff)
        for key, head, tail, c in zip(*(grams[name].tolist() for name in ("key", "head", "tail", "c"))):
            last[key], tail_of[key] = last[tail], tail
            arcs.append((state_of[head] << _BITS | last[tail], tail if longer else key,
                         log10((c - DISCOUNT) / total_of[head])))
    out.start = [state_of.get(k, 0) for k in numbers]
    for arc, after, value in arcs:
        out.arcs[arc] = (state_of.get(after, out.start[last[after]]), value)
    out.held = np.sort(np.concatenate([out.held, *(grams["key"].to_numpy(np.int64) for grams, _ in orders)]))
    return out


def _probability(model: Automaton, state: int, word: int) -> float:
    total = 0.0
    while state:
        if arc := model.arcs.get(state << _BITS | word):
            return total + arc[1]
        total += model.backoff[state]
        state = model.fail[state]
    return total + model.single[word]


def train_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count words and n-grams of every text of ``docs`` and build the automaton.

    A text's tokens are its words between ASCII whitespace, with A-Z in lower
    case, and one end. Null texts are empty. Without any text the model knows no word.
    """
    texts = docs.select(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "key long, c long").groupBy("key").agg(F.sum("c").alias("c"))
                    .where("c > 0"), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    words = counts.where(F.col("c") >= WORD_SHARE * tokens).orderBy("key").toPandas()
    more = F.log10(F.col("c") + F.lit(ADDED)) - F.lit(log10(ADDED))
    weights = counts.select("key", F.lit(1).alias("known"), more.alias("base"), more.alias("weight"))
    below = log10(tokens + ADDED * (distinct + 1)) if tokens else 0.0
    lower = counts.select("key", (F.log10(F.col("c") + F.lit(ADDED)) - F.lit(below)).alias("p"))
    orders: list[tuple[pd.DataFrame, pd.DataFrame]] = []
    for order in range(2, ORDER + 1):
        found = (texts.mapInArrow(_gram_counter(order), "key long, head long, tail long, c long")
                 .groupBy("key", "head", "tail").agg(F.sum("c").alias("c")))
        grams = stored(found.join(lower.select(F.col("key").alias("tail"), F.col("p").alias("low")), "tail"), "grams")
        # Each context is followed by a word or the end, so its n-grams add up to its own count.
        free = F.lit(DISCOUNT) * F.count("*") / F.sum("c")
        contexts = stored(grams.groupBy("head").agg(
            F.sum("c").alias("total"),
            (F.log10(free) - F.log10(F.greatest(1 - F.sum(F.pow(F.lit(10.0), "low")), F.lit(1e-9)))).alias("backoff")),
            "contexts")
        p = F.log10((F.col("c") - F.lit(DISCOUNT)) / F.col("total"))
        lower = stored(grams.join(contexts, "head").select("key", p.alias("p"), (p - F.col("low") - F.col("backoff"))
                                                           .alias("weight")), "gram-weights")
        for table in (lower.select("key", "weight"), contexts.select("head", "backoff")):
            weights = weights.union(table.select(F.col(table.columns[0]), F.lit(0), F.lit(0.0), F.col(table.columns[1])))
        often = max(1, GRAM_SHARE * tokens)
        orders.append((grams.where(F.col("c") >= often).select("key", "head", "tail", "c").toPandas(),
                       contexts.where(F.col("total") >= (WORD_SHARE * tokens if order == 2 else often)).toPandas()))
    automaton = _automaton(words, orders, tokens, distinct) if tokens else Automaton({}, [])
    return LanguageModel(weights, tokens, distinct, docs.sparkSession.sparkContext.broadcast(automaton))


def _scorer(model: Broadcast, unseen: float) -> Callable:
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton: Automaton = model.value
        key = _Keys()
        for batch in texts:
            rows = []
            for text in batch:
                keys = list(map(key.__getitem__, [*words_of(text), END]))
                ids = [automaton.numbers.get(k, -1) for k in keys]
                known = [automaton.single[n] for n in ids if n >= 0]
                words = np.array(keys, np.int64)
                pairs = mixed(words[:-1], words[1:])
                rest = np.concatenate([words[np.array(ids) < 0], automaton.lacks(pairs),
                                       automaton.lacks(mixed(pairs[:-1], pairs[1:]))])
                new = (len(ids) - len(known)) * unseen
                rows.append((len(ids), len(known), sum(known) + new, automaton.read(ids) + new, rest))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "rest"])

    return score


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of every text under the model and under its single words alone.

    Returns one row per row of ``docs``: doc_id, n_tokens, n_known (tokens seen in
    training), base_score (single words) and score (automaton). Null and empty texts
    are one end token. Repeated rows are scored one by one.
    """
    out = "n_tokens long, n_known long, base_score double, score double, rest array<bigint>"
    unseen = log10(ADDED) - log10(model.tokens + ADDED * (model.distinct + 1))
    score = F.pandas_udf(_scorer(model.automaton, unseen), out)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("doc_id"),
                              score(F.col(f"`{text_col}`").cast("string")).alias("s"))
                  .select("row", "doc_id", "s.*"), "scored-texts")
    rest = (rows.select("row", F.explode("rest").alias("key")).join(model.weights, "key")
            .groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "weight")]))
    plus = lambda name, more: (F.col(name) + F.coalesce(F.col(f"more_{more}"), F.lit(0))).alias(name)
    return rows.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known"), plus("base_score", "base"), plus("score", "weight"))
