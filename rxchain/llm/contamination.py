"""Benchmark items inside documents, by MinHash containment search in size classes.

A short item hardly changes the MinHash of a long document, so items are grouped
by size, to powers of two, and each class is searched in windows of twice its
largest size. Items and windows are then of like size, and a contained item
shares one of 64 minima with its window almost surely. Candidates are verified
by counting the item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.text import hash_family, shingle_hashes, word_count

CONTAINMENT = 0.75
HASHES = 64
BLOCK_WORDS = 500_000
_FACTORS, _OFFSETS = hash_family(HASHES, seed=2)


@dataclass
class ItemIndex:
    """Items of one block: their shingle sets, and by size class their sorted minima."""

    ids: list[int]
    sets: list[np.ndarray]
    # window half -> minima, item numbers, and whether any minimum ends in some bits
    classes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def index_items(rows: list[tuple[int, str]]) -> ItemIndex:
    """Index (id, text) rows; items without words are left out."""
    found = [(i, np.unique(shingle_hashes(text))) for i, text in rows]
    found = [(i, s) for i, s in found if len(s)]
    by_size: dict[int, list[int]] = {}
    for n, (_, shingles) in enumerate(found):
        by_size.setdefault(1 << int(len(shingles)).bit_length(), []).append(n)
    classes = {}
    for half, members in by_size.items():
        minima = np.concatenate([_minima(found[n][1]) for n in members])
        order = np.argsort(minima)
        known = np.zeros(1 << min(22, (16 * len(minima)).bit_length()), bool)
        known[minima & np.uint64(len(known) - 1)] = True
        classes[half] = minima[order], np.repeat(members, HASHES)[order], known
    return ItemIndex([i for i, _ in found], [s for _, s in found], classes)


def _minima(shingles: np.ndarray) -> np.ndarray:
    return (np.multiply.outer(shingles, _FACTORS) + _OFFSETS).min(axis=0)


def _candidates(shingles: np.ndarray, index: ItemIndex) -> set[int]:
    """Items that share a minimum with some window of the shingles, which are in text order."""
    if not index.classes:
        return set()
    # Class sizes are powers of two, so minima of longer stretches are minima of those of the shortest.
    short = min(index.classes)
    stride = max(1024, short)
    parts = [np.minimum.reduceat(hashed, np.arange(0, len(hashed), short), axis=0)
             for hashed in (np.multiply.outer(shingles[at : at + stride], _FACTORS) + _OFFSETS
                            for at in range(0, len(shingles), stride))]
    shortest = np.concatenate([np.zeros((0, HASHES), np.uint64), *parts])
    out: set[int] = set()
    for half in index.classes if len(shortest) else ():
        least = np.minimum.reduceat(shortest, np.arange(0, len(shortest), half // short), axis=0)
        windows = np.minimum(least[:-1], least[1:]) if len(least) > 1 else least
        values, items, known = index.classes[half]
        seen = np.unique(windows[known[windows & np.uint64(len(known) - 1)]])
        first, last = np.searchsorted(values, seen), np.searchsorted(values, seen, "right")
        for a, b in zip(first[last > first], last[last > first]):
            out.update(items[a:b].tolist())
    return out


def contained_items(text: str | None, index: ItemIndex, containment: float = CONTAINMENT) -> list[tuple[int, float]]:
    """(item id, share of its shingles in the text) for every item found."""
    shingles = shingle_hashes(text)
    if not len(shingles):
        return []
    whole, out = None, []
    for n in sorted(_candidates(shingles, index)):
        whole = np.unique(shingles) if whole is None else whole
        item = index.sets[n]
        share = len(np.intersect1d(item, whole, assume_unique=True)) / len(item)
        if share >= containment:
            out.append((index.ids[n], share))
    return out


def _searcher(index: Broadcast, containment: float) -> Callable:
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"item_id": i, "containment": share} for i, share in
                              contained_items(text, index.value, containment)] for text in batch], dtype=object)

    return search


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with a column ``leaks``: array of (item_id, containment) for the items it contains.

    An item is contained when at least ``containment`` of its distinct five-word
    shingles stand in the document. An item of fewer words is a single shingle and
    is found only in a document of the same words. Items and documents that are null or
    have no words match nothing; repeated items are reported as often as they occur.
    The array is empty for clean documents. A column of the input that is
    called ``leaks`` is replaced. Items are searched in blocks of about
    ``BLOCK_WORDS`` words, each sent to all tasks, and any number of blocks is
    searched in one pass over the documents.
    """
    context = docs.sparkSession.sparkContext
    items = items.select(F.col(f"`{item_id_col}`").cast("long").alias("id"),
                         F.col(f"`{item_text_col}`").cast("string").alias("text")).where("text is not null")
    words = items.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    kind = "array<struct<item_id:bigint,containment:double>>"
    found = [F.array().cast(kind)]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = context.broadcast(index_items([tuple(r) for r in rows]))
        search = F.pandas_udf(_searcher(index, containment), kind)
        found.append(search(F.col(f"`{text_col}`").cast("string")))
    return docs.withColumn("leaks", F.concat(*found))
