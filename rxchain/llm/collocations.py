"""Phrases whose words stand together more often than alone, by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, again and again. Words are
counted from the first scan on; a longer phrase joins in as soon as both phrases that
are one word shorter have been seen often enough, and is counted until it has met every
shard once. So all lengths are done after few passes, and rare phrases are never counted.

Which phrases take part is kept in bitmaps of hashes of fixed size. A phrase that takes
part by chance costs time only: the last scan spells out what is frequent and counts that
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.llm.text import mixed, stored, substring_hashes

SHARDS = 2
BITMAP_BITS = 1 << 26
CHUNK_WORDS = 4_000_000
ROW_WORDS = 128  # rows are read and sent to Python by the thousand
SLICE_BYTES, JOINED_TEXTS = 1 << 20, 1024
SPELLED_TEXTS, SPELLED_ROWS = 5000, 50_000
_BLANK, _BREAK = b" ."
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _BREAKS, bytes(range(97, 123)) + b" " + b"." * len(_BREAKS))


def _slice_keys(data: bytes, at: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text = np.frombuffer(data, np.uint8, end - at, at)
    edges = np.flatnonzero(np.diff(((text != _BLANK) & (text != _BREAK)).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    breaks = np.cumsum(text == _BREAK, dtype=np.int32)[np.append(starts, len(text) - 1)]
    place = np.arange(len(starts) + 1) + np.cumsum(np.diff(breaks, prepend=0) > 0)
    keys, first, last = np.zeros((3, place[-1]), np.int64)
    keys[place[:-1]] = np.maximum(substring_hashes(text, starts, ends), 1).view(np.int64)
    first[place[:-1]], last[place[:-1]] = starts + at, ends + at
    return keys, first, last


def word_keys(data: bytes, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of ``data``, with 0 for a break between pieces, and where each begins and ends.

    In ``data``, A-Z are in lower case, all breaks are "." and all blanks " ", and the last byte is a break.
    """
    at, parts = 0, []
    while at < len(data):
        ends = (data.find(sign, at + SLICE_BYTES) + 1 for sign in (b" ", b"."))
        end = min((end for end in ends if end), default=len(data))
        parts.append(_slice_keys(data, at, end))
        at = end
    keys, first, last = map(np.concatenate, zip(*parts))
    seed = np.full(len(keys), xxhash.xxh3_64_intdigest(lang.encode()), np.uint64)
    return np.where(keys != 0, mixed(seed, keys), 0), first, last


def _texts_in_a_row(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Language and text, ready for :func:`word_keys`; short texts of one language are joined."""
    waiting: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
        parts = waiting.setdefault(lang, [])
        parts.append(text.as_py() + b".")
        if len(parts) == JOINED_TEXTS or len(parts[-1]) > SLICE_BYTES:
            yield lang, b"".join(waiting.pop(lang)).translate(_PLAIN)
    yield from ((lang, b"".join(parts).translate(_PLAIN)) for lang, parts in waiting.items())


def _cuts(words: np.ndarray) -> np.ndarray:
    """Where rows of about ``ROW_WORDS`` words begin and end; only breaks end a row, as no phrase reaches over them."""
    ends = np.append(np.flatnonzero(words == 0) + 1, len(words))
    return np.unique(np.concatenate([[0], ends[np.searchsorted(ends, np.arange(ROW_WORDS, len(words), ROW_WORDS))], ends[-1:]]))


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in _texts_in_a_row(batch):
            words = word_keys(text, lang)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(_cuts(words), pa.int32()), pa.array(words))], ["words"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The words of many texts in a row."""
    parts, size = [], 0
    for batch in batches:
        parts.append(pc.list_flatten(batch.column("words")).to_numpy(zero_copy_only=False))
        size += len(parts[-1])
        if size > CHUNK_WORDS:
            yield np.concatenate(parts)
            parts, size = [], 0
    if parts:
        yield np.concatenate(parts)


def _longer(words: np.ndarray, shorter: np.ndarray, length: int) -> np.ndarray:
    """Keys of all phrases of ``length`` words, from those one word shorter; 0 where a break lies within."""
    if len(shorter) < 2:
        return np.zeros(0, np.int64)
    whole = (shorter[:-1] != 0) & (shorter[1:] != 0)
    return np.where(whole, mixed(shorter[:-1], words[length - 1 :]), 0)


def _in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & (BITMAP_BITS - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _count(batches: Iterator[pa.RecordBatch], wanted: set[int], now: dict[int, Broadcast],
           before: dict[int, Broadcast], first: dict[int, Broadcast]) -> Iterator[pa.RecordBatch]:
    """(length, key, late, n) of the phrases that take part now and did not at the last visit to this shard.

    Phrases of length k take part if both phrases of k - 1 words are in ``now[k - 1]``. They are
    late if not among the first that did.
    """
    for words in _joined(batches):
        shorter = words
        if 1 in wanted:
            yield _counts(1, words[words != 0], False)
        for length in range(2, max(wanted) + 1):
            keys = _longer(words, shorter, length)
            if length - 1 in now and length in wanted and len(keys):
                at = np.flatnonzero(keys)
                both = lambda bitmap: _in(bitmap.value, shorter[at]) & _in(bitmap.value, shorter[at + 1])
                at = at[both(now[length - 1])]
                if length - 1 in before:
                    at = at[~both(before[length - 1])]
                early = both(first[length - 1])
                yield _counts(length, keys[at[early]], False)
                yield _counts(length, keys[at[~early]], True)
            shorter = keys


def _counts(length: int, keys: np.ndarray, late: bool) -> pa.RecordBatch:
    keys, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), length, np.int8)), pa.array(keys),
                                       pa.array(np.full(len(keys), late)), pa.array(n)], ["length", "key", "late", "n"])


def _spell(batches: Iterator[pa.RecordBatch], frequent: dict[int, Broadcast]) -> Iterator[pa.RecordBatch]:
    """(lang, length, phrase, n) of the phrases in ``frequent``, and of all words as length 0."""
    for batch in (whole.slice(at, SPELLED_TEXTS) for whole in batches for at in range(0, whole.num_rows, SPELLED_TEXTS)):
        texts: list[bytes] = []
        totals: dict[str, int] = {}
        seen: dict[tuple[str, int], list[tuple]] = {}  # keys, with rows of text, begin, end and n
        for lang, text in _texts_in_a_row(batch):
            words, begin, end = word_keys(text, lang)
            totals[lang] = totals.get(lang, 0) + int(np.count_nonzero(words))
            shorter = words
            for length in sorted(frequent):
                shorter = _longer(words, shorter, length) if length > 1 else words
                at = np.flatnonzero(shorter)
                at = at[_in(frequent[length].value, shorter[at])]
                keys, first, n = np.unique(shorter[at], return_index=True, return_counts=True)
                first = at[first]
                places = np.stack([np.full(len(first), len(texts)), begin[first], end[first + length - 1], n], axis=1)
                seen.setdefault((lang, length), []).append((keys, places.astype(np.int32)))
            texts.append(text)
        for lang, n in totals.items():
            yield _phrases(lang, 0, [b""], np.array([n]))
        while seen:
            (lang, length), parts = seen.popitem()
            keys, places = map(np.concatenate, zip(*parts))
            _, first, same = np.unique(keys, return_index=True, return_inverse=True)
            n = np.bincount(same, places[:, 3], len(first)).astype(np.int64)
            for at in range(0, len(first), SPELLED_ROWS):
                part = slice(at, at + SPELLED_ROWS)
                spelled = [b" ".join(texts[t][a:b].split()) for t, a, b, _ in places[first[part]].tolist()]
                yield _phrases(lang, length, spelled, n[part])


def _phrases(lang: str, length: int, phrase: list[bytes], n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), pa.array(np.full(len(phrase), length, np.int8)), pa.array(phrase, pa.binary()),
                                       pa.array(n, pa.int64())], ["lang", "length", "phrase", "n"])


def _bitmap(keys: DataFrame) -> Broadcast:
    """All ``key`` of a table as a bitmap of ``BITMAP_BITS``, which is all that reaches the Spark driver."""
    place = F.pmod(F.col("key"), F.lit(BITMAP_BITS)) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((BITMAP_BITS // 2**15, 2**12), np.uint8)
    for row in rows:
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.ravel())


def frequent_phrases(texts: DataFrame, least: int, max_words: int) -> DataFrame:
    """(lang, length, phrase, n) of all phrases of up to ``max_words`` words that occur ``least`` times in ``texts``.

    ``texts`` has lang and text (binary). Length 0 holds the number of all words of a language.
    """
    shard = F.pmod(F.xxhash64("text"), F.lit(SHARDS))
    words = [stored(texts.where(shard == n).mapInArrow(_word_keys, "words array<long>"), "word-keys") for n in range(SHARDS)]
    active: dict[int, list[Broadcast | None]] = {length: [] for length in range(1, max_words + 1)}  # after each scan
    totals: dict[int, DataFrame] = {}
    for scan in range(SHARDS * max_words):
        at = lambda back: {k: seen[-back] for k, seen in active.items()
                           if k < max_words and len(seen) >= back and seen[-back] is not None}
        now, before = at(1), at(1 + SHARDS)
        first = {k: next(bitmap for bitmap in active[k] if bitmap is not None) for k in now}
        wanted = {length for length in active if length - 1 <= scan < length * SHARDS}
        counted = words[scan % SHARDS].mapInArrow(
            lambda batches, wanted=wanted, now=now, before=before, first=first: _count(batches, wanted, now, before, first),
            "length byte, key long, late boolean, n long")
        counts = stored(counted.groupBy("length", "key", "late").agg(F.sum("n").alias("n")), "phrase-counts")
        for length in active:
            if length not in wanted:
                active[length].append(active[length][-1] if active[length] else None)
                continue
            new = counts.where(F.col("length") == length).drop("length")
            total = new if length not in totals else totals[length].unionByName(new).groupBy("key", "late").agg(F.sum("n").alias("n"))
            if scan >= length - 2 + SHARDS:  # the first to take part have met every shard
                total = total.where((F.col("n") >= least) | F.col("late"))
            totals[length] = stored(total, "phrase-totals") if length in totals else total
            active[length].append(_bitmap(totals[length].where(F.col("n") >= least)))
    frequent = {length: seen[-1] for length, seen in active.items()}
    return (texts.mapInArrow(lambda batches: _spell(batches, frequent), "lang string, length byte, phrase binary, n long")
            .groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("length") == 0)).withColumn("phrase", F.col("phrase").cast("string")))


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, max_words: int = 3,
                      best: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts (null ones are empty) are cut at punctuation and line breaks, and at blanks into
    words, with A-Z in lower case. A phrase has 2 to ``max_words`` words within one piece and occurs a >= ``least`` times.
    Cut in two, its parts occur l and r times; its score is a * a / (l * r) in millionths,
    rounded down, for the cut where that is lowest, the first such. Phrases of which a longer
    one covers ``covered_percent`` of the occurrences are left out. n counts all words of the
    language, null languages being "und". Equal scores rank by a, then by phrase.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary").alias("text"))
    counts = stored(frequent_phrases(texts, least, max_words), "phrases")
    phrases = counts.where("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    part = lambda words, start, size: F.array_join(F.slice(words, start, size), " ")

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumns({"head": part("w", F.lit(1), F.col("k")), "tail": part("w", F.col("k") + 1, F.col("length") - F.col("k"))}))
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.where("length > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = cuts.withColumns({"aa": wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), "lr": wide("l") * wide("r")})
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("aa div lr").alias("score"), "k", "l", "r")).alias("cut"))

    def parts_of(size: int) -> DataFrame:
        """All phrases of ``size`` words within longer ones, with the count of the longer one."""
        starts = F.sequence(F.lit(1), F.col("length") - size + 1)
        return phrases.where(F.col("length") > size).select(
            "lang", "a", F.explode(F.transform(starts, lambda at: part("w", at, F.lit(size)))).alias("phrase"))

    if max_words > 2:
        longer = reduce(DataFrame.union, map(parts_of, range(2, max_words))).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        scored = (scored.join(longer, ["lang", "phrase"], "left")
                  .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    total = counts.where("length = 0").select("lang", "n")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
