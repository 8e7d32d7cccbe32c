"""Words, shingles and row keys shared by the text operators."""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxchain.session import scratch_dir

WHITESPACE = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps then see the same rows however often they, or a lost executor's
    tasks, read them.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, mark: Column) -> DataFrame:
    """Rows of ``docs`` whose id and ``mark`` stand in ``kept`` (doc_id, mark), one row for each.

    ``mark`` tells apart different texts with the same id. Nulls match nulls.
    """
    key = fresh_name(docs, "row_key")
    pair = lambda id_, m: F.struct(id_.cast("long").alias("id"), m.alias("mark"))
    chosen = kept.select(pair(F.col("doc_id"), F.col("mark")).alias(key)).distinct()
    return (docs.withColumn(key, pair(F.col(id_col), mark)).join(chosen, key, "left_semi")
            .dropDuplicates([key]).select(*[F.col(f"`{c}`") for c in docs.columns]))


def word_count(text: Column) -> Column:
    """Number of words between ASCII whitespace; 0 for null."""
    words = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.regexp_replace(words, WHITESPACE, "")), F.lit(0)).cast("long")


def fold_part(key: Column, of: int) -> Column:
    """crc32 of the key written as text, modulo ``of``: a fixed fold of each row."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(of)


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, split at ASCII whitespace only."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_key(word: bytes) -> int:
    """A 64-bit hash of a word, as a signed integer that fits a bigint column."""
    value = xxhash.xxh3_64_intdigest(word)
    return value - 2**64 if value >> 63 else value


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of 64-bit hashes, in order, as signed integers."""
    out = first.view(np.uint64) * _MIX
    out ^= out >> np.uint64(29)
    out += second.view(np.uint64)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out.view(np.int64)


def byte_trigrams(text: str, size: int) -> np.ndarray:
    """All three-byte n-grams of a text in UTF-8, hashed to 0 .. ``size`` - 1 (a power of two)."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    gram = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return gram * np.uint32(2654435761) >> np.uint32(33 - size.bit_length())


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = np.full((2, size + 1), 1, np.uint64)
    out[0, 1:], out[1, 1:] = _MIX, pow(int(_MIX), -1, 2**64)
    return tuple(np.cumprod(out, axis=1, dtype=np.uint64))


def substring_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many parts of one byte string, from running totals."""
    rising, falling = _powers(1 << max(len(data), 1 << 20).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * rising[: len(data)])])
    out = total[ends] - total[starts]
    out *= falling[: len(total)][starts]
    out ^= out >> np.uint64(31)
    out *= _MIX
    return out


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of all ``width``-word shingles of a text, in order.

    A text with fewer words is one shingle of all its words; a text without
    words has none.
    """
    words = words_of(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = hashes[: len(hashes) - width + 1].copy()
    for i in range(1, width):
        out *= _MIX
        out ^= out >> np.uint64(29)
        out += hashes[i : len(hashes) - width + 1 + i]
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out


def hash_family(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``size`` hash functions h * factor + offset on 64-bit hashes."""
    draw = np.random.default_rng(seed).integers(0, 2**64, (2, size), np.uint64)
    return draw[0] | np.uint64(1), draw[1]
