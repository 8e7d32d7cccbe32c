"""Passages that stand in more than one place, found by sorting suffixes.

Every string of ``least`` bytes holds an anchor: its byte n-gram with the smallest
hash. Equal strings have equal anchors at equal distance, so the strings of a text
are dealt into blocks of neighbouring starts by anchor and distance, and two equal
strings always stand in blocks with the same core, the bytes that all strings of a
block share. Only hashes of cores travel for the whole corpus.

A block that occurs twice as a whole is repeated as a whole. Blocks that share the
core but differ around it stand at the edge of a passage: their suffixes are sorted
(see ``suffixes``), and neighbours in that order show which strings are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.suffixes import deep_shallow_order
from rxchain.llm.text import fresh_name, stored, substring_hashes

LEAST_BYTES = 400
GRAM = 64
STARTS = 128  # starts of strings in one block
FINER_STARTS = 32, 8, 1
SORTED_TOGETHER = 1000  # more different blocks of one core are compared by smaller blocks
PIECE = 1 << 20
BLOCK_ROWS = 50_000
SPANS = "array<struct<start:int,end:int>>"
_POSITION = np.uint64(2 * PIECE - 1)


def _anchors(data: np.ndarray, least: int) -> np.ndarray:
    """For each string of ``least`` bytes, the position of its n-gram with the smallest hash, the first if equal."""
    grams = substring_hashes(data, slice(None, -GRAM), slice(GRAM, None))
    grams = grams & ~_POSITION | np.arange(len(grams), dtype=np.uint64)

    # Smallest value of each run of ``width``: the end of one stretch and the beginning of the next.
    width = least - GRAM + 1
    stretches = np.full(-(-len(grams) // width) * width, 2**64 - 1, np.uint64)
    stretches[: len(grams)] = grams
    stretches = stretches.reshape(-1, width)
    ahead = np.minimum.accumulate(stretches, axis=1).ravel()
    behind = np.minimum.accumulate(stretches[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - least + 1
    return (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & _POSITION).astype(np.int64)


def _block(text: memoryview, core: int, starts: int, least: int, seed: int = 0) -> tuple[int, int, int, int, int]:
    """The block whose core begins at ``core``, the last of its ``starts`` starts; a text may end sooner at either side.

    The hash of all bytes depends on where the core begins: in a text with a short period, blocks
    around different cores may hold the same bytes of the same place.
    """
    first, end = max(core - starts + 1, 0), min(core, len(text) - least)
    return (first, end - first + 1, core - first, xxhash.xxh3_64_intdigest(text[core : core - starts + 1 + least], seed),
            xxhash.xxh3_64_intdigest(text[first : end + least], 1 + core - first))


def text_blocks(text: bytes, least: int = LEAST_BYTES) -> Iterator[tuple[int, int, int, int, int]]:
    """(first start, number of starts, offset of the core, hash of the core, hash of all) for each block of a text."""
    view, known = memoryview(text), np.zeros(0, np.int64)
    for piece in range(0, len(text) - least + 1, PIECE):
        data = np.frombuffer(text, np.uint8)[piece : piece + PIECE + least - 1]
        anchors = _anchors(data, least)
        parts = (anchors - np.arange(len(anchors))) // STARTS
        new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(parts, prepend=-1) != 0))
        # Two anchors, or two pieces, may lead to one core. Its block stands there once: twice would look like a repeat.
        cores = np.unique(piece + anchors[new] - parts[new] * STARTS)
        for core in np.setdiff1d(cores, known, assume_unique=True).tolist():
            yield _block(view, core, STARTS, least)
        known = cores


def repeated_starts(offsets: list[int], texts: list[bytes], least: int = LEAST_BYTES) -> dict[int, tuple[int, int]]:
    """First and last start, by block, of strings of ``least`` bytes that stand in another block too.

    All blocks have the same core, at ``offsets``. Two of them agree from some point before
    the core on; the order of the reversed beginnings names all such points, and sorting the
    suffixes from there shows how far blocks agree.
    """
    found: dict[int, tuple[int, int]] = {}
    _, before = deep_shallow_order([text[:offset][::-1] for offset, text in zip(offsets, texts)])
    for reach in set(before[1:]):
        able = [i for i, offset in enumerate(offsets) if offset >= reach]
        order, shared = deep_shallow_order([texts[i][offsets[i] - reach :] for i in able])
        for n in range(1, len(order)):
            if shared[n] >= least:
                for i in (able[order[n - 1]], able[order[n]]):
                    start = offsets[i] - reach
                    low, high = found.get(i, (start, start))
                    found[i] = min(low, start), max(high, start + shared[n] - least)
    return found


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _block_rows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for n, text in enumerate(batch.column("text")):
            if len(text := text.as_py()) >= least:
                rows += [(n, *block) for block in text_blocks(text, least)]
            if rows and (len(rows) > BLOCK_ROWS or n == batch.num_rows - 1):
                yield _as_batch(batch, rows)
                rows = []


def _as_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    source, first, starts, offset, core, whole = zip(*rows)
    taken = pa.array(source, pa.int32())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(taken), batch.column("mark").take(taken),
         *(pa.array(x, pa.int32()) for x in (first, starts, offset)), _signed(core), _signed(whole)],
        ["doc_id", "mark", "first", "starts", "offset", "core", "whole"])


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """``rows`` in tables of bounded size."""
    while part := list(islice(rows, BLOCK_ROWS)):
        yield pd.DataFrame(part, columns=columns)


def _cut_blocks(frames: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    rows = ((b["core"], b["whole"], b["many"], b["offset"], text[b["first"] : b["first"] + b["starts"] + least - 1])
            for frame in frames for text, blocks in zip(frame["text"], frame["blocks"]) for b in blocks)
    return _frames(rows, ["core", "whole", "many", "offset", "text"])


def _sorted_runs(frames: Iterator[pd.DataFrame], least: int) -> Iterator[tuple[int, int, int, int]]:
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    for core, members in groupby(rows, key=lambda row: row.core):
        blocks = list({row.whole: row for row in members}.values())
        for i, (a, b) in repeated_starts([x.offset for x in blocks], [x.text for x in blocks], least).items():
            yield core, blocks[i].whole, a, b


def _sort_blocks(frames: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Repeated starts per block; rows come sorted by core, each core in one task."""
    return _frames(_sorted_runs(frames, least), ["core", "whole", "a", "b"])


def _smaller_blocks(frames: Iterator[pd.DataFrame], size: int, least: int) -> Iterator[pd.DataFrame]:
    """Blocks of ``size`` starts that reach into the starts ``a`` to ``b`` of each row.

    They are counted from the core, so that equal strings fall into like blocks. Their hashes
    depend on the core and the distance to it, so that blocks that overlap in a text do not match
    each other.
    """
    rows = ((row.core, row.whole, first, first + starts - 1, inner, full)
            for frame in frames for row in frame.itertuples(index=False)
            for at in range(row.offset, row.a - 1, -size) if at - size < min(row.b, len(row.text) - least)
            for first, starts, _, inner, full in [_block(memoryview(row.text), at, size, least,
                                                         row.core + row.offset - at & 2**64 - 1)])
    names = ["core", "whole", "a", "b", "inner", "full"]
    return (frame.astype({"inner": "uint64", "full": "uint64"}).astype({"inner": "int64", "full": "int64"})
            for frame in _frames(rows, names))


def _merged(spans: pa.Array) -> pa.Array:
    """Spans of each row in order and without overlaps; spans that touch become one."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    flat, row = pc.list_flatten(spans), pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
    start, end = (row + flat.field(i).to_numpy() for i in range(2))
    order = np.argsort(start)
    row, start, reach = row[order] >> 32, start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]])[: len(start)])
    last = np.append(first[1:], len(start))[: len(first)] - 1
    low = 2**32 - 1
    pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (start[first] & low, reach[last] & low)],
                                       fields=list(kind.value_type))
    counts = np.bincount(row[first], minlength=len(spans))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pairs, type=kind)


def _edge_runs(edges: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """(core, whole, a, b): first and last repeated start in blocks that share a core but differ around it."""
    one = edges.groupBy("core", "whole").agg(F.min(F.struct("doc_id", "mark", "first", "starts", "offset")).alias("at"))
    one = stored(one, "edge-blocks")
    sizes = one.groupBy("core").agg((F.count(F.lit(1)) > SORTED_TOGETHER).alias("many"))
    wanted = (one.join(sizes, "core").groupBy("at.doc_id", "at.mark")
              .agg(F.collect_list(F.struct("core", "whole", "many", "at.first", "at.starts", "at.offset")).alias("blocks")))
    cut = stored(texts.join(wanted, ["doc_id", "mark"]).select("text", "blocks").mapInPandas(
        lambda frames: _cut_blocks(frames, least), "core long, whole long, many boolean, offset int, text binary"), "edge-texts")

    few = (cut.where("not many").repartition("core").sortWithinPartitions("core")
           .mapInPandas(lambda frames: _sort_blocks(frames, least), "core long, whole long, a int, b int"))
    return few.union(_runs_of_many(cut.where("many").select("core", "whole", "offset", "text"), least))


def _runs_of_many(blocks: DataFrame, least: int) -> DataFrame:
    """As :func:`_edge_runs`, for cores with too many different blocks to sort together.

    Each block is cut into smaller ones. Those that another block has too are repeated,
    those whose core no other has are not. The others are cut further, with one of each
    kind of repeated ones around the same core, as these may hold their strings too.
    """
    found, rest = [], blocks.withColumns({"a": F.lit(0), "b": F.lit(STARTS - 1)})
    for size in FINER_STARTS:
        parts = stored(rest.mapInPandas(lambda frames, size=size: _smaller_blocks(frames, size, least),
                                        "core long, whole long, a int, b int, inner long, full long"), "finer-blocks")
        low, high = F.min("whole"), F.max("whole")
        # Stored, so that a core of very many blocks can be split in the join.
        near = stored(parts.groupBy("inner").agg((low < high).alias("shared"), (F.min("full") < F.max("full")).alias("differ"))
                      .where("shared").drop("shared"), "finer-cores")
        parts = stored(parts.join(near, "inner"), "finer-blocks")
        parts = parts.join(stored(parts.groupBy("inner", "full").agg(low.alias("low"), (low < high).alias("again")),
                                  "finer-cores"), ["inner", "full"])
        found.append(parts.where("again").select("core", "whole", "a", "b"))
        rest = blocks.join(parts.where("differ AND whole = low").select("core", "whole", "a", "b"), ["core", "whole"])
    return reduce(DataFrame.union, found).groupBy("core", "whole").agg(F.min("a").alias("a"), F.max("b").alias("b"))


def find_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", least: int = LEAST_BYTES) -> DataFrame:
    """``docs`` with a column ``repeats``: the parts of each text that stand elsewhere too.

    A byte of the text in UTF-8 belongs to a repeat when a string of ``least`` bytes
    (192 or more) that covers it also starts at any other place of any text, its own
    included. ``repeats`` is an array of (start, end) in bytes, end exclusive, sorted and
    apart from each other; it is empty for null and short texts. Equal rows are repeats of
    each other. The id only finds texts again: it may be null or repeated. A column of the
    input that is called ``repeats`` is replaced.
    """
    key, mark = fresh_name(docs, "id_"), fresh_name(docs, "mark_")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    keyed = docs.withColumns({key: F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-1)), mark: F.xxhash64(text)})
    texts = keyed.select(F.col(key).alias("doc_id"), F.col(mark).alias("mark"), text.cast("binary").alias("text"))
    blocks = stored(texts.mapInArrow(lambda batches: _block_rows(batches, least),
                                     "doc_id long, mark long, first int, starts int, offset int, core long, whole long"),
                    "blocks")
    cores = blocks.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    # Stored, so that a core of very many blocks can be split in the join.
    cores = stored(cores.where("n > 1").select("core", (F.col("low") < F.col("high")).alias("differ")), "shared-cores")
    shared = stored(blocks.join(cores, "core"), "shared-blocks")

    edges = shared.where("differ").drop("differ")
    twice = edges.groupBy("core", "whole").count().where("count > 1").select("core", "whole")
    runs = stored(_edge_runs(edges, texts, least).union(
        twice.select("core", "whole", F.lit(0).alias("a"), F.lit(STARTS).alias("b"))), "edge-runs")
    span = lambda a, b: F.struct((F.col("first") + a).alias("start"), (F.col("first") + b + least).alias("end"))
    whole = shared.where("not differ").select("doc_id", "mark", span(F.lit(0), F.col("starts") - 1).alias("span"))
    part = edges.join(runs, ["core", "whole"]).select(
        "doc_id", "mark", span(F.col("a"), F.least("b", F.col("starts") - 1)).alias("span"))
    spans = whole.union(part).groupBy(F.col("doc_id").alias(key), F.col("mark").alias(mark)).agg(F.collect_set("span").alias("spans"))
    found = keyed.drop("repeats").join(spans.withColumnRenamed("spans", "repeats"), [key, mark], "left")
    spans = F.coalesce("repeats", F.array().cast(SPANS))
    return (found.withColumn("repeats", F.arrow_udf(_merged, SPANS)(spans))
            .select(*[f"`{c}`" for c in docs.columns if c.lower() != "repeats"], "repeats"))


def _without(texts: pd.Series, repeats: pd.Series) -> pd.Series:
    out = []
    for text, spans in zip(texts, repeats):
        ends = [0, *(s["end"] for s in spans)]
        starts = [*(s["start"] for s in spans), len(text)]
        out.append(b"".join(text[a:b] for a, b in zip(ends, starts)))
    return pd.Series(out, dtype=object)


def without_repeats(found: DataFrame, text_col: str = "text", out: str = "kept") -> DataFrame:
    """The result of :func:`find_repeats` with the remaining bytes of each text in the binary column ``out``."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    return found.withColumn(out, F.pandas_udf(_without, "binary")(text, F.col("repeats")))
