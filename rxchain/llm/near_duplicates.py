"""Near-duplicates by SetSketch registers, joint likelihood and exact comparison.

A text is the set of its five-word shingles. A sketch keeps, for each of 128 hash
functions, the smallest exponential variate over the set on a logarithmic scale:
16 bits that two sets share with a probability close to their Jaccard similarity.
Sets that agree in all four registers of some band meet in a bucket. In buckets,
documents are compared with a centre rather than with each other; only what no
centre has connected is compared in full, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.llm.graph import components
from rxchain.llm.text import hash_family, keep_rows, shingle_hashes, stored

REGISTERS, BAND = 128, 4
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
SIMILAR_PERCENT = 75
BLOCK = 128
SKETCH = "n long, digest binary, bands array<long>"
_FACTORS, _OFFSETS = hash_family(REGISTERS, seed=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes; the larger of two is that of the union."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (np.multiply.outer(shingles[at : at + 1024], _FACTORS) + _OFFSETS).min(axis=0), out=least)
    variate = -np.log1p(-np.minimum(least / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(variate, 1e-300)) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            shingles = np.unique(shingle_hashes(text))
            if len(shingles):
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             registers(shingles).view(np.int64)))
            else:
                rows.append((0, None, None))
        yield pd.DataFrame(rows, columns=["n", "digest", "bands"])


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs, from registers (pairs x 128) and set sizes.

    The counts of larger, smaller and equal registers are multinomial, with
    probabilities fixed by the similarity; the likelihood has one peak, found by
    bisecting its slope.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    scale = (BASE - 1) / BASE
    differ = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * scale) / np.log(BASE)
    slope = lambda x: scale / np.log(BASE) / (1 - np.clip(x, 1e-12, 1) * scale)
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        mid = (low + high) / 2
        x, y = u - v * mid, v - u * mid
        p, q = differ(x), differ(y)
        rise = (same * (v * slope(x) + u * slope(y)) / np.maximum(1 - p - q, 1e-12)
                - more * v * slope(x) / p - less * u * slope(y) / q)
        low, high = np.where(rise > 0, mid, low), np.where(rise > 0, high, mid)
    return (low + high) / 2


def _estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.stack(x.to_numpy()).astype(np.int64).view(np.uint16) for x in (a, b))
    return pd.Series(likely_similarity(left, right, size_a.to_numpy(float), size_b.to_numpy(float)))


def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        x, y = np.unique(shingle_hashes(x)), np.unique(shingle_hashes(y))
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared))
    return pd.Series(out, dtype=bool)


def _with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the columns of ``table`` (node, ...) for either end, suffixed _a and _b."""
    for end in ("a", "b"):
        side = table.select(*[F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in table.columns])
        pairs = pairs.join(side, end)
    return pairs


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that reach the similarity on their full shingle sets.

    Full texts are fetched for pairs whose estimate is within five standard errors.
    """
    least = SIMILAR_PERCENT / 100
    least -= 5 * (least * (1 - least) / REGISTERS) ** 0.5
    estimate, similar = F.pandas_udf(_estimate, "double"), F.pandas_udf(_similar, "boolean")
    near = (_with_both(pairs, sketches).where(estimate("bands_a", "bands_b", "n_a", "n_b") >= least).select("a", "b"))
    return _with_both(stored(near, "near-pairs"), texts).where(similar("text_a", "text_b")).select("a", "b")


def _open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component, with their labels."""
    now = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = now.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return stored(now.join(apart.where("low < high").select("bucket"), "bucket"), "open-buckets")


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """A link from each text marked ``first`` to each other label of a block that has a similar text.

    Shingles are numbered once; each text of the first kind is then a row of flags,
    and its overlap with every other text is a sum over that text's numbers.
    """
    sets = [np.unique(shingle_hashes(text)) for text in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    node, label, flags = rows["node"].to_numpy(), rows["label"].to_numpy(), np.zeros(numbers.max() + 1, bool)
    out = []
    for i in np.flatnonzero(rows["first"].to_numpy(bool)):
        own = numbers[starts[i] : starts[i] + sizes[i]]
        flags[own] = True
        shared = np.add.reduceat(flags[numbers], starts, dtype=np.int64)
        flags[own] = False
        near = np.flatnonzero((100 * shared >= SIMILAR_PERCENT * (sizes + sizes[i] - shared)) & (label != label[i]))
        _, first = np.unique(label[near], return_index=True)
        out += [(node[i], other) for other in node[near[first]]]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _remaining_links(now: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between all components that share an open bucket and have similar texts there.

    Buckets with common members form a cluster. All members outside its largest
    component are compared with the whole cluster, in blocks of bounded size, so
    only links leave a task.
    """
    heads = now.groupBy("bucket").agg(F.min("node").alias("b"))
    clusters = components(now.join(heads, "bucket").select(F.col("node").alias("a"), "b").distinct())
    nodes = stored(now.select("node", "label").distinct()
                   .join(clusters.select("node", F.col("label").alias("cluster")), "node"), "clusters")
    sizes = (nodes.groupBy("cluster", "label").count().groupBy("cluster")
             .agg(F.sum("count").alias("n"), F.max(F.struct("count", "label")).alias("most"))
             .where("n > 2"))  # the two members of a pair have met already
    rows = (nodes.join(sizes, "cluster").withColumn("first", F.col("label") != F.col("most.label"))
            .withColumn("rows_of", F.ceil((F.col("n") - F.col("most.count")) / BLOCK))
            .withColumn("columns_of", F.ceil(F.col("n") / (4 * BLOCK))).join(texts, "node"))
    place = lambda count: F.pmod(F.xxhash64("node"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    ones = rows.where("first").withColumn("i", place(F.col("rows_of"))).withColumn("j", every(F.col("columns_of")))
    others = (rows.withColumn("j", place(F.col("columns_of"))).withColumn("i", every(F.col("rows_of")))
              .withColumn("first", F.lit(False)))
    return (ones.unionByName(others).select("cluster", "i", "j", "node", "label", "first", "text")
            .groupBy("cluster", "i", "j").applyInPandas(_compare_block, "a long, b long"))


def _thinned(links: DataFrame) -> DataFrame:
    """Fewer links (centre a, text b) with the same components.

    A text keeps the link to its smallest centre, and its other centres are linked to that
    one, which many texts have in common.
    """
    texts = stored(links.groupBy("b").agg(F.min("a").alias("a"), F.collect_set("a").alias("centres")), "near-texts")
    centres = texts.where("size(centres) > 1").select("a", F.explode("centres").alias("b")).where("a != b").distinct()
    return texts.select("a", "b").union(centres)


def _connect(members: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Components over ``members`` (bucket, node), as (node, label).

    First every member of a bucket is compared with one centre: any member, and then,
    for those still apart, the one with most links. What remains apart is compared in
    full, so no link within a bucket is lost.
    """
    heads = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node").alias("h"), "node")).alias("c"))
    pairs = stored(members.join(heads, "bucket").where("node != c.node")
                   .select(F.col("c.node").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    links = stored(_links(pairs, sketches, texts), "near-links")
    joined = _thinned(links)
    labels = components(joined)

    now = _open(members, labels)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    ranked = now.join(degree, "node", "left")
    heads = ranked.groupBy("bucket").agg(F.max(F.struct("count", "node", "label")).alias("c"))
    again = (now.join(heads, "bucket").where("label != c.label")
             .select(F.col("c.node").alias("a"), F.col("node").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    joined = joined.union(_thinned(_links(stored(again, "pairs"), sketches, texts)))
    labels = components(joined)

    rest = stored(_remaining_links(_open(members, labels), texts), "near-links")
    return labels if rest.isEmpty() else components(joined.union(rest))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the group of near-duplicates it belongs to.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 75 %; words are split at ASCII whitespace, with A-Z in
    lower case. A text of fewer words is a single shingle. Texts without words,
    null ones too, are linked with nothing. The row with the smallest id of each
    group is kept (a null id comes last; of repeated rows with that id, one).
    A pair at exactly 75 % misses every bucket with a probability of 5 in a million.

    Returns doc_id, n_shingles, component_id, kept, mark; mark is a hash of the text.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    base = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"),
                       text.alias("text"))
    rows = stored(base.select(F.monotonically_increasing_id().alias("row"), "doc_id", "mark",
                              F.pandas_udf(_sketch, SKETCH)("text").alias("s")).select("row", "doc_id", "mark", "s.*"), "sketches")
    # Equal sets form one node, so that copies take part in the search once.
    sets = stored(rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("node")), "sets")
    nodes = stored(rows.join(sets, rows["row"] == sets["node"]).select("node", "doc_id", "mark", "n", "bands"), "nodes")

    banded = nodes.select("node", F.posexplode("bands")).select(F.xxhash64("pos", "col").alias("bucket"), "node")
    shared = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(banded.join(shared, "bucket"), "bucket-members")
    active = nodes.join(members.select("node").distinct(), "node")
    wanted = active.select("node", F.struct("doc_id", "mark").alias("key"))
    texts = stored(base.select(F.struct("doc_id", "mark").alias("key"), "text").join(wanted, "key")
                   .dropDuplicates(["key"]).select("node", "text"), "active-texts")
    labels = _connect(members, stored(active.select("node", "n", "bands"), "active-sketches"), texts)

    grouped = (rows.drop("bands").join(sets, "digest", "left").join(labels, "node", "left")
               .select("row", "doc_id", "mark", "n", F.coalesce("label", "node", "row").alias("label")))
    first = grouped.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return grouped.join(first, "label").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"), "mark")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, chosen as in :func:`near_duplicates`."""
    kept = near_duplicates(docs, id_col, text_col).where("kept").select("doc_id", "mark")
    return keep_rows(docs, kept, id_col, F.xxhash64(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))))
