"""Exact duplicates, decided on whole byte strings in Patricia tries.

Two trie passes share the work. In the first, each task inserts its own rows
and gives every row a local owner, so that thousands of copies leave a task as
one text. In the second, the owners' texts are dealt out by length and content
hash, and the tries of those partitions find the owner over all tasks. Text
crosses the network once, and no group of copies is ever held as a list of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxchain.llm.text import WHITESPACE, keep_rows, stored

TRIE_BYTES = 64 * 1024 * 1024


class PatriciaTrie:
    """A compressed radix trie over byte strings; each terminal node holds one value."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]  # label of the edge above, children by first byte, value
        self.held = 0

    def terminal(self, key: bytes) -> list:
        """The node at which ``key`` ends, made if it is new."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None]
                self.held += len(key) - at + 200
                return child
            label = child[0]
            if not key.startswith(label, at):
                shared = _common_prefix(label, key[at : at + len(label)])
                upper = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                node[1][key[at]] = child = upper
                self.held += 200
            node, at = child, at + len(child[0])
        return node


def _common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[:mid] == b[:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def _local_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its owner inside this task; only owners keep their text."""
    trie = PatriciaTrie()
    for batch in batches:
        rows = batch.column("row").to_pylist()
        owners, bodies = [], []
        for row, text in zip(rows, batch.column("body")):
            key = text.as_py()
            node = trie.terminal(key)
            first = node[2] is None
            if first:
                node[2] = row
            owners.append(node[2])
            bodies.append(key if first else None)
            if trie.held > TRIE_BYTES:  # later copies get a second owner, which the next pass joins to the first
                trie = PatriciaTrie()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), batch.column("sha"),
             pa.array(owners, pa.int64()), pa.array(bodies, pa.binary())],
            ["row", "id", "sha", "owner", "body"])


def _joined_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each local owner with the first owner of an equal text.

    Rows arrive ordered by length and hash, so every subtree but the current one
    is complete, and a large trie is freed as soon as the next length or hash starts.
    """
    trie, current = PatriciaTrie(), None
    for batch in batches:
        owners, groups = batch.column("owner").to_pylist(), []
        keys = zip(batch.column("size").to_pylist(), batch.column("hash").to_pylist())
        for key, owner, body in zip(keys, owners, batch.column("body")):
            if key != current:
                current = key
                if trie.held > TRIE_BYTES:
                    trie = PatriciaTrie()
            node = trie.terminal(body.as_py())
            if node[2] is None:
                node[2] = owner
            groups.append(node[2])
        yield pa.RecordBatch.from_arrays([batch.column("owner"), pa.array(groups, pa.int64())], ["owner", "grp"])


def _normalised(text_col: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITESPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they are identical after each run of ASCII whitespace
    is replaced by one space. A null text counts as empty, and empty texts equal
    each other. The row with the smallest id stays (a null id comes last); of
    repeated rows with that id, exactly one stays. An empty table gives an empty
    result, and other columns of ``docs`` are not read.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    spark = docs.sparkSession
    local = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                         _normalised(text_col).cast("binary").alias("body"))
             .select("row", "id", F.sha2("body", 256).alias("sha"), "body")
             .mapInArrow(_local_owners, "row long, id long, sha string, owner long, body binary"))
    local = stored(local, "text-owners")
    texts = (local.where(F.col("body").isNotNull())
             .select("owner", F.length("body").alias("size"), F.xxhash64("body").alias("hash"), "body"))
    joined = stored(texts.repartition("size", "hash").sortWithinPartitions("size", "hash")
                    .mapInArrow(_joined_owners, "owner long, grp long"), "text-groups")

    least = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least")
    by_owner = local.groupBy("owner").agg(F.count("*").alias("n"), least)
    by_group = by_owner.join(joined, "owner").groupBy("grp").agg(F.sum("n").alias("group_size"),
                                                                 F.min("least").alias("least"))
    owners = joined.join(by_group, "grp").select("owner", "group_size", "least")
    return local.join(owners, "owner").select(
        F.col("id").alias("doc_id"), F.col("least.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("least.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`exact_duplicates`."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    return keep_rows(docs, kept.select("doc_id", F.col("text_sha256").alias("mark")), id_col,
                     F.sha2(_normalised(text_col).cast("binary"), 256))
