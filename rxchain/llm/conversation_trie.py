"""A trie of conversations: which beginnings they share, and what storing those once saves.

Conversations are sorted by their turns and split into shards at any place, so that
neither a common opening nor a common conversation loads one task. Each shard writes
its part of the trie as balanced parentheses and reads all figures of a subtree from
the matching parenthesis and running totals. Only nodes on the first and the last path
of a shard can occur in others too; these are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.llm.parentheses import Parentheses
from rxchain.llm.text import stored, word_count

PART_IDS = 1000  # conversation ids in one row, where a list of them spans shards
NODE = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
PARTIAL = NODE + (", node binary, parent binary, words long, leaf int, last boolean, shard int, part int, ends string")
NO_IDS = hashlib.sha256(b"").hexdigest()


class _Shard:
    """The trie of conversations that arrive in order of their paths."""

    def __init__(self):
        self.bits: list[bool] = []
        self.path: list[bytes] = []
        self.first_path: list[bytes] | None = None
        self.spine: list[int] = []  # nodes from the root to the latest turn
        self.first_spine: list[int] = []
        self.depth, self.words, self.parent, self.ends = [], [], [], []

    def add(self, conv_id: int, path: list[bytes], words: list[int]) -> None:
        shared = 0
        for mine, last in zip(path, self.path):
            if mine != last:
                break
            shared += 1
        keep = shared + 1 if self.spine else 0
        self.bits += [False] * (len(self.spine) - keep)
        del self.spine[keep:]
        for depth in range(keep, len(path) + 1):
            self.bits.append(True)
            self.parent.append(self.spine[-1] if self.spine else -1)
            self.spine.append(len(self.depth))
            self.depth.append(depth)
            self.words.append(words[depth - 1] if depth else 0)
            self.ends.append([])
        self.ends[self.spine[-1]].append(conv_id)
        self.path = path
        if self.first_path is None:
            self.first_path, self.first_spine = path, list(self.spine)

    def nodes(self) -> pd.DataFrame:
        """One row per node, in the order in which parentheses open."""
        tree = Parentheses(np.array(self.bits + [False] * len(self.spine)))
        opens = np.flatnonzero(tree.opening)
        closes = tree.find_close(opens)
        rank = np.arange(len(opens))
        after = rank + (closes - opens + 1) // 2  # the first node behind each subtree
        below = lambda values: (total := np.append(0, np.cumsum(values)))[after] - total[rank]
        leaves, words, parent = tree.leaves_before(), np.array(self.words), np.array(self.parent)
        n_convs = below([len(ends) for ends in self.ends])
        least = np.array([min(ends, default=2**63 - 1) for ends in self.ends])
        for node in range(len(least) - 1, 0, -1):
            least[parent[node]] = min(least[parent[node]], least[node])
        return pd.DataFrame({
            "depth": self.depth, "conv_id": least, "parent_conv_id": np.where(parent < 0, 0, least[parent]),
            "n_convs": n_convs, "n_children": np.bincount(parent[1:], minlength=len(parent)),
            "n_leaves": leaves[closes + 1] - leaves[opens], "saved_tokens": below((n_convs - 1) * words),
            "ends_sha256": pd.Series([_digest(ends) for ends in self.ends], dtype=object)})


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else NO_IDS


def _names(path: list[bytes]) -> list[bytes]:
    """A name for each prefix of a path, the same in every shard."""
    name, out = hashlib.md5(), []
    for turn in (b"", *path):
        name.update(turn)
        out.append(name.digest())
    return out


def _shard_tries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of this task's shard; those on its first and last path carry what merging needs."""
    shard = _Shard()
    for frame in frames:
        for conv_id, path, words in zip(frame["conv_id"], frame["path"], frame["words"]):
            shard.add(int(conv_id), list(path), list(words))
    if shard.first_path is None:
        return
    nodes, at = shard.nodes(), TaskContext.get().partitionId()
    names = dict(zip(shard.first_spine, _names(shard.first_path))) | dict(zip(shard.spine, _names(shard.path)))
    nodes["node"] = pd.Series(names)
    nodes["parent"] = [names.get(parent) for parent in shard.parent]
    nodes["words"] = shard.words
    nodes["leaf"] = (nodes["n_children"] == 0).astype(int)
    nodes["last"], nodes["shard"], nodes["part"], nodes["ends"] = nodes.index.isin(shard.spine), at, None, None
    split = {shard.first_spine[-1], shard.spine[-1]}  # whose conversations other shards may hold too
    nodes.loc[sorted(split), "ends_sha256"] = None
    for start in range(0, len(nodes), 50_000):
        yield nodes.iloc[start : start + 50_000]
    lists = [dict.fromkeys(nodes.columns) | {"node": names[n], "shard": at, "part": part // PART_IDS,
                                             "ends": ",".join(map(str, shard.ends[n][part : part + PART_IDS]))}
             for n in split for part in range(0, len(shard.ends[n]), PART_IDS)]
    yield pd.DataFrame(lists, columns=nodes.columns, dtype=object)


def _join_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of the lists of each node, which come in order."""
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    for node, parts in groupby(rows, key=lambda row: row.node):
        digest, comma = hashlib.sha256(), b""
        for row in parts:
            digest.update(comma + row.ends.encode())
            comma = b","
        yield pd.DataFrame({"node": [node], "digest": [digest.hexdigest()]})


def _merge_edges(edges: DataFrame, lists: DataFrame) -> DataFrame:
    """One row for each node of ``edges``, whose figures shards have counted apart.

    A node in k shards was counted k times in the figures of all nodes above it. Such a
    node lies on the last path of the first of these shards, so what is counted too much
    is summed up along that path.
    """
    total = lambda *names: [F.sum(name).alias(name) for name in names]
    nodes = stored(edges.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *total("n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max(F.nullif("ends_sha256", F.lit(NO_IDS))).alias("ends_sha256"),
        F.min("shard").alias("shard"), (F.count(F.lit(1)) - 1).alias("extra"),
        ((F.count(F.lit(1)) - 1) * F.max("words")).alias("more_saved"),
        (F.min("leaf") - F.sum("leaf")).alias("more_leaves")), "shared-nodes")
    up = Window.partitionBy("shard").orderBy(F.col("depth").desc())
    mine = nodes.select("node", "shard", "more_saved", "more_leaves")
    path = edges.where("last").select("node", "shard", "depth").join(mine, ["node", "shard"], "left")
    above = (path.select("node", *(F.sum(F.coalesce(name, F.lit(0))).over(up).alias(name) for name in ("more_saved", "more_leaves")))
             .groupBy("node").agg(*total("more_saved", "more_leaves")))
    twice = nodes.groupBy(F.col("parent").alias("node")).agg(*total("extra"))
    digests = (lists.select("node", "shard", "part", "ends").repartition("node").sortWithinPartitions("node", "shard", "part")
               .mapInPandas(_join_lists, "node binary, digest string"))
    more = lambda name: F.coalesce(name, F.lit(0))
    return (nodes.drop("more_saved", "more_leaves", "extra").join(above, "node", "left").join(twice, "node", "left")
            .join(digests, "node", "left")
            .select("node", "parent", "depth", "conv_id", "n_convs", (F.col("n_children") - more("extra")).alias("n_children"),
                    (F.col("n_leaves") + more("more_leaves")).alias("n_leaves"),
                    (F.col("saved_tokens") + more("more_saved")).alias("saved_tokens"),
                    F.coalesce("digest", "ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first; turns of equal rank by a digest of their
    content, repeated rows one after the other. Null roles and texts are empty. Rows without
    conv_id are left out. ``conversations`` (conv_id) may name further ones, without turns.
    A conversation is held in one row, as 16 bytes and a number for each turn.

    Returns, for the root (depth 0, no turns) and each beginning: conv_id, the smallest
    conversation that begins so; depth; parent_conv_id, the conv_id of the beginning one turn
    shorter; n_convs; n_children, the different next turns; n_leaves, the different complete
    beginnings that nothing continues; saved_tokens, the words saved below here if each
    beginning is stored once; ends_sha256, of the sorted ids of conversations that end here,
    joined by commas. Without conversations there are no rows.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    ids = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(ids, F.struct("turn", content.alias("content"), word_count(text).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(ids), allowMissingColumns=True)
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = stored(listed.select("conv_id", F.col("t.content").alias("path"), F.col("t.words").alias("words")), "paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    tries = stored(ordered.mapInPandas(_shard_tries, PARTIAL), "shard-tries")

    edges = tries.where("node is not null and part is null")
    merged = stored(_merge_edges(edges, tries.where("part is not null")), "merged-nodes")
    names = [field.split()[0] for field in NODE.split(", ")]
    inner = tries.where("node is null and parent is null").select(*names)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = (tries.where("node is null and parent is not null").drop("parent_conv_id").join(parents, "parent").select(*names))
    edge = merged.join(parents, "parent", "left").select(*names)
    return inner.union(below).union(edge).withColumn("depth", F.col("depth").cast("long")).withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
