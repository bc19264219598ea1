"""The tree of conversation prefixes: what conversations have in common from their first turn on."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import GOLDEN, mix, settled

#: Turns after which a task closes a shard, at the end of the conversation.
SHARD = 200_000
LOCAL = "shard long, slot int, parent int, node binary, depth long, size long, n_convs long, conv_id long, inner boolean, ends array<long>"


class Slots:
    """A minimal perfect hash: gives n distinct 16-byte keys (rows of two unsigned 64-bit integers) the slots 0 to n-1.

    On each level, the keys that share their place with no other get the next slots; the rest go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, given = keys, 0
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest))
            single = np.bincount(place, minlength=2 * len(rest)) == 1
            self.levels.append((single, given + np.cumsum(single) - 1))
            given += int(single.sum())
            rest = rest[~single[place]]
        self.keys = np.zeros_like(keys)
        self.keys[self._find(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(int(GOLDEN) * (level + 1) % 2**64)
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + seed)) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (single, numbers) in enumerate(self.levels):
            place = self._place(keys[rest], level, len(single))
            found = single[place]
            slots[rest[found]] = numbers[place[found]]
            rest = rest[~found]
        return slots

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The slots of keys, each compared with the key that owns the slot."""
        slots = self._find(keys)
        if (slots < 0).any() or (self.keys[slots] != keys).any():
            raise KeyError("a key that has no slot")
        return slots


def node_table(shard: int, paths: list[bytes], depths: list[int], sizes: list[int], convs: list[int]) -> pa.RecordBatch:
    """The distinct nodes of a shard's conversations.

    The lists have an entry for each conversation and depth from 0 on, so that the parent of an entry stands before it.
    """
    keys = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
    distinct = np.frombuffer(b"".join(dict.fromkeys(paths)), "<u8").reshape(-1, 2)
    slots = Slots(distinct).of(keys)
    depth, size, conv = (np.array(x, np.int64) for x in (depths, sizes, convs))
    n = len(distinct)
    counts, lowest = np.bincount(slots, minlength=n), np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(lowest, slots, conv)
    parent, level, length, inner = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
    level[slots], length[slots] = depth, size
    below = np.flatnonzero(depth)
    parent[slots[below]] = slots[below - 1]
    inner[slots[below - 1]] = True
    last = np.flatnonzero(np.append(depth[1:] == 0, True))
    last = last[np.argsort(slots[last], kind="stable")]  # conversations stay in ascending order
    edges = np.searchsorted(slots[last], np.arange(n + 1)).astype(np.int32)
    ends = pa.ListArray.from_arrays(pa.array(edges), pa.array(conv[last]))
    nodes = np.zeros((n, 2), "<u8")
    nodes[slots] = keys
    columns = [
        pa.array(np.full(n, shard)), pa.array(np.arange(n, dtype=np.int32)), pa.array(parent.astype(np.int32)), pa.array([x.tobytes() for x in nodes], pa.binary()),
        *map(pa.array, (level, length, counts.astype(np.int64), lowest, inner)), ends,
    ]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in LOCAL.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node tables of the conversations that come in, sorted by conversation and turn."""
    paths: list[bytes] = []
    depths: list[int] = []
    sizes: list[int] = []
    convs: list[int] = []
    for batch in batches:
        for conv, message, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "message", "size")), strict=True):
            if not convs or conv != convs[-1]:
                if len(paths) >= SHARD:
                    yield node_table(convs[0], paths, depths, sizes, convs)
                    paths, depths, sizes, convs = [], [], [], []
                paths.append(bytes(16))
                depths.append(0)
                sizes.append(0)
                convs.append(conv)
            if message is not None:
                paths.append(blake2b(paths[-1] + message, digest_size=16).digest())
                depths.append(depths[-1] + 1)
                sizes.append(size)
                convs.append(conv)
    if paths:
        yield node_table(convs[0], paths, depths, sizes, convs)


def _subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of one shard, for the nodes that this shard has to count."""
    nodes = nodes.sort_values("slot")
    parent, depth, own = nodes["parent"].to_numpy(), nodes["depth"].to_numpy(), nodes["own"].to_numpy()
    first = nodes["first"].to_numpy()
    saved = np.where(own, (nodes["total"].to_numpy() - 1) * nodes["size"].to_numpy(), 0)
    leaves = (own & ~nodes["has_child"].to_numpy()).astype(np.int64)
    children = np.bincount(parent[own & (parent >= 0)], minlength=len(nodes))
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1)[:-1]:  # all but the root's
        np.add.at(saved, parent[level], saved[level])
        np.add.at(leaves, parent[level], leaves[level])
    above = pd.array(np.where(parent >= 0, first[parent], 0), "Int64")
    above[~own | (parent < 0)] = pd.NA
    return pd.DataFrame({"node": nodes["node"], "depth": depth, "conv_id": first, "n_convs": nodes["total"], "parent_conv_id": above, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the lists of each node, which come in one after the other, and hashes them."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversation: Column, turn: Column, role: Column, text: Column, is_turn: Column | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns; depth is their number, and the root has none.

    Columns: conv_id, the smallest conversation that starts so; depth; parent_conv_id, that of the sequence without its last turn;
    n_convs, how many conversations start so; n_children; n_leaves, the sequences below that nobody continues;
    saved_tokens, the bytes of text that need not be computed again if each sequence is computed once, summed over those
    below; ends_sha256, the digest of the conversations that end here, ascending and joined by commas. n_leaves and
    saved_tokens include the node itself.

    A null role or text is empty; a null turn comes first, and turns of equal number are ordered by a digest. Rows for which
    `is_turn` is false only name a conversation. Rows without a conversation are left out. No rows give no tree.

    Conversations are dealt to shards by ranges of their ids, and each shard has a table of its own nodes. Only
    the shard with a node's smallest conversation adds the node to the sums of those above, all of which it has too. So no
    part of the tree meets in one task, however many conversations begin with it. A single conversation stays in one task, at
    about 200 bytes a turn.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in (role, text))
    message = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    present = F.lit(True) if is_turn is None else F.coalesce(is_turn, F.lit(False))
    rows = turns.select(conversation.cast("long").alias("conv_id"), turn.alias("turn"), F.when(present, message).alias("message"), F.octet_length(text).cast("long").alias("size"))
    rows = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "message")
    local = settled(rows.mapInArrow(_shards, LOCAL))

    same = Window.partitionBy("node")  # a row for each shard
    nodes = local.drop("ends").select("*", F.sum("n_convs").over(same).alias("total"), F.min("conv_id").over(same).alias("first"), F.max("inner").over(same).alias("has_child"))
    nodes = nodes.withColumn("own", F.col("first") == F.col("conv_id"))
    sums = ["n_children", "n_leaves", "saved_tokens"]
    parts = nodes.groupBy("shard").applyInPandas(_subtrees, "node binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long")
    tree = parts.groupBy("node").agg(*(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")), *(F.sum(c).alias(c) for c in sums))

    ends = local.where(F.size("ends") > 0).select("node", "shard", F.array_join("ends", ",").alias("ends"))
    ends = ends.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_end_digests, "node binary, ends_sha256 string")
    return tree.join(ends, "node", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
