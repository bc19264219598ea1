"""Near-duplicate documents by weighted minhashing of word shingles."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import GOLDEN, components, local_roots, mix, settled, texts_of

#: Words in a shingle, and the least weighted Jaccard similarity of near-duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: Signature registers: bands times rows. Pairs at 0.8 share a band but for a chance of 0.00007.
BANDS, ROWS = 24, 5
#: Texts of a bucket that are compared with each other in one task, at most twice as many.
BLOCK = 512
#: Known word hashes that a task keeps.
WORDS = 200_000


class WordHashes(dict):
    """A 64-bit hash for each word, the same on every machine."""

    def __missing__(self, word: str) -> int:
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


_hashes = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's word shingles in order of place; a text of fewer words is one shingle."""
    if len(_hashes) > WORDS:
        _hashes.clear()
    words = (text or "").lower().split()
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(codes))
    if not size:
        return codes
    out = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        out = (out + codes[k : k + len(out)]) * GOLDEN
        out ^= out >> np.uint64(29)
    return out


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signature(items: np.ndarray, weights: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """A signature whose share of equal registers estimates the weighted Jaccard similarity without bias.

    Each item has one Poisson process over its weight axis, cut into the levels [0, 1), [1, 2), [2, 4), [4, 8) and so
    on. Its points carry a time, a place on the axis and a register; a register keeps the earliest point whose
    place lies below the item's weight. Items of different weight share the points below the smaller one. Points
    are made in order of time, for whole levels at once, and only up to a time by which all registers should
    be full; if one is empty still, the time is doubled.
    """
    depth = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(items)), depth)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(depth) - depth, depth)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    span = np.maximum(low, 1.0)
    seeds, limit = mix(items[owner] + (level.astype(np.uint64) + np.uint64(1)) * GOLDEN), weights[owner]
    until = registers * (log(registers) + 3) / float(weights.sum())
    while True:
        times = np.full(registers, np.inf)
        seed, at, lows, spans, most = seeds, np.zeros(len(seeds)), low, span, limit
        while len(seed):
            seed = mix(seed + GOLDEN)
            at = at - np.log(_uniform(seed)) / spans
            live = at <= until
            seed, at, lows, spans, most = seed[live], at[live], lows[live], spans[live], most[live]
            place = mix(seed ^ GOLDEN)
            inside = lows + spans * _uniform(place) < most
            np.minimum.at(times, (mix(place)[inside] % np.uint64(registers)).astype(np.int64), at[inside])
        if np.isfinite(times).all():
            return times.view(np.uint64)
        until *= 2


def bands(text: str | None) -> list[int]:
    """One hash for each band of the text's signature; none for a text without words."""
    found = shingles(text)
    if not len(found):
        return []
    items, counts = np.unique(found, return_counts=True)
    rows = signature(items, counts.astype(np.float64)).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = mix(out * GOLDEN + rows[:, k])
    return out.view(np.int64).tolist()


def overlap(a: bytes, b: bytes) -> float:
    """The weighted Jaccard similarity of two sorted multisets of 32-bit hashes."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = np.sort(np.concatenate([x.astype(np.uint64) << np.uint64(32) | _repeats(x), y.astype(np.uint64) << np.uint64(32) | _repeats(y)]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(x) + len(y) - shared)


def _repeats(values: np.ndarray) -> np.ndarray:
    """For each place of a sorted array: how many equal values stand before it."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))[: len(values)]
    return (np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))).astype(np.uint64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    return pa.array([bands(x) for x in texts_of(texts)], pa.list_(pa.int64()))


@F.arrow_udf(T.BinaryType())
def _bag(texts: pa.Array) -> pa.Array:
    return pa.array([np.sort((shingles(x) >> np.uint64(32)).astype(np.uint32)).tobytes() for x in texts_of(texts)], pa.binary())


@F.arrow_udf(T.DoubleType())
def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([overlap(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.float64())


def _across_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join the groups of some texts (columns node, group and bag), as few as that takes."""
    bags = [np.frombuffer(x, np.uint32) for x in rows["bag"]]
    sizes = np.array([len(x) for x in bags])
    owner = np.repeat(np.arange(len(bags)), sizes)
    items = np.concatenate([x.astype(np.uint64) << np.uint64(32) | _repeats(x) for x in bags])
    _, column, count = np.unique(items, return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1  # items that two texts share, numbered
    shared = count[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(bags), len(bags)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (at, at + 4096)))
        held = np.zeros((len(bags), 4096), np.float32)
        held[owner[part], column[part] - at] = 1
        both += held @ held.T
    group = rows["group"].to_numpy()
    close = both >= SIMILARITY * (sizes[:, None] + sizes[None, :] - both)
    a, b = np.nonzero(np.triu(close, 1) & (group[:, None] != group[None, :]))
    roots = local_roots(len(bags), a, b)
    node, far = rows["node"].to_numpy(), roots != np.arange(len(bags))
    return pd.DataFrame({"a": node[far], "b": node[roots[far]]})


def row_key(id_column: str, text_column: str) -> Column:
    """Identifies a row by its id and text; rows equal in both are copies of one document."""
    return F.xxhash64(id_column, text_column)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that near-duplicate links join: row_key, id, component_id and kept, one row per document.

    Two documents are linked if the multisets of their five-word shingles have a weighted Jaccard similarity of 0.8
    or more. component_id is the smallest id of the group, kept marks the document that has it. A document without
    words (null, empty or white space) links with nothing. Repeated rows count as one document.

    Equal texts are one node. Texts that share a signature band are candidates, and links are verified by the exact
    overlap. In each band's bucket, all are first compared with one, which joins most groups with few comparisons.
    Where a bucket still holds several groups, its texts are compared across groups, in blocks of a bounded
    size, and only the links that join groups leave a task.
    """
    rows = documents.select(row_key(id_column, text_column).alias("row_key"), F.xxhash64(text_column).alias("node"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = settled(rows.select("row_key", "node", "id", _bands("text").alias("bands")))
    members = settled(signed.groupBy("node").agg(F.any_value("bands").alias("bands")).select("node", F.explode("bands").alias("bucket")))
    pivots = members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot <> last").drop("last")
    members = settled(members.join(pivots, "bucket"))
    wanted = members.select("node").distinct()
    carriers = settled(signed.select("row_key", "node", "id").groupBy("node").agg(F.min("row_key").alias("row_key")).join(wanted, "node"))
    bags = settled(rows.select("row_key", "text").join(carriers, "row_key").dropDuplicates(["node"]).select("node", _bag("text").alias("bag")))

    def linked(pairs: DataFrame) -> DataFrame:
        left = bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a"))
        right = bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b"))
        return settled(pairs.join(left, "a").join(right, "b").where(_overlap("bag_a", "bag_b") >= SIMILARITY).select("a", "b"))

    first = linked(members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct())
    placed = members.join(components(first).withColumnRenamed("id", "node"), "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("group"))
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("low <> high")
    dealt = placed.join(mixed.select("bucket", "blocks"), "bucket").join(bags, "node").withColumn("block", F.pmod("node", "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "group", "bag")
    second = settled(dealt.groupBy("bucket", "low", "high").applyInPandas(_across_groups, "a long, b long"))
    groups = components(first.unionByName(second)).withColumnRenamed("id", "node")

    placed = signed.select("row_key", "node", "id", (F.size("bands") > 0).alias("worded"))
    placed = placed.join(groups, "node", "left").withColumn("group", F.when(F.col("worded"), F.coalesce("component", "node")).otherwise(F.col("row_key")))
    smallest = placed.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("smallest"))
    return placed.join(smallest, "group").select(
        "row_key", "id", F.col("smallest.id").alias("component_id"), (F.col("row_key") == F.col("smallest.row_key")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one of each group of near-duplicates, that of the smallest id; columns as given."""
    kept = near_duplicates(documents, id_column, text_column).where("kept").select(F.col("row_key").alias("_row_key")).distinct()
    keyed = documents.withColumn("_row_key", row_key(id_column, text_column))
    return keyed.join(kept, "_row_key").dropDuplicates(["_row_key"]).drop("_row_key")
