"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

from itertools import batched, chain
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import settled, texts_of
from tidemark.llm.tokenizing import encoder

#: Pieces of text whose ids a task keeps.
PIECES = 1_000_000
#: Columns that pieces and packing add; those of the documents with such names are left out.
ADDED = ("piece", "start", "length", "ids_crc32", "sequence_id", "offset", "_piece", "_row", "_group")
#: Pieces packed together in one task. Each group may leave one sequence partly filled.
GROUP = 8000


def pieces(documents: DataFrame, tokenizer: str, end_id: int, length: int = 1024, text_column: str = "text") -> DataFrame:
    """The documents' token sequences cut to at most `length`: adds piece, start, length and ids_crc32 to each row.

    The text column is left out, and so are columns with the name of one that packing adds. Every document ends with `end_id`, so that an empty or null text has one token.
    Of a longer document, the first piece takes what is over and the others are full.
    """

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        parts = map(list, batched(texts_of(texts, keep=True), 250))  # bounds the memory for ids
        for ids in chain.from_iterable(encoder(tokenizer, PIECES).encode(part) for part in parts):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            first = len(ids) % length or length
            edges = [0, *range(first, len(ids) + 1, length)]
            out.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": crc32(ids[a:b])} for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return pa.array(out, pa.list_(kind))

    others = [c for c in documents.columns if c != text_column and c.lower() not in ADDED]
    return documents.select(*others, F.explode(cut(text_column)).alias("_piece")).select(*others, "_piece.*")


def best_fit(sizes: np.ndarray, room: int, documents: int, attention: float) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each item, largest first.

    A bin has room for tokens, for a number of documents and for attention cost, the sum of squared sizes. Of the
    bins with room in every respect, an item takes the one in which the rest is shortest as a vector, each part
    being measured against its capacity.
    """
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    capacity = np.array([room, documents, attention], float)
    rest, numbers, opened = np.zeros((len(sizes), 3)), np.zeros(len(sizes), np.int64), 0
    live, least = 0, int(sizes.min()) if len(sizes) else 0
    for i in order.tolist():
        need = np.array([sizes[i], 1, float(sizes[i]) ** 2])
        after = rest[:live] - need
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            share = after[fits] / capacity
            at = int(fits[np.einsum("ij,ij->i", share, share).argmin()])
        else:
            at, live = live, live + 1
            rest[at], numbers[at] = capacity, opened
            opened += 1
        bins[i], offsets[i] = numbers[at], room - rest[at, 0]
        rest[at] -= need
        if rest[at, 0] < least or rest[at, 1] < 1 or rest[at, 2] < least**2:  # nothing more can go in
            live -= 1
            rest[at], numbers[at] = rest[live], numbers[live]
    return bins, offsets


def pack(parts: DataFrame, length: int = 1024, documents: int | None = None, attention: float | None = None) -> DataFrame:
    """The pieces with the sequence that holds each, sequence_id, and its offset there.

    `documents` and `attention` bound the documents in a sequence and the sum of their squared lengths; by
    default neither binds before the tokens do. A piece longer than a capacity is an error. Full pieces are
    sequences of their own. The others are dealt at random into groups of about `GROUP`, each packed in one
    task, so a common id or length burdens no single task, and a group wastes at most the end of a sequence or so.
    """
    documents, attention = documents or length, attention or float(length) ** 2
    numbered = settled(parts).withColumn("_row", F.monotonically_increasing_id())
    short = numbered.where(F.col("length") < length)
    groups = max(1, ceil(short.count() / GROUP))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["length"].to_numpy()
        if len(sizes) and (sizes.max() > length or float(sizes.max()) ** 2 > attention):
            raise ValueError("a piece is larger than a sequence may be")
        bins, offsets = best_fit(sizes, length, documents, attention)
        return pd.DataFrame({"_row": group["_row"], "sequence_id": 2 * (bins * groups + group["_group"].to_numpy()) + 1, "offset": offsets})

    dealt = short.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
    placed = dealt.groupBy("_group").applyInPandas(place, "_row long, sequence_id long, offset long")
    full = numbered.where(F.col("length") >= length).withColumns({"sequence_id": 2 * F.col("_row"), "offset": F.lit(0).cast("long")})
    return short.join(placed, "_row").select(full.columns).unionByName(full).drop("_row")
