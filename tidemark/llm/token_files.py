"""Token ids in files that give any token without decoding what stands before it."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tokenizing import encoder

#: Bits for which one entry of the rank directory counts the set bits before them.
RANK = 512


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids.

    Level 0 has the low byte of every id, and a bitmap of the ids that continue on level 1 with their next byte, and
    so on. The place on the next level is the number of set bits before, which a directory gives for every
    512th bit. Layout, little-endian: the number of levels (1 byte); for each level its entries (8 bytes),
    their bytes, the bitmap, and the directory of 4-byte counts.
    """
    rest, levels = ids.astype(np.uint32), []
    while len(rest):
        goes_on = rest > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        before = np.concatenate([[0], np.cumsum(goes_on, dtype=np.uint32)])[: len(rest) : RANK].astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes() + bits.tobytes() + before.tobytes())
        rest = rest[goes_on] >> np.uint32(8)
    return bytes([len(levels)]) + b"".join(levels)


def _levels(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    at = 1
    for _ in range(data[0]):
        (n,) = struct.unpack_from("<Q", data, at)
        bitmap, directory = -(-n // 8), -(-n // RANK)
        yield (
            np.frombuffer(data, np.uint8, n, at + 8),
            np.frombuffer(data, np.uint8, bitmap, at + 8 + n),
            np.frombuffer(data, "<u4", directory, at + 8 + n + bitmap),
        )
        at += 8 + n + bitmap + 4 * directory


def token_at(data: bytes, place: int) -> int:
    """One id, from a byte, a bit and a count on each of its levels."""
    value = 0
    for shift, (low, bits, before) in enumerate(_levels(data)):
        value |= int(low[place]) << (8 * shift)
        if not bits[place // 8] >> (place % 8) & 1:
            break
        start = place // RANK * RANK
        inside = np.unpackbits(bits[start // 8 : place // 8 + 1], bitorder="little")[: place - start]
        place = int(before[place // RANK]) + int(inside.sum())
    return value


def unpack_ids(data: bytes) -> np.ndarray:
    """All ids."""
    levels = list(_levels(data))
    rest = np.zeros(0, np.uint32)
    for low, bits, _ in reversed(levels):
        value = low.astype(np.uint32)
        goes_on = np.unpackbits(bits, count=len(low), bitorder="little").view(bool)
        value[goes_on] |= rest << np.uint32(8)
        rest = value
    return rest


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes the ids of every document, `end_id` after each, to Parquet files in ascending order of `id_column`.

    Columns: the id, shard and first (its number among the file's ids), n_tokens, and codes, which `token_at` and
    `unpack_ids` read. Files follow each other by shard. Null ids come first; rows of equal id are ordered by a
    hash of their text and may lie in two files. Null and empty texts hold the end id only.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    order = ["id", F.xxhash64("text"), F.rand(1)]
    schema = T.StructType([T.StructField(id_column, rows.schema["id"].dataType), *(T.StructField(x, T.LongType()) for x in ("shard", "first", "n_tokens")), T.StructField("codes", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.append(x, np.uint32(end_id)) for x in encoder(tokenizer).encode(part.column("text").to_pylist())]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = first + np.cumsum(sizes) - sizes
                first += int(sizes.sum())
                columns = [part.column("id"), pa.array([shard] * len(ids), pa.int64()), pa.array(starts), pa.array(sizes), pa.array(map(pack_ids, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows.repartitionByRange(*order).sortWithinPartitions("id", F.xxhash64("text")).mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents with start, the number of ids of all documents before, n_tokens and codes."""
    table = spark.read.parquet(path)
    sizes = table.groupBy("shard").agg(F.sum("n_tokens").alias("size")).orderBy("shard").collect()  # a row for each file
    ends = np.cumsum([r["size"] for r in sizes]).tolist()
    starts = spark.createDataFrame([(r["shard"], end - r["size"]) for r, end in zip(sizes, ends, strict=True)], "shard long, before long")
    return table.join(F.broadcast(starts), "shard").withColumn("start", F.col("before") + F.col("first")).drop("shard", "before", "first")


@F.arrow_udf(T.LongType())
def ids_crc32(codes: pa.Array) -> pa.Array:
    """The checksum of the ids as little-endian unsigned 32-bit integers."""
    return pa.array([crc32(unpack_ids(x.as_py()).astype("<u4")) for x in codes], pa.int64())
