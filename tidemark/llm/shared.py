"""Helpers of the corpus jobs: the shared folder, stable hashes and connected components."""

from __future__ import annotations

import ctypes
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors reach; a new local one only where none is set."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def settled(frame: DataFrame) -> DataFrame:
    """The frame's rows written to the shared folder, so that later steps don't compute them again."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def unused(frame: DataFrame, name: str) -> str:
    """A column name that the frame doesn't have, made from `name`."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


_kept: dict[tuple, Any] = {}


def kept(key: tuple, make: Callable[[], Any]) -> Any:
    """What `make` returned for this key in an earlier task of this Python process, or returns now.

    A process keeps one such thing, since it outlives the job and its executor would be short of the memory.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


#: The C library's function that returns freed memory to the system, where there is one.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Returns memory that Arrow and the C library hold for later use; this process outlives the job."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def texts_of(batch: pa.Array, keep: bool = False) -> Iterator[str | None]:
    """The batch's texts one by one.

    Memory that earlier jobs and batches left in this Python process is given back first, with what `kept` holds
    unless `keep` is set, and again after the last text.
    """
    if not keep:
        _kept.clear()
    give_back()

    def texts() -> Iterator[str | None]:
        for x in batch:
            yield x.as_py()
        give_back()

    return texts()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit integers; the same on every machine."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def local_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0..n-1 joined by the edges (a, b): the smallest node each one reaches.

    `roots` carries the result of earlier edges on.
    """
    roots = np.arange(n) if roots is None else roots
    while True:
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, roots[a], low)
        np.minimum.at(new, roots[b], low)
        while (hop := new[new]).tobytes() != new.tobytes():
            new = hop
        if (new == roots).all():
            return roots
        roots = new


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in `edges` (columns a, b): the smallest id its links reach.

    Alternates large-star and small-star steps: every step is a grouped minimum and a join, so no
    component is gathered in one task, and the number of steps grows with the logarithm of its length.
    """
    edges = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            ).groupBy("id").agg(F.min("component").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settled(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
