"""Near-duplicate vectors, found by counting collisions of one-dimensional projections."""

from __future__ import annotations

from math import acos, ceil, erf, log, log2, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import components, local_roots, settled

#: Vectors that are compared with each other in one task, at most twice as many.
BLOCK = 2048
#: Projections counted for each pair, and the window around the query's, in standard deviations of a linked pair's.
PROJECTIONS, WINDOW = 32, 2.5
#: The chance of missing a pair that lies just at the threshold, for each of the two steps.
MISS = 1e-4


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def least_collisions(chance: float, miss: float = MISS) -> int:
    """The count of colliding projections that a linked pair reaches but for a chance of `miss`."""
    below, k, term = 0.0, 0, (1 - chance) ** PROJECTIONS
    while below + term < miss:
        below += term
        k += 1
        term *= (PROJECTIONS - k + 1) / k * chance / (1 - chance)
    return k


def linked_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, threshold: float = 0.93) -> DataFrame:
    """Per vector: the number of other vectors linked with it directly, and the smallest id that links reach.

    Two vectors are linked if their labels are equal and their cosine is at least `threshold`. Returns
    `id_column`, n_links, component_id and kept (the vector is its component's smallest), one row for each row
    given. Vectors that are null or zero or hold a null or non-finite component, and those without a label,
    link with nothing. Only vectors of equal length are compared.

    Equal vectors are compared once. The others are dealt into cells by the signs of some projections, in as many
    tables as the chance of missing a pair asks for. In a cell, every vector opens a window around its value
    in each of 32 projections; pairs that share enough windows are verified by their exact cosine. A pair
    counts in the first table that puts it in one cell. Cells of over `BLOCK` vectors are compared block by block.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("label").isNotNull() & _usable(F.col("vector")), F.xxhash64("label", F.size("vector"), "vector")))
    known = rows.where("key is not null").groupBy("key", "label", "vector", "id").agg(F.count("*"))
    classes = settled(known.groupBy("key", "label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    count = max(1, classes.count())
    bits = max(0, ceil(log2(count / (2 * BLOCK))))
    same_side = 1 - acos(min(1.0, threshold)) / pi
    tables = 1 if bits == 0 else ceil(log(MISS) / log(1 - same_side**bits))
    collide = erf(WINDOW / sqrt(2))
    least = least_collisions(collide)

    @F.arrow_udf("array<int>")
    def cells(found: pa.Array) -> pa.Array:
        out = []
        for vector in found.to_pylist():
            axes = np.random.default_rng(len(vector)).standard_normal((tables * bits, len(vector)))
            sides = (axes @ np.array(vector) > 0).reshape(tables, bits)
            out.append(sides @ (1 << np.arange(bits)))
        return pa.array(out, pa.list_(pa.int32()))

    placed = settled(classes.select("key", "copies", F.col("vector"), F.xxhash64("label", F.size("vector")).alias("label"), cells("vector").alias("cells")))
    dealt = placed.select("*", F.posexplode("cells").alias("table", "cell"))
    sizes = dealt.groupBy("label", "table", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = dealt.join(sizes.where("blocks > 1"), ["label", "table", "cell"], "left")
    dealt = dealt.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod("key", "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        unit = np.stack(group["vector"].to_numpy())
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        size = unit.shape[1]
        axes = np.random.default_rng(size + 1_000_003).standard_normal((size, PROJECTIONS))
        width = WINDOW * sqrt(2 - 2 * threshold)
        values = (unit @ axes).astype(np.float32)
        seen, table, block = np.stack(group["cells"].to_numpy()), int(group["table"][0]), group["block"].to_numpy()
        within = group["low"][0] == group["high"][0]
        copies, n = group["copies"].to_numpy(), len(group)
        links, roots = np.zeros(n, np.int64), np.arange(n)
        for at in range(0, n, 256):
            hits = np.zeros((min(256, n - at), n - at), np.uint8)
            for k in range(PROJECTIONS):
                hits += np.abs(values[at : at + 256, None, k] - values[None, at:, k]) <= width
            a, b = np.nonzero(hits >= least)
            a, b = a + at, b + at
            fit = (a < b) if within else (a < b) & (block[a] != block[b])
            a, b = a[fit], b[fit]
            for part in range(0, len(a), 100_000):
                x, y = a[part : part + 100_000], b[part : part + 100_000]
                linked = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
                x, y = x[linked], y[linked]
                roots = local_roots(n, x, y, roots)
                new = ~(seen[x, :table] == seen[y, :table]).any(axis=1)
                np.add.at(links, x[new], copies[y[new]])
                np.add.at(links, y[new], copies[x[new]])
        some = (links > 0) | (roots != np.arange(n))
        keys = group["key"].to_numpy()
        return pd.DataFrame({"a": keys[some], "b": keys[roots[some]], "links": links[some]})

    found = settled(
        dealt.select("key", "copies", "vector", "cells", "table", "block", "low", "high", "label", "cell")
        .groupBy("label", "table", "cell", "low", "high")
        .applyInPandas(compare, "a long, b long, links long")
    )
    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    groups = classes.select("key", "first", "copies").join(components(found).withColumnRenamed("id", "key"), "key", "left")
    groups = groups.withColumn("component", F.coalesce("component", "key")).join(links, "key", "left")
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(smallest, "component").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("id", "key").join(groups, "key", "left")
    return out.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )
