"""Merging keyed changes into a table, and versioned table folders.

``merge_changes`` is the DataFrame form of ``MERGE INTO ... WHEN MATCHED
UPDATE / DELETE WHEN NOT MATCHED INSERT``: the current rows take the lowest
order, every change competes by its order, and the last row per key wins
unless it is a delete.  ``merge_into_folder`` writes the result as the next
version of a table folder, so readers always see a complete version, a rerun
with the same changes produces the same table, and no file is ever replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_changes(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Apply ``changes`` (ordered by ``order``) to ``current`` by key.

    ``order`` columns must exist in ``changes``; current rows are ranked
    before every change.  The per-key maximum is a partial aggregate, so a
    key with many changes does not overload one task.
    """
    change_rows = changes.select(*keys, F.struct(F.lit(1).alias("_src"), *[F.col(c) for c in order]).alias("_seq"),
                                 is_delete.alias("_del"), *payload)
    base = current.select(*keys, F.struct(F.lit(0).alias("_src"),
                                          *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in order])
                          .alias("_seq"), F.lit(False).alias("_del"), *payload)
    both = base.unionByName(change_rows)
    last = both.groupBy(*keys).agg(F.max(F.struct("_seq", "_del", *payload)).alias("_l"))
    return last.filter(~F.col("_l._del")).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in payload])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, target: str) -> int | None:
    """The highest committed version number of a table folder, if any."""
    p, fs = _fs(spark, target)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            n = int(name.split("=", 1)[1])
            best = n if best is None or n > best else best
    return best


def read_version(spark: SparkSession, target: str, version: int | None = None) -> DataFrame | None:
    """Read one committed version (the latest by default) of a table folder."""
    version = latest_version(spark, target) if version is None else version
    if version is None:
        return None
    return spark.read.parquet(f"{target}/version={version}")


def merge_into_folder(
    spark: SparkSession,
    target: str,
    seed: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    is_delete: Column,
) -> int:
    """Merge ``changes`` into the latest version of ``target`` and commit the next.

    The first run starts from ``seed``.  Returns the committed version number.
    """
    current = read_version(spark, target)
    current = seed.select(*keys, *payload) if current is None else current
    return write_version(spark, target, merge_changes(current, changes, keys, order, payload, is_delete))


def write_version(spark: SparkSession, target: str, rows: DataFrame) -> int:
    """Commit ``rows`` as the next version of ``target``, in place of all its present rows; return its number."""
    nxt = _highest_folder(spark, target) + 1
    rows.write.mode("errorifexists").parquet(f"{target}/version={nxt}")
    return nxt


def _highest_folder(spark: SparkSession, target: str) -> int:
    """The highest version number used so far, committed or not (0 if none).

    A new version never reuses the folder of an attempt that failed, so no
    existing file is ever replaced or removed.
    """
    p, fs = _fs(spark, target)
    if not fs.exists(p):
        return 0
    numbers = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
               if st.getPath().getName().startswith("version=")]
    return max(numbers, default=0)
