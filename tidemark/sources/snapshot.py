"""Table snapshots: reading a table export and turning it into inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel range slices over JDBC.

    The slices are separate queries and together are not one consistent
    read; note the log position before reading and replay the log from there,
    so keyed results converge.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=partitions, properties=props)


def snapshot_changelog(snapshot: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every distinct row of a table export as an insert ordered before the log.

    ``seq_major`` -1 and ``seq_minor`` 0 sort before every log position.
    Identical repeated rows (overlapping range reads) count once.
    """
    cols = list(columns) if columns else snapshot.columns
    rows = snapshot.select(*cols).distinct()
    return rows.select(F.lit("+I").alias("op"), *cols,
                       F.lit(-1).cast("bigint").alias("seq_major"), F.lit(0).cast("bigint").alias("seq_minor"))
