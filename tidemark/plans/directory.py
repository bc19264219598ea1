"""One table of the users of several databases, loaded by column position."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changelog import align_by_position
from tidemark.operators.merge import read_version, write_version

USER_DIRECTORY = T.StructType([
    T.StructField("source_db", T.StringType()),
    T.StructField("user_id", T.LongType()),
    *[T.StructField(name, T.StringType()) for name in ("user_name", "mobile", "password", "create_time")],
])


def load_user_directory(spark: SparkSession, target: str, users: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the table folder ``target`` by the users of each database, and return what it then holds.

    ``users`` maps a database's name to its users, whose columns are matched with those of
    ``USER_DIRECTORY`` after source_db by position, whatever their names.  A source with another number of columns, or with
    a type that does not fit, is refused before anything is written, so the target stays as it was.  An
    id that two databases have gives two rows.
    """
    declared = T.StructType(USER_DIRECTORY.fields[1:])
    rows = None
    for database, table in users.items():
        try:
            aligned = align_by_position(table, declared).select(F.lit(database).alias("source_db"), "*")
        except ValueError as error:
            raise ValueError(f"users of {database}: {error}") from None
        rows = aligned if rows is None else rows.unionByName(aligned)
    if rows is None:
        rows = spark.createDataFrame([], USER_DIRECTORY)
    return read_version(spark, target, write_version(spark, target, rows))
