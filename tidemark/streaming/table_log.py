"""Logs of a table's newest changes, for continuous jobs that need what a change replaces or belongs to.

Each micro-batch appends the last change of every key that it holds.  Every ``full_every``-th batch writes the log whole, and
readers start from the last such batch: what a batch reads is bounded by the table and a few batches, not by the age of the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changelog
from tidemark.plans import canal_views as cv
from tidemark.streaming.sinks import TableOutput, read_table

#: Key, payload and source of each log.
LOGS: dict[str, tuple[str, list[str], Callable[[DataFrame], DataFrame]]] = {
    "users": ("user_id", ["username", "mobile"], cv.user_states),
    "orders": ("order_id", ["user_id", "amount", "status"], cv.last_order_changes),
}


def read_batches(spark: SparkSession, root: str, name: str, first: int, last: int) -> DataFrame:
    return read_table(spark, root, name, keep_batch_id=True).filter(F.col("batch_id").between(first, last))


def last_changes(rows: DataFrame, name: str, *more: str) -> DataFrame:
    key, payload, _ = LOGS[name]
    return changelog.latest_by_key(rows, [key], cv.LOG_ORDER, [*payload, *more], keep_deleted=True, keep_order=True)


def log_output(spark: SparkSession, root: str, name: str, batch_id: int, full_every: int) -> TableOutput:
    """What a batch appends to the log ``name``."""
    def changes(batch: DataFrame) -> DataFrame:
        key, payload, source = LOGS[name]
        new = source(batch).select(key, *cv.LOG_ORDER, "op", *payload)
        if batch_id == 0 or batch_id % full_every:
            return new
        earlier = read_batches(spark, root, name, batch_id - full_every, batch_id - 1)
        return last_changes(new.unionByName(earlier.drop("batch_id")), name)

    return TableOutput(name, changes)
