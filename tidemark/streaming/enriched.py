"""Current orders with their user's name and mobile, kept up to date while both tables change.

Each micro-batch adds the orders and users that it changed to two logs, joins what is new in either with the other, and
writes the joined orders under its batch id.  So a renamed user updates all its orders, and an
order that came before its user finds it later.  See ``table_log`` for the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import changelog
from tidemark.streaming.sinks import last_batch, latest_per_key, write_batch, write_once
from tidemark.streaming.table_log import last_changes, log_output, read_batches

COLUMNS = ["user_id", "amount", "status", "user_found", "user_name", "mobile"]


def _joined(spark: SparkSession, root: str, batch_id: int, full_every: int) -> DataFrame:
    """The orders that the batch changed, or whose user it changed, with their users; deleted ones are not live."""
    first = batch_id - batch_id % full_every
    users, orders = (last_changes(read_batches(spark, root, name, first, batch_id), name, "batch_id") for name in ("users", "orders"))
    users = users.select("user_id", F.col("op").isin(*changelog.LIVE_OPS).alias("user_found"), "username", "mobile", F.col("batch_id").alias("user_batch"))
    found = F.coalesce("user_found", F.lit(False))
    both = orders.join(users, "user_id", "left").filter((F.col("batch_id") == batch_id) | (F.col("user_batch") == batch_id))
    return both.select(
        "order_id", F.col("op").isin(*changelog.LIVE_OPS).alias("live"), "user_id", "amount", "status", found.alias("user_found"),
        F.when(found, F.col("username")).alias("user_name"), F.when(found, F.col("mobile")).alias("mobile"))


def start_enriched_orders(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, full_every: int = 50) -> StreamingQuery:
    """Keep the joined table; copies, and older changes that arrive late, change nothing.

    ``full_every`` must stay the same across restarts.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, batch_id, root, [log_output(spark, root, name, batch_id, full_every) for name in ("users", "orders")])
        write_once(_joined(spark, root, batch_id, full_every), f"{root}/enriched/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_enriched_orders(spark: SparkSession, root: str, full_every: int = 50) -> DataFrame:
    """The joined table as of the last batch."""
    last = last_batch(spark, f"{root}/enriched")
    rows = read_batches(spark, root, "enriched", last - last % full_every, last)
    return latest_per_key(rows, ["order_id"], ["batch_id"], ["live", *COLUMNS]).filter("live").drop("live")
