"""Orders that stay unpaid for too long, reported also when no further change to them arrives.

A batch writes the waits that it began, continued or ended, and the newest time it has seen.  Whether an open wait is
overdue depends on that clock alone, so readers see it as soon as any other order moves the clock on.  Every
``full_every``-th batch repeats all open waits, so that the next ones find them without reading the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import epoch_ms_to_timestamp
from tidemark.operators.changelog import LIVE_OPS
from tidemark.plans import canal_views as cv
from tidemark.streaming.sinks import TableOutput, latest_per_key, read_table, write_batch

#: A wait is known by its order and the place of its first change; times are epoch milliseconds.
WAIT_ID = ["order_id", "src_partition", "src_offset"]
WAITS = "order_id bigint, src_partition int, src_offset bigint, user_id bigint, amount decimal(12,2), since bigint, ended bigint, open boolean, batch_id int"


def _open_waits(spark: SparkSession, root: str, batch_id: int, full_every: int) -> DataFrame:
    """The waits that were open before a batch."""
    last = batch_id - 1
    log = read_table(spark, root, "waits", WAITS, keep_batch_id=True).filter(F.col("batch_id").between(last - last % full_every, last))
    return latest_per_key(log, WAIT_ID, ["batch_id"], ["user_id", "amount", "since", "open"]).filter("open")


def _waits(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """The waits that new changes touch, and those of ``earlier``, which go on until a change ends them."""
    order = Window.partitionBy("order_id").orderBy(*cv.LOG_ORDER)
    element = F.struct(*cv.LOG_ORDER[:3])
    old_image = (F.lead(element).over(order) == element) & (F.lead("step").over(order) > F.col("step"))  # of an update that keeps the order's id
    begins = F.struct("src_partition", "src_offset", F.col("time").alias("since"))
    changes = changes.withColumn("_old", F.coalesce(old_image, F.lit(False))).filter("not _old").drop("_old").withColumn("begins", begins)
    before_all = [F.lit(-1).cast(kind).alias(c) for c, kind in zip(cv.LOG_ORDER, ("int", "bigint", "int", "int"), strict=True)]
    begins = F.struct("src_partition", "src_offset", "since").alias("begins")
    earlier = earlier.select("order_id", *before_all, F.lit(True).alias("waits"), "user_id", "amount", F.col("since").alias("time"), begins)
    rows = changes.unionByName(earlier)
    first = F.col("waits") & ~F.coalesce(F.lag("waits").over(order), F.lit(False))
    rows = rows.select(
        "*", first.alias("first"), F.lead("waits").over(order).alias("goes_on"), F.lead("time").over(order).alias("ended"))
    rows = rows.withColumn("wait", F.last(F.when(F.col("first"), F.col("begins")), ignorenulls=True).over(order))
    return rows.filter("waits and not coalesce(goes_on, false)").select(
        "order_id", "wait.src_partition", "wait.src_offset", "user_id", "amount", "wait.since", "ended", F.col("goes_on").isNull().alias("open"))


def start_order_waits(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, status: str = "CREATED",
                      full_every: int = 50) -> StreamingQuery:
    """Follow how long orders stay in ``status``.

    The stream must hold each record once and keep the offset order of each partition across batches.
    ``full_every`` must stay the same across restarts.
    """
    rows = cv.timed_order_changes(stream)
    waits = F.coalesce(F.col("op").isin(*LIVE_OPS) & (F.col("status") == status), F.lit(False))
    rows = rows.select("order_id", *cv.LOG_ORDER, waits.alias("waits"), "user_id", "amount", "time")

    def follow(batch: DataFrame, batch_id: int) -> None:
        def touched(changes: DataFrame) -> DataFrame:
            earlier = _open_waits(changes.sparkSession, root, batch_id, full_every)
            if batch_id % full_every:
                earlier = earlier.join(changes.select("order_id"), "order_id", "left_semi")
            return _waits(changes, earlier)

        clock = TableOutput("clock", lambda changes: changes.agg(F.max("time").alias("latest")))
        write_batch(batch, batch_id, root, [TableOutput("waits", touched), clock], input_distinct=True)

    writer = rows.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_overdue_orders(spark: SparkSession, root: str, limit_ms: int = 24 * 3_600_000) -> DataFrame:
    """Waits longer than ``limit_ms``; open ones are counted until the newest time seen and have no end."""
    log = read_table(spark, root, "waits", WAITS, keep_batch_id=True)
    clock = read_table(spark, root, "clock", "latest bigint").agg(F.max("latest")).first()[0]
    waits = latest_per_key(log, WAIT_ID, ["batch_id"], ["user_id", "amount", "since", "ended"])
    return waits.filter(F.coalesce("ended", F.lit(clock).cast("bigint")) - F.col("since") > limit_ms).select(
        *WAIT_ID, "user_id", "amount", epoch_ms_to_timestamp(F.col("since")).alias("waiting_since"), epoch_ms_to_timestamp(F.col("ended")).alias("ended_at"))
