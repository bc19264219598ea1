"""Continuous CDC jobs.

Every job takes any stream of topic records, from a capture (``open_stream``) or a
live topic (``sources.topics.read_kafka``), and applies the same operators as the
batch jobs.  Where copies of a record would count twice, they are removed with a
checkpointed ``dropDuplicates`` on the record identity (``once``).  Stateless jobs write each micro-batch with the
idempotent sinks of ``streaming.sinks``; keyed jobs keep their per-key state
in Spark's state store (use the RocksDB provider at scale) and write the
changed keys of every batch to an upsert log, which ``read_*`` compacts.

All ``start_*`` functions return the running ``StreamingQuery``.  With the
default ``availableNow`` trigger a job processes what is there and stops;
started again on the same checkpoint it resumes after the last committed
batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import epoch_ms_to_timestamp, utc_date
from tidemark.operators import canal
from tidemark.operators.changelog import LIVE_OPS
from tidemark.plans import canal_views as cv, debezium_views as dv, history_views as hv
from tidemark.sources.topics import FILES_PER_BATCH, RECORD_ID, read_capture_stream, records_already_distinct
from tidemark.streaming.sinks import (
    TableOutput, TopicOutput, batch_writer, last_batch, latest_per_key, read_table, read_topic,
    with_position, write_batch, write_once,
)
from tidemark.streaming.table_log import log_output, read_batches

LOG_ORDER = ["src_partition", "src_offset", "row_index", "step"]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def once(stream: DataFrame) -> DataFrame:
    """The stream with each record once across all batches.

    Every record identity stays in the de-duplication state, so a copy is
    dropped however late it arrives and no distinct record is ever lost; the
    state grows with the topic.
    """
    return stream.dropDuplicates(RECORD_ID)


def open_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A topic capture as a stream, each record once across all batches."""
    return once(read_capture_stream(spark, path, max_files_per_trigger))


def start_tables(stream: DataFrame, outputs: Sequence[TableOutput], root: str, checkpoint: str,
                 trigger: dict | None = None, name: str | None = None, input_distinct: bool = True, strict: bool = False) -> StreamingQuery:
    """Run a stateless job: every batch's outputs are written under ``root``.

    ``input_distinct`` says the stream holds each record once, as
    ``open_stream`` ensures; pass False for a stream that may carry copies.
    With ``strict``, the job ends with an error at a record that it can't decode.
    """
    writer = stream.writeStream.foreachBatch(batch_writer(root, outputs, input_distinct, strict)) \
        .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


# ---- stateless jobs -------------------------------------------------------

#: Names and types of the place that a record of an output topic came from (see ``sinks.with_position``).
CANAL_POSITION = "src_partition int, src_offset bigint, row_index int, step int"
RECORD_POSITION = "src_partition int, src_offset bigint"
MEMBER_POSITION = "origin string, src_partition int, src_offset bigint, step int"
UPSERT_TOPIC, HISTORY_TOPIC = "mysql_binlog", "dwd_binlog"


def canal_changelog_outputs() -> list[TableOutput]:
    """Changelog rows and quarantined records of every Canal message."""
    return [TableOutput("changelog", cv.changelog_rows, LOG_ORDER), TableOutput("quarantine", cv.quarantined)]


def canal_inserts_outputs() -> list[TableOutput]:
    return [
        TableOutput("inserts", cv.inserts, ["src_partition", "src_offset", "row_index"]),
        TableOutput("quarantine", cv.quarantined),
    ]


def canal_upsert_outputs() -> list[TableOutput]:
    """The user table as a keyed upsert topic, and the quarantine."""
    return [
        TopicOutput("records", cv.to_upsert, LOG_ORDER, topic=UPSERT_TOPIC),
        TableOutput("quarantine", cv.quarantined),
    ]


def canal_history_outputs() -> list[TableOutput]:
    """The user table's changes as a history topic, all of one user in one partition, and the quarantine."""
    return [
        TopicOutput("records", lambda batch: cv.to_history(batch, with_key=True), LOG_ORDER, topic=HISTORY_TOPIC, route="user_id"),
        TableOutput("quarantine", cv.quarantined),
    ]


def canal_event_outputs() -> list[TableOutput]:
    """Debezium-style events in a folder named after their table, and the quarantine."""
    return [
        TableOutput(".".join(cv.USERS), cv.to_debezium_events, ["src_partition", "src_offset", "row_index"]),
        TableOutput("quarantine", cv.quarantined),
    ]


def canal_split_outputs() -> list[TableOutput]:
    """One keyed upsert topic per Canal table, named ``<database>.<table>``, and the quarantine."""
    return [
        TopicOutput("records", cv.to_table_upserts, LOG_ORDER, topic=F.concat_ws(".", "database", "table_name")),
        TableOutput("quarantine", cv.quarantined),
    ]


def history_inserts_outputs() -> list[TableOutput]:
    return [
        TableOutput("inserts", hv.inserts, ["src_partition", "src_offset"]),
        TableOutput("quarantine", hv.quarantined),
    ]


def history_upsert_outputs() -> list[TableOutput]:
    """The history topic as a keyed upsert topic; for whole captures, since a ``-U`` looks at the next record."""
    return [
        TopicOutput("records", hv.to_upsert, ["src_partition", "src_offset"], topic=UPSERT_TOPIC),
        TableOutput("quarantine", hv.quarantined),
    ]


CHANGE_LOG = "source string, data string, op string, src_partition int, src_offset bigint, step int"


def database_log_outputs(databases: Sequence[str] = ("crm", "billing")) -> list[TableOutput]:
    """The change log as JSON lines, and the quarantine."""
    return [
        TableOutput("log", lambda b: dv.change_log(b, databases), ["src_partition", "src_offset", "step"], "json"),
        TableOutput("quarantine", dv.quarantined),
    ]


def member_upsert_outputs() -> tuple[TableOutput, list[TableOutput]]:
    """The member table as an upsert topic: what the export writes as the first batch, and the log afterwards."""
    def spread(rows: DataFrame) -> DataFrame:
        return rows.withColumn("row_key", F.col("key"))  # export rows have no place in the log to be ordered by

    order = ["origin", "src_partition", "src_offset", "step", "row_key"]
    first = TopicOutput("records", lambda export: spread(dv.export_upserts(export)), order, topic=UPSERT_TOPIC)
    log = TopicOutput("records", lambda batch: spread(dv.log_upserts(batch)), order, topic=UPSERT_TOPIC, earlier=1)
    return first, [log, TableOutput("quarantine", dv.quarantined)]


def read_output(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
                schema: str | None = None, format: str = "parquet") -> DataFrame:
    """Rows a job has written to one of its tables (without the batch id)."""
    df = read_table(spark, root, name, schema, format=format)
    return df.select(*columns) if columns else df


def read_records(spark: SparkSession, root: str, position: str, name: str = "records") -> DataFrame:
    """Records a job has written to a topic: key, value, topic, partition, offset and the place they came from."""
    records = with_position(read_topic(spark, root, name), position)
    return records.withColumns({"key": F.col("key").cast("string"), "value": F.col("value").cast("string")}) \
        .drop("headers", "timestamp", "timestampType")


# ---- keyed and windowed jobs ----------------------------------------------

def start_latest_users(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the current user table across batches and restarts.

    The state holds the last change of every key ever seen, deletes
    included, so an older change arriving later never overwrites a newer one
    or revives a deleted key.  Every batch writes its changed keys (upserts
    and deletes) to the ``updates`` log.
    """
    states = cv.user_states(stream)  # copies change no maximum
    outputs = [TableOutput("updates", lambda b: b)]
    writer = states.writeStream.outputMode("update").foreachBatch(batch_writer(root, outputs, input_distinct=True)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_latest_users(spark: SparkSession, root: str) -> DataFrame:
    """The user table kept by ``start_latest_users``."""
    updates = read_table(spark, root, "updates")
    last = latest_per_key(updates, ["user_id"], LOG_ORDER, ["op", *cv.USER_FIELDS])
    live = last.filter(F.col("op").isin("+I", "+U"))
    return live.select("user_id", F.col("username").alias("user_name"), "mobile", "password", "create_time")


def _status_changes(spark: SparkSession, root: str, batch_id: int, full_every: int) -> DataFrame:
    """What the orders of a batch add to their status, and what they take back from the one before."""
    new = read_batches(spark, root, "orders", batch_id, batch_id)
    both = new
    if batch_id:
        last = batch_id - 1
        earlier = read_batches(spark, root, "orders", last - last % full_every, last)
        both = new.unionByName(earlier.join(new.select("order_id"), "order_id", "left_semi"))
    change = F.struct(*LOG_ORDER, F.col("op").isin(*LIVE_OPS).alias("live"), "status", "amount")
    orders = both.groupBy("order_id").agg(
        F.max(change).alias("newest"), F.max(F.when(F.col("batch_id") < batch_id, change)).alias("before"))
    moves = orders.filter(~F.col("newest").eqNullSafe(F.col("before"))).select(F.inline(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("order")), F.struct(F.lit(1).alias("sign"), F.col("newest").alias("order")))))
    return moves.filter("order.live").select(
        "order.status", F.col("sign").cast("bigint").alias("orders"), (F.col("sign") * F.col("order.amount")).cast("decimal(22,2)").alias("total_amount"))


def start_order_totals(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, full_every: int = 50) -> StreamingQuery:
    """Keep the number and total amount of current orders per status.

    A log beside the totals holds the newest change of every order ever seen, deletes included (see ``table_log``).  A newer
    change takes back what the order added before; an older one, or a copy, changes nothing.  Every
    batch writes the whole table of totals, which has a row per status, made of the batch before and the changes.
    ``full_every`` must stay the same across restarts.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{root}/totals/batch_id="
        write_batch(batch, batch_id, root, [log_output(spark, root, "orders", batch_id, full_every)])
        changes = _status_changes(spark, root, batch_id, full_every)
        if batch_id:
            changes = changes.unionByName(spark.read.parquet(f"{path}{batch_id - 1}"))
        totals = changes.groupBy("status").agg(
            F.sum("orders").alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_amount"))
        write_once(totals.filter("orders > 0").coalesce(1), f"{path}{batch_id}")

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals as of the last batch."""
    totals = read_table(spark, root, "totals", "status string, orders bigint, total_amount decimal(22,2), batch_id int", keep_batch_id=True)
    last = last_batch(spark, f"{root}/totals")
    return totals.filter(F.col("batch_id") == last).drop("batch_id")


def _window_messages(records: DataFrame) -> DataFrame:
    msgs = canal.decode_messages(records).filter((F.col("decode_status") == "ok") & F.col("es").isNotNull())
    return msgs.select("src_partition", "database", "table_name", "es", "ts", F.size("data").alias("elements"))


def start_change_rate_windows(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                              minutes: int = 5) -> StreamingQuery:
    """Counts per table in fixed event-time windows, however late a message is.

    The stream must hold each record once.

    No watermark is set, so no message is ever dropped as late; the state is
    one row per (table, window), which grows with time, not with volume.
    """
    msgs = _window_messages(stream)
    size = minutes * 60_000
    start = epoch_ms_to_timestamp(F.col("es") - F.pmod(F.col("es"), F.lit(size)))
    counts = msgs.groupBy("database", "table_name", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("elements").cast("bigint").alias("rows_changed"))
    stamped = [TableOutput("updates", lambda b: b)]
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(root, stamped, input_distinct=True)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_change_rate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Final window counts: for each window, its value from the latest batch."""
    updates = read_table(spark, root, "updates",
                         "database string, table_name string, window_start timestamp, messages bigint, "
                         "rows_changed bigint, batch_id int", keep_batch_id=True)
    return latest_per_key(updates, ["database", "table_name", "window_start"], ["batch_id"],
                          ["messages", "rows_changed"])


def start_lag_alerts(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                     minutes: int = 10, threshold_ms: int = 60_000) -> StreamingQuery:
    """Flag capture-time windows of a partition whose lag exceeds ``threshold_ms``; each record must come once."""
    msgs = _window_messages(stream)
    size = minutes * 60_000
    lag = F.col("ts") - F.col("es")
    start = epoch_ms_to_timestamp(F.col("ts") - F.pmod(F.col("ts"), F.lit(size)))
    stats = msgs.groupBy("src_partition", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(lag > threshold_ms, 1)).alias("late_messages"),
        F.max(lag).alias("max_lag_ms"))
    alerts = [TableOutput("alerts", lambda b: b.filter(F.col("max_lag_ms") > threshold_ms))]
    writer = stats.writeStream.outputMode("update").foreachBatch(batch_writer(root, alerts, input_distinct=True)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_lag_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts: each flagged window with its latest statistics."""
    alerts = read_table(spark, root, "alerts",
                        "src_partition int, window_start timestamp, messages bigint, late_messages bigint, "
                        "max_lag_ms bigint, batch_id int", keep_batch_id=True)
    return latest_per_key(alerts, ["src_partition", "window_start"], ["batch_id"],
                          ["messages", "late_messages", "max_lag_ms"])


# ---- export first, then the log -------------------------------------------

def write_export_once(snapshot: DataFrame, root: str, name: str = "export") -> bool:
    """Write the export rows completely, once; return False if already written.

    The folder appears only when all of its rows are written, so a restarted
    job neither repeats the export nor reads part of it.
    """
    return write_once(snapshot, f"{root}/{name}")


def start_table_change_feed(stream: DataFrame, snapshot: DataFrame, root: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """The member table as a changelog: the export once, then the log after it; each record must come once."""
    write_export_once(dv.export_feed_rows(snapshot), root)
    outputs = [TableOutput("log", dv.log_feed_rows, ["seq_major", "seq_minor", "src_offset", "step"])]
    return start_tables(stream, outputs, root, checkpoint, trigger)


def read_table_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Export rows followed by the log rows written so far."""
    export_rows = spark.read.parquet(f"{root}/export")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in export_rows.schema)
    log = read_table(spark, root, "log", schema)
    return export_rows.unionByName(log.select(*export_rows.columns))


def start_snapshot_upserts(stream: DataFrame, snapshot: DataFrame, root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Replicate the member table to an upsert topic: the export once, then the log; each record must come once.

    The export's records are written completely before the stream starts and
    never again on a restart; log records follow at higher offsets.
    """
    export, log = member_upsert_outputs()
    write_batch(snapshot, 0, root, [export])
    return start_tables(stream, log, root, checkpoint, trigger)


MEMBER_ORDER = ["file_no", "pos", "src_offset"]


def start_members_replica(stream: DataFrame, snapshot: DataFrame, root: str, checkpoint: str,
                          trigger: dict | None = None,
                          position: tuple[int, int] = dv.EXPORT_POSITION) -> StreamingQuery:
    """Seed a member replica from the export, then apply the log continuously.

    Export rows carry the export's position, so logged changes before it
    lose against them and changes at or after it win; the per-key state keeps
    the newest change, deletes included.
    """
    f, p = position
    seed = snapshot.select("user_id", *dv.MEMBER_FIELDS).distinct().select(
        "user_id", F.lit(f).cast("bigint").alias("file_no"), F.lit(p).cast("bigint").alias("pos"),
        F.lit(-1).cast("bigint").alias("src_offset"), F.lit("c").alias("op"), *dv.MEMBER_FIELDS)
    write_export_once(seed, root, "seed")
    with records_already_distinct():  # copies change no maximum, so none need be removed
        events = dv.member_events(stream)
    events = events.filter(F.col("op").isin("c", "u", "d"))
    packed = F.struct(*[F.col(c) for c in MEMBER_ORDER], "op", *dv.MEMBER_FIELDS)
    states = events.groupBy("user_id").agg(F.max(packed).alias("_l")).select(
        "user_id", *[F.col(f"_l.{c}").alias(c) for c in [*MEMBER_ORDER, "op", *dv.MEMBER_FIELDS]])
    outputs = [TableOutput("updates", lambda b: b)]
    writer = states.writeStream.outputMode("update").foreachBatch(batch_writer(root, outputs, input_distinct=True)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_members_replica(spark: SparkSession, root: str) -> DataFrame:
    seed = spark.read.parquet(f"{root}/seed")
    updates = read_table(spark, root, "updates", ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in seed.schema))
    both = seed.unionByName(updates.select(*seed.columns))
    last = latest_per_key(both, ["user_id"], MEMBER_ORDER, ["op", *dv.MEMBER_FIELDS])
    return last.filter(F.col("op") != "d").select("user_id", *dv.MEMBER_FIELDS)


# ---- raw archive ----------------------------------------------------------

def start_topic_archive(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive raw records by date and partition, each record exactly once if the stream holds each once.

    Records are dealt to tasks by the offset's million, so that a task writes few files.

    Spark's file sink commits files through its metadata log, and the source
    offsets and de-duplication state are checkpointed, so a restart neither
    repeats nor skips a record.
    """
    records = stream.withColumn("dt", utc_date(F.col("timestamp"))) \
        .repartition("dt", "partition", F.shiftright("offset", 20))
    writer = records.writeStream.format("parquet").partitionBy("dt", "partition") \
        .option("checkpointLocation", checkpoint).option("path", f"{root}/archive")
    return _trigger(writer, trigger).start()


def read_topic_archive(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(f"{root}/archive")
    return df.select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "headers", "dt")
