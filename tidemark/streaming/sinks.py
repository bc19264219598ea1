"""Exactly-once sinks for micro-batch jobs: tables, and topics kept as files.

Each micro-batch is written to its own folder ``<table>/batch_id=<n>``.
Spark re-runs a batch after a failure with the same id and the same input; a
batch whose folder exists is skipped.  A folder is written under a hidden name
and renamed when it is complete, so a failed attempt leaves only what readers
ignore, and a re-run writes each row once.  Nothing is deleted.
Together with the checkpointed source offsets this gives exactly-once
tables.  Readers see one table per name, partitioned by ``batch_id``.

Rows with an order are dealt to files by ranges of that order, not by key: a key
that holds a tenth of the log fills several files, and reading them in turn
gives every key's rows in log order.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.strict import strict_decoding
from tidemark.sources.files import exists, hadoop_path
from tidemark.sources.topics import TOPIC_COLUMNS, records_already_distinct


@dataclass
class TableOutput:
    """One table a micro-batch job writes.

    ``build`` maps the batch's input to the rows to write.  With ``order`` (names, or
    columns such as ``F.col("src_offset").desc()``), files hold consecutive ranges of it.  ``format`` is that of the files, such as
    ``parquet`` or ``json`` (one JSON object a line).  ``earlier`` is the number of
    batches that another job wrote to the table before this one's first.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    order: Sequence[str | Column] = ()
    format: str = "parquet"
    earlier: int = 0

    def rows(self, built: DataFrame, batch_id: int) -> DataFrame:
        if not self.order:
            return built
        return built.repartitionByRange(*self.order).sortWithinPartitions(*self.order)


@dataclass
class TopicOutput(TableOutput):
    """A topic that a micro-batch job writes, as files with the columns of Spark's Kafka source.

    ``build`` returns ``value`` and the columns of ``order``, and ``key`` unless the topic
    has none.  ``topic`` and ``route`` may be columns of it: the topic of each record, and what
    decides its partition (the key by default).
    """

    topic: str | Column = ""
    route: str = "key"
    partitions: int = 8

    def rows(self, built: DataFrame, batch_id: int) -> DataFrame:
        topic = F.lit(self.topic) if isinstance(self.topic, str) else self.topic
        return topic_log(built, topic, self.order, batch_id + self.earlier, self.route, self.partitions)


#: Bits of an offset for the row within its task, and for the task within its batch.
ROW_BITS, TASK_BITS, BATCH_BITS = 26, 14, 23


def topic_log(records: DataFrame, topic: Column, order: Sequence[str], batch_id: int, route: str = "key", partitions: int = 8) -> DataFrame:
    """Records with a topic partition and an offset, in the columns of Spark's Kafka source.

    The same ``route`` always gives the same partition.  Offsets ascend by batch, then by ``order``, and have gaps: they are
    made of the batch, the task and the row within the task, after the records were dealt to tasks by ranges
    of their order.  So no task gathers a whole partition, and nothing has to be counted first.
    """
    if batch_id >= 1 << BATCH_BITS:
        raise ValueError(f"a topic can have {1 << BATCH_BITS} batches at most")
    key = F.col("key").cast("binary") if "key" in records.columns else F.lit(None).cast("binary")
    rows = records.select(
        topic.alias("topic"), F.pmod(F.xxhash64(route), F.lit(partitions)).cast("int").alias("partition"),
        key.alias("key"), F.col("value").cast("binary").alias("value"), position_header(order).alias("headers"), *order)
    sequence = ["topic", "partition", *order]
    rows = rows.repartitionByRange(*sequence).sortWithinPartitions(*sequence)
    number = F.monotonically_increasing_id()  # the task from bit 33 on, and the row within it
    rows = rows.withColumn("_task", F.shiftright(number, 33)).withColumn("_row", number.bitwiseAND((1 << 33) - 1))
    fits = (F.col("_task") < 1 << TASK_BITS) & (F.col("_row") < 1 << ROW_BITS)
    offset = F.lit(batch_id << (ROW_BITS + TASK_BITS)).cast("bigint") + F.shiftleft("_task", ROW_BITS) + F.col("_row")
    rows = rows.withColumn("offset", F.when(fits, offset).otherwise(F.raise_error(F.lit("too many records for one batch of a topic"))))
    return rows.withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0)).select(*TOPIC_COLUMNS)


def position_header(order: Sequence[str]) -> Column:
    """The header ``seq``: a record's place in its source as JSON, by which readers restore order or drop repeats."""
    seq = F.to_json(F.struct(*[F.col(c) for c in order]), {"ignoreNullFields": "false"}).cast("binary")
    return F.array(F.struct(F.lit("seq").alias("key"), seq.alias("value")))


def with_position(records: DataFrame, order: str) -> DataFrame:
    """Topic records with the columns of their ``seq`` header; ``order`` gives their names and types."""
    seq = F.from_json(F.filter("headers", lambda h: h["key"] == "seq")[0]["value"].cast("string"), order)
    return records.withColumn("_seq", seq).select("*", "_seq.*").drop("_seq")


def write_once(frame: DataFrame, path: str, format: str = "parquet") -> bool:
    """Write the rows to a new folder at ``path``, all or none; return False if it exists."""
    spark = frame.sparkSession
    if exists(spark, path):
        return False
    parent, _, name = path.rpartition("/")
    staged = f"{parent}/_{name.replace('=', '-')}-{uuid.uuid4().hex}"
    frame.write.format(format).save(staged)
    source, files = hadoop_path(spark, staged)
    if not files.rename(source, hadoop_path(spark, path)[0]):
        raise OSError(f"could not rename {staged} to {path}")
    return True


#: Parts for each split of a file: a split can unpack to many times its size.
PARTS_PER_SPLIT = 4


def _in_parts(batch: DataFrame) -> DataFrame:
    """The batch dealt evenly to tasks, whose number grows with the batch; Spark doesn't split what it keeps by size."""
    least = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return batch.repartition(max(least, PARTS_PER_SPLIT * batch.rdd.getNumPartitions()))


def write_batch(batch: DataFrame, batch_id: int, root: str, outputs: Sequence[TableOutput],
                input_distinct: bool = False) -> None:
    """Write every output of one micro-batch, idempotently by batch id.

    With ``input_distinct`` the batch is known to hold each record once (the
    stream removed copies in its state), and the outputs skip their own
    de-duplication.  Other batches can come straight from files, which may be large and
    unpack to many times their size: they are dealt to tasks in parts of limited size before they are kept.
    """
    def folder(out: TableOutput) -> str:
        return f"{root}/{out.name}/batch_id={batch_id + out.earlier}"

    pending = [out for out in outputs if not exists(batch.sparkSession, folder(out))]
    if not pending:
        return
    batch = (batch if input_distinct else _in_parts(batch)).persist()
    try:
        for out in pending:
            with records_already_distinct() if input_distinct else contextlib.nullcontext():
                built = out.build(batch)
            if out.order:
                built = built.persist()  # dealing by ranges looks at the rows twice
            write_once(out.rows(built, batch_id), folder(out), out.format)
            built.unpersist()
    finally:
        batch.unpersist()


def batch_writer(root: str, outputs: Sequence[TableOutput],
                 input_distinct: bool = False, strict: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``outputs`` under ``root``; ``strict`` makes it fail at bad records."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        with strict_decoding() if strict else contextlib.nullcontext():
            write_batch(batch, batch_id, root, outputs, input_distinct)
    return _write


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None,
               keep_batch_id: bool = False, format: str = "parquet") -> DataFrame:
    """Read a table written by ``batch_writer`` (all committed batches).

    ``schema`` gives the column layout for a table that has no batch yet, or whose format has none.
    """
    path = f"{root}/{name}"
    if schema is not None and not exists(spark, path):
        empty = spark.createDataFrame([], schema)
        return empty if keep_batch_id or "batch_id" not in empty.columns else empty.drop("batch_id")
    reader = spark.read if format == "parquet" else spark.read.schema(schema)
    df = reader.format(format).load(path)
    return df if keep_batch_id else df.drop("batch_id")


def last_batch(spark: SparkSession, path: str) -> int:
    """The number of the last batch committed to a table; -1 if there is none."""
    folder, files = hadoop_path(spark, path)
    names = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(x.removeprefix("batch_id=")) for x in names if x.startswith("batch_id=")), default=-1)


def read_topic(spark: SparkSession, root: str, name: str, topic: str | None = None) -> DataFrame:
    """The records that a ``TopicOutput`` has written, for any job that reads a topic; optionally of one topic."""
    records = read_table(spark, root, name).select(*TOPIC_COLUMNS)
    return records if topic is None else records.filter(F.col("topic") == topic)


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Compact an upsert log: the row with the greatest ``order`` per key."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    last = updates.groupBy(*keys).agg(F.max(packed).alias("_l"))
    return last.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in payload])


def write_kafka(records: DataFrame, bootstrap_servers: str, order: Sequence[str], topic: str | None = None) -> None:
    """Send records (``key``, ``value`` and ``order``, or a topic's columns) to Kafka; needs Spark's Kafka package.

    Delivery is at least once; readers drop repeats by key and ``seq`` header.  Without
    ``topic``, each record names its own.
    """
    if "headers" not in records.columns:
        records = records.withColumn("headers", position_header(order))
    cols = [c for c in ("topic", "key", "value", "headers", "partition") if c in records.columns and not (c == "topic" and topic)]
    writer = records.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    (writer.option("topic", topic) if topic else writer).option("includeHeaders", "true").save()
