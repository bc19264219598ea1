"""Reading topics.

A *topic capture* is a table with the columns of Spark's Kafka source
(``topic, partition, offset, timestamp, timestampType, key, value,
headers``).  It can be a Parquet folder written by an archiver, a single
Parquet file, or a live Kafka topic; all three give the same DataFrame, so
every decoder downstream is transport-agnostic.
"""

from __future__ import annotations

import contextlib
import contextvars

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import is_file

#: Columns of Spark's Kafka source, in its order.
TOPIC_COLUMNS = [
    "topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "headers",
]

#: The identity of a topic record.  Rows equal in these columns are copies.
RECORD_ID = ["topic", "partition", "offset"]


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic capture (Parquet file or folder) as a bounded DataFrame."""
    return spread(spark.read.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it arrives in fewer splits than that.

    Decoding JSON is the costly step, and a capture stored as a few large row
    groups would otherwise be decoded by a few tasks.  A large capture yields
    many more splits than cores and is returned unchanged, so no shuffle is
    added where the scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: Files that one micro-batch takes from a capture unless told otherwise, so that a backlog is worked off in parts.
FILES_PER_BATCH = 200


def read_capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read a topic capture as an unbounded stream of new files.

    A single file is streamed through its folder with a glob filter, since the
    file source only lists folders.  The schema is taken from the existing data
    so that the stream never infers types from a partial batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    session_timeout_ms: int | None = None,
    request_timeout_ms: int | None = None,
    include_headers: bool = True,
) -> dict[str, str]:
    """Options for Spark's Kafka source that match a consumer's settings.

    Consumer properties become ``kafka.*`` options.  Auto-commit is not
    passed: Spark tracks offsets in its own checkpoint.  A fresh job starts at
    ``starting_offsets`` (``earliest`` replays the whole retained topic) and a
    restarted one resumes from its checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "includeHeaders": "true" if include_headers else "false",
        "failOnDataLoss": "true",
    }
    if session_timeout_ms is not None:
        options["kafka.session.timeout.ms"] = str(session_timeout_ms)
    if request_timeout_ms is not None:
        options["kafka.request.timeout.ms"] = str(request_timeout_ms)
    return options


def read_kafka(spark: SparkSession, options: dict[str, str], streaming: bool = True) -> DataFrame:
    """Read a Kafka topic with Spark's connector (needs the Kafka package).

    Batch reads also need ``endingOffsets``; it defaults to ``latest`` so a
    batch read is a bounded replay of what the topic holds now.
    """
    if streaming:
        return spark.readStream.format("kafka").options(**options).load()
    opts = dict(options)
    opts.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**opts).load()


_ALREADY_DISTINCT = contextvars.ContextVar("tidemark_records_already_distinct", default=False)


@contextlib.contextmanager
def records_already_distinct():
    """Within this block, treat every input as free of captured-twice copies.

    Streaming jobs remove copies once, in checkpointed state, before each
    micro-batch reaches the jobs' operators; inside the batch the jobs then
    skip their own de-duplication shuffle.
    """
    token = _ALREADY_DISTINCT.set(True)
    try:
        yield
    finally:
        _ALREADY_DISTINCT.reset(token)


def distinct_capture(records: DataFrame) -> DataFrame:
    """One copy of each record, for jobs whose outputs carry maps.

    Copies are identical rows, so a whole-row ``distinct`` (a hash aggregate
    over the record's position and bytes) removes them; the decoded maps
    could only be compared by a sorting aggregate.  Headers are left out.
    """
    if _ALREADY_DISTINCT.get():
        return records
    return records.select(*[c for c in TOPIC_COLUMNS if c != "headers"]).distinct()


def dedupe_on(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop repeated rows of a narrowed result by its identity columns.

    Used after decoding and filtering: since copies of a record are identical,
    removing repeated output rows equals removing repeated input records, and
    the shuffle then carries only the few columns that survive.  Rows without
    map columns are de-duplicated as whole rows, which Spark does with a hash
    aggregate; ``dropDuplicates`` on a subset would sort every row.
    """
    if _ALREADY_DISTINCT.get():
        return df
    if any(_has_map(f.dataType) for f in df.schema.fields):
        return df.dropDuplicates(columns)
    return df.distinct()


def _has_map(data_type) -> bool:
    if isinstance(data_type, T.MapType):
        return True
    if isinstance(data_type, T.ArrayType):
        return _has_map(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return any(_has_map(f.dataType) for f in data_type.fields)
    return False


def value_text(value: Column) -> Column:
    """The record value as text, or null when it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def with_json_object(df: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """Add ``name``: the one JSON object that the column ``text`` holds, or null if it holds anything else.

    Spark's parser stops at the end of the first value, so the text is read as
    the only element of nested arrays with a field after them: text behind the object,
    or a second object, is then noticed.  A text that could close the arrays itself is looked at
    once more: it must add no field beside them.  A field of another type than
    ``schema`` says is null and the rest of the object stays readable.  The
    parse sits inside a generator so that Catalyst cannot copy it into every
    filter and projection that reads a field: each text is parsed once.
    """
    whole = T.StructType([T.StructField("only", T.ArrayType(T.ArrayType(T.ArrayType(schema)))), T.StructField("end", T.IntegerType())])
    enclosed = F.concat(F.lit('{"only":[[['), F.col(text), F.lit(']]],"end":1}'))
    closes = F.when(F.col(text).rlike(r"\]\s*\]\s*\]"), F.size(F.json_object_keys(enclosed)) != 2).otherwise(F.lit(False))

    def only(parsed: Column) -> Column:
        outer, single = parsed["only"], F.col(text).rlike(r"^\s*\{") & (parsed["end"] == 1)
        for _ in range(2):
            single, outer = single & (F.size(outer) == 1), F.get(outer, 0)
        return F.struct(F.when(single & (F.size(outer) == 1) & ~closes, F.get(outer, 0)).alias(name))

    return df.select("*", F.inline(F.transform(F.array(F.from_json(enclosed, whole)), only)))
