"""Debezium change events: decoding, quarantine and changelog expansion.

Row images are read as ``map<string, variant>``: every field is kept with its
exact JSON value (decimals with all their digits), whatever the table, so new
tables and added columns pass through without a declared schema.  Typed views
fit the variants to a schema by field name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import decimal_text, epoch_ms_to_timestamp
from tidemark.operators.strict import stop_if_strict
from tidemark.sources.topics import value_text, with_json_object

_IMAGE = T.MapType(T.StringType(), T.VariantType())

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("before", _IMAGE),
    T.StructField("after", _IMAGE),
    T.StructField("source", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])),
    T.StructField("ts_ms", T.LongType()),
])

OPS = ["c", "r", "u", "d"]
REASONS = ["malformed", "unknown_op", "missing_image"]


def decode_events(records: DataFrame) -> DataFrame:
    """Parse and classify every record of a Debezium topic capture.

    ``decode_status`` is ``tombstone`` (null value), ``ok`` or one of
    ``REASONS``; ``missing_before`` marks an update without its old image.
    """
    raw = value_text(F.col("value"))
    base = records.select(
        "topic",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value"),
        raw.alias("raw"),
    )
    parsed = with_json_object(base, "raw", ENVELOPE_SCHEMA, "_env")
    env = F.col("_env")
    op = env["op"]
    missing_after = op.isin("c", "r", "u") & env["after"].isNull()
    missing_before = op.isin("u", "d") & env["before"].isNull()
    status = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(env.isNull(), "malformed")
        .when(~F.coalesce(op.isin(*OPS), F.lit(False)), "unknown_op")
        .when(missing_after | missing_before, "missing_image")
        .otherwise("ok")
    )
    decoded = parsed.select(
        "topic", "src_partition", "src_offset", "record_ts", "key_text", "raw",
        status.alias("decode_status"),
        F.coalesce(missing_before & ~missing_after, F.lit(False)).alias("missing_before_only"),
        op.alias("op"),
        env["before"].alias("before"),
        env["after"].alias("after"),
        env["source"]["name"].alias("server"),
        env["source"]["db"].alias("db"),
        env["source"]["table"].alias("table_name"),
        env["source"]["file"].alias("binlog_file"),
        env["source"]["pos"].alias("binlog_pos"),
        env["source"]["row"].alias("binlog_row"),
        env["source"]["snapshot"].alias("snapshot"),
        env["source"]["ts_ms"].alias("source_ts_ms"),
        env["ts_ms"].alias("ts_ms"),
    )
    return stop_if_strict(decoded, REASONS)


def quarantine(events: DataFrame) -> DataFrame:
    """Events that cannot become changelog rows, with the reason."""
    return events.filter(F.col("decode_status").isin(*REASONS)).select(
        "topic", "src_partition", "src_offset", F.col("decode_status").alias("reason"), "raw")


def binlog_file_number(file: Column) -> Column:
    """The sequence number of a binlog file name (``mysql-bin.001003`` -> 1003)."""
    return F.regexp_extract(file, r"\.([0-9]+)$", 1).try_cast("bigint")


def expand(events: DataFrame, updates_without_before: bool = False) -> DataFrame:
    """Changelog rows: ``c``/``r`` give ``+I``, ``d`` gives ``-D``, ``u`` gives ``-U`` then ``+U``.

    Adds ``row_op``, ``image`` (``map<string, variant>``) and ``step`` (1 for
    ``+U``).  With ``updates_without_before``, an update that lacks only its
    old image still yields its ``+U``.
    """
    ok = F.col("decode_status") == "ok"
    if updates_without_before:
        ok = ok | ((F.col("decode_status") == "missing_image") & F.col("missing_before_only") & (F.col("op") == "u"))
    good = events.filter(ok)
    minus_u = F.when(F.col("before").isNotNull(), F.struct(
        F.lit("-U").alias("row_op"), F.col("before").alias("image"), F.lit(0).alias("step")))
    kinds = (
        F.when(F.col("op").isin("c", "r"), F.array(
            F.struct(F.lit("+I").alias("row_op"), F.col("after").alias("image"), F.lit(0).alias("step"))))
        .when(F.col("op") == "d", F.array(
            F.struct(F.lit("-D").alias("row_op"), F.col("before").alias("image"), F.lit(0).alias("step"))))
        .otherwise(F.filter(F.array(minus_u, F.struct(
            F.lit("+U").alias("row_op"), F.col("after").alias("image"), F.lit(1).alias("step"))),
            lambda x: x.isNotNull()))
    )
    return good.select("*", F.inline(kinds)).drop("before", "after")


def image_json(image: Column, drop_nulls: bool) -> Column:
    """A variant image as a JSON object; numbers keep their exact value."""
    if drop_nulls:
        image = F.map_filter(image, lambda k, v: ~F.is_variant_null(v))
    return F.to_json(image)


def field(image: Column, name: str, data_type: T.DataType) -> Column:
    """A typed field of a variant image; null when absent or when the type cannot hold its exact value."""
    value = F.try_variant_get(image[name], "$", data_type.simpleString())
    if not isinstance(data_type, (T.DecimalType, T.LongType)):
        return value
    written = F.try_variant_get(image[name], "$", "string")
    return F.when(written.rlike(decimal_text(getattr(data_type, "scale", 0))), value)


def conversion_errors(image: Column, schema: T.StructType, epoch_ms_fields: tuple[str, ...] = ()) -> Column:
    """True for a row image with a value, other than null, that its field's type cannot hold exactly."""
    bad = F.lit(False)
    for f, value in zip(schema.fields, fit(image, schema, epoch_ms_fields), strict=True):
        bad = bad | F.coalesce(image[f.name].isNotNull() & ~F.is_variant_null(image[f.name]) & value.isNull(), F.lit(False))
    return bad


def fit(image: Column, schema: T.StructType, epoch_ms_fields: tuple[str, ...] = ()) -> list[Column]:
    """Typed columns of a variant image, by field name.

    Fields listed in ``epoch_ms_fields`` hold epoch milliseconds and become
    UTC timestamps.
    """
    cols = []
    for f in schema.fields:
        if f.name in epoch_ms_fields:
            cols.append(epoch_ms_to_timestamp(field(image, f.name, T.LongType())).alias(f.name))
        else:
            cols.append(field(image, f.name, f.dataType).alias(f.name))
    return cols
