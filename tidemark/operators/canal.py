"""Canal flat messages: decoding, quarantine, changelog expansion, metadata.

A Canal message carries several rows of one statement: ``data`` holds the new
row images (every value quoted as text), ``old`` holds, per updated row, only
the columns that changed with their previous values, and ``type`` says what
happened.  Decoding runs in three narrow steps, all inside the JVM:

1. ``decode_messages`` parses each record once with a fixed envelope schema
   and classifies it (``ok``, ``ddl``, ``empty`` or a quarantine reason).
2. ``expand`` turns every data element into changelog rows: ``+I``, ``-D``, or
   ``-U`` (the full old image rebuilt from ``data[i]`` and ``old[i]``) followed
   by ``+U``.
3. Typed views (``fit_images``) fit the text images to a declared schema.

No step shuffles; de-duplication of captured-twice records is left to the
caller, which can apply it after narrowing (see ``sources.topics.dedupe_on``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import decimal_text, epoch_ms_to_timestamp, is_long_text, long_from_text
from tidemark.operators.strict import stop_if_strict
from tidemark.sources.topics import value_text, with_json_object

#: Envelope of a Canal flat message.  Images are read as string maps because
#: Canal quotes every value; typed fields are cast afterwards.  So are the side
#: fields, for a message is good even if one of them has another type.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("old", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("type", T.StringType()),
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("isDdl", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("es", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("pkNames", T.ArrayType(T.StringType())),
    T.StructField("sqlType", T.MapType(T.StringType(), T.StringType())),
])

ROW_TYPES = ["INSERT", "UPDATE", "DELETE"]

#: Quarantine reasons, in the order they are tested.
REASONS = ["malformed", "unknown_type", "no_data", "bad_key"]

#: Metadata keys a reader may request, and the envelope field behind each.
METADATA_KEYS = {
    "database": "database",
    "table": "table",
    "binlog-type": "type",
    "sql-type": "sqlType",
    "pk-names": "pkNames",
    "ingestion-timestamp": "ts",
    "event-timestamp": "es",
}


def _status(raw: Column, env: Column, ddl: Column) -> Column:
    row_type = F.coalesce(env["type"].isin(*ROW_TYPES), F.lit(False))
    pk_col = F.get(env["pkNames"], 0)
    bad_key = F.exists(env["data"], lambda e: ~is_long_text(e[pk_col]))
    # ``data`` is null too when it is an array with an element that is no object, and so has no key.
    data = F.from_json(raw, "data variant")["data"]
    no_rows = ~F.coalesce(F.schema_of_variant(data).startswith("ARRAY"), F.lit(False))
    return (
        F.when(env.isNull(), "malformed")
        .when(~row_type & ~ddl, "unknown_type")
        .when(row_type & env["data"].isNull(), F.when(no_rows, "no_data").otherwise("bad_key"))
        .when(row_type & bad_key, "bad_key")
        .when(ddl, "ddl")
        .otherwise("ok")
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Parse and classify every record of a Canal topic capture.

    Returns one row per record with its position (``topic``, ``src_partition``,
    ``src_offset``, ``record_ts``), the value as text (``raw``), the envelope
    fields and ``decode_status``: ``empty`` (null or zero-length value), ``ddl``,
    ``ok``, or one of ``REASONS``.
    """
    raw = value_text(F.col("value"))
    parsed = records.select(
        "topic",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("value"),
        raw.alias("raw"),
    )
    parsed = with_json_object(parsed, "raw", ENVELOPE_SCHEMA, "_env")
    env = F.col("_env")
    is_ddl = F.lower(env["isDdl"]) == "true"
    status = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), "empty")
        .otherwise(_status(F.col("raw"), env, F.coalesce(is_ddl, F.lit(False))))
    )
    decoded = parsed.select(
        "topic", "src_partition", "src_offset", "record_ts", "raw",
        status.alias("decode_status"),
        env["database"].alias("database"),
        env["table"].alias("table_name"),
        env["type"].alias("type"),
        is_ddl.alias("is_ddl"),
        env["sql"].alias("sql"),
        long_from_text(env["es"]).alias("es"),
        long_from_text(env["ts"]).alias("ts"),
        env["pkNames"].alias("pk_names"),
        F.transform_values(env["sqlType"], lambda _, code: code.try_cast("int")).alias("sql_type"),
        env["data"].alias("data"),
        env["old"].alias("old"),
    )
    return stop_if_strict(decoded, REASONS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the first reason that applies."""
    return messages.filter(F.col("decode_status").isin(*REASONS)).select(
        "src_partition", "src_offset", F.col("decode_status").alias("reason"), "raw"
    )


def good_messages(messages: DataFrame, database: str | None = None, table: str | None = None) -> DataFrame:
    """Messages that expand into changelog rows, optionally of one table."""
    out = messages.filter(F.col("decode_status") == "ok")
    if database is not None:
        out = out.filter(F.col("database") == database)
    if table is not None:
        out = out.filter(F.col("table_name") == table)
    return out


def before_image(after: Column, old: Column) -> Column:
    """The full old row of an updated element.

    ``old`` names only the changed columns; a column it names takes its old
    value (an explicit null included), every other column keeps the new value.
    """
    return F.transform_values(
        after, lambda k, v: F.when(F.coalesce(F.map_contains_key(old, k), F.lit(False)), old[k]).otherwise(v)
    )


def elements(messages: DataFrame) -> DataFrame:
    """One row per data element of the good messages.

    Adds ``row_index`` (position from 0), ``after`` (``data[i]``), ``before``
    (the rebuilt old row for an UPDATE, ``data[i]`` for a DELETE, null for an
    INSERT), and ``pk`` / ``new_pk``: the first key column's text in the old
    and new image.
    """
    good = messages.filter(F.col("decode_status") == "ok")
    rows = good.select("*", F.posexplode("data").alias("row_index", "after")).drop("data")
    old_i = F.get(F.col("old"), F.col("row_index"))
    before = (
        F.when(F.col("type") == "UPDATE", before_image(F.col("after"), old_i))
        .when(F.col("type") == "DELETE", F.col("after"))
    )
    pk_col = F.get(F.col("pk_names"), 0)
    return rows.select(
        "*", before.alias("before"), old_i.alias("old_image"),
    ).drop("old").select(
        "*",
        F.coalesce(F.col("before"), F.col("after"))[pk_col].alias("pk"),
        F.col("after")[pk_col].alias("new_pk"),
    )


def expand(messages: DataFrame) -> DataFrame:
    """Changelog rows of good messages, one or two per data element.

    Columns: the message's envelope columns, ``row_index``, ``op``, ``image``
    (text map), ``step`` (1 for ``+U``), ``pk`` (text of the first key column in
    ``image``), ``new_image`` (the element's new image) and ``new_pk`` (its key, which
    differs from ``pk`` on a key-changing ``-U``).  Per key, log order is
    ``(src_partition, src_offset, row_index, step)``.
    """
    el = elements(messages)
    kinds = (
        F.when(F.col("type") == "UPDATE", F.array(
            F.struct(F.lit("-U").alias("op"), F.col("before").alias("image"), F.lit(0).alias("step")),
            F.struct(F.lit("+U").alias("op"), F.col("after").alias("image"), F.lit(1).alias("step")),
        ))
        .when(F.col("type") == "INSERT", F.array(
            F.struct(F.lit("+I").alias("op"), F.col("after").alias("image"), F.lit(0).alias("step"))))
        .otherwise(F.array(
            F.struct(F.lit("-D").alias("op"), F.col("after").alias("image"), F.lit(0).alias("step"))))
    )
    pk_col = F.get(F.col("pk_names"), 0)
    rows = el.drop("pk").select("*", F.inline(kinds)).withColumnRenamed("after", "new_image").drop("before", "old_image")
    return rows.withColumn("pk", F.col("image")[pk_col])


CHANGELOG_COLUMNS = [
    "database", "table_name", "op", "image", "pk", "src_partition", "src_offset", "row_index", "step",
]


def changelog(messages: DataFrame) -> DataFrame:
    """The text changelog of every table, in the published column layout."""
    return expand(messages).select(*CHANGELOG_COLUMNS)


def check_metadata_keys(keys: list[str]) -> list[str]:
    """Validate requested metadata keys, dropping repeats, before any job runs.

    Raises ``ValueError`` listing the valid keys when one is unknown.
    """
    unknown = [k for k in keys if k not in METADATA_KEYS]
    if unknown:
        raise ValueError(
            f"unknown Canal metadata key(s) {unknown}; valid keys are: {', '.join(METADATA_KEYS)}"
        )
    seen: list[str] = []
    for k in keys:
        if k not in seen:
            seen.append(k)
    return seen


_METADATA_COLUMNS = {
    "database": lambda: F.col("database"),
    "table": lambda: F.col("table_name"),
    "binlog-type": lambda: F.col("type"),
    "sql-type": lambda: F.col("sql_type"),
    "pk-names": lambda: F.col("pk_names"),
    "ingestion-timestamp": lambda: epoch_ms_to_timestamp(F.col("ts")),
    "event-timestamp": lambda: epoch_ms_to_timestamp(F.col("es")),
}


def metadata_columns(keys: list[str], names: dict[str, str] | None = None) -> list[Column]:
    """Columns for the requested metadata keys, under the caller's names.

    Both halves of an update carry the message type ``UPDATE`` for
    ``binlog-type``.  Names default to the key with ``-`` replaced by ``_``.
    """
    names = names or {}
    return [
        _METADATA_COLUMNS[k]().alias(names.get(k, k.replace("-", "_")))
        for k in check_metadata_keys(keys)
    ]


def fit_images(rows: DataFrame, schema: T.StructType, image: str = "image", renames: dict[str, str] | None = None) -> DataFrame:
    """Add typed columns read from a text image by field name.

    A field missing from the image is null and extra image fields are dropped.
    Values are converted with ``try_cast``; use ``conversion_errors`` to find
    messages whose values do not convert.  ``renames`` maps an output column to
    the image field it is read from.
    """
    renames = renames or {}
    cols = [
        convert_text(F.col(image)[renames.get(f.name, f.name)], f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return rows.select("*", *cols)


def convert_text(text: Column, data_type: T.DataType) -> Column:
    """Convert image text to ``data_type``; null when it does not convert."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(data_type))
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text.try_cast(data_type))
    if isinstance(data_type, T.DecimalType):
        return F.when(text.rlike(decimal_text(data_type.scale)), text.try_cast(data_type))
    return text.try_cast(data_type)


def conversion_errors(schema: T.StructType, renames: dict[str, str] | None = None) -> Column:
    """True for a message with a non-null image value that does not convert.

    Tested on the message's ``data`` and ``old`` arrays before expansion, so
    that one bad value sends its whole message to quarantine.
    """
    renames = renames or {}
    typed = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]

    def bad(img: Column) -> Column:
        checks = [
            img[renames.get(f.name, f.name)].isNotNull()
            & convert_text(img[renames.get(f.name, f.name)], f.dataType).isNull()
            for f in typed
        ]
        out = F.lit(False)
        for c in checks:
            out = out | F.coalesce(c, F.lit(False))
        return out

    return F.coalesce(F.exists("data", bad), F.lit(False)) | F.coalesce(F.exists("old", bad), F.lit(False))
