"""Which column values updates changed, in the databases behind both kinds of topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_ms_to_timestamp
from tidemark.operators import canal, debezium

CHANGE = ["topic", "db", "table_name", "pk", "column_name", "old_value", "new_value", "changed_at", "src_partition", "src_offset", "row_index"]


def _differences(before: Column, after: Column) -> Column:
    """(column_name, old_value, new_value) for each name whose text differs; a missing column is null."""
    names = F.array_union(F.map_keys(before), F.map_keys(after))
    pairs = F.transform(names, lambda k: F.struct(k.alias("column_name"), before[k].alias("old_value"), after[k].alias("new_value")))
    return F.filter(pairs, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))


def _as_text(image: Column) -> Column:
    """A variant image as text: numbers in plain digits without trailing zeros of a fraction, so that equal ones are equal."""
    def text(_: Column, value: Column) -> Column:
        written = F.try_variant_get(value, "$", "string")
        number = F.when(F.schema_of_variant(value).isin("DOUBLE", "FLOAT"), F.try_variant_get(value, "$", "decimal(38,10)"))
        return F.coalesce(F.regexp_replace(number.cast("string"), r"\.?0+$", ""), written)
    return F.transform_values(image, text)


def column_changes(canal_records: DataFrame, debezium_records: DataFrame) -> DataFrame:
    """A row for each column value that an update changed, with the old and the new value and the time.

    A message that was sent again adds nothing: of records with the same topic, partition and value, the first counts.  Only
    the changed values are compared for that, together with a digest of their message.
    """
    messages = canal.decode_messages(canal_records).filter("type = 'UPDATE'")
    digest = F.sha2("raw", 256).alias("_digest")
    rows = canal.elements(messages).select(
        "topic", F.col("database").alias("db"), "table_name", F.col("new_pk").alias("pk"), epoch_ms_to_timestamp(F.col("es")).alias("changed_at"),
        "src_partition", "src_offset", "row_index", digest, F.inline(_differences(F.col("before"), F.col("after"))))
    events = debezium.decode_events(debezium_records).filter("decode_status = 'ok' AND op = 'u'")
    key = F.get(F.map_values(F.from_json("key_text", "map<string,string>")), F.lit(0))
    events = events.select("*", F.inline(F.array(F.struct(_as_text(F.col("before")).alias("_before"), _as_text(F.col("after")).alias("_after")))))
    rows = rows.unionByName(events.select(
        "topic", "db", "table_name", key.alias("pk"), epoch_ms_to_timestamp(F.col("source_ts_ms")).alias("changed_at"),
        "src_partition", "src_offset", F.lit(0).alias("row_index"), digest, F.inline(_differences(F.col("_before"), F.col("_after")))))
    return rows.groupBy(*[c for c in rows.columns if c != "src_offset"]).agg(F.min("src_offset").alias("src_offset")).select(*CHANGE)
