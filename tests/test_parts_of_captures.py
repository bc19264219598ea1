"""Jobs that keep a capture while they write must not keep it in a few large parts."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidemark.plans import catalog
from tidemark.sources.topics import read_capture_stream
from tidemark.streaming import enriched, sinks


class Seen(Exception):
    """Ends a job once its input was looked at."""


def _count_parts(parts, batch, batch_id, root, outputs):
    sinks.write_batch(batch, batch_id, root, [sinks.TableOutput("parts", lambda kept: kept.select(F.spark_partition_id().alias("part")))])
    parts.append(batch.sparkSession.read.parquet(f"{root}/parts").distinct().count())
    raise Seen


@pytest.mark.parametrize("name", [
    "archive_erasure",
    "canal_to_debezium_events",
    "canal_to_history",
    "canal_to_upsert",
    "canal_topic_split",
    "undo_changes",
    "user_versions_scd2",
])
def test_captures_are_kept_in_more_parts_than_cores(spark, data_root, monkeypatch, name):
    parts = []
    monkeypatch.setattr(catalog, "write_batch", partial(_count_parts, parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the records are few
    try:
        with pytest.raises(Seen):
            getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts[0] > spark.sparkContext.defaultParallelism


def test_parts_grow_in_number_with_the_files(spark, scratch):
    spark.range(1000).repartition(40).write.parquet(f"{scratch}/in")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # each file is a split
    parts = []
    try:
        with pytest.raises(Seen):
            _count_parts(parts, spark.read.parquet(f"{scratch}/in"), 0, scratch, [])
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert parts[0] > 100


def test_batches_of_files_are_kept_in_several_parts(spark, data_root, scratch, monkeypatch):
    parts = []
    monkeypatch.setattr(enriched, "write_batch", partial(_count_parts, parts))
    spark.read.parquet(os.path.join(data_root, "sf0.001", "canal_records.parquet")).coalesce(1).write.parquet(f"{scratch}/in")
    with pytest.raises(StreamingQueryException):
        enriched.start_enriched_orders(read_capture_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert parts[0] > 1
