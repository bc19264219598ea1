"""Named jobs over a folder of captured tables.

Each function takes a SparkSession and a folder holding the captures
(``canal_records``, ``debezium_records``, ``history_records`` and the
``member_snapshot`` export, each a Parquet file or folder) and returns the
job's result as a DataFrame.  Continuous jobs run as Structured Streaming
queries with an ``availableNow`` trigger into a fresh folder under the
session's checkpoint root, then return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import canal
from tidemark.operators.merge import read_version
from tidemark.plans import audit, canal_views as cv, debezium_views as dv, history_views as hv, recovery, roundtrip
from tidemark.plans.directory import load_user_directory
from tidemark.plans.stop_points import first_bad_records
from tidemark.session import new_run_dir
from tidemark.sources.files import exists
from tidemark.sources.topics import read_capture, read_capture_stream
from tidemark.streaming import enriched, jobs, overdue
from tidemark.streaming.sinks import TableOutput, write_batch


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of a captured table: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    path = f"{tables_dir.rstrip('/')}/{name}"
    return f"{path}.parquet" if exists(spark, f"{path}.parquet") else path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_capture(spark, table_path(spark, tables_dir, name))


def _written(name: str, batch: DataFrame, outputs: list[TableOutput]) -> str:
    """Write a job's tables and topics from a whole capture to a fresh folder, and return the folder."""
    root = new_run_dir(batch.sparkSession, name)
    write_batch(batch, 0, root, outputs)
    return root


def _canal(spark, d):
    return _read(spark, d, "canal_records")


def _dbz(spark, d):
    return _read(spark, d, "debezium_records")


def _hist(spark, d):
    return _read(spark, d, "history_records")


def _snap(spark, d):
    return _read(spark, d, "member_snapshot")


# ---- Canal -----------------------------------------------------------------

def canal_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.changelog_rows(_canal(spark, tables_dir))


def canal_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.quarantined(_canal(spark, tables_dir))


def canal_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.inserts(_canal(spark, tables_dir))


def canal_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.deletes(_canal(spark, tables_dir))


def canal_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.with_metadata(_canal(spark, tables_dir))


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.latest_users(_canal(spark, tables_dir))


def point_in_time_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.latest_users(_canal(spark, tables_dir), as_of=dt.datetime(2026, 10, 8, 12, 0, 0))


def canal_to_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _written("canal_to_upsert", _canal(spark, tables_dir), jobs.canal_upsert_outputs())
    return jobs.read_records(spark, root, jobs.CANAL_POSITION).select("key", "value", *jobs.LOG_ORDER)


def _history_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = jobs.read_records(spark, root, jobs.CANAL_POSITION)
    return rows.select("value", F.get_json_object("value", "$.op").alias("op"), *jobs.LOG_ORDER)


def canal_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _written("canal_to_history", _canal(spark, tables_dir), jobs.canal_history_outputs())
    return _history_rows(spark, root)


def canal_topic_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _written("canal_topic_split", _canal(spark, tables_dir), jobs.canal_split_outputs())
    return jobs.read_records(spark, root, jobs.CANAL_POSITION)


def upsert_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roundtrip.materialize_user_upserts(cv.to_upsert(_canal(spark, tables_dir)))


def inserts_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roundtrip.inserts_roundtrip(_canal(spark, tables_dir))


def order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.order_changes(_canal(spark, tables_dir))


def order_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.order_conversion_quarantine(_canal(spark, tables_dir))


def orders_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.latest_orders(_canal(spark, tables_dir))


def user_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.user_order_totals(_canal(spark, tables_dir))


def dangling_order_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.dangling_order_users(_canal(spark, tables_dir))


def key_change_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.key_change_updates(_canal(spark, tables_dir))


def key_rename_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.key_rename_chains(_canal(spark, tables_dir))


def ddl_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.ddl_events(_canal(spark, tables_dir))


def late_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.late_captures(_canal(spark, tables_dir))


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.resent_messages(_canal(spark, tables_dir))


def change_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.change_counts_hourly(_canal(spark, tables_dir))


def replication_lag_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.replication_lag_hourly(_canal(spark, tables_dir))


def replication_lag_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.replication_lag_approx(_canal(spark, tables_dir))


def hot_keys_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.hot_keys_top(_canal(spark, tables_dir))


def hot_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.hot_keys_approx(_canal(spark, tables_dir))


def distinct_keys_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.distinct_keys_daily_approx(_canal(spark, tables_dir))


def column_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.column_change_counts(_canal(spark, tables_dir))


def live_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.live_users_daily(_canal(spark, tables_dir))


def net_changes_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.net_changes(_canal(spark, tables_dir))


def canal_to_debezium_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _written("canal_to_debezium_events", _canal(spark, tables_dir), jobs.canal_event_outputs())
    return jobs.read_output(spark, root, ".".join(cv.USERS))


def undo_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build(records: DataFrame) -> DataFrame:
        return recovery.undo_changes(records, dt.datetime(2026, 10, 6), dt.datetime(2026, 10, 8))

    root = _written("undo_changes", _canal(spark, tables_dir), [TableOutput("changes", build, recovery.undo_order())])
    return jobs.read_output(spark, root, "changes")


def archive_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _written("archive_erasure", _canal(spark, tables_dir), [TableOutput("archive", recovery.erase_deleted_users)])
    archive = jobs.read_output(spark, root, "archive")
    return archive.select("topic", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                          F.col("value").cast("string").alias("value"), "erased_rows")


def column_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.column_changes(_canal(spark, tables_dir), _dbz(spark, tables_dir))


def user_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.user_lifetimes(_canal(spark, tables_dir))


def user_versions_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _written("user_versions", _canal(spark, tables_dir), [TableOutput("versions", cv.user_versions)])
    return jobs.read_output(spark, root, "versions")


def order_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.order_status_durations(_canal(spark, tables_dir))


def before_image_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.before_image_breaks(_canal(spark, tables_dir))


def canal_table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.table_freshness(_canal(spark, tables_dir))


def topic_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.topic_metadata(_canal(spark, tables_dir))


def topic_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.topic_progress({n: _read(spark, tables_dir, n)
                              for n in ("canal_records", "debezium_records", "history_records")})


# ---- Debezium, export and history -----------------------------------------

def database_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _written("database_change_log", _dbz(spark, tables_dir), jobs.database_log_outputs())
    return jobs.read_output(spark, root, "log", schema=jobs.CHANGE_LOG, format="json")


def database_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.change_feed(_dbz(spark, tables_dir), ("crm",))


def debezium_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.quarantined(_dbz(spark, tables_dir))


def payment_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.payment_conversion_quarantine(_dbz(spark, tables_dir))


def debezium_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.payment_changes(_dbz(spark, tables_dir))


def payments_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.latest_payments(_dbz(spark, tables_dir))


def payments_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.payments_daily_totals(_dbz(spark, tables_dir))


def payment_day_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.payment_day_restatements(_dbz(spark, tables_dir))


def debezium_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _dbz(spark, tables_dir)
    _written("debezium_dedup", records, [TableOutput("records", dv.first_records)])
    return dv.dedup_events(records)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.schema_drift(_dbz(spark, tables_dir))


def custom_change_mapper(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.map_changes(_dbz(spark, tables_dir), dv.field_changes, dv.FIELD_CHANGE_SCHEMA)


def member_versions_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.member_versions(_dbz(spark, tables_dir))


def payment_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.payment_status_durations(_dbz(spark, tables_dir))


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.snapshot_rows(_snap(spark, tables_dir))


def table_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.table_change_feed(_snap(spark, tables_dir), _dbz(spark, tables_dir))


def _member_records(spark: SparkSession, root: str) -> DataFrame:
    return jobs.read_records(spark, root, jobs.MEMBER_POSITION).select("key", "value", "origin", "src_partition", "src_offset", "step")


def table_snapshot_to_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    export, log = jobs.member_upsert_outputs()
    root = _written("table_snapshot_to_upsert", _snap(spark, tables_dir), [export])
    write_batch(_dbz(spark, tables_dir), 0, root, log)
    return _member_records(spark, root)


def snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_run_dir(spark, "members")
    version = dv.merge_member_changes(spark, target, _snap(spark, tables_dir), _dbz(spark, tables_dir))
    return read_version(spark, target, version)


def snapshot_log_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.snapshot_log_reconcile(_snap(spark, tables_dir), _dbz(spark, tables_dir))


def history_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hv.inserts(_hist(spark, tables_dir))


def history_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hv.quarantined(_hist(spark, tables_dir))


def history_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hv.latest(_hist(spark, tables_dir))


def history_to_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _written("history_to_upsert", _hist(spark, tables_dir), jobs.history_upsert_outputs())
    return jobs.read_records(spark, root, jobs.RECORD_POSITION).select("key", "value", "src_partition", "src_offset")


def strict_stop_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_bad_records(_canal(spark, tables_dir), _dbz(spark, tables_dir), _hist(spark, tables_dir))


def payments_with_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.payments_with_member(_dbz(spark, tables_dir))


def user_directory_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_run_dir(spark, "user_directory")
    members = dv.snapshot_merge(_snap(spark, tables_dir), _dbz(spark, tables_dir))
    return load_user_directory(spark, target, {"shop": cv.latest_users(_canal(spark, tables_dir)), "crm": members})


# ---- continuous jobs, run over what is captured ----------------------------

def _run(spark: SparkSession, name: str, start) -> str:
    """Run a streaming job to the end of its input in a fresh folder."""
    root = new_run_dir(spark, name)
    query = start(root, f"{root}/_checkpoint")
    query.awaitTermination()
    return root


def canal_changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "canal_changelog", lambda r, c: jobs.start_tables(
        jobs.open_stream(spark, path), jobs.canal_changelog_outputs(), r, c))
    return jobs.read_output(spark, root, "changelog", canal.CHANGELOG_COLUMNS)


def canal_inserts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "canal_inserts", lambda r, c: jobs.start_tables(
        jobs.open_stream(spark, path), jobs.canal_inserts_outputs(), r, c))
    return jobs.read_output(spark, root, "inserts")


def canal_to_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "canal_to_upsert", lambda r, c: jobs.start_tables(
        jobs.open_stream(spark, path), jobs.canal_upsert_outputs(), r, c))
    return jobs.read_records(spark, root, jobs.CANAL_POSITION).select("key", "value", *jobs.LOG_ORDER)


def canal_to_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "canal_to_history", lambda r, c: jobs.start_tables(
        jobs.open_stream(spark, path), jobs.canal_history_outputs(), r, c))
    return _history_rows(spark, root)


def history_inserts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "history_records")
    root = _run(spark, "history_inserts", lambda r, c: jobs.start_tables(
        jobs.open_stream(spark, path), jobs.history_inserts_outputs(), r, c))
    return jobs.read_output(spark, root, "inserts")


def database_change_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "debezium_records")
    root = _run(spark, "database_change_log", lambda r, c: jobs.start_tables(
        jobs.open_stream(spark, path), jobs.database_log_outputs(), r, c))
    return jobs.read_output(spark, root, "log", schema=jobs.CHANGE_LOG, format="json")


def latest_by_key_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "latest_by_key", lambda r, c: jobs.start_latest_users(
        read_capture_stream(spark, path), r, c))
    return jobs.read_latest_users(spark, root)


def change_rate_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "change_rate_windows", lambda r, c: jobs.start_change_rate_windows(
        jobs.open_stream(spark, path), r, c))
    return jobs.read_change_rate_windows(spark, root)


def lag_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "lag_alerts", lambda r, c: jobs.start_lag_alerts(jobs.open_stream(spark, path), r, c))
    return jobs.read_lag_alerts(spark, root)


def table_change_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "debezium_records")
    snap = _snap(spark, tables_dir)
    root = _run(spark, "table_change_feed", lambda r, c: jobs.start_table_change_feed(
        jobs.open_stream(spark, path), snap, r, c))
    return jobs.read_table_change_feed(spark, root)


def table_snapshot_to_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "debezium_records")
    snap = _snap(spark, tables_dir)
    root = _run(spark, "table_snapshot_to_upsert", lambda r, c: jobs.start_snapshot_upserts(
        jobs.open_stream(spark, path), snap, r, c))
    return _member_records(spark, root)


def order_status_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "order_status_totals", lambda r, c: jobs.start_order_totals(read_capture_stream(spark, path), r, c))
    return jobs.read_order_totals(spark, root)


def enriched_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "enriched_orders", lambda r, c: enriched.start_enriched_orders(read_capture_stream(spark, path), r, c))
    return enriched.read_enriched_orders(spark, root)


def overdue_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "overdue_orders", lambda r, c: overdue.start_order_waits(jobs.open_stream(spark, path), r, c))
    return overdue.read_overdue_orders(spark, root)


def members_replica_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "debezium_records")
    snap = _snap(spark, tables_dir)
    root = _run(spark, "members_replica", lambda r, c: jobs.start_members_replica(
        read_capture_stream(spark, path), snap, r, c))
    return jobs.read_members_replica(spark, root)


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(spark, tables_dir, "canal_records")
    root = _run(spark, "topic_archive", lambda r, c: jobs.start_topic_archive(jobs.open_stream(spark, path), r, c))
    return jobs.read_topic_archive(spark, root)
