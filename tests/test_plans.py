"""Physical plan properties that keep the jobs cheap at scale."""

import os

from helpers import records
from test_canal import CASES
from tidemark.operators import canal
from tidemark.plans import canal_views as cv, catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_parse_per_record(spark):
    plan = _plan(canal.changelog(canal.decode_messages(records(spark, CASES))))
    assert plan.count("from_json(StructField(only") == 1


def test_decoding_is_narrow_and_stays_in_the_jvm(spark):
    plan = _plan(canal.changelog(canal.decode_messages(records(spark, CASES))))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = catalog.canal_inserts(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "headers" not in scan and "timestampType" not in scan and "key" not in scan.split("]")[0]


def test_top_keys_limit_before_shuffle(spark):
    plan = _plan(cv.hot_keys_top(records(spark, CASES)))
    assert "WindowGroupLimit" in plan


def test_last_row_per_key_is_partially_aggregated(spark):
    plan = _plan(cv.latest_users(records(spark, CASES)))
    assert "partial_max" in plan or "Partial" in plan


def test_debezium_and_history_parse_once(spark):
    from tidemark.operators import debezium, history
    ev = records(spark, ['{"op":"c","after":{"id":1},"source":{"db":"a","table":"t"}}'], topic="s.a.t")
    plan = _plan(debezium.expand(debezium.decode_events(ev)))
    assert plan.count("from_json(StructField(only") == 1 and "Exchange" not in plan
    h = records(spark, ['{"data":{"user_id":1},"op":"+I"}']).select("value")
    plan = _plan(history.decode_records(h).filter("decode_status = 'ok'"))
    assert plan.count("from_json(StructField(only") == 1 and "Exchange" not in plan


def test_no_job_evaluates_python(spark, data_root):
    import inspect
    folder = os.path.join(data_root, "sf0.001")
    batch_jobs = [fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
                  if fn.__module__ == catalog.__name__ and not name.startswith("_")
                  and name not in ("table_path", "key_rename_chains", "topic_archive") and not name.endswith("_stream")]
    assert len(batch_jobs) > 40
    for fn in batch_jobs:
        plan = _plan(fn(spark, folder))
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (fn.__name__, node)


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs = [catalog.live_users_daily, catalog.change_counts_hourly, catalog.payments_daily_totals,
            catalog.distinct_keys_daily_approx, catalog.point_in_time_users, catalog.net_changes_window]

    def run():
        return [sorted(map(tuple, fn(spark, folder).collect()), key=repr) for fn in jobs]

    before = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == before


def test_already_distinct_input_skips_the_dedup_shuffle(spark):
    from tidemark.sources.topics import records_already_distinct
    recs = records(spark, CASES)
    assert "Exchange" in _plan(cv.inserts(recs))
    with records_already_distinct():
        plan = _plan(cv.inserts(recs))
    assert "Exchange" not in plan and "Aggregate" not in plan
