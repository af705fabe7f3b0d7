"""Erasure and compaction of stored tables, on small made-up rows."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from tests.conftest import assert_same_result, data_folder, duck_for
from viewlens.plans import run_query
from viewlens.sources.view_store import ViewStore, data_files, fingerprint, rewrite

TYPED = "line_id long, file_id long, user_id string, ts timestamp_ntz, product_id string, category string, duration int, device_type string"
EVENTS = "event_id long, user_id string, ts timestamp_ntz, product_id string, category string, duration int, device_type string, received_at timestamp_ntz"
START = datetime(2026, 3, 2)


def store_with_rows(spark, folder, name):
    typed = spark.createDataFrame([(k, k // 3, u, START, "p", "c", k, None) for k, u in enumerate(["u1", ' "U1"', "u2", None, "", "u10", "U1 "])], TYPED)
    rows = [(1, "u1", 0), (1, None, 1), (2, None, 0), (3, "u2", 0), (3, "u2", 0), (4, "\tU1", 30)]
    events = spark.createDataFrame([(i, u, START, "p", "c", 1, "tv", START + timedelta(hours=h)) for i, u, h in rows], EVENTS)
    store = ViewStore(spark, name, folder)
    store.load_web_log(typed)
    store.load_app_events(events)
    return store, typed, events


def test_erased_rows_never_come_back(spark, tmp_folder):
    store, typed, events = store_with_rows(spark, tmp_folder, "erasure_test")
    got = sorted(map(tuple, store.erase_users(["u1"]).collect()))
    assert got == [("app", 1, 2), ("app", 4, 1), ("web", 0, 1), ("web", 1, 1), ("web", 6, 1)]
    for _ in range(2):
        assert sorted(r.line_id for r in spark.table(store.web_log).collect()) == [2, 3, 4, 5]
        assert sorted(r.event_id for r in spark.table(store.app_events).collect()) == [2, 3, 3]
        assert store.erase_users(["U1"]).isEmpty()
        store.load_web_log(typed)
        store.load_app_events(events)


def test_compaction_keeps_all_rows_and_then_rests(spark, tmp_folder):
    store, _, _ = store_with_rows(spark, tmp_folder, "compaction_test")
    for _ in range(5):
        spark.table(store.web_log).limit(2).write.insertInto(store.web_log)
        spark.catalog.refreshTable(store.web_log)
    known = fingerprint(spark.table(store.web_log))
    first = {r.table_name: r for r in store.compact().collect()}
    assert first["web_log"].row_count == 17 and first["web_log"].files_before > 5 and first["web_log"].files_after == 1
    assert fingerprint(spark.table(store.web_log)) == known
    files = spark.table(store.web_log).inputFiles()
    second = {r.table_name: r for r in store.compact().collect()}
    assert second["web_log"].files_before == 1 and spark.table(store.web_log).inputFiles() == files


def test_a_rewrite_that_loses_rows_changes_nothing(spark, tmp_folder):
    store, _, _ = store_with_rows(spark, tmp_folder, "rewrite_test")
    rows = spark.table(store.web_log)
    known = fingerprint(rows)
    with pytest.raises(RuntimeError):
        rewrite(rows.limit(3), store.web_log, known)
    assert fingerprint(spark.table(store.web_log)) == known
    assert data_files(spark.table(store.web_log).limit(0)) == (0, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sql_from_the_command_line(spark, tmp_folder, scale):
    folder = data_folder(scale)
    assert_same_result(run_query.sql_command(spark, folder), duck_for(folder), run_query.DAILY_CATEGORY_VIEWS_SQL)
    later = run_query.sql_command(spark, folder, first_day="2026-03-20")
    assert later.count() > 0 and later.agg({"view_date": "min"}).first()[0].isoformat() >= "2026-03-20"
    assert run_query.main(["sql", folder, os.path.join(tmp_folder, "x"), "--text", "SELECT nothing"], spark=spark) == 1
