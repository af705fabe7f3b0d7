"""Daily totals of old views, and profiles of tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.conftest import data_folder, duck_for
from viewlens import session
from viewlens.operators.profile import profile
from viewlens.plans import log_queries as lq
from viewlens.sources import history, warehouse

VIEWS = "channel string, source_id long, user_id string, ts timestamp_ntz, product_id string, category string, duration int, device_type string"


def test_each_view_counts_once_even_if_a_job_stops(spark, tmp_folder, monkeypatch):
    rows = [("web", k, "U1", datetime(2026, 3, 1) + timedelta(days=k % 10), "P1", None, None if k % 3 else k, "tv") for k in range(40)]
    warehouse.save_table(spark.createDataFrame(rows, VIEWS), "rollup_test", f"{tmp_folder}/v-0")
    names = ("rollup_test", "rollup_test_history")
    totals = lambda: sorted(tuple(r)[:7] for r in history.daily_totals(spark, *names).collect())
    assert history.roll_up(spark, *names, f"{tmp_folder}/history", 10) == 0
    expected = totals()
    assert sum(r[5] for r in expected) == 40

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(history, "rewrite", stop)
        with pytest.raises(RuntimeError):
            history.roll_up(spark, *names, f"{tmp_folder}/history", 4)
    assert totals() == expected
    assert history.roll_up(spark, *names, f"{tmp_folder}/history", 4) == 24
    assert totals() == expected and spark.table("rollup_test").count() == 16
    assert history.roll_up(spark, *names, f"{tmp_folder}/history", 4) == 0
    assert history.roll_up(spark, *names, f"{tmp_folder}/history", 2) == 8
    assert totals() == expected


def plain_profile(con, table):
    found = {}
    for column, kind in con.execute(f"SELECT column_name, data_type FROM information_schema.columns WHERE table_name = '{table}'").fetchall():
        text = (lambda x: f"strftime({x}, '%Y-%m-%d %H:%M:%S.%f')") if kind == "TIMESTAMP" else (lambda x: f"CAST({x} AS VARCHAR)")
        rows, some, distinct, *ends = con.execute(f"SELECT count(*), count({column}), count(DISTINCT {column}), {text(f'min({column})')}, {text(f'max({column})')} FROM {table}").fetchone()
        top = con.execute(f"SELECT {text(column)}, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING n * 100 >= {rows} ORDER BY n DESC, {column} LIMIT 1").fetchone()
        found[table, column] = (rows, rows - some, distinct, *ends, *(top or (None, None)))
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profile_equals_counting_everything(spark, scale):
    con, expected = duck_for(data_folder(scale)), {}
    for table in ("raw_log_lines", "log_files", "view_events", "products"):
        expected |= plain_profile(con, table)
    got = {(r[0], r[1]): tuple(r)[2:] for r in lq.table_profile(spark, data_folder(scale)).collect()}
    assert got.keys() == expected.keys()
    for key, (rows, nulls, distinct, *rest) in expected.items():
        assert (*got[key][:2], *got[key][3:]) == (rows, nulls, *rest), key
        assert abs(got[key][2] - distinct) <= max(1, distinct / 20), key


def test_profile_of_ties_and_empty_tables(spark):
    rows = spark.createDataFrame([(10, "", None), (9, "b", None), (10, "b", None), (9, "", None)], "n int, `a.b` string, none string")
    got = {r.column_name: tuple(r)[2:] for r in profile(rows, "t").collect()}
    assert got == {"n": (4, 0, 2, "9", "10", "9", 2), "a.b": (4, 0, 2, "", "b", "", 2), "none": (4, 4, 0, None, None, None, None)}
    assert {tuple(r)[2:] for r in profile(rows.limit(0), "t").collect()} == {(0, 0, 0, None, None, None, None)}


def test_more_stored_views_are_summed_in_more_tasks(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    rows = [("web", k, "U1", datetime(2026, 3, 1) + timedelta(days=k % 10), f"P{k}", None, 1, "tv") for k in range(400)]
    warehouse.save_table(spark.createDataFrame(rows, VIEWS), "rollup_tasks", f"{tmp_folder}/v-0")
    history.roll_up(spark, "rollup_tasks", "rollup_tasks_history", f"{tmp_folder}/history", 5)
    assert history.daily_totals(spark, "rollup_tasks", "rollup_tasks_history").rdd.getNumPartitions() >= 40
