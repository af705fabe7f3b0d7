"""Streaming jobs over files built here, landing in several arrivals with a
stop and restart after each: final results equal the batch reports."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tests.test_log_reports import DIRTY_LINES, as_dict
from viewlens.operators import log_reports as lr
from viewlens.plans import merges
from viewlens.sources.tables import lines_from_table
from viewlens.streaming import events as sev


def _arrive_and_run(arrivals, start):
    for land in arrivals:
        land()
        for query in start():
            query.awaitTermination()


def test_running_counts_and_dedup_across_restarts(spark, tmp_folder):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    schema = sev.EVENT_SCHEMA
    # Made-up events for the test: redeliveries land in later arrivals, one at the same instant.
    batches = [
        [(1, "u1", t0, "P1", "c", 10, "mobile", t0), (2, "u2", t0, "P2", "c", 5, "tv", t0)],
        [(1, "u1", t0, "P1", "c", 10, "mobile", t0 + dt.timedelta(hours=1)), (3, "u1", t0, "P1", "c", 7, "Mobile", t0 + dt.timedelta(hours=1))],
        [(3, "u1", t0, "P1", "c", 7, "Mobile", t0 + dt.timedelta(hours=2)), (4, "u2", t0, None, "c", None, None, t0 + dt.timedelta(hours=2))],
    ]
    landing = os.path.join(tmp_folder, "landing")
    arrivals = [
        (lambda i=i, b=b: spark.createDataFrame(b, schema).write.parquet(f"{landing}/a{i:03d}"))
        for i, b in enumerate(batches)
    ]
    roots = {k: (os.path.join(tmp_folder, k), os.path.join(tmp_folder, f"{k}-ckpt")) for k in sev.RUNNING}
    dedup = (os.path.join(tmp_folder, "dedup"), os.path.join(tmp_folder, "dedup-ckpt"))

    def start():
        stream = sev.event_stream(spark, f"{landing}/*")
        queries = [sev.start_running(stream, k, *roots[k]) for k in sev.RUNNING]
        return queries + [sev.start_event_dedup(stream, *dedup)]

    _arrive_and_run(arrivals, start)
    assert as_dict(sev.read_running(spark, "product_views", roots["product_views"][0]), "product_id", "views") == {
        "P1": 2, "P2": 1}
    assert as_dict(sev.read_running(spark, "user_time", roots["user_time"][0]), "user_id", "total_time") == {
        "u1": 17, "u2": 5}
    assert as_dict(sev.read_running(spark, "user_devices", roots["user_devices"][0]), "user_id", "device_count") == {
        "u1": 2, "u2": 1}
    firsts = sev.read_event_table(spark, dedup[0]).orderBy("event_id").collect()
    assert [(r["event_id"], r["received_at"]) for r in firsts] == [
        (1, t0), (2, t0), (3, t0 + dt.timedelta(hours=1)), (4, t0 + dt.timedelta(hours=2))]


def test_merging_a_batch_twice_changes_nothing(spark, tmp_folder):
    rows = [(i + 1, 7, i + 1, v) for i, v in enumerate(DIRTY_LINES)]
    raw = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, value string")
    first, second = raw.where(F.col("line_no") <= 10), raw.where(F.col("line_no") > 10)
    table = os.path.join(tmp_folder, "totals")
    for batch_id, part in [(1, first), (2, second), (2, second), (1, first)]:
        merges.merge_views_batch(lines_from_table(part), table, batch_id)
    got = as_dict(merges.read_views_totals(spark, table), "product_id", "views")
    assert got == as_dict(lr.product_views_report(lines_from_table(raw)), "product_id", "views")


def test_redeliveries_in_later_batches_count_once(spark, tmp_folder):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    # Made-up events for the test; every redelivery comes within an hour.
    batches = [
        [(1, "u1", t0, "P1", "c", 10, "mobile", t0), (2, "u2", t0, "P2", "c", 5, "tv", t0)],
        [(1, "u1", t0, "P1", "c", 10, "mobile", t0 + dt.timedelta(minutes=50)),
         (3, "u1", t0, "P1", "c", 7, "tv", t0 + dt.timedelta(hours=1))],
        [(3, "u1", t0, "P1", "c", 7, "tv", t0 + dt.timedelta(hours=1, minutes=30))],
    ]
    landing = os.path.join(tmp_folder, "landing")
    arrivals = [
        (lambda i=i, b=b: spark.createDataFrame(b, sev.EVENT_SCHEMA).write.parquet(f"{landing}/a{i:03d}"))
        for i, b in enumerate(batches)
    ]
    views = (os.path.join(tmp_folder, "views"), os.path.join(tmp_folder, "views-ckpt"))
    dedup = (os.path.join(tmp_folder, "dedup"), os.path.join(tmp_folder, "dedup-ckpt"))

    def start():
        stream = sev.event_stream(spark, f"{landing}/*")
        return [
            sev.start_running(stream, "product_views", *views),
            sev.start_event_dedup(stream, *dedup),
        ]

    _arrive_and_run(arrivals, start)
    assert as_dict(sev.read_running(spark, "product_views", views[0]), "product_id", "views") == {"P1": 2, "P2": 1}
    assert sorted(r["event_id"] for r in sev.read_event_table(spark, dedup[0]).collect()) == [1, 2, 3]


def test_hourly_windows_are_final_only_after_their_bound(spark, tmp_folder):
    import datetime as dt

    h = dt.datetime(2026, 3, 2, 10, 0, 0)
    # Made-up events for the test: two hours of views, one view too late for its hour.
    batches = [
        [(1, "u", h + dt.timedelta(minutes=5), "P", "c", 1, "tv", h + dt.timedelta(minutes=6)),
         (2, "u", h + dt.timedelta(minutes=50), "P", "c", 1, "tv", h + dt.timedelta(minutes=51))],
        # The first copy of event 5 has no time; event 1 comes again.
        [(5, "u", None, "P", "c", 1, "tv", h + dt.timedelta(minutes=52)),
         (5, "u", h + dt.timedelta(minutes=30), "P", "c", 1, "tv", h + dt.timedelta(minutes=53)),
         (1, "u", h + dt.timedelta(minutes=5), "P", "c", 1, "tv", h + dt.timedelta(minutes=54))],
        [(3, "u", h + dt.timedelta(hours=1, minutes=1), "P", "c", 1, "tv", h + dt.timedelta(hours=3, minutes=30)),
         (4, "u", h + dt.timedelta(minutes=10), "P", "c", 1, "tv", h + dt.timedelta(hours=3, minutes=1))],
    ]
    landing = os.path.join(tmp_folder, "landing")
    arrivals = [
        (lambda i=i, b=b: spark.createDataFrame(b, sev.EVENT_SCHEMA).write.parquet(f"{landing}/a{i:03d}"))
        for i, b in enumerate(batches)
    ]
    table, ckpt = os.path.join(tmp_folder, "hourly"), os.path.join(tmp_folder, "ckpt")

    def start():
        return [sev.start_hourly_views(sev.event_stream(spark, f"{landing}/*"), table, ckpt, lateness_seconds=7200)]

    _arrive_and_run(arrivals, start)
    final = {r["window_start"]: r["views"] for r in sev.read_hourly_views(spark, table).collect()}
    # Event 4 came 3 h 1 min after 10:00, past 11:00 + 2 h, so it is dropped.
    assert final == {h: 3, h + dt.timedelta(hours=1): 1}
    settled = {r["window_start"]: r["views"] for r in sev.read_hourly_views(spark, table, settled_only=True).collect()}
    # The latest arrival (13:30) is past 10:00's bound (13:00) but not 11:00's (14:00).
    assert settled == {h: 3}
    for _ in range(2):
        sev.end_hourly_views(spark, table)
        assert sorted(map(tuple, sev.read_hourly_views(spark, table, settled_only=True).collect())) == sorted(final.items())
