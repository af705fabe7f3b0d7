"""Event reports on small tables built here, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from viewlens.functions.time import hour_start, week_start
from viewlens.operators import events
from viewlens.operators.events import EVENT_COLUMNS
from viewlens.plans import log_queries as lq
from viewlens.sources import warehouse
from tests.conftest import data_folder

SCHEMA = (
    "event_id long, user_id string, ts timestamp_ntz, product_id string, category string, "
    "duration int, device_type string, received_at timestamp_ntz"
)
T0 = dt.datetime(2026, 3, 2, 23, 0, 0)


def ev(event_id, user, ts, product="P1", category="c", duration=1, device="mobile", received=None):
    arrival = received or (ts or T0) + dt.timedelta(seconds=5)
    return (event_id, user, ts, product, category, duration, device, arrival)


def brute_sessions(rows, gap):
    by_user = {}
    for r in {r[0]: r for r in sorted(rows, key=lambda r: r[7], reverse=True)}.values():
        if r[1] is None or r[2] is None:
            continue
        by_user.setdefault(r[1], []).append(r)
    out = set()
    for user, views in by_user.items():
        views.sort(key=lambda r: (r[2], r[0]))
        current = [views[0]]
        for prev, nxt in zip(views, views[1:]):
            if nxt[2] - prev[2] > gap:
                out.add(_close(user, current))
                current = []
            current.append(nxt)
        out.add(_close(user, current))
    return out


def _close(user, views):
    return (user, views[0][2], views[-1][2], len(views), sum(v[5] or 0 for v in views))


def test_sessions_edges(spark):
    gap = dt.timedelta(minutes=30)
    rows = [
        ev(1, "a", T0),
        ev(2, "a", T0 + gap),  # exactly the gap: same session
        ev(3, "a", T0 + 2 * gap + dt.timedelta(microseconds=1)),  # just over: new session
        ev(4, "a", T0 + dt.timedelta(hours=3)),  # across midnight, alone
        ev(4, "a", T0 + dt.timedelta(hours=3), received=T0 + dt.timedelta(hours=5)),  # redelivery
        ev(5, "b", T0 + dt.timedelta(minutes=29, seconds=59)),
        ev(6, "b", T0 + dt.timedelta(minutes=30)),  # crosses a bucket edge, same session
        ev(7, "b", None),
        ev(8, None, T0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in events.user_sessions(df, gap_seconds=1800).collect()}
    assert got == brute_sessions(rows, gap)
    assert len(got) == 4


def test_sessions_random_against_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        user = rng.choice(["u1", "u2", "u3", "hot", "hot", "hot", None])
        ts = T0 + dt.timedelta(seconds=rng.choice([rng.randint(0, 86400 * 2), 1800 * rng.randint(0, 90)]))
        rows.append(ev(i, user, ts, duration=rng.choice([None, -1, 0, 5, 2147483647])))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for gap_s in (60, 1800, 7200):
        got = {tuple(r) for r in events.user_sessions(df, gap_seconds=gap_s).collect()}
        assert got == brute_sessions(rows, dt.timedelta(seconds=gap_s))


def test_duration_buckets(spark):
    values = [-5, -1, 0, 1, 2, 3, 4, 7, 8, 1023, 1024, 2147483647]
    rows = [ev(i, "u", T0, duration=d) for i, d in enumerate(values)] + [ev(99, "u", T0, duration=None)]
    got = {r["bucket_low"]: r["views"] for r in events.duration_histogram(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {-1: 2, 0: 1, 1: 1, 2: 2, 4: 2, 8: 1, 512: 1, 1024: 1, 1073741824: 1}


def test_zone_free_hours_and_weeks(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:59.5' AS ts, timestamp_ntz'2026-03-01 10:00:00' AS sun")
        row = df.select(hour_start(df.ts).alias("h"), week_start(df.ts).alias("w"), week_start(df.sun).alias("ws")).first()
        assert row["h"] == dt.datetime(2026, 3, 8, 2, 0, 0)
        assert row["w"] == dt.date(2026, 3, 2)
        assert row["ws"] == dt.date(2026, 2, 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_first_copy_decides_a_views_values(spark):
    rows = [
        ev(1, "u", T0, product=None, received=T0 + dt.timedelta(seconds=1)),
        ev(1, "u", T0, product="P9", received=T0 + dt.timedelta(hours=1)),
        ev(2, "u", T0, product="P9"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    # A product's views are all events that name it, whichever copy does.
    assert {r[0]: r[1] for r in events.product_views(df).collect()} == {"P9": 2}
    firsts = events.first_copies(df).select(*EVENT_COLUMNS).collect()
    assert sorted((r["event_id"], r["product_id"]) for r in firsts) == [(1, None), (2, "P9")]


def test_validation_splits_rows_exactly(spark):
    rows = [
        ev(1, " ", T0),
        ev(2, "u", T0, product=None),
        ev(3, "u", None),
        ev(4, "u", T0, duration=-1),
        ev(5, "u", T0 + dt.timedelta(hours=1), received=T0),
        ev(6, "u", T0),
        ev(6, "u", T0),  # identical copy
        ev(7, None, None, duration=None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    bad = {r["event_id"]: r["reason"] for r in events.event_validation(df).collect()}
    assert bad == {1: "missing_user", 2: "missing_product", 3: "missing_ts", 4: "bad_duration",
                   5: "ts_after_receipt", 7: "missing_user"}
    assert events.event_validation(df).count() == 6
    assert [r["event_id"] for r in events.valid_events(df).collect()] == [6, 6]


def test_late_arrivals_use_the_first_copy(spark):
    rows = [
        ev(1, "u", T0, received=T0 + dt.timedelta(seconds=3600)),
        ev(1, "u", T0, received=T0 + dt.timedelta(seconds=99999)),
        ev(2, "u", T0, received=T0 + dt.timedelta(seconds=3599, microseconds=999999)),
        ev(3, "u", T0 + dt.timedelta(days=2), received=T0),
    ]
    got = {r["event_id"]: r["lag_seconds"] for r in events.late_arrivals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 3600}


def test_category_sql_binds_its_parameter(spark):
    folder = data_folder("sf0.001")
    all_rows = {r["category"]: r["views"] for r in lq.category_views_sql(spark, folder, 0).collect()}
    long_rows = {r["category"]: r["views"] for r in lq.category_views_sql(spark, folder, 100).collect()}
    assert sum(long_rows.values()) < sum(all_rows.values())
    typed = lq.typed_log_parse(spark, folder).where("duration >= 100")
    assert sum(long_rows.values()) == typed.count()
    lowest = lq.category_views_sql(spark, folder, -2147483648)
    with_duration = lq.typed_log_parse(spark, folder).where("duration IS NOT NULL")
    assert lowest.count() == with_duration.select("category").distinct().count()


def test_warehouse_load_is_idempotent(spark, tmp_folder):
    folder = data_folder("sf0.001")
    name = "typed_log_idempotence_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = lq.warehouse_log_load(spark, folder, table=name, path=f"{tmp_folder}/typed").count()
    second = lq.warehouse_log_load(spark, folder, table=name, path=f"{tmp_folder}/typed").count()
    assert first == second == lq.typed_log_parse(spark, folder).count()
    assert spark.table(name).columns == warehouse.TYPED_LOG_TABLE_COLUMNS
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_dedup_and_quarantine_are_stored_tables(spark):
    from viewlens.plans import event_queries as eq

    folder = data_folder("odd")
    dedup = eq.event_dedup(spark, folder, table="dedup_store_check")
    assert spark.catalog.tableExists("dedup_store_check")
    assert dedup.count() == dedup.select("event_id").distinct().count()
    bad = eq.event_validation(spark, folder, table="quarantine_store_check")
    valid = spark.table("quarantine_store_check_valid")
    total = spark.read.parquet(f"{folder}/view_events.parquet")
    bad_rows = total.join(bad.select("event_id", "received_at").distinct(), ["event_id", "received_at"], "left_semi")
    assert valid.count() + bad_rows.count() == total.count()
    for name in ("dedup_store_check", "quarantine_store_check", "quarantine_store_check_valid"):
        spark.sql(f"DROP TABLE {name}")


def test_reports_on_the_bucketed_dedup_table_skip_the_event_shuffle(spark):
    import contextlib
    import io

    from viewlens.plans import event_queries as eq

    folder = data_folder("sf0.001")
    dedup = eq.event_dedup(spark, folder, table="dedup_bucket_check")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        events.product_views(dedup).explain()
    plan = out.getvalue()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1  # only the shuffle by product remains
    assert {r[0]: r[1] for r in events.product_views(dedup).collect()} == {
        r[0]: r[1] for r in eq.product_views_typed(spark, folder).collect()
    }
    spark.sql("DROP TABLE dedup_bucket_check")


def test_warehouse_load_appends_only_new_files(spark, tmp_folder):
    from viewlens.sources.tables import lines_from_table

    folder = data_folder("sf0.001")
    raw = spark.read.parquet(f"{folder}/raw_log_lines.parquet")
    ids = sorted(r[0] for r in raw.select("file_id").distinct().collect())
    first, rest = ids[: len(ids) // 2], ids[len(ids) // 2:]
    name = "typed_log_increment_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    path = f"{tmp_folder}/typed"

    def load(file_ids):
        part = lines_from_table(raw.where(raw.file_id.isin(file_ids)))
        return warehouse.store_typed_log(spark, warehouse.typed_lines_with_file(part), name, path)

    load(first)
    load(ids)  # the first half again, with the rest
    stored = spark.table(name)
    assert stored.count() == lq.typed_log_parse(spark, folder).count()
    assert stored.select("line_id").distinct().count() == stored.count()
    assert rest
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_a_file_loaded_in_parts_is_complete(spark, tmp_folder):
    from viewlens.sources.tables import lines_from_table

    raw = spark.read.parquet(f"{data_folder('sf0.001')}/raw_log_lines.parquet")
    name, path = "typed_log_parts_check", f"{tmp_folder}/typed"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    load = lambda part: warehouse.store_typed_log(spark, warehouse.typed_lines_with_file(lines_from_table(part)), name, path)
    load(raw.where("line_no <= 3"))
    whole = load(raw).count()
    assert whole == warehouse.typed_lines_with_file(lines_from_table(raw)).count()
    spark.sql(f"DROP TABLE {name}")  # another session: the files are there, the table is not
    assert load(raw).count() == whole
    spark.sql(f"DROP TABLE {name}")


def test_time_differences_do_not_depend_on_the_session_zone(spark):
    from viewlens.functions.time import micros_between

    times = spark.sql("SELECT timestamp_ntz'2026-03-28 23:10:00' a, timestamp_ntz'2026-03-29 03:10:00.000001' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert times.select(micros_between(times.a, times.b)).first()[0] == 4 * 3600 * 10**6 + 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_distinct_estimates_are_exact_for_small_groups(spark):
    from viewlens.operators import approx

    rows = spark.range(20_000).selectExpr("concat('P', id div 4) product_id", "concat('U', id * 7919) user_id", "if(id % 2 = 0, 'DESKTOP', ' mobile') device_type")
    assert approx.approx_users_per_product(rows).where("users_est != 4").isEmpty()
    pairs = rows.selectExpr("product_id user_id", "device_type")
    assert approx.approx_devices_per_user(pairs).where("device_count_est != 2").isEmpty()


def test_a_view_counts_for_a_product_that_only_a_later_copy_names(spark):
    rows = spark.createDataFrame([(1, None), (1, "P1"), (1, "P1"), (2, "P1"), (3, None)], "event_id long, product_id string")
    assert [tuple(r) for r in events.product_views(rows).collect()] == [("P1", 2)]
