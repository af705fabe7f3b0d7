"""Reports over typed app view events.

App events can be delivered more than once: copies share ``event_id`` and
agree on every column but ``received_at``. A "view" is therefore a distinct
``event_id``. Most reports first reduce the events to one row per view with
``distinct_views`` (a hash aggregate on ``event_id`` with a partial step, so
redeliveries are merged before the shuffle) and then aggregate once more on
the report's key. Keys are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.devices import device_class
from viewlens.functions.time import hour_start, micros_between, week_start, whole_seconds_between
from viewlens.operators.ordering import limit_rows

EVENT_COLUMNS = ["event_id", "user_id", "ts", "product_id", "category", "duration", "device_type", "received_at"]


def distinct_views(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``event_id`` with the given columns, taken from the view's
    first received copy.

    Copies should agree on everything but ``received_at``; when a copy lacks
    a value the others have, the first received copy decides, as it does in
    ``first_copies``. ``min_by`` is a declarative aggregate, so every task
    merges the copies it holds before the shuffle on ``event_id``.
    """
    cols = [c for c in columns if c not in ("event_id", "received_at")]
    picked = F.min_by(F.struct(*cols), F.col("received_at")).alias("v")
    return events.groupBy("event_id").agg(picked).select("event_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def views_with(events: DataFrame, columns: list[str], required: list[str] = ()) -> DataFrame:
    """``distinct_views`` of the given columns, keeping the views whose
    ``required`` columns are all non-null (decided on the first copy)."""
    views = distinct_views(events, columns)
    for c in required:
        views = views.where(F.col(c).isNotNull())
    return views


def first_copies(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the smallest ``received_at``.

    ``min_by`` over a struct is a declarative aggregate, so each task keeps
    one candidate per event before the shuffle. Copies tied on
    ``received_at`` are identical rows, so the choice is fixed.
    """
    others = [c for c in events.columns if c != "event_id"]
    return (
        events.groupBy("event_id")
        .agg(F.min_by(F.struct(*others), F.col("received_at")).alias("copy"))
        .select("event_id", *[F.col(f"copy.{c}").alias(c) for c in others])
    )


def arrivals(events: DataFrame) -> DataFrame:
    """One row per view: its ``ts`` (from the first received copy) and its
    arrival, the earliest ``received_at``."""
    return events.groupBy("event_id").agg(
        F.min_by("ts", "received_at").alias("ts"), F.min("received_at").alias("received_at")
    )


# ----------------------------------------------------------- per-key counts


def product_views(events: DataFrame) -> DataFrame:
    """Distinct views per non-null product: ``(product_id, views)``."""
    v = events.where(F.col("product_id").isNotNull()).select("event_id", "product_id").distinct()
    return v.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))


def user_time(events: DataFrame) -> DataFrame:
    """Total duration per user over distinct views, as a 64-bit sum."""
    v = views_with(events, ["user_id", "duration"], required=["user_id", "duration"])
    return v.groupBy("user_id").agg(F.sum(F.col("duration").cast("bigint")).alias("total_time"))


def user_devices(events: DataFrame) -> DataFrame:
    """Distinct device strings per user; redeliveries change nothing, so no
    de-duplication by event is needed before the distinct count."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("device_type").isNotNull())
    return rows.groupBy("user_id").agg(F.count_distinct("device_type").alias("device_count"))


def _sum_duration() -> Column:
    return F.coalesce(F.sum(F.col("duration").cast("bigint")), F.lit(0)).cast("bigint").alias("total_duration")


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user: views, total duration, distinct devices, first and last view time.

    Views and times are summed over distinct views; the device count is a
    distinct count, which copies do not change. Both come from one
    aggregation over the de-duplicated views.
    """
    v = views_with(events, ["user_id", "duration", "device_type", "ts"], required=["user_id"])
    return v.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        _sum_duration(),
        F.count_distinct("device_type").alias("device_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def product_activity_summary(events: DataFrame) -> DataFrame:
    """Per product: views, distinct viewers, total and mean duration."""
    v = views_with(events, ["product_id", "user_id", "duration"], required=["product_id"])
    return v.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        _sum_duration(),
        F.avg("duration").alias("avg_duration"),
    )


def category_summary(events: DataFrame) -> DataFrame:
    """Per category as stored: views, distinct viewers, total duration."""
    v = views_with(events, ["category", "user_id", "duration"], required=["category"])
    return v.groupBy("category").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        _sum_duration(),
    )


def daily_product_views(events: DataFrame) -> DataFrame:
    """Views per product per calendar day of ``ts`` (no zone conversion)."""
    v = views_with(events, ["ts", "product_id"], required=["ts", "product_id"])
    return v.groupBy(F.to_date("ts").alias("view_date"), "product_id").agg(F.count(F.lit(1)).alias("views"))


def hourly_views(events: DataFrame) -> DataFrame:
    """Views and distinct viewers per clock hour of ``ts``."""
    v = views_with(events, ["ts", "user_id"], required=["ts"])
    return v.groupBy(hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")
    )


def device_category_matrix(events: DataFrame) -> DataFrame:
    """Views per (device_type, category); NULL is a group in either column."""
    v = distinct_views(events, ["device_type", "category"])
    return v.groupBy("device_type", "category").agg(F.count(F.lit(1)).alias("views"))


def user_product_views(events: DataFrame) -> DataFrame:
    """Per (user, product): views, total duration and last view time."""
    v = views_with(events, ["user_id", "product_id", "duration", "ts"], required=["user_id", "product_id"])
    return v.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("views"), _sum_duration(), F.max("ts").alias("last_ts")
    )


# ------------------------------------------------------------------ rankings


def top_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed products; ties by product_id in byte order."""
    ranked = limit_rows(product_views(events), [F.col("views").desc(), F.col("product_id").asc()], k)
    return ranked.select("position", "product_id", "views")


def top_users_by_time(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most total viewing time; ties by user_id."""
    ranked = limit_rows(user_time(events), [F.col("total_time").desc(), F.col("user_id").asc()], k)
    return ranked.select("position", "user_id", "total_time")


def top_products_per_category(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed products within each category.

    Counts are per (category, product); the ranking window then partitions
    by category over those counts only, which number far fewer than the
    views. Spark plans the ``position <= k`` filter as a per-task group limit
    before the window's shuffle.
    """
    v = views_with(events, ["category", "product_id"], required=["category", "product_id"])
    counts = v.groupBy("category", "product_id").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("category").orderBy(F.col("views").desc(), F.col("product_id").asc())
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("category", "position", "product_id", "views")
    )


def report_display_cap(events: DataFrame, n: int = 5000) -> DataFrame:
    """The first ``n`` stored rows, longest views first (nulls last), then by
    event_id and received_at, numbered by position; every stored row takes part."""
    order = [F.col("duration").desc_nulls_last(), F.col("event_id").asc(), F.col("received_at").asc()]
    ranked = limit_rows(events, order, n)
    return ranked.select("position", *EVENT_COLUMNS)


# -------------------------------------------------------------- time reports


def late_arrivals(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Views whose arrival (earliest received_at) came at least
    ``threshold_seconds`` whole seconds after ``ts``."""
    a = arrivals(events).where(F.col("ts").isNotNull())
    lag_seconds = whole_seconds_between(F.col("ts"), F.col("received_at"))
    return a.select("event_id", "ts", "received_at", lag_seconds.alias("lag_seconds")).where(
        (F.col("ts") <= F.col("received_at")) & (F.col("lag_seconds") >= threshold_seconds)
    )


def new_users_per_day(events: DataFrame) -> DataFrame:
    """Users counted on the day of their first view."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    firsts = rows.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
    return firsts.groupBy(F.to_date("first_ts").alias("view_date")).agg(F.count(F.lit(1)).alias("new_users"))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users per calendar week, weeks starting on Monday."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    week = week_start(F.col("ts"))
    return rows.groupBy(week.alias("week_start")).agg(F.count_distinct("user_id").alias("active_users"))


def duration_bucket(d: Column) -> Column:
    """-1 for negatives, 0 for 0, else the largest power of two not above d."""
    # Bit length of d, from its binary digits, gives an exact floor(log2(d)).
    exponent = F.length(F.bin(d.cast("bigint"))) - 1
    return (
        F.when(d < 0, F.lit(-1).cast("bigint"))
        .when(d == 0, F.lit(0).cast("bigint"))
        .otherwise(F.pow(F.lit(2.0), exponent).cast("bigint"))
    )


def duration_histogram(events: DataFrame) -> DataFrame:
    """Views per power-of-two duration bucket."""
    v = views_with(events, ["duration"], required=["duration"])
    return v.groupBy(duration_bucket(F.col("duration")).alias("bucket_low")).agg(F.count(F.lit(1)).alias("views"))


def duration_median_by_category(events: DataFrame) -> DataFrame:
    """Exact median duration per category (mean of the middle two when even).

    ``percentile`` is exact: it keeps a count per distinct duration of the
    category, so its memory grows with distinct durations, not with views.
    """
    v = views_with(events, ["category", "duration"], required=["category", "duration"])
    return v.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("duration"), 0.5).alias("median_duration")
    )


def device_share_per_day(events: DataFrame) -> DataFrame:
    """Each device type's share of the day's views (NULL device is a group).

    The day total is a window over the small (day, device) count table.
    """
    v = views_with(events, ["ts", "device_type"], required=["ts"])
    counts = v.groupBy(F.to_date("ts").alias("view_date"), "device_type").agg(F.count(F.lit(1)).alias("views"))
    day = Window.partitionBy("view_date")
    return counts.withColumn("share", F.col("views") / F.sum("views").over(day))


def crawler_users(events: DataFrame, threshold: int = 60) -> DataFrame:
    """User-hours with at least ``threshold`` views: machine-like accounts."""
    v = views_with(events, ["user_id", "ts"], required=["user_id", "ts"])
    counts = v.groupBy("user_id", hour_start(F.col("ts")).alias("hour_start")).agg(F.count(F.lit(1)).alias("views"))
    return counts.where(F.col("views") >= threshold)


def user_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user: a new session starts at a view more than
    ``gap_seconds`` after the previous one (exactly the gap continues it).

    Plan, safe for a user holding a large share of all views:

    1. Each view falls in a time bucket ``gap_seconds`` wide. Two views in
       the same bucket are less than the gap apart, so they always share a
       session; one hash aggregation per (user, bucket) reduces the views to
       first and last time, count and duration sum (partial before the
       shuffle, no sort).
    2. Only the bucket rows are ordered per user: a bucket starts a new
       session when its first view is more than the gap after the previous
       bucket's last view. A user has at most one row per bucket, so this
       window's groups are bounded by time span (48 rows a day at 30
       minutes), not by how many views the user has.
    3. One aggregation per (user, session) closes the sessions.
    """
    v = views_with(events, ["user_id", "ts", "duration"], required=["user_id", "ts"])
    gap_us = gap_seconds * 1_000_000
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    bucket = F.floor(micros_between(epoch, F.col("ts")) / F.lit(gap_us))
    buckets = v.groupBy("user_id", bucket.alias("bucket")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("views"),
        F.sum(F.col("duration").cast("bigint")).alias("duration_sum"),
    )
    w = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("last_ts").over(w)
    starts = buckets.withColumn(
        "new_session",
        F.when(prev_last.isNull() | (micros_between(prev_last, F.col("first_ts")) > gap_us), 1).otherwise(0),
    )
    numbered = starts.withColumn(
        "session_no", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("views").alias("views"),
        F.coalesce(F.sum("duration_sum"), F.lit(0)).cast("bigint").alias("total_duration"),
    ).drop("session_no")


# ----------------------------------------------------------------- validation

EVENT_REASONS = ["missing_user", "missing_product", "missing_ts", "bad_duration", "ts_after_receipt"]


def event_invalid_reason(user: Column, product: Column, ts: Column, duration: Column, received: Column) -> Column:
    """First broken rule of an app event, NULL for a valid one."""

    def missing(c: Column) -> Column:
        return c.isNull() | (F.trim(c) == "")

    return (
        F.when(missing(user), "missing_user")
        .when(missing(product), "missing_product")
        .when(ts.isNull(), "missing_ts")
        .when(duration.isNull() | (duration < 0), "bad_duration")
        .when(ts > received, "ts_after_receipt")
    )


def with_event_reason(events: DataFrame) -> DataFrame:
    reason = event_invalid_reason(
        F.col("user_id"), F.col("product_id"), F.col("ts"), F.col("duration"), F.col("received_at")
    )
    return events.withColumn("reason", reason)


def event_validation(events: DataFrame) -> DataFrame:
    """Invalid rows with the first rule each breaks: (event_id, received_at, reason).

    Rows equal in event_id and received_at are identical copies and give one row.
    """
    return (
        with_event_reason(events)
        .where(F.col("reason").isNotNull())
        .select("event_id", "received_at", "reason")
        .dropDuplicates(["event_id", "received_at"])
    )


def valid_events(events: DataFrame) -> DataFrame:
    """The rows that pass every rule, unchanged."""
    return with_event_reason(events).where(F.col("reason").isNull()).drop("reason")


def device_class_views(events: DataFrame) -> DataFrame:
    """Views per coarse device class (mobile, desktop, tablet, tv, other;
    NULL when the view carries no device), folding case, padding and
    spellings such as ``Móvil`` or ``smart-tv``."""
    v = distinct_views(events, ["device_type"])
    return v.groupBy(device_class(F.col("device_type")).alias("device_class")).agg(F.count(F.lit(1)).alias("views"))


def category_views_normalised(events: DataFrame) -> DataFrame:
    """Views, distinct viewers and total duration per category once trimmed
    of spaces and lower-cased, so ``AUDIO`` and `` audio`` are one row."""
    v = views_with(events, ["category", "user_id", "duration"], required=["category"])
    return v.groupBy(F.lower(F.trim(F.col("category"))).alias("category")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("users"),
        _sum_duration(),
    )
