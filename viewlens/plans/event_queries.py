"""Queries over the typed app view events (and the product catalog).

Each query is a function of ``(spark, folder)`` over the folder's stored
tables, returning a lazy DataFrame; beside each is the same result as
DuckDB SQL over the tables registered as views under their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import approx, catalog, events, forecast, models
from viewlens.session import scratch_path
from viewlens.sources import tables, warehouse

# One row per view for the SQL forms: copies agree on everything but received_at.
_VIEWS = "(SELECT DISTINCT ON (event_id) * FROM view_events ORDER BY event_id, received_at)"


def _ev(spark: SparkSession, folder: str) -> DataFrame:
    return tables.view_events(spark, folder)


PRODUCT_VIEWS_TYPED_SQL = """SELECT product_id, CAST(count(DISTINCT event_id) AS BIGINT) AS views
FROM view_events WHERE product_id IS NOT NULL GROUP BY 1"""


def product_views_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Views per product over the app events, each event once."""
    return events.product_views(_ev(spark, folder))


USER_TIME_TYPED_SQL = f"""SELECT user_id, CAST(sum(duration) AS BIGINT) AS total_time
FROM {_VIEWS} v WHERE user_id IS NOT NULL AND duration IS NOT NULL GROUP BY 1"""


def user_time_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Total viewing time per user over the app events, each event once."""
    return events.user_time(_ev(spark, folder))


USER_DEVICES_TYPED_SQL = """SELECT user_id, CAST(count(DISTINCT device_type) AS BIGINT) AS device_count
FROM view_events WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY 1"""


def user_devices_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct device types per user over the app events."""
    return events.user_devices(_ev(spark, folder))


EVENT_DEDUP_SQL = """SELECT DISTINCT ON (event_id) event_id, user_id, ts, product_id, category, duration,
       device_type, received_at
FROM view_events ORDER BY event_id, received_at"""


def _new_table(spark: SparkSession, label: str, table: str | None) -> tuple[str, str]:
    name = table or f"{label}_{uuid.uuid4().hex[:10]}"
    return name, scratch_path(spark, name)


def event_dedup(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The app events rewritten with one row per event, its first received
    copy, stored as a catalog table (a new one unless named) and read back.

    The table is bucketed by event_id: every per-view report run on it
    merges copies within each bucket, without shuffling the events again.
    """
    name, path = _new_table(spark, "events_dedup", table)
    dedup = events.first_copies(_ev(spark, folder)).select(*events.EVENT_COLUMNS)
    return warehouse.save_table(dedup, name, path, bucket_by="event_id")


USER_ACTIVITY_SUMMARY_SQL = f"""SELECT user_id, CAST(count(*) AS BIGINT) AS views,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration,
       CAST(count(DISTINCT device_type) AS BIGINT) AS device_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {_VIEWS} v WHERE user_id IS NOT NULL GROUP BY 1"""


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One activity row per user."""
    return events.user_activity_summary(_ev(spark, folder))


PRODUCT_ACTIVITY_SUMMARY_SQL = f"""SELECT product_id, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration,
       avg(duration) AS avg_duration
FROM {_VIEWS} v WHERE product_id IS NOT NULL GROUP BY 1"""


def product_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One activity row per product."""
    return events.product_activity_summary(_ev(spark, folder))


CATEGORY_SUMMARY_SQL = f"""SELECT category, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM {_VIEWS} v WHERE category IS NOT NULL GROUP BY 1"""


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Views, viewers and viewing time per category as stored."""
    return events.category_summary(_ev(spark, folder))


DAILY_PRODUCT_VIEWS_SQL = f"""SELECT CAST(ts AS DATE) AS view_date, product_id, CAST(count(*) AS BIGINT) AS views
FROM {_VIEWS} v WHERE ts IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2"""


def daily_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per product per calendar day."""
    return events.daily_product_views(_ev(spark, folder))


HOURLY_VIEWS_SQL = f"""SELECT date_trunc('hour', ts) AS hour_start, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM {_VIEWS} v WHERE ts IS NOT NULL GROUP BY 1"""


def hourly_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views and viewers per clock hour."""
    return events.hourly_views(_ev(spark, folder))


DEVICE_CATEGORY_MATRIX_SQL = f"""SELECT device_type, category, CAST(count(*) AS BIGINT) AS views
FROM {_VIEWS} v GROUP BY 1, 2"""


def device_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Views per device type and category."""
    return events.device_category_matrix(_ev(spark, folder))


USER_PRODUCT_VIEWS_SQL = f"""SELECT user_id, product_id, CAST(count(*) AS BIGINT) AS views,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration, max(ts) AS last_ts
FROM {_VIEWS} v WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2"""


def user_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views, viewing time and last view per user and product."""
    return events.user_product_views(_ev(spark, folder))


TOP_PRODUCTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS position,
       product_id, views
FROM ({PRODUCT_VIEWS_TYPED_SQL}) p
ORDER BY views DESC, product_id LIMIT 20"""


def top_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 most viewed products."""
    return events.top_products(_ev(spark, folder), k=k)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""SELECT category, position, product_id, views FROM (
  SELECT category, product_id, views,
         CAST(row_number() OVER (PARTITION BY category ORDER BY views DESC, product_id) AS INTEGER) AS position
  FROM (SELECT category, product_id, CAST(count(*) AS BIGINT) AS views
        FROM {_VIEWS} v WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2) c
) r WHERE position <= 3"""


def top_products_per_category(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The 3 most viewed products of each category."""
    return events.top_products_per_category(_ev(spark, folder), k=k)


TOP_USERS_BY_TIME_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total_time DESC, user_id) AS INTEGER) AS position,
       user_id, total_time
FROM ({USER_TIME_TYPED_SQL}) u
ORDER BY total_time DESC, user_id LIMIT 20"""


def top_users_by_time(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 users with the most viewing time."""
    return events.top_users_by_time(_ev(spark, folder), k=k)


REPORT_DISPLAY_CAP_SQL = """SELECT CAST(row_number() OVER (ORDER BY duration DESC NULLS LAST, event_id, received_at) AS INTEGER)
         AS position, event_id, user_id, ts, product_id, category, duration, device_type, received_at
FROM view_events ORDER BY duration DESC NULLS LAST, event_id, received_at LIMIT 5000"""


def report_display_cap(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """The first 5,000 stored rows, longest views first, as a dashboard shows them."""
    return events.report_display_cap(_ev(spark, folder), n=n)


LATE_ARRIVALS_SQL = f"""SELECT event_id, ts, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM {_VIEWS} v
WHERE ts IS NOT NULL AND ts <= received_at
  AND floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) >= 3600"""


def late_arrivals(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    """Views that reached the collector an hour or more after they happened."""
    return events.late_arrivals(_ev(spark, folder), threshold_seconds=threshold_seconds)


NEW_USERS_PER_DAY_SQL = """SELECT CAST(first_ts AS DATE) AS view_date, CAST(count(*) AS BIGINT) AS new_users
FROM (SELECT user_id, min(ts) AS first_ts FROM view_events
      WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1) f GROUP BY 1"""


def new_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Users seen for the first time, per day."""
    return events.new_users_per_day(_ev(spark, folder))


WEEKLY_ACTIVE_USERS_SQL = """SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM view_events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users per Monday-started week."""
    return events.weekly_active_users(_ev(spark, folder))


USER_SESSIONS_SQL = f"""WITH v AS (SELECT event_id, user_id, ts, duration FROM {_VIEWS} x
                            WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS views,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM n GROUP BY user_id, session_no"""


def user_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Per-user sessions split at idle gaps over 30 minutes."""
    return events.user_sessions(_ev(spark, folder), gap_seconds=gap_seconds)


DURATION_HISTOGRAM_SQL = f"""SELECT CAST(CASE WHEN duration < 0 THEN -1 WHEN duration = 0 THEN 0
                   ELSE 1::BIGINT << (length(bin(duration)) - 1) END AS BIGINT) AS bucket_low,
       CAST(count(*) AS BIGINT) AS views
FROM {_VIEWS} v WHERE duration IS NOT NULL GROUP BY 1"""


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Views per power-of-two duration bucket."""
    return events.duration_histogram(_ev(spark, folder))


DURATION_MEDIAN_BY_CATEGORY_SQL = f"""SELECT category, CAST(count(*) AS BIGINT) AS n,
       CAST(quantile_cont(duration, 0.5) AS DOUBLE) AS median_duration
FROM {_VIEWS} v WHERE category IS NOT NULL AND duration IS NOT NULL GROUP BY 1"""


def duration_median_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median duration per category."""
    return events.duration_median_by_category(_ev(spark, folder))


DEVICE_SHARE_PER_DAY_SQL = f"""SELECT view_date, device_type, views,
       views / sum(views) OVER (PARTITION BY view_date) AS share
FROM (SELECT CAST(ts AS DATE) AS view_date, device_type, CAST(count(*) AS BIGINT) AS views
      FROM {_VIEWS} v WHERE ts IS NOT NULL GROUP BY 1, 2) c"""


def device_share_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each device type's share of the day's views."""
    return events.device_share_per_day(_ev(spark, folder))


CRAWLER_USERS_SQL = f"""SELECT user_id, date_trunc('hour', ts) AS hour_start, CAST(count(*) AS BIGINT) AS views
FROM {_VIEWS} v WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 60"""


def crawler_users(spark: SparkSession, folder: str, threshold: int = 60) -> DataFrame:
    """User-hours with 60 or more views."""
    return events.crawler_users(_ev(spark, folder), threshold=threshold)


EVENT_VALIDATION_SQL = """SELECT DISTINCT event_id, received_at, reason FROM (
  SELECT event_id, received_at,
    CASE WHEN user_id IS NULL OR trim(user_id) = '' THEN 'missing_user'
         WHEN product_id IS NULL OR trim(product_id) = '' THEN 'missing_product'
         WHEN ts IS NULL THEN 'missing_ts'
         WHEN duration IS NULL OR duration < 0 THEN 'bad_duration'
         WHEN ts > received_at THEN 'ts_after_receipt' END AS reason
  FROM view_events) r WHERE reason IS NOT NULL"""


def event_validation(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Invalid app event rows with the first rule each breaks, written to a
    quarantine table (read back), while the valid rows are passed on
    unchanged to a table of their own (``<quarantine table>_valid``)."""
    name, path = _new_table(spark, "events_quarantine", table)
    ev = _ev(spark, folder)
    warehouse.save_table(events.valid_events(ev), f"{name}_valid", f"{path}_valid")
    return warehouse.save_table(events.event_validation(ev), name, path)


# ------------------------------------------------------------------- catalog

UNKNOWN_PRODUCTS_SQL = f"""SELECT p.product_id, p.views FROM ({PRODUCT_VIEWS_TYPED_SQL}) p
WHERE p.product_id NOT IN (SELECT product_id FROM products)"""


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Viewed product ids the catalog does not know, with their views."""
    return catalog.unknown_products(_ev(spark, folder), tables.products(spark, folder))


CATALOG_CATEGORY_MISMATCH_SQL = f"""SELECT v.product_id, v.category AS event_category, p.category AS catalog_category,
       CAST(count(*) AS BIGINT) AS views
FROM {_VIEWS} v JOIN products p ON v.product_id = p.product_id
WHERE v.category IS NOT NULL AND p.category IS NOT NULL
  AND lower(trim(v.category)) <> lower(trim(p.category))
GROUP BY 1, 2, 3"""


def catalog_category_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose events carry a category other than the catalog's."""
    return catalog.category_mismatch(_ev(spark, folder), tables.products(spark, folder))


CATALOG_CATEGORY_VIEWS_SQL = f"""SELECT p.category, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT v.user_id) AS BIGINT) AS users,
       CAST(coalesce(sum(v.duration), 0) AS BIGINT) AS total_duration
FROM {_VIEWS} v LEFT JOIN products p ON v.product_id = p.product_id
WHERE v.product_id IS NOT NULL GROUP BY 1"""


def catalog_category_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views, viewers and viewing time per catalog category of the viewed product."""
    return catalog.catalog_category_views(_ev(spark, folder), tables.products(spark, folder))


# ----------------------------------------------------------------- estimates


def approx_devices_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct device types per user."""
    return approx.approx_devices_per_user(_ev(spark, folder))


def approx_users_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct viewers per product."""
    return approx.approx_users_per_product(_ev(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 duration per category."""
    return approx.approx_duration_quantiles(_ev(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Products with at least 1% of all views."""
    return approx.heavy_hitter_products(_ev(spark, folder), support=support)


def sampled_category_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per category estimated from a 10% sample of events."""
    return approx.sampled_category_views(_ev(spark, folder), fraction=0.1, seed=42)


HEAVY_HITTER_PRODUCTS_SQL = f"""WITH c AS (SELECT product_id, CAST(count(*) AS BIGINT) AS views_est
                FROM {_VIEWS} v WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, views_est FROM c WHERE views_est >= 0.01 * (SELECT sum(views_est) FROM c)"""


# -------------------------------------------------------------------- models


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Users grouped into behaviour segments by k-means."""
    return models.user_segments(_ev(spark, folder))


def device_type_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted device type of app views sent without one."""
    predictions, _ = models.device_type_imputation(_ev(spark, folder))
    return predictions


def device_type_imputation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the device-type model and of the per-user baseline."""
    _, report = models.device_type_imputation(_ev(spark, folder))
    return report


# Views per event-time hour, counted when the first copy arrived within two
# hours after the end of its hour.
HOURLY_VIEWS_WATERMARK_SQL = """SELECT date_trunc('hour', ts) AS window_start, CAST(count(*) AS BIGINT) AS views
FROM (SELECT DISTINCT ON (event_id) * FROM view_events WHERE ts IS NOT NULL ORDER BY event_id, received_at) v
WHERE received_at < date_trunc('hour', ts) + INTERVAL 3 HOUR
GROUP BY 1"""


# ------------------------------------------------------------- normalised values

DEVICE_CLASS_VIEWS_SQL = f"""SELECT CASE
         WHEN device_type IS NULL THEN NULL
         WHEN regexp_matches(lower(trim(device_type)), 'mob|móvil|movil|phone') THEN 'mobile'
         WHEN regexp_matches(lower(trim(device_type)), 'desk|pc|computer') THEN 'desktop'
         WHEN regexp_matches(lower(trim(device_type)), 'tab') THEN 'tablet'
         WHEN regexp_matches(lower(trim(device_type)), 'tv') THEN 'tv'
         ELSE 'other' END AS device_class,
       CAST(count(*) AS BIGINT) AS views
FROM {_VIEWS} v GROUP BY 1"""


def device_class_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per normalised device class."""
    return events.device_class_views(_ev(spark, folder))


CATEGORY_VIEWS_NORMALISED_SQL = f"""SELECT lower(trim(category)) AS category, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM {_VIEWS} v WHERE category IS NOT NULL GROUP BY 1"""


def category_views_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Views, viewers and time per trimmed, lower-cased category."""
    return events.category_views_normalised(_ev(spark, folder))


def hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast app views per hour for the last known week and the week to come."""
    return forecast.hourly_forecast(_ev(spark, folder))[0]


def hourly_demand_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the forecast for the last known week, next to repeating the week before."""
    return forecast.hourly_forecast(_ev(spark, folder))[1]
