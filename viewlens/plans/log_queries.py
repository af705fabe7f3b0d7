"""Queries over the landed log lines of a data set folder.

Each query is a function of ``(spark, folder)`` that reads the folder's
stored tables and returns a lazy DataFrame. Beside each query is the same
result written as DuckDB SQL over the tables registered as views under
their names; the test suite checks one against the other.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import audit, events, log_reports, typed_log
from viewlens.operators.profile import profile
from viewlens.plans import event_queries as eq
from viewlens.session import checkpoint_dir
from viewlens.sources import tables, warehouse
from viewlens.functions.time import hour_start

# ------------------------------------------------------------ SQL building blocks
# DuckDB forms of the line rules; lists in DuckDB are 1-based, like field numbers.


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _duration(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _timestamp(x: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S') END"


# Lines with their cleaned text and fields, as the common start of the line queries.
LINE_FIELDS_CTE = r"""
WITH lines AS (
  SELECT line_id, file_id, line_no, value AS raw,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(value, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(value, '\r$', '') END AS value
  FROM raw_log_lines
), fields AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' AND contains(value, ',') THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM lines
)"""

TYPED_LOG_CTE = f"""{LINE_FIELDS_CTE}, typed AS (
  SELECT line_id, file_id,
         {_trim('f[1]')} AS user_id,
         {_timestamp(_trim('f[2]'))} AS ts,
         {_trim('f[3]')} AS product_id,
         {_trim('f[4]')} AS category,
         {_duration(_trim('f[5]'))} AS duration,
         {_trim('f[6]')} AS device_type
  FROM fields WHERE NOT starts_with(value, 'user_id,timestamp')
)"""

# -------------------------------------------------------------- the log reports

PRODUCT_VIEWS_JOB_SQL = f"""{LINE_FIELDS_CTE}
SELECT f[3] AS product_id, CAST(count(*) AS BIGINT) AS views
FROM fields WHERE NOT starts_with(value, 'user_id,timestamp') AND len(f) >= 3
GROUP BY 1"""

USER_TIME_JOB_SQL = f"""{LINE_FIELDS_CTE}, t AS (
  SELECT {_trim('f[1]')} AS user_id, {_duration(_trim('f[5]'))} AS duration
  FROM fields WHERE line_no <> 1 AND len(f) >= 5
)
SELECT user_id, CAST(sum(duration) AS BIGINT) AS total_time
FROM t WHERE duration IS NOT NULL GROUP BY 1"""

USER_DEVICES_JOB_SQL = f"""{LINE_FIELDS_CTE}
SELECT replace({_trim('f[1]')}, '"', '') AS user_id,
       CAST(count(DISTINCT replace({_trim('f[6]')}, '"', '')) AS BIGINT) AS device_count
FROM fields WHERE NOT starts_with(value, 'user_id') AND len(f) >= 6
GROUP BY 1"""

ALL_REPORTS_JOB_SQL = f"""WITH v AS ({PRODUCT_VIEWS_JOB_SQL}),
t AS ({USER_TIME_JOB_SQL}),
d AS ({USER_DEVICES_JOB_SQL})
SELECT 'views_per_product' AS report, product_id || chr(9) || CAST(views AS VARCHAR) AS value FROM v
UNION ALL SELECT 'total_time_per_user', user_id || chr(9) || CAST(total_time AS VARCHAR) FROM t
UNION ALL SELECT 'devices_per_user', user_id || chr(9) || CAST(device_count AS VARCHAR) FROM d"""

DURATION_REJECTS_SQL = f"""{LINE_FIELDS_CTE}
SELECT line_id, raw AS value, 'invalid_duration' AS reason
FROM fields
WHERE line_no <> 1 AND len(f) >= 5 AND ({_duration(_trim('f[5]'))}) IS NULL"""


def product_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Views per product over the landed log lines: ``(product_id, views)``."""
    return log_reports.product_views_report(tables.log_lines(spark, folder))


def user_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total viewing time per user over the landed log lines: ``(user_id, total_time)``."""
    return log_reports.user_time_report(tables.log_lines(spark, folder))


def user_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct device types per user over the landed log lines: ``(user_id, device_count)``."""
    return log_reports.user_devices_report(tables.log_lines(spark, folder))


def all_report_lines(lines: DataFrame) -> DataFrame:
    """The three reports over the same lines as ``(report, value)``, value
    being the report file line ``key<TAB>number``; one scan, one aggregation."""
    combined = log_reports.combined_reports(lines)
    value = F.concat(F.col("key"), F.lit("\t"), F.col("metric").cast("string"))
    return combined.select("report", value.alias("value"))


def all_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """All three report files' lines over the landed log lines: ``(report, value)``."""
    return all_report_lines(tables.log_lines(spark, folder))


def duration_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the time report rejects for a bad duration: ``(line_id, value, reason)``."""
    return log_reports.rejected_durations(tables.log_lines(spark, folder))


# ------------------------------------------------------------------- typed log

TYPED_LOG_PARSE_SQL = f"""{TYPED_LOG_CTE}
SELECT line_id, user_id, ts, product_id, category, duration, device_type FROM typed"""


def typed_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The typed log: one row per data line with the six columns, NULL where
    missing or invalid."""
    return typed_log.typed_log_rows(tables.log_lines(spark, folder))


WEB_HOURLY_VIEWS_SQL = f"""{TYPED_LOG_CTE}
SELECT date_trunc('hour', ts) AS hour_start, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM typed WHERE ts IS NOT NULL GROUP BY 1"""


def web_hourly_views(spark: SparkSession, folder: str) -> DataFrame:
    """Web views (typed log rows, repeats counted) and distinct viewers per clock hour."""
    rows = typed_log_parse(spark, folder)
    # Rows without a time fall in the NULL hour, whose count of times is 0;
    # testing that count after aggregating keeps the line parse from running
    # twice (once in a pushed-down filter, once in the projection).
    counts = rows.groupBy(hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count("ts").alias("views"), F.count_distinct("user_id").alias("users")
    )
    return counts.where(F.col("views") > 0)


CATEGORY_VIEWS_SQL = """SELECT category,
       count(*) FILTER (WHERE duration >= :min_duration) AS views,
       CAST(sum(duration) FILTER (WHERE duration >= :min_duration) AS BIGINT) AS total_duration
FROM {typed_log}
GROUP BY category
HAVING count(*) FILTER (WHERE duration >= :min_duration) > 0"""

# The same result at the default bound of 0, from the stored lines.
CATEGORY_VIEWS_FROM_ZERO_SQL = f"""{TYPED_LOG_CTE}
SELECT category, CAST(count(*) AS BIGINT) AS views, CAST(sum(duration) AS BIGINT) AS total_duration
FROM typed WHERE duration IS NOT NULL AND duration >= 0 GROUP BY category"""


def category_views_sql(spark: SparkSession, folder: str, min_duration: int = 0) -> DataFrame:
    """Ad-hoc SQL over the typed log: views and total duration per category
    for views of at least ``min_duration`` seconds, passed as a bound
    parameter (never spliced into the SQL text)."""
    typed = typed_log_parse(spark, folder)
    return spark.sql(CATEGORY_VIEWS_SQL, args={"min_duration": int(min_duration)}, typed_log=typed)


# ---------------------------------------------------------------------- audits

FILE_QUALITY_AUDIT_SQL = f"""{LINE_FIELDS_CTE}, c AS (
  SELECT file_id,
    CASE WHEN value IN ('user_id,timestamp,product_id,category,duration',
                        'user_id,timestamp,product_id,category,duration,device_type') THEN 'header'
         WHEN {_trim('value')} = '' THEN 'blank'
         WHEN len(f) < 5 THEN 'short'
         WHEN ({_duration(_trim('f[5]'))}) IS NULL THEN 'bad_duration'
         ELSE 'good' END AS cls,
    CASE WHEN line_no = 1 AND value = 'user_id,timestamp,product_id,category,duration' THEN 5
         WHEN line_no = 1 AND value = 'user_id,timestamp,product_id,category,duration,device_type' THEN 6 END AS layout
  FROM fields
)
SELECT file_id, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE cls = 'header') AS BIGINT) AS header_lines,
  CAST(count(*) FILTER (WHERE cls = 'blank') AS BIGINT) AS blank_lines,
  CAST(count(*) FILTER (WHERE cls = 'short') AS BIGINT) AS short_lines,
  CAST(count(*) FILTER (WHERE cls = 'bad_duration') AS BIGINT) AS bad_duration_lines,
  CAST(max(layout) AS INTEGER) AS header_columns
FROM c GROUP BY file_id"""


def file_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: counts of header, blank, short and bad-duration lines
    and the header layout."""
    return audit.file_quality_audit(tables.log_lines(spark, folder))


DROP_REASONS_PER_REPORT_SQL = f"""{LINE_FIELDS_CTE}, fates AS (
  SELECT 'views_per_product' AS report,
    CASE WHEN starts_with(value, 'user_id,timestamp') THEN 'header'
         WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'kept' END AS fate FROM fields
  UNION ALL
  SELECT 'total_time_per_user',
    CASE WHEN line_no = 1 THEN 'first_line'
         WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN ({_duration(_trim('f[5]'))}) IS NULL THEN 'invalid_duration' ELSE 'kept' END FROM fields
  UNION ALL
  SELECT 'devices_per_user',
    CASE WHEN starts_with(value, 'user_id') THEN 'header'
         WHEN len(f) < 6 THEN 'too_few_fields' ELSE 'kept' END FROM fields
)
SELECT report, fate, CAST(count(*) AS BIGINT) AS lines FROM fates GROUP BY 1, 2"""


def drop_reasons_per_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per report and the rule that drops them (or ``kept``)."""
    return audit.drop_reasons_per_report(tables.log_lines(spark, folder))


DUPLICATE_LINES_SQL = """SELECT value, CAST(count(*) AS BIGINT) AS copies
FROM raw_log_lines GROUP BY value HAVING count(*) >= 2"""


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts, exactly as stored, that occur at least twice, with their copies."""
    return audit.duplicate_lines(tables.raw_log_lines(spark, folder))


MANIFEST_RECONCILE_SQL = """
SELECT DISTINCT file_id, 'no_manifest' AS issue FROM raw_log_lines
WHERE file_id NOT IN (SELECT file_id FROM log_files)
UNION ALL
SELECT file_id, 'no_lines' FROM log_files
WHERE file_id NOT IN (SELECT file_id FROM raw_log_lines)
UNION ALL
SELECT file_id, 'repeated_name' FROM log_files
WHERE file_name IN (SELECT file_name FROM log_files GROUP BY file_name HAVING count(*) > 1)"""


def manifest_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Files missing from the manifest or from the lines, and names registered twice."""
    return audit.manifest_reconcile(tables.raw_log_lines(spark, folder), tables.log_files(spark, folder))


# ------------------------------------------------------------- both channels

CHANNEL_PRODUCT_VIEWS_SQL = f"""WITH web AS ({PRODUCT_VIEWS_JOB_SQL}),
app AS ({eq.PRODUCT_VIEWS_TYPED_SQL})
SELECT coalesce(web.product_id, app.product_id) AS product_id,
       coalesce(web.views, 0) AS web_views, coalesce(app.views, 0) AS app_views
FROM web FULL OUTER JOIN app ON web.product_id = app.product_id"""


def channel_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per product from the web log files and from the app, side by side.

    Both sides are aggregated before the join, so the join sees one row per
    product and channel, however skewed the views are.
    """
    web = product_views_job(spark, folder).withColumnRenamed("views", "web_views")
    app = events.product_views(tables.view_events(spark, folder)).withColumnRenamed("views", "app_views")
    joined = web.join(app, "product_id", "full_outer")
    return joined.select(
        "product_id",
        F.coalesce("web_views", F.lit(0)).alias("web_views"),
        F.coalesce("app_views", F.lit(0)).alias("app_views"),
    )


# ------------------------------------------------------------------- warehouse

TYPED_LOG_WITH_FILE_SQL = f"""{TYPED_LOG_CTE}
SELECT line_id, file_id, user_id, ts, product_id, category, duration, device_type FROM typed"""


def warehouse_log_load(spark: SparkSession, folder: str, table: str | None = None, path: str | None = None) -> DataFrame:
    """Parse the landed log lines and store them as a catalog table, read
    back by name. A data set has one table, so that loading it again adds only
    new lines; without a path, its files go to the shared checkpoint folder."""
    name = table or f"typed_log_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    location = path or f"{checkpoint_dir(spark)}/{name}"
    typed = warehouse.typed_lines_with_file(tables.log_lines(spark, folder))
    return warehouse.store_typed_log(spark, typed, name, location)


# ---------------------------------------------------------------- quarantine

QUARANTINE_SQL = f"""{LINE_FIELDS_CTE}, r AS (
  SELECT line_id, file_id, raw AS value,
    CASE WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN ({_timestamp(_trim('f[2]'))}) IS NULL THEN 'invalid_timestamp'
         WHEN ({_duration(_trim('f[5]'))}) IS NULL THEN 'invalid_duration' END AS reason
  FROM fields
  WHERE NOT starts_with(value, 'user_id,timestamp') AND {_trim('value')} <> ''
)
SELECT line_id, file_id, value, reason FROM r WHERE reason IS NOT NULL"""


# ------------------------------------------------------------ landing audits

FILE_LANDING_DELAY_SQL = f"""{TYPED_LOG_CTE}, last AS (SELECT file_id, max(ts) AS last_view_ts FROM typed GROUP BY 1)
SELECT l.file_id, m.collector, m.landed_at, l.last_view_ts,
       CAST(floor((epoch_us(m.landed_at) - epoch_us(l.last_view_ts)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM last l JOIN log_files m ON l.file_id = m.file_id"""


def file_landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: its latest view time and how long after it the file landed."""
    typed = warehouse.typed_lines_with_file(tables.log_lines(spark, folder))
    return audit.file_landing_delay(typed, tables.log_files(spark, folder))


COLLECTOR_QUALITY_SQL = f"""WITH a AS ({FILE_QUALITY_AUDIT_SQL})
SELECT m.collector, CAST(count(*) AS BIGINT) AS files, CAST(sum(a.lines) AS BIGINT) AS lines,
       CAST(sum(a.header_lines) AS BIGINT) AS header_lines, CAST(sum(a.blank_lines) AS BIGINT) AS blank_lines,
       CAST(sum(a.short_lines) AS BIGINT) AS short_lines,
       CAST(sum(a.bad_duration_lines) AS BIGINT) AS bad_duration_lines
FROM a LEFT JOIN log_files m ON a.file_id = m.file_id GROUP BY 1"""


def collector_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector: files and lines, with header, blank, short and bad-duration lines."""
    return audit.collector_quality(tables.log_lines(spark, folder), tables.log_files(spark, folder))


# --------------------------------------------------------------- report drift


def _drift_sql(name: str, web: str, app: str, key: str, metric: str) -> str:
    return f"""SELECT '{name}' AS report, coalesce(w.{key}, a.{key}) AS key,
       coalesce(w.{metric}, 0) AS web_value, coalesce(a.{metric}, 0) AS app_value
FROM ({web}) w FULL OUTER JOIN ({app}) a ON w.{key} = a.{key}"""


# Each log report next to the app-event report, per key, 0 where a side has no row.
REPORT_DRIFT_SQL = "\nUNION ALL\n".join(
    [
        _drift_sql("views_per_product", PRODUCT_VIEWS_JOB_SQL, eq.PRODUCT_VIEWS_TYPED_SQL, "product_id", "views"),
        _drift_sql("total_time_per_user", USER_TIME_JOB_SQL, eq.USER_TIME_TYPED_SQL, "user_id", "total_time"),
        _drift_sql("devices_per_user", USER_DEVICES_JOB_SQL, eq.USER_DEVICES_TYPED_SQL, "user_id", "device_count"),
    ]
)


def report_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each log report next to the same report over the app events, per key:
    ``(report, key, web_value, app_value)``, 0 where a side has no row.

    Both sides are aggregated before the full outer join on the key, so the
    join sees one row per key and side.
    """
    lines = tables.log_lines(spark, folder)
    ev = tables.view_events(spark, folder)
    pairs = [
        (log_reports.VIEWS_PER_PRODUCT, log_reports.product_views_report(lines), events.product_views(ev), "product_id", "views"),
        (log_reports.TOTAL_TIME_PER_USER, log_reports.user_time_report(lines), events.user_time(ev), "user_id", "total_time"),
        (log_reports.DEVICES_PER_USER, log_reports.user_devices_report(lines), events.user_devices(ev), "user_id", "device_count"),
    ]
    parts = []
    for name, web, app, key, metric in pairs:
        joined = web.withColumnRenamed(metric, "web_value").join(app.withColumnRenamed(metric, "app_value"), key, "full_outer")
        parts.append(
            joined.select(
                F.lit(name).alias("report"),
                F.col(key).alias("key"),
                F.coalesce("web_value", F.lit(0)).alias("web_value"),
                F.coalesce("app_value", F.lit(0)).alias("app_value"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the data set's tables, to know new data before building on it."""
    return reduce(DataFrame.unionByName, [profile(tables.read_table(spark, folder, name), name) for name in tables.TABLES])
