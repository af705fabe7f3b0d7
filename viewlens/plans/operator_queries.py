"""The single steps of the log reports, each as a query over a data set.

The reports are chains of small steps (drop header lines, split, trim,
parse, project, aggregate, sort). Each step here runs alone over the
stored landed lines, so its behaviour on real dirty data can be looked at
and checked on its own; each has its SQL form beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions import fields as fx
from viewlens.functions.fields import field, parse_duration, strip_quotes, trim_controls
from viewlens.operators import log_reports as lr
from viewlens.operators.ordering import number_in_order
from viewlens.plans.log_queries import LINE_FIELDS_CTE, PRODUCT_VIEWS_JOB_SQL, _duration, _trim
from viewlens.session import scratch_path
from viewlens.sources import tables
from viewlens.sources.sinks import write_report_tsv


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.log_lines(spark, folder)


# The landed lines as a text scan returns them: no trailing \r, no byte-order mark on line 1.
SCAN_LOG_LINES_SQL = f"""{LINE_FIELDS_CTE}
SELECT value FROM lines"""


DROP_HEADER_PREFIX_SQL = f"""{LINE_FIELDS_CTE}
SELECT 'user_id,timestamp' AS prefix, line_id FROM fields WHERE NOT starts_with(value, 'user_id,timestamp')
UNION ALL
SELECT 'user_id', line_id FROM fields WHERE NOT starts_with(value, 'user_id')"""


def drop_header_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept by each header-prefix rule: ``(prefix, line_id)``."""
    lines = _lines(spark, folder)
    parts = [
        lr.drop_header_prefix(lines, prefix).select(F.lit(prefix).alias("prefix"), "line_id")
        for prefix in (lr.VIEWS_HEADER_PREFIX, lr.DEVICES_HEADER_PREFIX)
    ]
    return reduce(DataFrame.unionByName, parts)


DROP_FIRST_LINE_SQL = f"""{LINE_FIELDS_CTE}
SELECT line_id, value FROM fields WHERE line_no <> 1"""


def drop_first_line(spark: SparkSession, folder: str) -> DataFrame:
    """Lines other than line 1 of their file: ``(line_id, value)``."""
    return lr.drop_first_line(_lines(spark, folder)).select("line_id", "value")


FILTER_MIN_FIELDS_SQL = f"""{LINE_FIELDS_CTE}, n AS (SELECT unnest([3, 5, 6]) AS min_fields)
SELECT n.min_fields, fields.line_id FROM fields, n WHERE len(fields.f) >= n.min_fields"""


def filter_min_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with at least 3, 5 and 6 fields: ``(min_fields, line_id)``."""
    with_fields = lr.with_fields(_lines(spark, folder))
    parts = [
        lr.filter_min_fields(with_fields, n).select(F.lit(n).alias("min_fields"), "line_id") for n in (3, 5, 6)
    ]
    return reduce(DataFrame.unionByName, parts)


FILTER_VALID_DURATION_SQL = f"""{LINE_FIELDS_CTE}, d AS (
  SELECT line_id, {_duration(_trim('f[5]'))} AS duration FROM fields WHERE len(f) >= 5)
SELECT line_id, duration FROM d WHERE duration IS NOT NULL"""


def filter_valid_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with five fields or more whose duration is a valid 32-bit
    integer, with it: ``(line_id, duration)``."""
    f = lr.filter_min_fields(lr.with_fields(_lines(spark, folder)), lr.TIME_MIN_FIELDS)
    parsed = f.select("line_id", parse_duration(trim_controls(field("fields", 5))).alias("duration"))
    return parsed.where(F.col("duration").isNotNull())


PROJECT_PRODUCT_VIEWS_SQL = f"""{LINE_FIELDS_CTE}
SELECT line_id, f[3] AS product_id FROM fields
WHERE NOT starts_with(value, 'user_id,timestamp') AND len(f) >= 3"""


def project_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """The product of every line the views report keeps: ``(line_id, product_id)``."""
    lines = _lines(spark, folder)
    kept = lr.filter_min_fields(lr.with_fields(lr.drop_header_prefix(lines, lr.VIEWS_HEADER_PREFIX)), 3)
    return kept.select("line_id", field("fields", 3).alias("product_id"))


PROJECT_USER_DURATIONS_SQL = f"""{LINE_FIELDS_CTE}, t AS (
  SELECT line_id, {_trim('f[1]')} AS user_id, {_duration(_trim('f[5]'))} AS duration
  FROM fields WHERE line_no <> 1 AND len(f) >= 5)
SELECT line_id, user_id, duration FROM t WHERE duration IS NOT NULL"""


def project_user_durations(spark: SparkSession, folder: str) -> DataFrame:
    """User and duration of every line the time report accepts:
    ``(line_id, user_id, duration)``."""
    lines = _lines(spark, folder)
    kept = lr.filter_min_fields(lr.with_fields(lr.drop_first_line(lines)), lr.TIME_MIN_FIELDS)
    out = kept.select(
        "line_id",
        trim_controls(field("fields", 1)).alias("user_id"),
        parse_duration(trim_controls(field("fields", 5))).alias("duration"),
    )
    return out.where(F.col("duration").isNotNull())


PROJECT_USER_DEVICES_SQL = f"""{LINE_FIELDS_CTE}
SELECT line_id, replace({_trim('f[1]')}, '"', '') AS user_id, replace({_trim('f[6]')}, '"', '') AS device_type
FROM fields WHERE NOT starts_with(value, 'user_id') AND len(f) >= 6"""


def project_user_devices(spark: SparkSession, folder: str) -> DataFrame:
    """User and device of every line the devices report keeps:
    ``(line_id, user_id, device_type)``."""
    lines = _lines(spark, folder)
    kept = lr.filter_min_fields(lr.with_fields(lr.drop_header_prefix(lines, lr.DEVICES_HEADER_PREFIX)), 6)
    return kept.select(
        "line_id",
        strip_quotes(trim_controls(field("fields", 1))).alias("user_id"),
        strip_quotes(trim_controls(field("fields", 6))).alias("device_type"),
    )


SPLIT_FIELDS_SQL = f"""{LINE_FIELDS_CTE}
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS field FROM fields"""


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every line, by 0-based position: ``(line_id, pos, field)``."""
    return _lines(spark, folder).select("line_id", F.posexplode(fx.split_fields("value")).alias("pos", "field"))


TRIM_FIELDS_SQL = f"""{LINE_FIELDS_CTE}, x AS (
  SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS field FROM fields)
SELECT line_id, pos, {_trim('field')} AS field FROM x"""


def trim_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field trimmed of U+0000 to U+0020: ``(line_id, pos, field)``."""
    return split_fields(spark, folder).select("line_id", "pos", trim_controls("field").alias("field"))


STRIP_QUOTES_SQL = f"""{LINE_FIELDS_CTE}, x AS (
  SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS field FROM fields)
SELECT line_id, pos, replace(field, '"', '') AS field FROM x"""


def strip_quotes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every field with every double quote removed: ``(line_id, pos, field)``."""
    return split_fields(spark, folder).select("line_id", "pos", strip_quotes("field").alias("field"))


SORT_BY_KEY_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS position, product_id, views
FROM ({PRODUCT_VIEWS_JOB_SQL}) v"""


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The views report in key byte order, numbered: ``(position, product_id, views)``."""
    report = lr.product_views_report(_lines(spark, folder))
    return number_in_order(report, "product_id")


WRITE_RESULT_TSV_SQL = f"""SELECT product_id || chr(9) || CAST(views AS VARCHAR) AS value
FROM ({PRODUCT_VIEWS_JOB_SQL}) v"""


def write_result_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The views report written as a tab-separated report folder (new,
    under the shared checkpoint folder) and read back as its lines:
    ``(value)``."""
    path = scratch_path(spark, "views-report")
    write_report_tsv(lr.product_views_report(_lines(spark, folder)), "product_id", "views", path)
    return spark.read.text(path)
