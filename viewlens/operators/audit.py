"""Data-quality audits of landed log lines and of the landing manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.fields import field, parse_duration, parse_timestamp, split_fields, trim_controls
from viewlens.functions.time import whole_seconds_between
from viewlens.operators.log_reports import (
    DEVICES_HEADER_PREFIX,
    DEVICES_MIN_FIELDS,
    DEVICES_PER_USER,
    TIME_MIN_FIELDS,
    TOTAL_TIME_PER_USER,
    VIEWS_HEADER_PREFIX,
    VIEWS_MIN_FIELDS,
    VIEWS_PER_PRODUCT,
)

# The two header layouts of landed files.
HEADER_FIVE = "user_id,timestamp,product_id,category,duration"
HEADER_SIX = "user_id,timestamp,product_id,category,duration,device_type"


def _bad_duration(fields: Column) -> Column:
    return parse_duration(trim_controls(field(fields, 5))).isNull()


def _blank(value: Column) -> Column:
    return trim_controls(value) == ""


def file_quality_audit(lines: DataFrame) -> DataFrame:
    """Per file: all lines, and header, blank, short (under five fields) and
    bad-duration lines, each line in the first class it matches; plus the
    header layout (5 or 6 columns) when line 1 is a header.

    One aggregation keyed by file, with a partial step per task.
    """
    v = F.col("value")
    f = split_fields(v)
    header = (v == HEADER_FIVE) | (v == HEADER_SIX)
    cls = (
        F.when(header, "header")
        .when(_blank(v), "blank")
        .when(F.size(f) < 5, "short")
        .when(_bad_duration(f), "bad_duration")
        .otherwise("good")
    )
    layout = F.when(F.col("first_line") & (v == HEADER_FIVE), 5).when(F.col("first_line") & (v == HEADER_SIX), 6)
    classified = lines.select("file_id", cls.alias("cls"), layout.alias("layout"))

    def n(name: str) -> Column:
        return F.count(F.when(F.col("cls") == name, 1)).alias(f"{name}_lines")

    return classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        n("header"),
        n("blank"),
        n("short"),
        n("bad_duration"),
        F.max("layout").cast("int").alias("header_columns"),
    )


def report_fates(lines: DataFrame) -> DataFrame:
    """Each line's fate in each of the three reports: ``(report, fate)``.

    One line gives three rows through ``inline`` of a three-element array;
    no join is needed.
    """
    v = F.col("value")
    f = split_fields(v)
    views = F.when(v.startswith(VIEWS_HEADER_PREFIX), "header").when(F.size(f) < VIEWS_MIN_FIELDS, "too_few_fields")
    time = (
        F.when(F.col("first_line"), "first_line")
        .when(F.size(f) < TIME_MIN_FIELDS, "too_few_fields")
        .when(_bad_duration(f), "invalid_duration")
    )
    devices = F.when(v.startswith(DEVICES_HEADER_PREFIX), "header").when(
        F.size(f) < DEVICES_MIN_FIELDS, "too_few_fields"
    )

    def entry(name: str, fate: Column) -> Column:
        return F.struct(F.lit(name).alias("report"), F.coalesce(fate, F.lit("kept")).alias("fate"))

    fates = F.array(entry(VIEWS_PER_PRODUCT, views), entry(TOTAL_TIME_PER_USER, time), entry(DEVICES_PER_USER, devices))
    return lines.select(F.inline(fates))


def drop_reasons_per_report(lines: DataFrame) -> DataFrame:
    """Lines per report and fate: explains each report's total."""
    return report_fates(lines).groupBy("report", "fate").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Line texts (as stored, byte for byte) that occur at least twice, with
    their number of copies. A text held by a large share of all lines costs
    one partial count per task."""
    return (
        raw.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def manifest_reconcile(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Issues between landed lines and the manifest: ``(file_id, issue)``.

    ``no_manifest``: a file with lines but no manifest row; ``no_lines``: a
    manifest row without lines; ``repeated_name``: a manifest row whose
    file name is on another manifest row too. The line side is first reduced
    to its distinct file ids, so only one row per file is shuffled.
    """
    line_files = raw.select("file_id").distinct()
    manifest_files = manifest.select("file_id").distinct()
    no_manifest = line_files.join(manifest_files, "file_id", "left_anti").select(
        "file_id", F.lit("no_manifest").alias("issue")
    )
    no_lines = manifest_files.join(line_files, "file_id", "left_anti").select(
        "file_id", F.lit("no_lines").alias("issue")
    )
    names = manifest.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    repeated = manifest.join(names, "file_name", "left_semi").select("file_id", F.lit("repeated_name").alias("issue"))
    return no_manifest.unionByName(no_lines).unionByName(repeated).distinct()


QUARANTINE_REASONS = ["too_few_fields", "invalid_timestamp", "invalid_duration"]


def quarantine_reason(value: Column) -> Column:
    """First failing reason of a data line, NULL when the line passes:
    ``too_few_fields`` (under 5), ``invalid_timestamp`` (field 2),
    ``invalid_duration`` (field 5)."""
    f = split_fields(value)
    return (
        F.when(F.size(f) < 5, "too_few_fields")
        .when(parse_timestamp(trim_controls(field(f, 2))).isNull(), "invalid_timestamp")
        .when(_bad_duration(f), "invalid_duration")
    )


def skipped_line(value: Column) -> Column:
    """Header lines and lines empty once trimmed: neither passed nor quarantined."""
    return value.startswith(VIEWS_HEADER_PREFIX) | _blank(value)


def file_landing_delay(typed: DataFrame, manifest: DataFrame) -> DataFrame:
    """How long after its latest view each landed file arrived.

    ``typed`` holds typed log rows with their file_id. Per file with lines
    and a manifest row: collector, landed_at, last_view_ts (the latest valid
    view time in the file; lines that arrive late carry earlier times, so
    the latest one marks the hour the file covers) and delay_seconds (whole
    seconds from it to landed_at, NULL when the file has no valid time).
    The lines are reduced to one row per file before the join.
    """
    last = typed.groupBy("file_id").agg(F.max("ts").alias("last_view_ts"))
    joined = last.join(manifest.select("file_id", "collector", "landed_at"), "file_id")
    delay = whole_seconds_between(F.col("last_view_ts"), F.col("landed_at"))
    return joined.select("file_id", "collector", "landed_at", "last_view_ts", delay.alias("delay_seconds"))


def collector_quality(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per collector (NULL for files without a manifest row or collector):
    files, lines, and header, blank, short and bad-duration lines, by the
    classes of ``file_quality_audit``; each file counted once, from the
    per-file audit rows, so the join sees one row per file."""
    per_file = file_quality_audit(lines)
    collectors = manifest.select("file_id", "collector")
    joined = per_file.join(collectors, "file_id", "left")
    sums = [F.sum(c).alias(c) for c in ("lines", "header_lines", "blank_lines", "short_lines", "bad_duration_lines")]
    return joined.groupBy("collector").agg(F.count(F.lit(1)).alias("files"), *sums)
