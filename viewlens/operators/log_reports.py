"""The three log reports: views per product, time per user, devices per user.

Each report cleans its input by its own rules, and the differences change
the answers on dirty data, so they are kept apart:

==================  ====================  ======================  ==================
                    views per product     time per user           devices per user
==================  ====================  ======================  ==================
header rule         drop lines starting   drop line 1 of every    drop lines starting
                    ``user_id,timestamp`` file, header or not     ``user_id``
minimum fields      3                     5                       6
key and value       field 3 as written    fields 1 and 5,         fields 1 and 6,
                                          trimmed                 trimmed, unquoted
bad duration        counts                rejected                counts
==================  ====================  ======================  ==================

Inputs are line records (columns ``value`` and ``first_line``, see
``viewlens.sources``). Every step is a built-in expression and every report
is one hash aggregation with a partial (map-side) step before its shuffle,
so a product or user holding a large share of all rows costs one partial row
per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.fields import field, parse_duration, split_fields, strip_quotes, trim_controls
from viewlens.operators.projection import compute_once

# Prefix that marks a header line for the views-per-product report and the typed log.
VIEWS_HEADER_PREFIX = "user_id,timestamp"
# Prefix that marks a header line for the devices-per-user report.
DEVICES_HEADER_PREFIX = "user_id"

VIEWS_MIN_FIELDS = 3
TIME_MIN_FIELDS = 5
DEVICES_MIN_FIELDS = 6

# Report names, as used in combined outputs.
VIEWS_PER_PRODUCT = "views_per_product"
TOTAL_TIME_PER_USER = "total_time_per_user"
DEVICES_PER_USER = "devices_per_user"

INVALID_DURATION = "invalid_duration"


def drop_header_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Drop every line starting with ``prefix``, wherever it is in its file."""
    return lines.where(~F.col("value").startswith(prefix))


def drop_first_line(lines: DataFrame) -> DataFrame:
    """Drop line 1 of every file, header or not."""
    return lines.where(~F.col("first_line"))


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_fields("value"))


def filter_min_fields(lines: DataFrame, n: int) -> DataFrame:
    """Keep lines with at least ``n`` fields (after ``with_fields``)."""
    return lines.where(F.size("fields") >= n)


# ---------------------------------------------------------------- projections


def product_views(lines: DataFrame) -> DataFrame:
    """One ``product_id`` row per line the views report keeps.

    The product is field 3 exactly as written: not trimmed, quotes and case
    kept; the empty string is a product.
    """
    kept = filter_min_fields(with_fields(drop_header_prefix(lines, VIEWS_HEADER_PREFIX)), VIEWS_MIN_FIELDS)
    return kept.select(field("fields", 3).alias("product_id"))


def _user_duration_candidates(lines: DataFrame) -> DataFrame:
    kept = filter_min_fields(with_fields(drop_first_line(lines)), TIME_MIN_FIELDS)
    return kept.withColumn("user_id", trim_controls(field("fields", 1))).withColumn(
        "duration", parse_duration(trim_controls(field("fields", 5)))
    )


def user_durations(lines: DataFrame) -> DataFrame:
    """``(user_id, duration)`` for every line the time report accepts."""
    return _user_duration_candidates(lines).where(F.col("duration").isNotNull()).select("user_id", "duration")


def rejected_durations(lines: DataFrame, keep: tuple = ("line_id",)) -> DataFrame:
    """Lines the time report rejects for their duration, with the reason.

    Lines dropped for having under five fields are not reported: they never
    reach the duration check. Output: the ``keep`` columns of the line,
    value (the line as stored) and reason. The fields are parsed once per
    line (``compute_once``), not again inside the filter.
    """
    fields = split_fields("value")
    parsed = compute_once(
        lines,
        *[F.col(c) for c in keep],
        F.col("raw"),
        (~F.col("first_line") & (F.size(fields) >= TIME_MIN_FIELDS)).alias("candidate"),
        parse_duration(trim_controls(field(fields, 5))).alias("duration"),
    )
    return parsed.where(F.col("candidate") & F.col("duration").isNull()).select(
        *keep, F.col("raw").alias("value"), F.lit(INVALID_DURATION).alias("reason")
    )


def user_devices(lines: DataFrame) -> DataFrame:
    """``(user_id, device_type)`` for every line the devices report keeps.

    Both fields are trimmed and then stripped of every quote, so ``" tv "``
    becomes `` tv ``.
    """
    kept = filter_min_fields(with_fields(drop_header_prefix(lines, DEVICES_HEADER_PREFIX)), DEVICES_MIN_FIELDS)
    return kept.select(
        strip_quotes(trim_controls(field("fields", 1))).alias("user_id"),
        strip_quotes(trim_controls(field("fields", 6))).alias("device_type"),
    )


# --------------------------------------------------------------- aggregations


def views_per_product(views: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows per product: ``(product_id, views BIGINT)``; NULL keys are left out."""
    return views.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("views"))


def total_time_per_user(durations: DataFrame, key: str = "user_id", value: str = "duration") -> DataFrame:
    """Summed duration per user as a 64-bit integer, negatives included.

    Users without a row with a duration are absent, not zero.
    """
    return (
        durations.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.sum(F.col(value).cast("bigint")).alias("total_time"))
    )


def devices_per_user(devices: DataFrame, key: str = "user_id", value: str = "device_type") -> DataFrame:
    """Exact number of distinct device strings per user (case matters, the
    empty string counts). Spark de-duplicates ``(user, device)`` pairs with a
    partial aggregate before counting, so no user's set is held in memory."""
    return (
        devices.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(value).alias("device_count"))
    )


# ---------------------------------------------------------- whole report chains


def _fields_once(lines: DataFrame, first_line: bool = False) -> DataFrame:
    """Line records with their fields computed once, in one projection."""
    keep = ["first_line", "value"] if first_line else ["value"]
    return lines.select(*keep, split_fields("value").alias("fields"))


def product_views_report(lines: DataFrame) -> DataFrame:
    """Views per product over line records: ``(product_id, views)``.

    One projection maps each line to its product, or to NULL when the line
    is dropped, and one aggregation counts; the NULL group is removed after
    aggregating. No filter sits between the scan and the aggregate, so the
    field split runs once per line.
    """
    f = _fields_once(lines)
    kept = ~F.col("value").startswith(VIEWS_HEADER_PREFIX) & (F.size("fields") >= VIEWS_MIN_FIELDS)
    keyed = f.select(F.when(kept, field("fields", 3)).alias("product_id"))
    # count(product_id) is 0 only for the NULL group of dropped lines. Testing
    # the aggregate, not the key, keeps the optimizer from pushing the test
    # below the aggregation, where it would split every line a second time.
    counts = keyed.groupBy("product_id").agg(F.count("product_id").alias("views"))
    return counts.where(F.col("views") > 0)


def user_time_report(lines: DataFrame) -> DataFrame:
    """Total time per user over line records: ``(user_id, total_time)``.

    Lines that are dropped map to a NULL user; lines with a bad duration keep
    their user but a NULL duration, and a user whose lines all have bad
    durations is removed after aggregating (it has no counted duration).
    """
    f = _fields_once(lines, first_line=True)
    kept = ~F.col("first_line") & (F.size("fields") >= TIME_MIN_FIELDS)
    keyed = f.select(
        F.when(kept, trim_controls(field("fields", 1))).alias("user_id"),
        F.when(kept, parse_duration(trim_controls(field("fields", 5)))).alias("duration"),
    )
    totals = keyed.groupBy("user_id").agg(
        F.sum(F.col("duration").cast("bigint")).alias("total_time"), F.count("duration").alias("n")
    )
    # Dropped lines have no duration either, so n > 0 also removes the NULL
    # user group, through a test on an aggregate that stays above it.
    return totals.where(F.col("n") > 0).select("user_id", "total_time")


def user_devices_report(lines: DataFrame) -> DataFrame:
    """Distinct devices per user over line records: ``(user_id, device_count)``."""
    f = _fields_once(lines)
    kept = ~F.col("value").startswith(DEVICES_HEADER_PREFIX) & (F.size("fields") >= DEVICES_MIN_FIELDS)
    keyed = f.select(
        F.when(kept, strip_quotes(trim_controls(field("fields", 1)))).alias("user_id"),
        F.when(kept, strip_quotes(trim_controls(field("fields", 6)))).alias("device_type"),
    )
    counts = keyed.groupBy("user_id").agg(F.count_distinct("device_type").alias("device_count"))
    # Kept lines always have a device field, so only the NULL user group of
    # dropped lines counts 0 devices.
    return counts.where(F.col("device_count") > 0)


def combined_reports(lines: DataFrame) -> DataFrame:
    """All three reports from one pass over the lines: ``(report, key, metric)``.

    Each line yields one row per report (``inline`` of a three-element
    array, no join), keyed by that report's own rules, and a single
    aggregation on (report, key) produces every report's groups. The input
    is read once instead of three times; the shuffle carries partial
    aggregates only.
    """
    f = _fields_once(lines, first_line=True)
    views_kept = ~F.col("value").startswith(VIEWS_HEADER_PREFIX) & (F.size("fields") >= VIEWS_MIN_FIELDS)
    time_kept = ~F.col("first_line") & (F.size("fields") >= TIME_MIN_FIELDS)
    dev_kept = ~F.col("value").startswith(DEVICES_HEADER_PREFIX) & (F.size("fields") >= DEVICES_MIN_FIELDS)
    no_int = F.lit(None).cast("int")
    no_str = F.lit(None).cast("string")

    def row(name, key, duration, device):
        return F.struct(
            F.lit(name).alias("report"), key.alias("key"), duration.alias("duration"), device.alias("device")
        )

    rows = f.select(
        F.inline(
            F.array(
                row(VIEWS_PER_PRODUCT, F.when(views_kept, field("fields", 3)), no_int, no_str),
                row(
                    TOTAL_TIME_PER_USER,
                    F.when(time_kept, trim_controls(field("fields", 1))),
                    F.when(time_kept, parse_duration(trim_controls(field("fields", 5)))),
                    no_str,
                ),
                row(
                    DEVICES_PER_USER,
                    F.when(dev_kept, strip_quotes(trim_controls(field("fields", 1)))),
                    no_int,
                    F.when(dev_kept, strip_quotes(trim_controls(field("fields", 6)))),
                ),
            )
        )
    ).where(F.col("key").isNotNull())
    agg = rows.groupBy("report", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("duration").cast("bigint")).alias("total"),
        F.count("duration").alias("n_duration"),
        F.count_distinct("device").alias("devices"),
    )
    metric = (
        F.when(F.col("report") == VIEWS_PER_PRODUCT, F.col("n"))
        .when(F.col("report") == TOTAL_TIME_PER_USER, F.col("total"))
        .otherwise(F.col("devices"))
    )
    keep = (F.col("report") != TOTAL_TIME_PER_USER) | (F.col("n_duration") > 0)
    return agg.where(keep).select("report", "key", metric.alias("metric"))


# name -> (builder, key column, metric column)
REPORTS = {
    VIEWS_PER_PRODUCT: (product_views_report, "product_id", "views"),
    TOTAL_TIME_PER_USER: (user_time_report, "user_id", "total_time"),
    DEVICES_PER_USER: (user_devices_report, "user_id", "device_count"),
}


def sort_by_key(report: DataFrame, key: str) -> DataFrame:
    """A report in key byte order (``P10`` before ``P2``)."""
    return report.orderBy(key)
