"""The typed log: one row per data line with the six log columns.

Lines starting with ``user_id,timestamp`` are headers and are left out;
every other line gives a row, blank and short ones included. Fields are
trimmed of U+0000 to U+0020 (quotes and case kept), a field missing from a
short line is NULL and an empty field is the empty string; ``ts`` and
``duration`` are NULL unless valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewlens.functions.fields import field, parse_duration, parse_timestamp, split_fields, trim_controls
from viewlens.operators.log_reports import VIEWS_HEADER_PREFIX, drop_header_prefix

# The six columns of a log line, in file order.
LOG_COLUMNS = ["user_id", "timestamp", "product_id", "category", "duration", "device_type"]

TYPED_LOG_COLUMNS = ["line_id", "user_id", "ts", "product_id", "category", "duration", "device_type"]


def typed_fields(fields: str = "fields") -> list:
    """Typed log columns from an array of raw fields."""

    def text(i: int):
        return trim_controls(field(fields, i))

    return [
        text(1).alias("user_id"),
        parse_timestamp(text(2)).alias("ts"),
        text(3).alias("product_id"),
        text(4).alias("category"),
        parse_duration(text(5)).alias("duration"),
        text(6).alias("device_type"),
    ]


def typed_log_rows(lines: DataFrame, keep: tuple = ("line_id",)) -> DataFrame:
    """Typed rows of line records; ``keep`` names line columns carried along."""
    data = drop_header_prefix(lines, VIEWS_HEADER_PREFIX)
    return data.select(*keep, split_fields("value").alias("fields")).select(*keep, *typed_fields())
