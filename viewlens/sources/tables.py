"""Readers for the stored tables of a view-log data set.

A data set is a folder holding one Parquet table per name:

* ``raw_log_lines`` (line_id, file_id, line_no, value): every line of every
  landed comma-separated log file, as text;
* ``log_files`` (file_id, file_name, collector, landed_at): the landing manifest;
* ``view_events`` (event_id, user_id, ts, product_id, category, duration,
  device_type, received_at): typed views sent by the app, with redeliveries;
* ``products`` (product_id, category, title, listed_at): the product catalog.

Reads are lazy: Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.fields import clean_line

RAW_LOG_LINES = "raw_log_lines"
LOG_FILES = "log_files"
VIEW_EVENTS = "view_events"
PRODUCTS = "products"
TABLES = [RAW_LOG_LINES, LOG_FILES, VIEW_EVENTS, PRODUCTS]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the data set in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_LOG_LINES)


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_FILES)


def view_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VIEW_EVENTS)


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTS)


def lines_from_table(raw: DataFrame) -> DataFrame:
    """Line records from a table of stored lines.

    Output columns: line_id, file_id, line_no, first_line (line 1 of its
    file), raw (the text as stored) and value (the line proper: without a
    trailing ``\\r`` and, on line 1, without a byte-order mark).
    """
    first = F.col("line_no") == 1
    return raw.select(
        "line_id",
        "file_id",
        "line_no",
        first.alias("first_line"),
        F.col("value").alias("raw"),
        clean_line("value", first).alias("value"),
    )


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line records of the stored ``raw_log_lines`` table in ``folder``."""
    return lines_from_table(raw_log_lines(spark, folder))
