"""Report files: ``key<TAB>number`` text lines, sorted by key bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def report_lines(report: DataFrame, key: str, metric: str) -> DataFrame:
    """``(key, metric)`` rows as one text column ``value`` = key, tab, number.

    The key is written exactly as grouped (no trimming, quoting or escaping)
    and the number in plain decimal.
    """
    return report.select(F.concat(F.col(key), F.lit("\t"), F.col(metric).cast("string")).alias("value"))


def write_report_tsv(report: DataFrame, key: str, metric: str, path: str, single_file: bool = False) -> None:
    """Write a report as tab-separated lines in key byte order.

    Spark's string order is byte order, so ``P10`` precedes ``P2``. The sort
    is a range-partitioned ``orderBy``: part files follow one another in key
    order and no task has to hold the whole report. ``single_file`` funnels
    the finished, already aggregated report into one task instead. Fails with
    ``PATH_ALREADY_EXISTS``, writing nothing, when ``path`` exists.
    """
    if single_file:
        ordered = report.repartition(1).sortWithinPartitions(key)
    else:
        ordered = report.orderBy(key)
    report_lines(ordered, key, metric).write.mode("errorifexists").text(path)


def read_report_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` of report lines. The last tab of a line ends its key, which may hold others."""
    number = F.substring_index("value", "\t", -1)
    key = F.substring("value", F.lit(1), F.length("value") - F.length(number) - 1)
    return spark.read.text(path, lineSep="\n").select(key.alias("key"), number.cast("long").alias("value"))
