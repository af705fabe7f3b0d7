"""Moves old views out of the stored view table into daily totals.

The totals go to a history table, which only grows. Each batch of totals names
the folder of view files that it was summed from. The batch counts once the view
table points to other files, so a query sees each view once, whenever a job stops:
before that moment in the view table, afterwards in the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.session import partitions_for
from viewlens.sources.view_store import rewrite, table_folder

KEYS = ["view_date", "channel", "product_id", "category", "device_type"]


def _dated(views: DataFrame) -> DataFrame:
    """Each view as a total of its own."""
    duration = F.coalesce(F.col("duration").cast("long"), F.lit(0)).alias("total_duration")
    return views.select(F.to_date("ts").alias("view_date"), *KEYS[1:], F.lit(1).cast("long").alias("views"), duration)


def _summed(totals: DataFrame, partitions: int, *more: Column) -> DataFrame:
    totals = totals.repartition(partitions, *KEYS).groupBy(*KEYS)
    return totals.agg(F.sum("views").alias("views"), F.sum("total_duration").alias("total_duration"), *more)


def roll_up(spark: SparkSession, view_table: str, history_table: str, history_path: str, keep_days: int = 28) -> int:
    """Move the views of all but the latest ``keep_days`` dates into daily totals. Returns how many views moved.

    The latest date is that of the latest view stored, so a second run finds nothing to move. Views
    that are loaded late, for dates in the history, move with the next run. A table without views stays as it is.
    """
    if not spark.catalog.tableExists(history_table):
        spark.sql(
            f"CREATE TABLE {history_table} (view_date DATE, channel STRING, product_id STRING, category STRING, device_type STRING,"
            f" views BIGINT, total_duration BIGINT, source STRING, attempt INT) USING parquet LOCATION '{history_path}'"
        )
    views, source = spark.table(view_table), table_folder(spark, view_table)
    last = views.agg(F.max(F.to_date("ts"))).first()[0]
    old = F.to_date("ts") <= F.date_sub(F.lit(last), keep_days)
    moved = views.where(old).count()
    if moved:
        # An earlier attempt may have stopped before the view table was switched.
        attempt = spark.table(history_table).where(F.col("source") == source).agg(F.coalesce(F.max("attempt"), F.lit(0)) + 1).first()[0]
        _summed(_dated(views.where(old)), partitions_for(views)).withColumns({"source": F.lit(source), "attempt": F.lit(attempt)}).write.insertInto(history_table)
        spark.catalog.refreshTable(history_table)
        rewrite(views.where(~old), view_table)
    return moved


def daily_totals(spark: SparkSession, view_table: str, history_table: str) -> DataFrame:
    """Views and viewing time per day, channel, product, category and device over both tables.

    ``archived`` tells the totals that come from the history, in full or in part.
    """
    history = spark.table(history_table).where(F.col("source") != table_folder(spark, view_table))
    # One row per roll-up: the last attempt is the one that was completed.
    done = history.groupBy("source").agg(F.max("attempt").alias("attempt"))
    history = history.join(F.broadcast(done), ["source", "attempt"], "left_semi").drop("source", "attempt").withColumn("archived", F.lit(True))
    views = spark.table(view_table)
    both = history.unionByName(_dated(views).withColumn("archived", F.lit(False)))
    return _summed(both, partitions_for(views, spark.table(history_table)), F.bool_or("archived").alias("archived"))
