"""Batch merges into stored tables: running views per product, and the
event table keyed by ``event_id``.

A caller merges batches of landed data as they come, each under a batch id
of its choosing (a landing date, a sequence number). What a batch adds is
stored under that id (see ``viewlens.streaming.batches``), so merging the
same batch again replaces its own contribution and changes nothing else.
The stored table is read back as the merge of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.events import first_copies
from viewlens.operators.log_reports import product_views_report
from viewlens.streaming import batches
from viewlens.streaming.events import EVENT_SCHEMA
from viewlens.streaming.files import VIEWS_DELTA


def merge_views_batch(lines: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge one batch of landed line records into the views-per-product
    totals: the batch's own counts, by the views report's rules."""
    batches.write_batch(product_views_report(lines), table_path, batch_id)


def read_views_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Running views per product: ``(product_id, views)``, the sum over all
    merged batches (one partial aggregate per task, then one shuffle by
    product over per-batch counts, not over lines)."""
    deltas = batches.read_batches(spark, table_path, VIEWS_DELTA)
    return deltas.groupBy("product_id").agg(F.sum("views").alias("views"))


def merge_event_batch(events: DataFrame, table_path: str, batch_id: int) -> None:
    """Upsert a batch of app events into the stored event table by event_id.

    The batch is reduced to each event's first copy; an event already stored
    by another batch with an earlier or equal ``received_at`` is skipped, so
    redeliveries are absorbed. The stored side is first narrowed to the
    batch's own event ids with a semi-join that broadcasts those ids (when
    their counted number is within ``BROADCAST_KEYS_LIMIT``), so the stored
    table is scanned, not shuffled.
    """
    spark = events.sparkSession
    fresh = first_copies(events).select(*EVENT_SCHEMA.fieldNames()).persist()
    try:
        others = batches.read_batches(spark, table_path, EVENT_SCHEMA).where(F.col(batches.BATCH_COLUMN) != batch_id)
        keys = fresh.select("event_id")
        right = F.broadcast(keys) if keys.count() <= batches.BROADCAST_KEYS_LIMIT else keys
        stored = others.select("event_id", F.col("received_at").alias("stored_at")).join(right, "event_id", "left_semi")
        stored_first = stored.groupBy("event_id").agg(F.min("stored_at").alias("stored_at"))
        keep = fresh.join(stored_first, "event_id", "left").where(
            F.col("stored_at").isNull() | (F.col("received_at") < F.col("stored_at"))
        )
        batches.write_batch(keep.select(*EVENT_SCHEMA.fieldNames()), table_path, batch_id)
    finally:
        fresh.unpersist()


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored event table: one row per event_id, its earliest copy."""
    stored = batches.read_batches(spark, table_path, EVENT_SCHEMA).drop(batches.BATCH_COLUMN)
    return first_copies(stored).select(*EVENT_SCHEMA.fieldNames())
