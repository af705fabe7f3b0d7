"""Streaming jobs over the app event feed.

The feed is a folder where the collector lands Parquet files of view events
(``event_id, user_id, ts, product_id, category, duration, device_type,
received_at``), in order of ``received_at``; a redelivered event shows up
again, later, with the same ``event_id``.

* Running counts (views per product, time per user, devices per user) are
  Structured Streaming aggregations: Spark keeps the per-key state and the
  de-duplication keys in its state store, checkpointed with the source
  offsets, so a restarted query continues without counting anything twice.
  Each trigger's updated rows go to a batch table (see ``batches``); the
  current value of a key is its latest update.
* De-duplication to the first received copy, and views per hour with a
  lateness bound, keep each event's first copy in the state store too, and pass
  on the events that the current micro-batch saw first. A batch costs its own
  size, not that of the history.

The state grows with the number of events. For long feeds set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which
keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from viewlens.functions.time import hour_start
from viewlens.streaming import batches

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("duration", IntegerType()),
        StructField("device_type", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event feed landed under ``path`` as a streaming DataFrame; files
    are taken in the order they land."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ----------------------------------------------------------- running counts


def running_product_views(stream: DataFrame) -> DataFrame:
    """Distinct events per product: ``(product_id, views)``."""
    views = stream.where(F.col("product_id").isNotNull()).dropDuplicates(["event_id", "product_id"])
    return views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))


def running_user_time(stream: DataFrame) -> DataFrame:
    """Total duration per user, each event once: ``(user_id, total_time)``."""
    views = stream.dropDuplicates(["event_id"]).where(F.col("user_id").isNotNull() & F.col("duration").isNotNull())
    return views.groupBy("user_id").agg(F.sum(F.col("duration").cast("bigint")).alias("total_time"))


def running_user_devices(stream: DataFrame) -> DataFrame:
    """Distinct device strings per user: ``(user_id, device_count)``.

    The stream is first reduced to distinct (user, device) pairs, whose
    state holds one entry per pair; each new pair adds one to its user.
    Redeliveries cannot change a set, so no event de-duplication is needed.
    """
    pairs = stream.where(F.col("user_id").isNotNull() & F.col("device_type").isNotNull()).dropDuplicates(
        ["user_id", "device_type"]
    )
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("device_count"))


RUNNING = {
    "product_views": (running_product_views, ["product_id"], ["views"]),
    "user_time": (running_user_time, ["user_id"], ["total_time"]),
    "user_devices": (running_user_devices, ["user_id"], ["device_count"]),
}


def start_running(
    stream: DataFrame,
    kind: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running count ``kind`` (a key of ``RUNNING``), writing each
    trigger's updated keys to the batch table at ``table_path``."""
    build, _, _ = RUNNING[kind]
    agg = build(stream)
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: batches.write_batch(df, table_path, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_running(spark: SparkSession, kind: str, table_path: str) -> DataFrame:
    """Current values of a running count: each key's latest update."""
    build, keys, values = RUNNING[kind]
    schema = _running_schema(kind)
    return batches.latest_per_key(batches.read_batches(spark, table_path, schema), keys, values)


def _running_schema(kind: str) -> StructType:
    if kind == "product_views":
        return StructType([StructField("product_id", StringType()), StructField("views", LongType())])
    if kind == "user_time":
        return StructType([StructField("user_id", StringType()), StructField("total_time", LongType())])
    return StructType([StructField("user_id", StringType()), StructField("device_count", LongType())])


# -------------------------------------------------- first received copies


def newly_seen(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Events that no earlier micro-batch held: ``event_id`` and the given
    columns of the copy received first.

    In a stream ``current_timestamp`` is the time of the micro-batch, also when
    the batch is replayed, so an event is new where its earliest one is the present one.
    """
    copy = F.min_by(F.struct(*columns), F.col("received_at")).alias("copy")
    events = stream.withColumn("batch_time", F.current_timestamp()).groupBy("event_id").agg(copy, F.min("batch_time").alias("seen"))
    return events.where(F.col("seen") == F.current_timestamp()).select("event_id", *[F.col(f"copy.{c}").alias(c) for c in columns])


def start_event_dedup(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass each event on once, as its first received copy, to the table at
    ``table_path``. Files land in ``received_at`` order, so a copy in a later
    batch is never earlier than the one already written."""
    writer = (
        newly_seen(stream, EVENT_SCHEMA.fieldNames()[1:]).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: batches.write_batch(df, table_path, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The de-duplicated events written so far."""
    return batches.read_batches(spark, table_path, EVENT_SCHEMA).select(*EVENT_SCHEMA.fieldNames())


# ------------------------------------------------ hourly views with lateness

COUNTED_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("views", LongType()),
        StructField("latest", TimestampNTZType()),
    ]
)


def on_time(ts: Column, received_at: Column, lateness_seconds: int) -> Column:
    """True when a copy arrived before the end of its hour plus the lateness."""
    deadline = hour_start(ts) + F.make_dt_interval(F.lit(0), F.lit(1), F.lit(0), F.lit(lateness_seconds))
    return received_at < deadline


def _bound(lateness_seconds: int) -> Column:
    return F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(1), F.lit(0), F.lit(lateness_seconds))


def _open_windows(counted: DataFrame, after, until, lateness_seconds: int) -> DataFrame:
    """Windows whose bound lies after one arrival and not after another, with all their views."""
    bound = _bound(lateness_seconds)
    rows = counted.where(F.lit(True) if after is None else bound > F.lit(after)).where(F.lit(True) if until is None else bound <= F.lit(until))
    return rows.groupBy("window_start").agg(F.sum("views").alias("views"))


def write_window_counts(new: DataFrame, batch_id: int, table_path: str, lateness_seconds: int) -> None:
    """Store what one micro-batch of new views adds to each hour, and emit the windows whose bound has passed with it.

    A window's bound passes in one batch only, so it is emitted once. A batch that is
    replayed writes the same again.
    """
    spark, root = new.sparkSession, table_path.rstrip("/")
    counts = new.groupBy(hour_start(F.col("ts")).alias("window_start")).agg(F.count(F.lit(1)).alias("views"), F.max("received_at").alias("latest"))
    batches.write_batch(counts, f"{root}/counted", batch_id)
    counted = batches.read_batches(spark, f"{root}/counted", COUNTED_SCHEMA, before=batch_id + 1)
    latest = F.max("latest")
    before, now = counted.agg(F.max(F.when(F.col(batches.BATCH_COLUMN) < batch_id, F.col("latest"))), latest).first()
    if now is not None:
        batches.write_batch(_open_windows(counted, before, now, lateness_seconds), f"{root}/emitted", batch_id)


def start_hourly_views(
    stream: DataFrame, table_path: str, checkpoint: str, lateness_seconds: int = 7200, available_now: bool = True
) -> StreamingQuery:
    """Count views per event-time hour, dropping views that arrive more than
    ``lateness_seconds`` after their hour ends.

    A view is in time if any of its copies is, since the first one arrived before the others. Copies too
    late, or without a time, are dropped before the state store sees them.
    """
    in_time = stream.where(F.col("ts").isNotNull() & on_time(F.col("ts"), F.col("received_at"), lateness_seconds))
    writer = (
        in_time.select("event_id", "ts", "received_at").dropDuplicates(["event_id"]).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_window_counts(df, batch_id, table_path, lateness_seconds))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _still_open(spark: SparkSession, table_path: str, lateness_seconds: int) -> DataFrame:
    counted = batches.read_batches(spark, f"{table_path.rstrip('/')}/counted", COUNTED_SCHEMA)
    return _open_windows(counted, counted.agg(F.max("latest")).first()[0], None, lateness_seconds)


def end_hourly_views(spark: SparkSession, table_path: str, lateness_seconds: int = 7200) -> None:
    """Emit the windows that are still open, once the feed has ended for good."""
    # Numbered before all batches, so that ending twice writes the same folder.
    batches.write_batch(_still_open(spark, table_path, lateness_seconds), f"{table_path.rstrip('/')}/emitted", -1)


def read_hourly_views(spark: SparkSession, table_path: str, lateness_seconds: int = 7200, settled_only: bool = False) -> DataFrame:
    """Views per hour window. With ``settled_only``, only the windows that were
    emitted: those counts can no longer change."""
    schema = StructType(COUNTED_SCHEMA.fields[:2])
    emitted = batches.read_batches(spark, f"{table_path.rstrip('/')}/emitted", schema).drop(batches.BATCH_COLUMN)
    if settled_only:
        return emitted
    still_open = _still_open(spark, table_path, lateness_seconds)
    return emitted.unionByName(still_open.join(emitted, "window_start", "left_anti"))
