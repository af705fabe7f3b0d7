"""Tables kept as one folder per batch, written idempotently.

Streaming jobs that use ``foreachBatch`` and the batch merge jobs store what
each batch contributes under ``<table>/batch_id=<id>/``, overwriting that
folder. A batch that is replayed after a failure (Structured Streaming
replays the last uncommitted batch with the same id and the same input)
rewrites the same folder, so nothing is counted twice, and readers see the
table as the union of its batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def batch_folder(table_path: str, batch_id: int | str) -> str:
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table_path: str, batch_id: int | str) -> None:
    """Write one batch's rows, replacing whatever an earlier attempt of the
    same batch left there."""
    df.write.mode("overwrite").parquet(batch_folder(table_path, batch_id))


def read_batches(spark: SparkSession, table_path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows of a batch table (with their ``batch_id``), optionally only
    those of batches numbered below ``before``. An absent table is empty."""
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    try:
        df = spark.read.schema(full).parquet(table_path)
    except AnalysisException as err:
        # Anything but an absent table must not pass for an empty history.
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For tables of updated values (streaming ``update`` output), each key's
    value from its latest batch."""
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# Largest number of batch keys sent to every task as a broadcast (8 bytes each).
BROADCAST_KEYS_LIMIT = 5_000_000
