"""Profile of a table's columns: nulls, distinct values, range and dominant value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

#: A value is dominant if at least one row in so many holds it.
DOMINANT = 100
#: Buckets of values that are counted first; only those that can hold a dominant value are opened.
BUCKETS = 4096
#: log2 of the size of the distinct-count sketches: about 0.4% error.
SKETCH_SIZE = 16


def as_text(c: Column, kind: DataType) -> Column:
    """A value as text: times with six decimals, all else as Spark writes it."""
    text = c.cast("string")
    if not isinstance(kind, (TimestampNTZType, TimestampType)):
        return text
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(F.when(text.contains("."), F.substring_index(text, ".", -1)).otherwise(""), 6, "0"))


def dominant_values(table: DataFrame, rows: int) -> DataFrame:
    """``(column_name, top_value, top_rows)`` for columns with a value in at least one row in a hundred; of ties, the smallest.

    Values are first counted by bucket, which moves a bounded number of counts. At most a hundred
    buckets of a column are large enough for a dominant value; only their values are then counted one by one.
    """
    cells = [F.struct(F.lit(f.name).alias("column_name"), as_text(F.col(f"`{f.name}`"), f.dataType).alias("top_value")) for f in table.schema]
    values = table.select(F.inline(F.array(*cells))).where("top_value is not null").withColumn("bucket", F.pmod(F.xxhash64("top_value"), F.lit(BUCKETS)))
    enough = F.col("top_rows") * DOMINANT >= rows
    large = values.groupBy("column_name", "bucket").agg(F.count(F.lit(1)).alias("top_rows")).where(enough).drop("top_rows")
    counts = values.join(F.broadcast(large), ["column_name", "bucket"], "left_semi").groupBy("column_name", "top_value").agg(F.count(F.lit(1)).alias("top_rows"))
    numbers = [f.name for f in table.schema if isinstance(f.dataType, NumericType)]
    number = F.when(F.col("column_name").isin(numbers), F.col("top_value").try_cast("decimal(38,9)"))
    best = F.min_by(F.struct("top_value", "top_rows"), F.struct(-F.col("top_rows"), number, "top_value"))
    return counts.where(enough).groupBy("column_name").agg(best.alias("best")).select("column_name", "best.*")


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``. Range and dominant value are null where there is none; text compares in byte order."""
    rows = table.count()
    columns = {f.name: (F.col(f"`{f.name}`"), f.dataType) for f in table.schema}
    found = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(n).alias("column_name"), F.lit(rows).cast("long").alias("row_count"), (F.lit(rows) - F.count(c)).cast("long").alias("null_count"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), SKETCH_SIZE)), F.lit(0)).cast("long").alias("distinct_est"),
            as_text(F.min(c), kind).alias("min_value"), as_text(F.max(c), kind).alias("max_value"),
        )
        for n, (c, kind) in columns.items()
    ]
    return table.agg(F.array(*found).alias("found")).select(F.inline("found")).join(dominant_values(table, rows), "column_name", "left").select(
        "table_name", "column_name", "row_count", "null_count", "distinct_est", "min_value", "max_value", "top_value", "top_rows"
    )
