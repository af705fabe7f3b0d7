"""Catalog tables: the landing folder as a table in place, the typed log as
a stored warehouse table, and ad-hoc SQL over them.

Tables live in the session catalog. With a shared metastore configured on
the cluster they outlive the session; with Spark's default in-memory
catalog they last for the session, while their files stay in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.fields import CONTROL_AND_SPACE, DURATION_PATTERN, TIMESTAMP_PATTERN
from viewlens.operators.log_reports import VIEWS_HEADER_PREFIX
from viewlens.operators.typed_log import typed_log_rows

TYPED_LOG_TABLE_COLUMNS = [
    "line_id",
    "file_id",
    "user_id",
    "ts",
    "product_id",
    "category",
    "duration",
    "device_type",
]


# The typed log's rules (see ``viewlens.operators.typed_log``) as SQL, since a
# view that lists its folder anew for each query has to be stored as text.
LANDING_VIEW_SQL = r"""
CREATE OR REPLACE VIEW {name} AS
SELECT file_path, line_id, user_id,
       CASE WHEN ts RLIKE r'{timestamp}' THEN try_cast(ts AS TIMESTAMP_NTZ) END AS ts,
       product_id, category,
       CASE WHEN duration RLIKE r'{duration}' THEN try_cast(duration AS INT) END AS duration,
       device_type
FROM (
  SELECT file_path, line_id,
         btrim(get(fields, 0), '{blank}') AS user_id, btrim(get(fields, 1), '{blank}') AS ts,
         btrim(get(fields, 2), '{blank}') AS product_id, btrim(get(fields, 3), '{blank}') AS category,
         btrim(get(fields, 4), '{blank}') AS duration, btrim(get(fields, 5), '{blank}') AS device_type
  FROM (
    SELECT file_path, line_id,
           CASE WHEN line RLIKE r'\A,+\z' THEN CAST(array() AS ARRAY<STRING>) ELSE split(rtrim(',', line), ',', -1) END AS fields
    FROM (
      SELECT _metadata.file_path AS file_path, monotonically_increasing_id() AS line_id,
             CASE WHEN endswith(value, '\r') THEN left(value, length(value) - 1) ELSE value END AS line
      FROM text.`{path}` WITH (recursiveFileLookup = 'true')
    )
    WHERE NOT startswith(line, '{header}')
  )
)
"""


def register_landing_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose the landed log files under ``path``, in place, as the catalog
    view ``name`` with the log's columns.

    Nothing is copied: every query of the view lists and reads the folder, so
    files landed since the last query are included. With a shared metastore
    other sessions can query it too. Columns: file_path, line_id (unique in one
    query), and the typed log columns user_id, ts, product_id, category,
    duration, device_type (header lines left out, missing or invalid values
    NULL).
    """
    blank = "".join(f"\\u{ord(c):04x}" for c in CONTROL_AND_SPACE)
    spark.sql(
        LANDING_VIEW_SQL.format(
            name=name, path=path.replace("`", "``"), blank=blank, header=VIEWS_HEADER_PREFIX,
            timestamp=TIMESTAMP_PATTERN, duration=DURATION_PATTERN,
        )
    )
    return spark.table(name)


def _stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds stored rows."""
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def store_typed_log(spark: SparkSession, typed: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Store typed log rows (with their file_id) as the catalog table ``table``
    and read it back by name.

    A line is stored once: rows whose file_id and line_id are in the table are
    left out, so storing the same lines again adds nothing, and a file may come
    in parts.

    ``path`` makes the table external (files at that location); otherwise it
    is a managed table in the warehouse folder. Files that an earlier session
    stored at ``path`` are taken over.
    """
    rows = typed.select(*TYPED_LOG_TABLE_COLUMNS)
    if not spark.catalog.tableExists(table) and path and _stored(spark, path):
        spark.catalog.createTable(table, path=path, source="parquet")
    if not spark.catalog.tableExists(table):
        writer = rows.write.format("parquet").mode("errorifexists")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
    else:
        # Only files that the new rows come from can hold them already.
        span = rows.agg(F.min("file_id").alias("first"), F.max("file_id").alias("last")).first()
        same_files = F.col("file_id").isNull() | F.col("file_id").between(span["first"], span["last"])
        stored = spark.table(table).where(same_files).select(F.col("file_id").alias("stored_file"), F.col("line_id").alias("stored_line"))
        same = F.col("file_id").eqNullSafe(F.col("stored_file")) & F.col("line_id").eqNullSafe(F.col("stored_line"))
        new_rows = rows.join(stored, same, "left_anti")
        new_rows.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def typed_lines_with_file(lines: DataFrame) -> DataFrame:
    """Typed log rows of line records, keeping line_id and file_id."""
    return typed_log_rows(lines, keep=("line_id", "file_id")).select(*TYPED_LOG_TABLE_COLUMNS)


def run_sql(spark: SparkSession, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Ad-hoc SQL over catalog tables and given DataFrames.

    Values come in through ``args`` as bound parameters (``:name`` markers),
    never by splicing them into the text; DataFrames passed as keywords are
    referenced as ``{name}`` in the text.
    """
    return spark.sql(text, args=args or {}, **frames)


def save_table(
    df: DataFrame, table: str, path: str | None = None, bucket_by: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Store ``df`` as the new catalog table ``table`` (external at ``path``
    when given) and read it back by name. Fails if the table exists.

    With ``bucket_by``, rows are stored in ``buckets`` hash buckets of that
    column (default: the session's shuffle partitions), so later
    aggregations and joins on it read already co-located rows and skip
    their shuffle.
    """
    writer = df.write.format("parquet").mode("errorifexists")
    if path:
        writer = writer.option("path", path)
    if bucket_by:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = writer.bucketBy(n, bucket_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
