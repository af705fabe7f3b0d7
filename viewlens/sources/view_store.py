"""The stored web log and app events of a shop, with erasure and compaction.

Two catalog tables grow by loads. A load adds only what is not stored yet, and
never what was erased: a third table keeps the ids of erased lines and events.

To rewrite a table, its new files go to a folder of their own beside the old one,
and the catalog then points to it. A query sees the old files or the new ones, and
a job that fails halfway changes nothing. The old folder is left as it is, for the
storage's own retention rules; ``rewrite`` returns its path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.views import APP, WEB, clean_user
from viewlens.session import checkpoint_dir, side_by_side
from viewlens.sources.warehouse import store_typed_log

#: Size of the files that compaction makes.
FILE_BYTES = 128_000_000


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds the files of a catalog table."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return about.where("col_name = 'Location'").first()["data_type"].rstrip("/")


def rewrite(rows: DataFrame, table: str, expected: tuple | None = None) -> str:
    """Give a catalog table new contents, which may derive from it. Returns the folder of the old files.

    If the new files do not have the ``expected`` fingerprint, the table stays as it is and the job fails.
    """
    spark, old = rows.sparkSession, table_folder(rows.sparkSession, table)
    new = f"{old.rsplit('/', 1)[0]}/v-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(new)
    if expected and fingerprint(spark.read.schema(rows.schema).parquet(new)) != expected:
        raise RuntimeError(f"the new files of {table} hold other rows; the table is as it was")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    return old


def fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and a sum over all their values that does not depend on their order."""
    parts = F.xxhash64(*rows.columns)
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(parts.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(1), *rows.columns))).first())


def data_files(rows: DataFrame) -> tuple[int, int]:
    """Number and total size of the files that hold the rows of a table."""
    files = rows.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(F.max("file_size").alias("size"))
    return tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first())


class ViewStore:
    """The stored tables ``<name>_web_log``, ``<name>_app_events`` and ``<name>_erased`` under the folder ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.web_log, self.app_events, self.erased = f"{name}_web_log", f"{name}_app_events", f"{name}_erased"
        if not spark.catalog.tableExists(self.erased):
            spark.sql(f"CREATE TABLE {self.erased} (channel STRING, source_id BIGINT) USING parquet LOCATION '{self.root}/erased/v-0'")

    def _kept(self, rows: DataFrame, id_col: str, channel: str) -> DataFrame:
        gone = self.spark.table(self.erased).where(F.col("channel") == channel).select(F.col("source_id").alias(id_col))
        return rows.join(gone, id_col, "left_anti").select(*rows.columns)

    def load_web_log(self, typed: DataFrame) -> None:
        """Add typed log rows with their line and file ids."""
        store_typed_log(self.spark, self._kept(typed, "line_id", WEB), self.web_log, f"{self.root}/web_log/v-0")

    def load_app_events(self, events: DataFrame) -> None:
        """Add app events, redeliveries included. Rows received when a stored copy of the event was are there already."""
        rows = self._kept(events, "event_id", APP)
        if not self.spark.catalog.tableExists(self.app_events):
            rows.write.format("parquet").option("path", f"{self.root}/app_events/v-0").saveAsTable(self.app_events)
            return
        stored = self.spark.table(self.app_events)
        span = events.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
        stored = stored.where(F.col("received_at").between(F.lit(span["first"]), F.lit(span["last"]))).select("event_id", "received_at")
        new = rows.join(stored, ["event_id", "received_at"], "left_anti").select(*self.spark.table(self.app_events).columns)
        new.write.insertInto(self.app_events)
        self.spark.catalog.refreshTable(self.app_events)

    def erase_users(self, users: list[str]) -> DataFrame:
        """Erase all rows of the given users, and return a receipt: ``(channel, source_id, rows_erased)``.

        Case, padding and quotes of user ids do not matter. An event goes with all its copies if one
        names a user. The ids are noted first, so that no load brings a row back, even if this job stops halfway.
        """
        spark = self.spark
        checkpoint_dir(spark)
        wanted = spark.createDataFrame([(u,) for u in users], "name string").select(clean_user(F.col("name")).alias("name")).distinct()
        names = lambda rows: rows.join(F.broadcast(wanted), clean_user(F.col("user_id")) == F.col("name"), "left_semi")
        web, app = spark.table(self.web_log), spark.table(self.app_events)
        named = names(app).select("event_id").distinct()
        found = [(WEB, "line_id", names(web)), (APP, "event_id", app.join(named, "event_id", "left_semi"))]
        parts = [rows.groupBy(F.lit(channel).alias("channel"), F.col(id_col).alias("source_id")).agg(F.count(F.lit(1)).alias("rows_erased")) for channel, id_col, rows in found]
        receipt = parts[0].unionByName(parts[1]).checkpoint()
        if receipt.isEmpty():
            return receipt
        receipt.select("channel", "source_id").write.insertInto(self.erased)
        spark.catalog.refreshTable(self.erased)
        rewrite(self._kept(web, "line_id", WEB), self.web_log)
        rewrite(self._kept(app, "event_id", APP), self.app_events)
        if not (names(spark.table(self.web_log)).isEmpty() and names(spark.table(self.app_events)).isEmpty()):
            raise RuntimeError("rows of erased users are left; a load may have run at the same time")
        return receipt

    def compact(self) -> DataFrame:
        """Rewrite both tables into few large files. Returns one row per table with its files before and after.

        A table that has no more files than it needs is left alone. The new files are
        compared with the old ones before the table is switched to them.
        """

        def one(label: str, table: str, order: list[str]) -> tuple:
            rows = self.spark.table(table)
            before, size = data_files(rows)
            needed = -(-size // FILE_BYTES)
            count = rows.count()
            if before > needed:
                rewrite(rows.repartitionByRange(needed, *order).sortWithinPartitions(*order), table, fingerprint(rows))
            return (label, count, before, *data_files(self.spark.table(table)))

        done = side_by_side(self.spark, one, ("web_log", self.web_log, ["file_id", "line_id"]), ("app_events", self.app_events, ["received_at", "event_id"]))
        return self.spark.createDataFrame(done, "table_name string, row_count long, files_before long, files_after long, bytes_after long")
