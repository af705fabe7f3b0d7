"""Command line for the streaming jobs.

    spark-submit --py-files viewlens.zip viewlens/streaming/run.py file-reports \\
        --landing /landing/views --root /warehouse/reports --checkpoint /checkpoints/reports

Jobs:

* ``file-reports``: keep the three log reports current as text log files land;
* ``ingest``: append landed text log files to the typed log;
* ``quarantine``: split landed text log files into quarantined and typed lines;
  both take Parquet files of lines instead with ``--line-files``;
* ``event-counts``: running views per product, time per user or devices per user;
* ``event-dedup``: pass each app event on once, as its first received copy;
* ``hourly``: views per event-time hour, dropping views later than the lateness.

A job runs until stopped; with ``--available-now`` it takes what has landed and
ends, which suits scheduled runs. Exit status: 0 on success, 1 when the job
fails, 2 on wrong arguments.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from viewlens.streaming import events as sev
from viewlens.streaming import files as sfi


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="viewlens.streaming.run", description="Run a streaming view-log job.")
    sub = p.add_subparsers(dest="job", required=True)

    def add(name: str, *outputs: str) -> argparse.ArgumentParser:
        job = sub.add_parser(name)
        job.add_argument("--landing", required=True, help="landing folder or glob")
        for out in outputs:
            job.add_argument(f"--{out}", required=True)
        job.add_argument("--checkpoint", required=True, help="checkpoint folder of the job")
        job.add_argument("--max-files", type=int, help="files per micro-batch")
        job.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
        return job

    add("file-reports", "root")
    for job in (add("ingest", "table"), add("quarantine", "quarantine", "typed")):
        job.add_argument("--line-files", action="store_true", help="Parquet files of lines land, not text files")
    counts = add("event-counts", "table")
    counts.add_argument("--kind", choices=sorted(sev.RUNNING), required=True)
    add("event-dedup", "table")
    add("hourly", "table").add_argument("--lateness", type=int, default=7200, help="seconds after the hour")
    return p


def start(spark: SparkSession, args: argparse.Namespace) -> list:
    """Start the queries of one job."""
    now = args.available_now
    if args.job == "file-reports":
        files = sfi.landed_file_stream(spark, args.landing, args.max_files)
        return [sfi.start_text_file_reports(files, args.root, args.checkpoint, now)]
    if args.job in ("ingest", "quarantine") and not args.line_files:
        files = sfi.landed_file_stream(spark, args.landing, args.max_files)
        typed, quarantine = (args.table, None) if args.job == "ingest" else (args.typed, args.quarantine)
        return [sfi.start_text_typed_log(files, typed, args.checkpoint, quarantine, now)]
    if args.job == "ingest":
        lines = sfi.line_stream(spark, args.landing, args.max_files)
        return [sfi.start_typed_log_ingest(lines, args.table, args.checkpoint, now)]
    if args.job == "quarantine":
        lines = sfi.line_stream(spark, args.landing, args.max_files)
        return sfi.start_quarantine(lines, args.quarantine, args.typed, args.checkpoint, now)
    stream = sev.event_stream(spark, args.landing, args.max_files)
    if args.job == "event-counts":
        return [sev.start_running(stream, args.kind, args.table, args.checkpoint, now)]
    if args.job == "event-dedup":
        return [sev.start_event_dedup(stream, args.table, args.checkpoint, now)]
    return [sev.start_hourly_views(stream, args.table, args.checkpoint, args.lateness, now)]


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    try:
        args = _parser().parse_args(argv)
    except SystemExit as exit_:
        return 0 if exit_.code == 0 else 2
    own = spark is None
    if own:
        spark = SparkSession.builder.appName(f"viewlens-{args.job}").getOrCreate()
    running = []
    try:
        running = start(spark, args)
        # A few seconds for each in turn, so that a failure of any shows at once.
        while running:
            running = [query for query in running if not query.awaitTermination(5)]
        return 0
    except Exception as err:  # a failed query or job maps to exit status 1
        print(f"{args.job} failed: {err}", file=sys.stderr)
        return 1
    finally:
        for query in running:
            query.stop()
        if own:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
