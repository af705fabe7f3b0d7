"""The report jobs: landed log files in, sorted tab-separated reports out.

Run one report::

    spark-submit -m viewlens.plans.jobs views_per_product  /landing/views /reports/views
    python -m viewlens.plans.jobs total_time_per_user /landing/views /reports/time

or all three over the same folder (one output folder per report)::

    python -m viewlens.plans.jobs all /landing/views /reports/2026-04-26

Each report is one lazy plan: text scan, cleaning, one hash aggregation with
a partial step, a range-partitioned sort and a text write. The output folder
must not exist; nothing is written when it does. The time report also
writes the lines it rejects for a bad duration, with their reason, to
``<output>_rejected`` (or the folder given with ``--rejected``).

Exit status: 0 on success, 1 when a job fails, 2 on wrong arguments.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from viewlens.operators.log_reports import REPORTS, TOTAL_TIME_PER_USER, combined_reports, rejected_durations
from viewlens.session import checkpoint_dir
from viewlens.sources.sinks import write_report_tsv
from viewlens.sources.text import scan_log_lines

ALL = "all"
REJECTED_SUFFIX = "_rejected"


def run_report(
    spark: SparkSession,
    report: str,
    input_path: str,
    output_path: str,
    rejected_path: str | None = None,
    single_file: bool = False,
) -> None:
    """Run one report over the log files under ``input_path``.

    Every output folder is checked before anything is written, so an
    existing one fails the job with no output at all.
    """
    build, key, metric = REPORTS[report]
    time_report = report == TOTAL_TIME_PER_USER
    target = (rejected_path or output_path.rstrip("/") + REJECTED_SUFFIX) if time_report else None
    existing = [p for p in (output_path, target) if p and _exists(spark, p)]
    if existing:
        raise FileExistsError(f"output folder already exists: {existing[0]}")
    lines = scan_log_lines(spark, input_path, first_lines=time_report)
    write_report_tsv(build(lines), key, metric, output_path, single_file=single_file)
    if time_report:
        rejected_durations(lines, keep=("file_path",)).write.mode("errorifexists").parquet(target)


def run_all_reports(spark: SparkSession, input_path: str, output_root: str, single_file: bool = False) -> dict:
    """Run the three reports over the same files, one output folder each.

    The files are scanned once: ``combined_reports`` aggregates all three
    reports in one pass, and that result (one row per report key, far
    smaller than the input) is checkpointed to the shared checkpoint folder,
    so the three writes read it instead of rescanning the input and a lost
    executor does not send them back to the files. The time report's
    rejected lines are a second, row-level pass. Returns each output folder.
    """
    root = output_root.rstrip("/")
    outputs = {report: f"{root}/{report}" for report in REPORTS}
    rejected = f"{root}/{TOTAL_TIME_PER_USER}{REJECTED_SUFFIX}"
    existing = [p for p in [*outputs.values(), rejected] if _exists(spark, p)]
    if existing:
        raise FileExistsError(f"output folder already exists: {existing[0]}")
    checkpoint_dir(spark)
    lines = scan_log_lines(spark, input_path)
    combined = combined_reports(lines).checkpoint()
    for report, path in outputs.items():
        _, key, metric = REPORTS[report]
        part = combined.where(F.col("report") == report).select(F.col("key").alias(key), F.col("metric").alias(metric))
        write_report_tsv(part, key, metric, path, single_file=single_file)
    rejected_durations(lines, keep=("file_path",)).write.mode("errorifexists").parquet(rejected)
    outputs[TOTAL_TIME_PER_USER + REJECTED_SUFFIX] = rejected
    return outputs


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists: the text source resolves its paths when loaded
    and reports a missing one as ``PATH_NOT_FOUND``."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="viewlens.plans.jobs", description="Run a view-log report job.")
    p.add_argument("report", choices=[*REPORTS, ALL])
    p.add_argument("input", help="log file, folder or glob")
    p.add_argument("output", help="output folder (must not exist); for 'all', the parent of the report folders")
    p.add_argument("--rejected", help="folder for lines rejected by the time report")
    p.add_argument("--single-file", action="store_true", help="write each report as one file")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    try:
        args = _parser().parse_args(argv)
    except SystemExit as exit_:
        return 0 if exit_.code == 0 else 2
    own = spark is None
    if own:
        spark = SparkSession.builder.appName(f"viewlens-{args.report}").getOrCreate()
    try:
        if args.report == ALL:
            run_all_reports(spark, args.input, args.output, single_file=args.single_file)
        else:
            run_report(spark, args.report, args.input, args.output, args.rejected, args.single_file)
        return 0
    except Exception as err:  # any failure of the job maps to exit status 1
        print(f"{args.report} failed: {err}", file=sys.stderr)
        return 1
    finally:
        if own:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
