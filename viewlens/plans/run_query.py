"""Command line: run one query of a data set folder and store its result.

    spark-submit --py-files viewlens.zip viewlens/plans/run_query.py top_products /data/2026-04 /reports/top --format csv
    python -m viewlens.plans.run_query top_products /data/2026-04 /reports/top --set k=50
    python -m viewlens.plans.run_query sql /data/2026-04 /reports/tv --set device=tv \\
        --text "SELECT user_id, count(*) AS n FROM {typed_log} WHERE device_type = :device GROUP BY user_id"
    python -m viewlens.plans.run_query --list

A query is any public function of ``(spark, folder)`` in the log, event and
report-step query modules; ``--set`` gives its further parameters. ``sql`` runs the
text given, where ``{typed_log}`` and each table of the data set in braces are
tables and ``:name`` is a value from ``--set``. The output folder must not exist. Exit status:
0 on success, 1 when the query fails, 2 on wrong arguments.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewlens.plans import event_queries, log_queries, operator_queries, view_queries
from viewlens.session import scratch_path
from viewlens.sources import tables
from viewlens.sources.warehouse import run_sql

# Views per day and catalog category in the web log, from the day :first_day on.
DAILY_CATEGORY_VIEWS = """
SELECT CAST(l.ts AS DATE) AS view_date, p.category, count(*) AS views, CAST(coalesce(sum(l.duration), 0) AS BIGINT) AS total_duration
FROM {typed_log} l LEFT JOIN {products} p ON l.product_id = p.product_id
WHERE l.ts IS NOT NULL AND CAST(l.ts AS DATE) >= CAST(:first_day AS DATE)
GROUP BY 1, 2"""

DAILY_CATEGORY_VIEWS_SQL = f"""{log_queries.TYPED_LOG_CTE}
SELECT CAST(ts AS DATE) AS view_date, p.category, CAST(count(*) AS BIGINT) AS views, CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM typed t LEFT JOIN products p ON t.product_id = p.product_id WHERE ts IS NOT NULL GROUP BY 1, 2"""

FORMATS = ["parquet", "csv", "json"]
SQL = "sql"


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query name -> function, for every public ``(spark, folder)`` function."""
    found = {}
    for module in (log_queries, event_queries, operator_queries, view_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _setting(text: str) -> tuple[str, int | float | str]:
    """``name=value``, with a number where the value is one."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            continue
    return name, value


def sql_query(spark: SparkSession, folder: str, text: str, values: dict) -> DataFrame:
    """Ad-hoc SQL over the data set's tables and its typed log. Only tables named in the text are read."""
    frames = {name: tables.read_table(spark, folder, name) for name in tables.TABLES if f"{{{name}}}" in text}
    if "{typed_log}" in text:
        frames["typed_log"] = log_queries.typed_log_parse(spark, folder)
    return run_sql(spark, text, values, **frames)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="viewlens.plans.run_query", description="Run a query of a data set.")
    parser.add_argument("--list", action="store_true", help="list the queries and stop")
    parser.add_argument("query", nargs="?", choices=[*sorted(queries), SQL])
    parser.add_argument("folder", nargs="?", help="data set folder (Parquet tables by name)")
    parser.add_argument("output", nargs="?", help="output folder (must not exist)")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument("--set", type=_setting, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query")
    parser.add_argument("--text", help="the text of an sql query")
    try:
        args = parser.parse_args(argv)
    except SystemExit as exit_:
        return 0 if exit_.code == 0 else 2
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    values = dict(args.set)
    known = args.query == SQL or args.query is None or values.keys() <= set(list(inspect.signature(queries[args.query]).parameters)[2:])
    if not (args.query and args.folder and args.output and known) or (args.query == SQL) != bool(args.text):
        parser.print_usage(sys.stderr)
        return 2
    own = spark is None
    if own:
        spark = SparkSession.builder.appName(f"viewlens-{args.query}").getOrCreate()
    try:
        if args.query == SQL:
            result = sql_query(spark, args.folder, args.text, values)
        else:
            result = queries[args.query](spark, args.folder, **values)
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
        return 0
    except Exception as err:  # a failed query maps to exit status 1
        print(f"{args.query} failed: {err}", file=sys.stderr)
        return 1
    finally:
        if own:
            spark.stop()


def sql_command(spark: SparkSession, folder: str, text: str = DAILY_CATEGORY_VIEWS, first_day: str = "0001-01-01") -> DataFrame:
    """A SQL statement run as the command line runs it, and its stored result."""
    output = scratch_path(spark, "sql-command")
    if status := main([SQL, folder, output, "--text", text, "--set", f"first_day={first_day}"], spark=spark):
        raise RuntimeError(f"the statement ended with status {status}")
    return spark.read.parquet(output)


if __name__ == "__main__":
    sys.exit(main())
