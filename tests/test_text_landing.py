"""Landed text files on their way to the typed log, the landing view and SQL."""

from __future__ import annotations

import os

from tests.conftest import data_folder
from tests.test_log_reports import  write_file
from viewlens.operators.log_reports import user_time_report
from viewlens.operators.typed_log import typed_log_rows
from viewlens.plans import run_query
from viewlens.sources import warehouse
from viewlens.streaming import run

VALUES = ["user_id", "ts", "product_id", "category", "duration", "device_type"]


def rows(df, columns=VALUES):
    return sorted(map(str, df.select(*columns).collect()))


def test_text_files_reach_the_typed_log_once_across_restarts(spark, tmp_folder):
    landing, typed, bad, ckpt = (os.path.join(tmp_folder, n) for n in ("landing", "typed", "bad", "ckpt"))
    os.makedirs(landing)
    args = ["--landing", landing, "--available-now"]
    # File names with characters that readers take for patterns.
    for name in ("d[1].csv", "g{1}.csv", "plain.csv"):
        write_file(landing, name, ["u1,2026-03-01 10:00:00,P,c,5,tv", "u1,soon,P,c,5,tv"])
        assert run.main(["ingest", *args, "--table", typed, "--checkpoint", f"{ckpt}1"], spark=spark) == 0
        assert run.main(["quarantine", *args, "--typed", f"{typed}2", "--quarantine", bad, "--checkpoint", f"{ckpt}2"], spark=spark) == 0
    assert spark.read.parquet(typed).count() == 6
    assert spark.read.parquet(f"{typed}2").count() == 3
    assert [r["reason"] for r in spark.read.parquet(bad).collect()] == ["invalid_timestamp"] * 3


def test_queries_take_parameters_and_sql(spark, tmp_folder):
    folder, out = data_folder("sf0.001"), os.path.join(tmp_folder, "out")
    assert run_query.main(["top_products", folder, f"{out}1", "--set", "k=7"], spark=spark) == 0
    assert spark.read.parquet(f"{out}1").count() == 7
    assert run_query.main(["top_products", folder, f"{out}2", "--set", "size=7"], spark=spark) == 2
    text = "SELECT count(*) AS n FROM {typed_log} WHERE duration >= :least"
    assert run_query.main(["sql", folder, f"{out}3", "--set", "least=10", "--text", text], spark=spark) == 0
    expected = run_query.log_queries.typed_log_parse(spark, folder).where("duration >= 10").count()
    assert spark.read.parquet(f"{out}3").first()["n"] == expected
    assert run_query.main(["sql", folder, f"{out}4"], spark=spark) == 2
