"""The report jobs end to end: files in, key-sorted tab-separated files out."""

from __future__ import annotations

import glob
import os

from tests.test_log_reports import CLEAN_ROWS, DIRTY_LINES, HEADER6, write_file
from viewlens.plans import jobs


def read_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_views_report_is_key_sorted_tsv(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    write_file(src, "log.csv", [HEADER6, *CLEAN_ROWS, "u3,T,P10,c,1,tv", "u3,T,P2,c,1,tv"])
    out = os.path.join(tmp_folder, "out")
    assert jobs.main(["views_per_product", src, out], spark=spark) == 0
    assert read_lines(out) == ["P10\t1", "P2\t1", "p10\t3", "p2\t1"]


def test_dirty_keys_are_written_unchanged(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    write_file(src, "log.csv", DIRTY_LINES)
    out = os.path.join(tmp_folder, "out")
    assert jobs.main(["views_per_product", src, out, "--single-file"], spark=spark) == 0
    assert read_lines(out) == ["\t1", " P1\t1", '"P1"\t1', "P1\t2", "P2\t5", "P3\t3", "P4\t4"]


def test_time_report_writes_rejected_lines(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    write_file(src, "log.csv", DIRTY_LINES)
    out = os.path.join(tmp_folder, "out")
    assert jobs.main(["total_time_per_user", src, out], spark=spark) == 0
    assert read_lines(out) == ["\t8", '"A"\t3', "A\t32", "B\t2", "D\t1", "user_id9\t9"]
    rejected = spark.read.parquet(out + jobs.REJECTED_SUFFIX)
    assert rejected.count() == 7
    assert {r["reason"] for r in rejected.collect()} == {"invalid_duration"}


def test_existing_output_fails_without_writing(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    write_file(src, "log.csv", [HEADER6, *CLEAN_ROWS])
    out = os.path.join(tmp_folder, "out")
    os.makedirs(out)
    marker = os.path.join(out, "keep.txt")
    with open(marker, "w") as fh:
        fh.write("x")
    assert jobs.main(["devices_per_user", src, out], spark=spark) == 1
    assert os.listdir(out) == ["keep.txt"]


def test_wrong_arguments_exit_2(spark):
    assert jobs.main(["views_per_product"], spark=spark) == 2
    assert jobs.main(["no_such_report", "a", "b"], spark=spark) == 2


def test_all_reports_one_folder_each(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    write_file(src, "log.csv", [HEADER6, *CLEAN_ROWS])
    out = os.path.join(tmp_folder, "reports")
    assert jobs.main(["all", src, out], spark=spark) == 0
    assert read_lines(os.path.join(out, "views_per_product")) == ["p10\t3", "p2\t1"]
    assert read_lines(os.path.join(out, "total_time_per_user")) == ["u1\t100", "u2\t60"]
    assert read_lines(os.path.join(out, "devices_per_user")) == ["u1\t2", "u2\t1"]
    assert jobs.main(["all", src, out], spark=spark) == 1


def test_time_report_checks_both_outputs_first(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    write_file(src, "log.csv", [HEADER6, *CLEAN_ROWS])
    out = os.path.join(tmp_folder, "out")
    os.makedirs(out + jobs.REJECTED_SUFFIX)
    assert jobs.main(["total_time_per_user", src, out], spark=spark) == 1
    assert not os.path.exists(out)


def test_any_query_runs_from_the_command_line(spark, tmp_folder):
    from tests.conftest import data_folder
    from viewlens.plans import run_query

    names = run_query.available()
    assert {"product_views_job", "top_products", "sort_by_key", "user_sessions"} <= set(names)
    out = os.path.join(tmp_folder, "top")
    assert run_query.main(["top_products", data_folder("sf0.001"), out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 20
    assert run_query.main(["top_products", data_folder("sf0.001"), out], spark=spark) == 1
    assert run_query.main(["no_such_query", "a", "b"], spark=spark) == 2
