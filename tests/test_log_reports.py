"""The three log reports on small files built here: clean, dirty and odd
layouts, read through the text-file scan and through line records."""

from __future__ import annotations

import contextlib
import gzip
import io
import os

import pytest

from viewlens.operators import log_reports as lr
from viewlens.sources.tables import lines_from_table

HEADER6 = "user_id,timestamp,product_id,category,duration,device_type"

# Made-up clean log rows for the test.
CLEAN_ROWS = [
    "u1,2024-03-01 09:00:00,p10,garden,30,mobile",
    "u1,2024-03-01 09:05:00,p2,toys,45,desktop",
    "u1,2024-03-02 10:00:00,p10,garden,25,mobile",
    "u2,2024-03-02 11:00:00,p10,garden,60,tablet",
]

# Made-up dirty lines for the test, one kind of fault each; T and c fill columns no report reads.
DIRTY_LINES = [
    HEADER6,
    "A,T,P1,c,10,phone",
    "A,T,P1,c,10,phone",
    "A,T,P2,c,5,Phone",
    " A ,T, P1,c, 7 , tv ",
    '"A",T,"P1",c,3,"tv"',
    "B,T,P2,c,abc,tv",
    "B,T,P2,c,12.5",
    "B,T,P2,c,-4",
    "B,T,P2,c,+006,",
    "C,T,P3",
    "C,T,,,,",
    "C,T,,c,,tv",
    "",
    ",T,P3,c,8,tv",
    HEADER6,
    "user_id9,T,P3,c,9,tv",
    'D,T,P4,"x,y",20,tv',
    "D,T,P4,c,2147483648, ",
    '\tD\t,T,P4,c,\t1," tv "',
    'D,T,P4,c,"2",tv,extra',
]
DIRTY_A1 = {"": 1, " P1": 1, '"P1"': 1, "P1": 2, "P2": 5, "P3": 3, "P4": 4}
DIRTY_A2 = {"": 8, '"A"': 3, "A": 32, "B": 2, "D": 1, "user_id9": 9}
DIRTY_A3 = {"": 1, "A": 3, "B": 1, "C": 1, "D": 4}
DIRTY_REJECTED_LINE_NOS = [7, 8, 13, 16, 18, 19, 21]


def write_file(folder: str, name: str, lines: list[str], ending: str = "\n", final_newline: bool = False,
               bom: bool = False, compress: bool = False) -> str:
    text = ending.join(lines) + (ending if final_newline else "")
    if bom:
        text = "\ufeff" + text
    path = os.path.join(folder, name)
    data = text.encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)
    return path


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def as_dict(df, key, metric):
    return {r[key]: r[metric] for r in df.collect()}


def test_dirty_lines_as_stored_table(spark):
    rows = [(i + 1, 7, i + 1, v) for i, v in enumerate(DIRTY_LINES)]
    raw = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, value string")
    lines = lines_from_table(raw)
    assert as_dict(lr.product_views_report(lines), "product_id", "views") == DIRTY_A1
    assert as_dict(lr.user_time_report(lines), "user_id", "total_time") == DIRTY_A2
    assert as_dict(lr.user_devices_report(lines), "user_id", "device_count") == DIRTY_A3
    rejected = sorted(r["line_id"] for r in lr.rejected_durations(lines).collect())
    assert rejected == DIRTY_REJECTED_LINE_NOS
    assert {r["reason"] for r in lr.rejected_durations(lines).collect()} == {"invalid_duration"}


def test_carriage_return_and_byte_order_mark_are_not_part_of_a_line(spark):
    # Made-up lines: a BOM before the header of line 1 and CRLF endings stored in the text.
    values = ["\ufeff" + HEADER6 + "\r", "u1,T,p1,c,5,tv\r", "u1,T,p1,c,6,TV\r"]
    raw = spark.createDataFrame([(i + 1, 1, i + 1, v) for i, v in enumerate(values)],
                                "line_id long, file_id long, line_no int, value string")
    lines = lines_from_table(raw)
    assert as_dict(lr.product_views_report(lines), "product_id", "views") == {"p1": 2}
    assert as_dict(lr.user_devices_report(lines), "user_id", "device_count") == {"u1": 2}


def test_repartitioning_changes_nothing(spark):
    rows = [(i + 1, 7, i + 1, v) for i, v in enumerate(DIRTY_LINES)]
    raw = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, value string")
    lines = lines_from_table(raw.repartition(5))
    assert as_dict(lr.user_time_report(lines), "user_id", "total_time") == DIRTY_A2


def test_plans_have_partial_aggregation_and_no_python(spark):
    rows = [(i + 1, 7, i + 1, v) for i, v in enumerate(DIRTY_LINES)]
    raw = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, value string")
    for build in (lr.product_views_report, lr.user_time_report, lr.user_devices_report):
        plan = physical_plan(build(lines_from_table(raw)))
        assert "partial_" in plan
        assert "Python" not in plan and "BatchEvalPython" not in plan
