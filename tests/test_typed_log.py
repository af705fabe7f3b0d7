"""The typed log and the line audits on lines built here."""

from __future__ import annotations

import datetime as dt

from viewlens.operators import audit
from viewlens.operators.typed_log import typed_log_rows
from viewlens.sources.tables import lines_from_table

HEADER5 = "user_id,timestamp,product_id,category,duration"
HEADER6 = HEADER5 + ",device_type"

# Made-up log lines for the test, each probing one parsing rule.
LINES = {
    1: (HEADER6, 1),
    2: (" u1 ,2024-02-29 23:59:59,P1,books,+007,tv", 2),
    3: ("u2,2026-02-29 10:00:00,P2,books,-0,tv", 3),
    4: ("u3,2026-03-01T10:00:00,P3,books,1e3", 4),
    5: ("u4,\t2026-03-01 10:00:00 ,P4, Books ,٣", 5),
    6: ("u5,2026-03-01 10:00:00.5,P5,c,2147483647", 6),
    7: ("u6,2026-03-01 24:00:00,P6,c,2147483648", 7),
    8: ("", 8),
    9: ("   ", 9),
    10: (",,", 10),
    11: ("only", 11),
    12: ('"u7","2026-03-01 10:00:00",P7,c,"5",tv', 12),
    13: ("u8,2026-03-01 10:00:00,P8,c,12 ,,", 13),
}


def _raw(spark, rows, file_id=1):
    data = [(line_id, file_id, line_no, value) for line_id, (value, line_no) in rows.items()]
    return spark.createDataFrame(data, "line_id long, file_id long, line_no int, value string")


def test_typed_rows(spark):
    rows = {r["line_id"]: r for r in typed_log_rows(lines_from_table(_raw(spark, LINES))).collect()}
    assert 1 not in rows
    assert set(rows) == set(LINES) - {1}
    assert (rows[2]["user_id"], rows[2]["ts"], rows[2]["duration"], rows[2]["device_type"]) == (
        "u1", dt.datetime(2024, 2, 29, 23, 59, 59), 7, "tv")
    assert rows[3]["ts"] is None and rows[3]["duration"] == 0
    assert rows[4]["ts"] is None and rows[4]["duration"] is None and rows[4]["device_type"] is None
    assert rows[5]["ts"] == dt.datetime(2026, 3, 1, 10) and rows[5]["category"] == "Books"
    assert rows[5]["duration"] is None
    assert rows[6]["ts"] is None and rows[6]["duration"] == 2147483647
    assert rows[7]["ts"] is None and rows[7]["duration"] is None
    assert rows[8]["user_id"] == "" and rows[8]["product_id"] is None
    assert rows[9]["user_id"] == "" and rows[9]["ts"] is None
    assert rows[10]["user_id"] is None
    assert rows[11]["user_id"] == "only" and rows[11]["ts"] is None
    assert rows[12]["user_id"] == '"u7"' and rows[12]["ts"] is None and rows[12]["duration"] is None
    assert rows[13]["duration"] == 12 and rows[13]["device_type"] is None


def test_file_quality_audit_classes_lines_once(spark):
    other = {100: (HEADER5, 1), 101: ("u,2026-03-01 10:00:00,P,c,5", 2), 102: (HEADER5, 3)}
    raw = _raw(spark, LINES).unionByName(_raw(spark, other, file_id=2))
    got = {r["file_id"]: r.asDict() for r in audit.file_quality_audit(lines_from_table(raw)).collect()}
    assert got[1] == {"file_id": 1, "lines": 13, "header_lines": 1, "blank_lines": 2, "short_lines": 2,
                      "bad_duration_lines": 4, "header_columns": 6}
    assert got[2] == {"file_id": 2, "lines": 3, "header_lines": 2, "blank_lines": 0, "short_lines": 0,
                      "bad_duration_lines": 0, "header_columns": 5}


def test_drop_reasons_add_up_per_report(spark):
    raw = _raw(spark, LINES)
    rows = audit.drop_reasons_per_report(lines_from_table(raw)).collect()
    totals = {}
    for r in rows:
        totals[r["report"]] = totals.get(r["report"], 0) + r["lines"]
    assert totals == {"views_per_product": 13, "total_time_per_user": 13, "devices_per_user": 13}
    fates = {(r["report"], r["fate"]): r["lines"] for r in rows}
    assert fates[("total_time_per_user", "first_line")] == 1
    assert fates[("total_time_per_user", "invalid_duration")] == 4
    assert fates[("devices_per_user", "header")] == 1
