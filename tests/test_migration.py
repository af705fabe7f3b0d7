"""Old and new versions of a report, compared from their files."""

from viewlens.operators.migration import changed_totals
from viewlens.sources.sinks import read_report_tsv, write_report_tsv


def test_only_changed_keys_are_listed(spark, tmp_folder):
    old = [("a", 1), ("b\tc", 2), ("", -5), (" d", 4), ("gone\r", 9)]
    new = [("a", 1), ("b\tc", 3), ("", -5), ("d", 4), (" d", 1 << 40)]
    for name, rows in (("old", old), ("new", new)):
        write_report_tsv(spark.createDataFrame(rows, "key string, value long"), "key", "value", f"{tmp_folder}/{name}")
        assert sorted(map(tuple, read_report_tsv(spark, f"{tmp_folder}/{name}").collect())) == sorted(rows)
    got = changed_totals(*(read_report_tsv(spark, f"{tmp_folder}/{name}") for name in ("old", "new"))).collect()
    assert sorted(map(tuple, got)) == [(" d", 4, 1 << 40), ("b\tc", 2, 3), ("d", None, 4), ("gone\r", 9, None)]
