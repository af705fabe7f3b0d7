"""Round trip of pages through archives."""

import base64
import gzip
import hashlib
import os

from viewlens.llm.warc import read_archives, write_archives


def test_round_trip(spark, tmp_folder):
    long = "é\r\n\r\nWARC/1.1\r\n" * 30_000
    rows = [(1, "http://a", "same", "x"), (5, None, "same", "x"), (3, "http://c d", "same", "x"), (7, "u", long, None), (8, "u", None, "y"), (9, "u", "", "y"), (None, "u", "alone", ""), (None, "u", "same", ""), (5, None, "same", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string").repartition(3)
    listed = write_archives(pages, tmp_folder)
    found = read_archives(listed, tmp_folder, chunk_bytes=1000).collect()
    texts, last = {}, []
    for r in sorted(found, key=lambda r: (r.page_id or 0, r.record_type, r.chunk)):
        assert len(r.data) <= 1000
        if r.record_type == "response" and r.page_id not in (None, 5):
            texts[r.page_id] = texts.get(r.page_id, b"") + r.data
            assert r.payload_bytes == len(texts[r.page_id])
            assert r.payload_digest == base64.b32encode(hashlib.sha1(texts[r.page_id]).digest()).decode()
        if r.last:
            last.append((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to))
    assert texts[7] == long.encode() and texts[9] == b""
    sha = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    refers = {1: 5, 3: 5, 8: 9}
    expected = []
    for i, _, html, _ in rows:
        to = refers.get(i) if i else {"same": 5}.get(html)
        expected.append((i, len((html or "").encode()), sha(html), "revisit" if to else "response", to))
    assert sorted(last, key=str) == sorted(expected, key=str)
    names = [n for n in os.listdir(tmp_folder) if n.endswith(".warc.gz")]
    with gzip.open(os.path.join(tmp_folder, names[0])) as file:
        assert file.read(10) == b"WARC/1.1\r\n"


def test_small_payloads_and_empty_tables(spark, tmp_folder):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    kinds = {r.page_id: r.record_type for r in read_archives(write_archives(pages, tmp_folder, min_bytes=3), tmp_folder).collect()}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "response"}
    assert read_archives(write_archives(pages.limit(0), tmp_folder), tmp_folder).count() == 0
