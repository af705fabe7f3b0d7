"""BPE ids and texts against the tokenizers library, which reads the same file."""

import hashlib
import os
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as Library

from viewlens.llm import bpe
from viewlens.llm.bpe import TOKENIZER_FILE, ByteBPE, Tokenizer, encode_documents, token_round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
LIBRARY = Library.from_file(PATH)
with open(PATH, encoding="utf-8") as _file:
    OWN = ByteBPE(_file.read())


def expected(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    return b"".join(i.to_bytes(4, "little") for i in ids), LIBRARY.decode(ids, skip_special_tokens=False)


def check(text):
    ids, back = expected(text)
    assert OWN.encode(text) == ids, repr(text)
    assert OWN.decode(ids) == back == text


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs", "Cn"]), st.sampled_from(" \n\t'abestl1.,  ")), max_size=40))
def test_any_text(text):
    check(text)


def test_long_runs_and_mixed_words():
    rng = random.Random(3)
    for _ in range(3000):
        check("".join(rng.choice("aaabcdehinorst  '\né1.") for _ in range(rng.randrange(60))))
    for text in ["a" * 3000, " " * 999, "ab" * 800, "<|endoftext|> x<|endoftext|>", "don't we'll I'D", "x   y\x1c z\x85   q", "\r\n\r\n a", "日本語 テキスト"]:
        check(text)


def test_column_functions(spark):
    rows = [(1, "the cat\n sat", 5), (2, None, None), (3, "", 7), (None, "é" * 5000, 8), (1, "the cat\n sat", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    out = encode_documents(df)
    got = out.withColumn("back", Tokenizer(spark).decode(out.token_ids)).collect()
    assert [(r.doc_id, bytes(r.token_ids), r.back) for r in got] == [(i, *expected(t or "")) for i, t, _ in rows]
    assert encode_documents(df.limit(0)).count() == 0


def test_tasks_leave_no_pieces_in_their_worker(spark):
    df = spark.range(2000, numPartitions=8).selectExpr("concat('word', id, ' and w', id * 7) AS text")
    assert df.select(Tokenizer(spark).round_trip(df.text).alias("found")).where("found.text = text").count() == 2000

    def kept(batches):
        for _ in batches:
            yield pa.record_batch({"n": [sum(len(x) for t in bpe._loaded.values() for x in (t.after_space, t.at_start, t.compatible))]})

    assert {r.n for r in spark.range(8, numPartitions=8).mapInArrow(kept, "n long").collect()} == {0}


def test_digests(spark, tmp_folder):
    rows = [(1, "the cat\n sat"), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    wanted = [(i, len(expected(t or "")[0]) // 4, digest(expected(t or "")[0]), digest((t or "").encode())) for i, t in rows]
    assert sorted(map(tuple, token_round_trip(spark, tmp_folder).collect())) == wanted
