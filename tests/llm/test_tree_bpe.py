"""Ids of the tree encoder against the tiktoken library with the same ranks."""

import os
import random
from hashlib import sha256

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from viewlens.llm.tree_bpe import PATTERN, RANK_FILE, TreeBPE, encode_and_decode, token_digests

with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as _file:
    OWN = TreeBPE.from_text(_file.read())
EMPTY = sha256(b"").hexdigest()
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=OWN.ranks, special_tokens={})


def check(text):
    ids = memoryview(OWN.encode(text)).cast("i").tolist()
    assert ids == LIBRARY.encode_ordinary(text), repr(text[:80])
    assert OWN.decode(ids) == text.encode()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs", "Cn"]), st.sampled_from(" \n\t'abestl1.,  ")), max_size=40))
def test_any_text(text):
    check(text)


def test_words_runs_and_long_pieces():
    rng = random.Random(3)
    for letters in ("ab", "aab ", "aaabcdehinorst  '\né1.", "\x1c\x85  a\t\n'é½²​🎉", "thein go"):
        for _ in range(1000):
            check("".join(rng.choice(letters) for _ in range(rng.randrange(60))))
    for text in ["a" * 3001, " " * 999, "abc" * 1000, "\n" * 777 + "x", "x" + "=" * 5001, "1abc 2", "<|endoftext|>", "".join(rng.choices("abcdefgh", k=20_000))]:
        check(text)


def test_join_of_any_cut():
    rng = random.Random(9)
    for _ in range(2000):
        data = "".join(rng.choice("theinratosl") for _ in range(rng.randrange(2, 40))).encode()
        cut = rng.randrange(1, len(data))
        assert OWN.join(OWN.merge(data[:cut]), OWN.merge(data[cut:])) == OWN.merge(data)


def test_columns_and_digests(spark, tmp_folder):
    rows = [(1, "the cat\n sat", 5), (2, None, None), (3, "", 7), (None, "é" * 5000, 8), (1, "the cat\n sat", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    got = encode_and_decode(df).collect()
    assert [(r.doc_id, r.token_ids, bytes(r.decoded)) for r in got] == [(i, LIBRARY.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    assert encode_and_decode(df.limit(0)).count() == 0
    df.write.parquet(f"{tmp_folder}/documents.parquet")
    digests = {r.doc_id: r for r in token_digests(spark, tmp_folder).collect()}
    assert (digests[2].n_tokens, digests[2].ids_sha256, digests[2].decoded_sha256) == (0, EMPTY, EMPTY)
    ids = LIBRARY.encode_ordinary("the cat\n sat")
    assert digests[1].n_tokens == len(ids) and digests[1].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert digests[1].decoded_sha256 == sha256(b"the cat\n sat").hexdigest()
