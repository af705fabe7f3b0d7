"""Unigram token counts against the tokenizers library with the same pieces."""

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from viewlens.llm.unigram import VOCABULARY_FILE, Counter, read_pieces, token_count

PIECES = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
OWN = Counter(PIECES)


def library(pieces):
    least = min(s for _, s in pieces)
    made = Tokenizer(models.Unigram([("<unk>", least), *pieces], unk_id=0))
    made.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return made


LIBRARY = library(PIECES)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs", "Cn"]), st.sampled_from(" abeinorst\n▁")), max_size=40))
def test_any_text(text):
    assert OWN.text(text) == len(LIBRARY.encode(text).ids), repr(text)


def test_ties():
    pieces = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("aba", -3.0), ("ba", -2.0), ("▁a", -2.0), ("bb", -1.5)]
    own, expected, rng = Counter(pieces), library(pieces), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("aabb xy") for _ in range(rng.randrange(14)))
        assert own.text(text) == len(expected.encode(text).ids), repr(text)


def test_column(spark):
    rows = [(1, "the cat sat", 5), (2, None, None), (3, "", 7), (None, "é" * 5000, 8), (1, "the cat sat", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = [r[0] for r in df.select(token_count(spark, F.col("text"))).collect()]
    assert got == [len(LIBRARY.encode(t or "").ids) for _, t, _ in rows]
    assert df.limit(0).select(token_count(spark, F.col("text"))).count() == 0
