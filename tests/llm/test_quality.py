"""Co-training on held-out labels and on odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from viewlens.llm.quality import co_train, document_quality, page_view, text_view


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = scored.join(labels, "doc_id").where("held_out and quality is not null")
    r = found.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert len(r) == 2 and min(x[1] for x in r) > 0.8


def test_odd_rows():
    import pyarrow as pa

    text = text_view(pa.array(["a fine text", None, "", "###" * 50_000, "a fine text"]))
    page = page_view(pa.array(["en", None, "en", "", "en"]), pa.array([None, "s", "s", "s", None], pa.string()), pa.array([11, None, 0, -5, 11]))
    assert np.isfinite(text).all() and np.isfinite(page).all()
    assert (co_train(text, page, np.array([1, 1, -1, -1, 1])).score(text, page) == 0.5).all()
    score = co_train(text, page, np.array([1, 0, -1, 0, 1])).score(text, page)
    assert score[0] == score[4] and ((score >= 0) & (score <= 1)).all()
    assert co_train(text[:0], page[:0], np.zeros(0)).score(text[:0], page[:0]).shape == (0,)
