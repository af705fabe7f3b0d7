"""Corpus preparation from raw documents to token ids.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that
belong to the documents, and returns what is kept. ``run`` writes each result as
Parquet and reads it again for the next stage.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.bpe import Tokenizer
from viewlens.llm.decontaminate import contaminated
from viewlens.llm.near_duplicates import near_duplicate_classes
from viewlens.llm.repeats import remove_repeats
from viewlens.llm.toxicity import fit, score_toxicity
from viewlens.session import checkpoint_dir, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity under 0.5."""
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates, the row with the smallest id; of equal rows, one. Rows without an id come last.

    Near duplicates share four fifths of their 5-word shingles, so copies with a few edited words go too.
    """
    checkpoint_dir(spark)
    # A key of its own for each row, since different texts may have one id.
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    classes = near_duplicate_classes(rows.select("_row", "text"), "_row", words=5, threshold=Fraction(4, 5)).groupBy("_row").agg(F.first("component_id").alias("_class"), F.count("*").alias("_copies"))
    classes = classes.join(rows.select("_row", "doc_id").distinct(), "_row").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    first = classes.groupBy("_class").agg(F.min(order)["_row"].alias("_row"))
    kept = rows.join(classes.join(first, "_row", "left_anti").select("_row"), "_row", "left_anti")
    # Equal rows have one key; the texts of all others need not move to find them.
    repeated = classes.where("_copies > 1").select("_row")
    once, more = kept.join(repeated, "_row", "left_anti"), kept.join(repeated, "_row", "left_semi")
    return once.unionByName(more.dropDuplicates()).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 13 words or more that an earlier one holds."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    # A key that rows without an id have too.
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = contaminated(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), "_row").select("_row").distinct()
    return rows.join(found, "_row", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokenizer = Tokenizer(spark)
    found = docs.withColumn("found", tokenizer.round_trip(F.col("text")))
    same = F.col("found.text") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", "lang", "source", F.col("found.ids").alias("token_ids"), F.expr("octet_length(found.ids) div 4").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark items", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
