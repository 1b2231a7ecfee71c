"""Turn raw documents into training tokens, one written table after another.

Poor documents go first, then near copies, passages that earlier documents
have, and documents with benchmark items; what is left is tokenised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.decontamination import without_leaks
from wattcast.llm.near_copies import one_of_each
from wattcast.llm.passages import without_repeats
from wattcast.llm.quality import good_documents
from wattcast.llm.sentencepiece_ids import read_model, with_ids
from wattcast.llm.tables import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the limits and the trees fitted to the labels."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares three quarters of its shingles."""
    return one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without what earlier documents have; a document of which nothing is left goes."""
    cut = without_repeats(docs).where("cut.n_removed = 0 or length(cut.text) > 0")
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.text")).otherwise(F.col("text"))
    changed = cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return with_ids(docs, read_model())


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
