"""Raw documents to packed training sequences, stage by stage.

Documents that fail the quality rules go first, then toxic ones, then all but one of each group
of near duplicates. Passages that several documents share stay in one of them. What is left is
packed into token sequences. Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import packing, passages, perplexity, simhash, toxicity
from lakeshore.llm.labelled import labelled_sample
from lakeshore.llm.queries import vocabulary
from lakeshore.session import work_dir
from lakeshore.sources.files import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the fixed rules and the perplexity band of their language."""
    return perplexity.kept_documents(docs)


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labelled documents, lets pass."""
    source = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    sample, shift = labelled_sample(source, read_table(spark, sf_dir, "labels"), "toxic",
                                    F.lit(True), toxicity.MAX_TRAINING)
    score = toxicity.toxicity(F.col("text"), toxicity.fit(sample, shift))
    return docs.where(score < 0.5)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in four bits at most."""
    return simhash.without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that another document keeps."""
    return passages.without_repeated_passages(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.packed_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is stored and read again."""
    root = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
