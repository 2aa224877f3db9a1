"""Document jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (
    imatch, packing, passages, perplexity, positions, quality, segmentation, sharding, simhash,
    tokens, toxicity, whitening,
)
from lakeshore.llm.labelled import fold, labelled_sample
from lakeshore.sources.files import read_table


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return perplexity.quality_rules(docs, ["doc_id"]).select("doc_id", "rules.*")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    sample, shift = labelled_sample(docs, labels, "toxic", ~held_out, toxicity.MAX_TRAINING)
    machine = toxicity.fit(sample, shift)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity.toxicity(F.col("text"), machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    sample, shift = labelled_sample(docs, labels, "quality", ~held_out, quality.MAX_TRAINING)
    model = quality.fit(docs, sample, shift)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return tokens.token_counts(docs, vocabulary("byte_bpe_50k.json"), 512).drop("text")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, ["doc_id"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in one of eight shards of even bytes, with its place there."""
    docs = read_table(spark, sf_dir, "documents")
    return sharding.shard_documents(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 4096."""
    docs = read_table(spark, sf_dir, "documents")
    return packing.packed_documents(docs, vocabulary("word_bpe_49k.json"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """I-Match fingerprint of every document, and how it fares when half the text changes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    known = imatch.lexicon(docs)
    return imatch.with_next_text(docs).select(
        "doc_id", imatch.compared(F.col("text"), F.col("next_text"), known).alias("p")
    ).select("doc_id", "p.*")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another one."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return (passages.repeated_passages(docs).select("doc_id", F.explode("passages").alias("p"))
            .select("doc_id", F.col("p.other").alias("other_doc_id"), "p.first_word", "p.end_word"))


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document, with their inclusion scores."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    drawn = segmentation.sampled_segmentations(
        F.col("text").cast("string"), F.col("doc_id"), vocabulary("piece_bpe_32k.model"))
    return docs.select("doc_id", F.explode(drawn).alias("s")).select("doc_id", "s.*")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sound embedding on the eight leading principal components, at unit variance."""
    points = whitening.fixed_point(read_table(spark, sf_dir, "embeddings"))
    model = whitening.fit(points, 8)
    explained = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    return (whitening.whitened(points, ["vec_id"], model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document shares with the benchmark, found in an index of all its words."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    items = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    found = positions.contamination(docs, items, ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
