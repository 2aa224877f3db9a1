"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import in_small_batches


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document by its id; null without one."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, trained: Column,
                    most: int) -> tuple[DataFrame, float]:
    """(text, label) of about ``most`` labelled documents at most, and the log-odds shift.

    ``trained`` selects the labels that may be learned from. Each class gives up to half of the
    sample, picked by a hash of ``doc_id``. Add the shift to a model's log-odds to undo the
    change in class shares. Labels other than 0 and 1 are left out.
    """
    known = (labels.where(trained & F.col(label).isin(0, 1))
             .select("doc_id", F.col(label).cast("int").alias("label")).distinct())
    count = {row["label"]: row["n"] for row in known.groupBy("label").agg(
        F.count("*").alias("n")).collect()}
    share = {k: min(1.0, most / 2 / n) for k, n in count.items()}
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(
        picked < F.when(F.col("label") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0)))
    shift = math.log(share[0] / share[1]) if len(share) == 2 else 0.0
    # At most ``most`` ids and labels, give or take chance: small enough for every executor.
    return in_small_batches(docs).join(F.broadcast(chosen), "doc_id").select("text", "label"), shift
