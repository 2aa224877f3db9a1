import os

import pytest

from lakeshore.llm.queries import vocabulary

DOCS = "doc_id long, text string, lang string, rules string"
# Made-up texts: nulls, empty, white space only, ties, repeated rows, odd characters, one long word.
LONG = " ".join(f"word{i} and{i % 7}" for i in range(300))
ROWS = [
    (1, None, None, "x"), (2, "", "en", None), (3, " \t\n", "en", "y"), (4, LONG, "en", "z"),
    (4, LONG, "en", "z"), (5, LONG, None, ""), (6, "A short text, it's <|endoftext|> 12.5%\n\nx", "en", ""),
    (7, "日本語 é ́x  y", "ja", ""), (8, "x" * 5000, "en", ""), (None, "no id at all", "en", ""),
]


@pytest.fixture(scope="session")
def rows(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def labels(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))


@pytest.fixture(scope="session")
def vocabularies():
    return vocabulary
