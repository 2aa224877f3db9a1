"""Word counts over the typed text lines (``text_lines``).

Per-batch counts group lines by the epoch-aligned 20-second interval of their arrival time,
which is exactly how a 20-second processing-time trigger cuts a live stream into batches;
the table is read as a stream and each micro-batch's counts are stored under its batch id.
Running counts replay the whole table through the streaming job (complete output mode,
checkpointed state) and return its final snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import work_dir
from lakeshore.sources.topics import read_table_stream
from lakeshore.streaming.runner import finish, latest_snapshot, snapshot_writer
from lakeshore.sinks.tables import table_exists
from lakeshore.streaming.words import (
    even_counts, odd_long_counts, parity_changes, start_batch_word_counts, start_parity_changes,
    start_running_word_counts,
)

LINES = "text_lines"


def _interval_counts(spark, base):
    """Each trigger stores what it counted; an interval split over triggers is summed on reading."""
    work = work_dir(spark, "batch_word_counts")

    def store(counts, batch_id):
        counts.write.mode("overwrite").parquet(f"{work}/counts/batch_id={batch_id}")

    lines = read_table_stream(spark, base, LINES)
    finish(start_batch_word_counts(lines, store, f"{work}/checkpoint", time_col="arrived_at",
                                   available_now=True))
    if not table_exists(spark, f"{work}/counts"):
        return spark.createDataFrame([], "batch_start timestamp, word string, count bigint")
    return stored_interval_counts(spark, f"{work}/counts")


def stored_interval_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per interval and word from the partial counts of all triggers at ``path``."""
    return (spark.read.parquet(path).groupBy("batch_start", "word")
            .agg(F.sum("count").alias("count")))


def batch_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per 20-second batch of arrival time, nothing carried over."""
    return _interval_counts(spark, base)


def batch_even_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per 20-second batch, the words whose count in that batch is even."""
    return even_counts(_interval_counts(spark, base))


def batch_odd_long_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per 20-second batch, the words longer than one character with an odd count."""
    return odd_long_counts(_interval_counts(spark, base))


def _running(spark: SparkSession, base: str, select=None) -> DataFrame:
    work = work_dir(spark, "running_word_counts")
    lines = read_table_stream(spark, base, LINES)
    query = start_running_word_counts(lines, f"{work}/checkpoint", select=select,
                                      foreach_batch=snapshot_writer(f"{work}/snapshots"),
                                      available_now=True)
    finish(query)
    return latest_snapshot(spark, f"{work}/snapshots")


def running_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative word counts over the whole stream (complete output mode)."""
    return _running(spark, base)


def running_even_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words whose cumulative count is even."""
    return _running(spark, base, even_counts)


def running_odd_long_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words longer than one character whose cumulative count is odd."""
    return _running(spark, base, odd_long_counts)


def word_parity_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each 20-second batch changes in the running even and odd long word counts."""
    root = work_dir(spark, "word_parity_changes")
    finish(start_parity_changes(read_table_stream(spark, base, LINES), root, available_now=True))
    return parity_changes(spark, root)


# -- reference SQL (DuckDB, tables registered as views under their names) -----------------

_TOKENS_DUCKDB = """
SELECT make_timestamp((floor(epoch_us(arrived_at) / 20000000) * 20000000)::BIGINT) AS batch_start,
       unnest(string_split(value, ' ')) AS word
FROM text_lines
"""

BATCH_WORD_COUNTS_DUCKDB = f"""
SELECT batch_start, word, count(*) AS count FROM ({_TOKENS_DUCKDB}) GROUP BY batch_start, word
"""

BATCH_EVEN_WORD_COUNTS_DUCKDB = f"""
SELECT * FROM ({BATCH_WORD_COUNTS_DUCKDB}) WHERE count % 2 = 0
"""

BATCH_ODD_LONG_WORD_COUNTS_DUCKDB = f"""
SELECT * FROM ({BATCH_WORD_COUNTS_DUCKDB}) WHERE count % 2 = 1 AND length(word) > 1
"""

RUNNING_WORD_COUNTS_DUCKDB = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word
"""

RUNNING_EVEN_WORD_COUNTS_DUCKDB = f"""
SELECT * FROM ({RUNNING_WORD_COUNTS_DUCKDB}) WHERE count % 2 = 0
"""

RUNNING_ODD_LONG_WORD_COUNTS_DUCKDB = f"""
SELECT * FROM ({RUNNING_WORD_COUNTS_DUCKDB}) WHERE count % 2 = 1 AND length(word) > 1
"""

WORD_PARITY_CHANGES_DUCKDB = f"""
WITH totals AS (SELECT batch_start, word, sum(count) OVER w AS after, sum(count) OVER w - count AS before
                FROM ({BATCH_WORD_COUNTS_DUCKDB}) WINDOW w AS (PARTITION BY word ORDER BY batch_start)),
shown AS (SELECT batch_start, 'even' AS result, word, CASE WHEN before > 0 AND before % 2 = 0 THEN before END AS b,
                 CASE WHEN after % 2 = 0 THEN after END AS a FROM totals
          UNION ALL SELECT batch_start, 'odd_long', word, CASE WHEN before % 2 = 1 THEN before END,
                 CASE WHEN after % 2 = 1 THEN after END FROM totals WHERE length(word) > 1)
SELECT batch_start, result, word, b::BIGINT, a::BIGINT FROM shown WHERE a IS DISTINCT FROM b
"""
