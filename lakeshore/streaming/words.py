"""Word counts over a stream of text lines.

* :func:`start_batch_word_counts` counts words within each trigger interval only (nothing
  carries over), grouped by the 20-second interval of each line's arrival time.
* :func:`start_running_word_counts` keeps cumulative counts in the state store and
  re-emits the whole table each trigger (complete mode), so a word whose count changes
  parity leaves or re-enters a parity-filtered result.
* :func:`start_parity_changes` sends on only what changes in the parity-filtered results,
  removals included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.text import tokenize
from lakeshore.sinks.versions import VersionedTable
from lakeshore.streaming.runner import with_trigger

INTERVAL = "20 seconds"
TOTALS = "word string, total bigint, batch_id bigint"
CHANGES = "batch_start timestamp, result string, word string, count_before bigint, count_after bigint"


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences per token (split on single spaces, empty tokens kept)."""
    return tokenize(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def interval_word_counts(lines: DataFrame, time_col: str = "arrived_at", col: str = "value",
                         interval: str = INTERVAL) -> DataFrame:
    """Occurrences per epoch-aligned ``interval`` of ``time_col`` and token."""
    words = tokenize(lines, col, keep=[F.window(time_col, interval).start.alias("batch_start")])
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def even_counts(counts: DataFrame) -> DataFrame:
    """Words whose count is even."""
    return counts.where(F.col("count") % 2 == 0)


def odd_long_counts(counts: DataFrame) -> DataFrame:
    """Words longer than one character (code points) whose count is odd."""
    return counts.where((F.char_length("word") > 1) & (F.col("count") % 2 == 1))


def start_batch_word_counts(lines: DataFrame, sink: Callable[[DataFrame, int], None],
                            checkpoint: str, time_col: str = "timestamp", col: str = "value",
                            every: str | None = INTERVAL, available_now: bool = False,
                            select: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Per trigger, count the words of the lines that arrived in it and hand the counts to
    ``sink(counts, batch_id)``; ``select`` (e.g. :func:`even_counts`) filters them first.
    A socket source supplies ``time_col`` with ``includeTimestamp``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = interval_word_counts(batch, time_col, col)
        sink(select(counts) if select else counts, batch_id)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every, available_now).start()


def start_running_word_counts(lines: DataFrame, checkpoint: str, sink_format: str = "console",
                              every: str | None = INTERVAL, available_now: bool = False,
                              select: Callable[[DataFrame], DataFrame] | None = None,
                              foreach_batch: Callable[[DataFrame, int], None] | None = None,
                              **sink_options) -> StreamingQuery:
    """Cumulative word counts in complete output mode, optionally parity-filtered."""
    counts = word_counts(lines)
    if select:
        counts = select(counts)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if foreach_batch:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(sink_format).options(**sink_options)
    return with_trigger(writer, every, available_now).start()


def apply_parity_changes(lines: DataFrame, batch_id: int, root: str, time_col: str = "arrived_at") -> None:
    """Add one trigger's lines to the word totals under ``root``, and log what each interval
    changes in the even and the odd long counts. A replayed trigger changes nothing."""
    table = VersionedTable(lines.sparkSession, root)
    if table.parts("changes", [str(batch_id)]):
        return
    stored = (table.read(table.parts("totals"), TOTALS).groupBy("word")
              .agg(F.max("total").alias("stored")))
    counts = interval_word_counts(lines, time_col)
    so_far = Window.partitionBy("word").orderBy("batch_start")
    after = F.coalesce("stored", F.lit(0)) + F.sum("count").over(so_far)
    totals = (counts.join(stored, "word", "left")
              .select("batch_start", "word", (after - F.col("count")).alias("before"), after.alias("after")))

    def shown(count: str, even: bool):
        number = F.col(count)
        rule = (number > 0) & (number % 2 == 0) if even else (number % 2 == 1) & (F.char_length("word") > 1)
        return F.when(rule, number)

    # A word's count always changes, so it differs in a result unless it is in neither.
    results = F.inline(F.array(*(
        F.struct(F.lit(name).alias("result"), shown("before", even).alias("count_before"),
                 shown("after", even).alias("count_after")) for name, even in (("even", True), ("odd_long", False)))))
    changes = (totals.select("batch_start", "word", results)
               .where(~F.col("count_before").eqNullSafe(F.col("count_after")))
               .select("batch_start", "result", "word", "count_before", "count_after"))
    # The new totals need no intervals, so they shuffle one row for each word, not one for each interval too.
    new = (word_counts(lines.where(F.col(time_col).isNotNull())).join(stored, "word", "left")
           .select("word", (F.coalesce("stored", F.lit(0)) + F.col("count")).alias("total"),
                   F.lit(batch_id).cast("bigint").alias("batch_id")))
    table.commit([*table.write(changes, "changes", str(batch_id)), *table.write(new, "totals")])


def start_parity_changes(lines: DataFrame, root: str, time_col: str = "arrived_at",
                         every: str | None = INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Run :func:`apply_parity_changes` on every trigger, checkpointed under ``root``."""
    writer = (lines.writeStream
              .foreachBatch(lambda batch, batch_id: apply_parity_changes(batch, batch_id, root, time_col))
              .option("checkpointLocation", f"{root}/checkpoint"))
    return with_trigger(writer, every, available_now).start()


def parity_changes(spark: SparkSession, root: str) -> DataFrame:
    """All changes logged so far: per interval, result and word, its count before and after; NULL
    where the word isn't in the result."""
    table = VersionedTable(spark, root)
    return table.read(table.parts("changes"), CHANGES)
