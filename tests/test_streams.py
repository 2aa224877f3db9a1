"""Streaming jobs over several micro-batches, restarts and replays."""

import collections
import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeshore.operators.events import click_events
from lakeshore.plans.documents import ARRIVAL_ORDER, latest_documents, validate_documents
from lakeshore.sources.topics import read_lines, read_topic_files
from lakeshore.streaming import clicks as W
from lakeshore.streaming.documents import collection, read_documents, start_document_sync, upsert_batch
from lakeshore.streaming.runner import finish, latest_snapshot, snapshot_writer
from lakeshore.streaming.topics import start_mirror
from lakeshore.plans.words import running_even_word_counts, running_odd_long_word_counts, word_parity_changes
from lakeshore.streaming.words import (
    apply_parity_changes, even_counts, parity_changes, start_batch_word_counts, start_running_word_counts,
)


def write_chunks(table_path, folder, n=3, sort_by="offset"):
    """Split a Kafka-shaped table into ``n`` files, written one after another."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path).sort_by([(sort_by, "ascending"), ("partition", "ascending")])
    size = -(-table.num_rows // n)
    for i in range(n):
        pq.write_table(table.slice(i * size, size), f"{folder}/chunk-{i}.parquet")
        time.sleep(0.05)
    return table


def write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)
    time.sleep(0.05)


def test_batch_and_running_word_counts(spark, work):
    src = f"{work}/lines"
    write_text(src, "a.txt", "x yy\n")
    write_text(src, "b.txt", "x zz\n")
    lines = read_lines(spark, "text", path=src, maxFilesPerTrigger=1) \
        .withColumn("timestamp", F.current_timestamp())
    seen = []

    def sink(counts, batch_id):
        seen.append((batch_id, {r.word: r["count"] for r in counts.collect()}))

    finish(start_batch_word_counts(lines, sink, f"{work}/cp1", available_now=True))
    assert [counts for _, counts in sorted(seen)] == [{"x": 1, "yy": 1}, {"x": 1, "zz": 1}]

    lines = read_lines(spark, "text", path=src, maxFilesPerTrigger=1)
    finish(start_running_word_counts(lines, f"{work}/cp2", available_now=True,
                                     foreach_batch=snapshot_writer(f"{work}/snap")))
    final = {r.word: r["count"] for r in latest_snapshot(spark, f"{work}/snap").collect()}
    assert final == {"x": 2, "yy": 1, "zz": 1}

    lines = read_lines(spark, "text", path=src, maxFilesPerTrigger=1)
    finish(start_running_word_counts(lines, f"{work}/cp3", available_now=True, select=even_counts,
                                     foreach_batch=snapshot_writer(f"{work}/even")))
    assert [(r.word, r["count"]) for r in latest_snapshot(spark, f"{work}/even").collect()] == [("x", 2)]


def test_running_counts_survive_restart(spark, work):
    src = f"{work}/lines"
    write_text(src, "a.txt", "x yy\n")

    def run():
        finish(start_running_word_counts(
            read_lines(spark, "text", path=src), f"{work}/cp", available_now=True,
            foreach_batch=snapshot_writer(f"{work}/snap")))

    run()
    write_text(src, "b.txt", "x zz\n")
    run()
    final = {r.word: r["count"] for r in latest_snapshot(spark, f"{work}/snap").collect()}
    assert final == {"x": 2, "yy": 1, "zz": 1}


def test_document_sync_matches_batch_and_replays(spark, odd, work):
    table = write_chunks(f"{odd}/doc_messages.parquet", f"{work}/topic", sort_by="timestamp")
    root = f"{work}/docs"
    finish(start_document_sync(read_topic_files(spark, f"{work}/topic", max_files_per_trigger=1),
                               root, bucket_size=20_000, available_now=True))
    expected = latest_documents(validate_documents(
        spark.read.parquet(f"{odd}/doc_messages.parquet"), keep=ARRIVAL_ORDER))
    got = read_documents(spark, root)
    assert sorted(got.collect()) == sorted(expected.collect())
    changes = spark.read.parquet(f"{root}/changes")
    assert changes.count() == 3
    inserted = changes.agg(F.sum("inserted")).first()[0]
    assert inserted == expected.count()
    # replaying the first batch leaves the collection unchanged
    first = spark.read.parquet(f"{work}/topic/chunk-0.parquet")
    upsert_batch(first, 0, root, bucket_size=20_000)
    assert sorted(read_documents(spark, root).collect()) == sorted(expected.collect())
    assert table.num_rows == spark.read.parquet(f"{work}/topic").count()


def test_warehouse_batches_restart_and_replay(spark, odd, work):
    write_chunks(f"{odd}/view_messages.parquet", f"{work}/topic")
    root = f"{work}/wh"

    def start():
        return W.start_warehouse_load(
            read_topic_files(spark, f"{work}/topic", max_files_per_trigger=1), root, available_now=True)

    finish(start())
    expected = W.enrich(click_events(spark.read.parquet(f"{odd}/view_messages.parquet"), W.FACT_FIELDS))
    facts = W.read_facts(spark, root)
    assert sorted(facts.collect()) == sorted(expected.collect())
    finish(start())
    first = spark.read.parquet(f"{work}/topic/chunk-0.parquet")
    W.load_batch(first, 0, root)
    again = W.read_facts(spark, root)
    assert again.count() == expected.count()
    assert again.select("event_id").distinct().count() == expected.count()
    for name in W.DIMENSIONS:
        dim = W.read_dimension(spark, root, name)
        assert dim.count() == dim.distinct().count() > 0
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.select("partition", "offset").distinct().count() == quarantined.count()
    from lakeshore.operators.events import quarantine
    assert quarantined.count() == quarantine(spark.read.parquet(f"{odd}/view_messages.parquet")).count()
    assert quarantined.select("batch_id").distinct().count() > 1


def test_mirror_copies_every_value(spark, odd, work):
    write_chunks(f"{odd}/view_messages.parquet", f"{work}/topic")
    query = finish(start_mirror(read_topic_files(spark, f"{work}/topic", max_files_per_trigger=1),
                                f"{work}/cp", sink_path=f"{work}/out", available_now=True))
    source = spark.read.parquet(f"{odd}/view_messages.parquet")
    out = spark.read.parquet(f"{work}/out")

    def bag(df):
        return collections.Counter((r.topic, None if r.value is None else bytes(r.value))
                                   for r in df.select("topic", "value").collect())

    assert bag(out) == bag(source)
    moved = sum(p["observedMetrics"]["mirrored"]["messages"] for p in query.recentProgress
                if "mirrored" in p.get("observedMetrics", {}))
    assert moved == source.count()


def test_six_reports_from_warehouse_match_topic_reports(spark, odd, work):
    from lakeshore.plans import clicks as C

    root = f"{work}/wh"
    W.seed_dimension(spark.read.parquet(f"{odd}/browser_names.parquet"), root, "browser")
    W.load_batch(spark.read.parquet(f"{odd}/view_messages.parquet"), 0, root)
    facts = W.read_facts(spark, root)
    day = "2024-07-08"
    assert W.report_top_products(facts, day).collect() == C.top_products_day(spark, odd, day).collect()
    assert W.report_top_countries(facts, day).collect() == C.top_countries_day(spark, odd, day).collect()
    assert W.report_top_referrers(facts, day).collect() == C.top_referrers_day(spark, odd, day).collect()
    assert W.report_store_views(facts, "FR").collect() == C.store_views_country(spark, odd, "FR").collect()
    assert (W.report_product_hourly(facts, "10007", day).collect()
            == C.product_hourly_views(spark, odd, day, product_id="10007").collect())
    assert (sorted(W.report_browser_os_hourly(facts).collect())
            == sorted(C.browser_os_hourly_views(spark, odd).collect()))
    browsers = {r.name for r in W.read_dimension(spark, root, "browser").collect()}
    assert browsers >= {r.browser for r in facts.select("browser").distinct().collect()}


def test_decode_stream_matches_batch_decode(spark, odd, work):
    from lakeshore.operators.events import decode_clicks
    from lakeshore.streaming.topics import start_decode_stream

    write_chunks(f"{odd}/view_messages.parquet", f"{work}/topic")
    finish(start_decode_stream(read_topic_files(spark, f"{work}/topic", max_files_per_trigger=1),
                               sink_format="parquet", checkpoint=f"{work}/cp", available_now=True,
                               path=f"{work}/decoded"))
    streamed = spark.read.parquet(f"{work}/decoded")
    batch = decode_clicks(spark.read.parquet(f"{odd}/view_messages.parquet"))
    assert (sorted(streamed.collect(), key=lambda r: (r.partition, r.offset))
            == sorted(batch.collect(), key=lambda r: (r.partition, r.offset)))


def test_interval_split_over_two_triggers_is_one_count(spark, work):
    from lakeshore.plans.words import stored_interval_counts

    # made-up partial counts of one interval from two triggers
    for batch in (0, 1):
        spark.sql("SELECT TIMESTAMP '2024-07-01 00:00:00' AS batch_start, 'a' AS word, 1L AS count") \
            .write.parquet(f"{work}/counts/batch_id={batch}")
    assert [(r.word, r["count"]) for r in stored_interval_counts(spark, f"{work}/counts").collect()] == [("a", 2)]


def test_replay_keeps_change_counts(spark, odd, work):
    batch = spark.read.parquet(f"{odd}/doc_messages.parquet")
    upsert_batch(batch, 0, work)
    first = spark.read.parquet(f"{work}/changes").collect()
    upsert_batch(batch, 0, work)
    assert spark.read.parquet(f"{work}/changes").collect() == first and first[0].inserted > 0


def test_buckets_split_as_the_collection_grows(spark, work):
    def batch(first, last, text):
        # made-up documents
        value = F.concat(F.lit('{"_id": '), F.col("id").cast("string"), F.lit(', "t": "'),
                         F.sha2(F.concat(F.col("id").cast("string"), F.lit(text)), 512), F.lit('"}'))
        return spark.range(first, last).select(
            value.cast("binary").alias("value"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
            F.timestamp_seconds(F.lit(len(text))).alias("timestamp"))

    size = 20_000
    upsert_batch(batch(0, 300, ""), 0, work, size)
    few = {part.key for part in collection(spark, work).parts()}
    upsert_batch(batch(300, 3000, ""), 1, work, size)
    upsert_batch(batch(0, 3000, "x"), 2, work, size)
    before = collection(spark, work).parts()
    assert len({part.key for part in before}) >= 5 * len(few)
    upsert_batch(batch(7, 8, "xx"), 3, work, size)
    after = collection(spark, work).parts()
    rewritten = set(before) - set(after)
    assert len({part.key for part in rewritten}) == 1 and sum(part.size for part in rewritten) < 2 * size
    documents = {r.doc_key: r.document for r in read_documents(spark, work).collect()}
    assert documents == {str(i): bytes(r.value).decode() for i, r in enumerate(
        batch(0, 7, "x").union(batch(7, 8, "xx")).union(batch(8, 3000, "x")).collect())}


def test_parity_changes_in_one_trigger_or_several(spark, odd, work):
    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    whole = sorted(map(repr, word_parity_changes(spark, odd).collect()))
    ends = sorted(r.s for r in lines.select(F.window("arrived_at", "20 seconds").end.alias("s")).distinct().collect())
    cut = F.col("arrived_at") < F.lit(ends[len(ends) // 2])
    for batch_id, part in enumerate((lines.where(cut), lines.where(~cut), lines.where(~cut))):
        apply_parity_changes(part, min(batch_id, 1), work)  # the last batch is replayed
    assert sorted(map(repr, parity_changes(spark, work).collect())) == whole
    last = {}
    for row in parity_changes(spark, work).orderBy("batch_start").collect():
        assert last.get((row.result, row.word)) == row.count_before != row.count_after
        last[row.result, row.word] = row.count_after
    for name, job in (("even", running_even_word_counts), ("odd_long", running_odd_long_word_counts)):
        assert {word: n for (result, word), n in last.items() if result == name and n is not None} == {
            r.word: r["count"] for r in job(spark, odd).collect()}
