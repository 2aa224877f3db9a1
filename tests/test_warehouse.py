"""The click warehouse: one fact per click in whatever batches its copies come."""

import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.events import click_events
from lakeshore.plans import clicks as C
from lakeshore.streaming import clicks as W

MESSAGES = "value binary, partition int, offset bigint, timestamp timestamp"


def message(spark, offset, click, time_stamp, product):
    """A made-up click message, appended ``offset`` minutes after midnight."""
    value = {"id": click, "time_stamp": time_stamp, "product_id": product, "current_url": "https://a.fr/x"}
    row = (bytearray(json.dumps(value).encode()), 0, offset, None)
    return spark.createDataFrame([row], MESSAGES).withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1720000000 + 60 * offset)))


@pytest.mark.parametrize("copies", [
    [("a", 1720000000, "A"), ("a", 1720100000, "B")],  # one id with times on two days
    [("a", 10**17, "A"), ("a", 1720100000, "B")],  # a time that no timestamp can hold
    [("a", None, "A"), ("a", 10**17, "B"), ("a", 1720000000, "C"), (None, 1720000000, "C")],
])
def test_batches_do_not_matter(spark, work, copies):
    messages = [message(spark, i, *copy) for i, copy in enumerate(copies)]
    whole = messages[0]
    for one in messages[1:]:
        whole = whole.unionByName(one)
    expected = sorted(map(repr, W.enrich(click_events(whole, W.FACT_FIELDS)).collect()))
    orders = [[whole], messages, messages[::-1]]
    for number, batches in enumerate(orders):
        root = f"{work}/{number}"
        for batch_id, batch in enumerate([*batches, batches[0]]):  # the first one comes again
            W.load_batch(batch, batch_id, root)
        facts = W.read_facts(spark, root)
        assert sorted(map(repr, facts.collect())) == expected
        views = {r.product_id: r.views for r in W.product_views(spark, root).collect()}
        assert views == {r.product_id: r["count"] for r in facts.groupBy("product_id").count().collect()}


def test_each_day_reads_its_own_messages(spark, work, monkeypatch):
    seen = []

    def add(clicks, table, day, dims):
        files = {r[0] for r in clicks.select(F.input_file_name()).distinct().collect()}
        seen.append((str(day), clicks.count(), all(f"arrived={day}/" in file for file in files)))

    monkeypatch.setattr(W, "add_clicks", add)
    batch = message(spark, 0, "a", 1720000000, "A").unionByName(message(spark, 1440, "b", 1720000000, "B"))
    W.load_batch(batch, 0, work, daily=True)
    assert seen == [("2024-07-03", 1, True), ("2024-07-04", 1, True)]
    assert not os.listdir(f"{work}/staged")


def days_of_clicks(spark, offsets):
    """Made-up clicks, one for each of ``offsets`` in minutes; all views of product A on one day."""
    batch = message(spark, offsets[0], f"c{offsets[0]}", 1720000000, "A")
    for offset in offsets[1:]:
        batch = batch.unionByName(message(spark, offset, f"c{offset}", 1720000000, "A"))
    return batch


def product_changes(spark, root):
    log = W.count_log(spark, root).where("report = 'top_products'").orderBy("batch_day").collect()
    return [(str(row.batch_day), row.views_before, row.views_after) for row in log]


def test_packing_keeps_readers_and_late_clicks(spark, odd, work):
    for i in range(3):
        W.load_batch(message(spark, i, f"a{i}", 1720000000, "A"), i, work)
    W.load_batch(message(spark, -1, "a2", 1720000000, "B"), 3, work)  # an earlier copy
    table = W.warehouse(spark, work)
    reader, before = W.read_facts(spark, work), table.parts("facts")
    found = table.crowded("facts", 1 << 20)
    assert found == {"2024-07-03": 1} and len(before) == 4
    assert W.pack_facts(table, 1 << 20) > 0
    assert len(table.parts("facts")) == 1 and not table.parts("removed")
    rows = sorted(map(repr, W.read_facts(spark, work).collect()))
    assert sorted(map(repr, reader.collect())) == rows and len(rows) == 3
    assert W.pack_facts(table, 1 << 20) == 0
    version = table.version()
    W.load_batch(message(spark, 9, "b", 1720000000, "A"), 4, work)
    assert W.read_facts(spark, work).count() == 4 and table.version() == version + 1
    # Only files that the same object wrote are deleted, once they are old enough.
    assert table.remove_replaced(3600) == 0
    assert W.read_facts(spark, work).count() == 4
