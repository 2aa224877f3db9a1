"""The paged REST source over recorded answers in a folder."""

import json
import os

import pytest

from lakeshore.plans.users import flatten_users, users_pipeline
from lakeshore.sources.rest import read_rest, stream_rest
from lakeshore.streaming.runner import finish

USER = ("struct<id bigint, firstName string, lastName string, age int, gender string, email string, "
        "username string, password string, address struct<address string, city string, "
        "postalCode string, country string>>")


def record_answers(folder, total, page_size=50, complete=False):
    os.makedirs(folder, exist_ok=True)
    for skip in range(0, max(total, 1) + page_size, page_size):
        # made-up users for the test, with awkward names
        users = [{"id": i, "firstName": f"A,\"{i}\"", "lastName": "O'Neil\nX", "age": 20 + i % 30,
                  "gender": "male", "email": f"u{i}@example.com", "username": f"u{i}", "password": "p,\"q",
                  "address": {"country": "France"} if complete or i % 3 else None}
                 for i in range(skip, min(skip + page_size, total))]
        with open(f"{folder}/skip={skip}.json", "w") as f:
            json.dump({"users": users, "total": total, "skip": skip, "limit": page_size}, f)


@pytest.mark.parametrize("total,pages", [(0, 0), (50, 1), (51, 2), (120, 3)])
def test_all_pages_cover_each_record_once(spark, work, total, pages):
    record_answers(work, total)
    df = read_rest(spark, f"file://{work}", "users", USER)
    assert df.count() == pages
    flat = flatten_users(df)
    assert flat.count() == total
    assert flat.select("id").distinct().count() == total
    row = flat.where("id = 1").first() if total > 1 else None
    if row is not None:
        assert (row.firstname, row.lastname, row.country) == ('A,"1"', "O'Neil\nX", "France")


def test_fixed_pages(spark, work):
    record_answers(work, 200)
    df = read_rest(spark, f"file://{work}", "users", USER, pages=[1, 3])
    assert sorted(r.page_no for r in df.collect()) == [1, 3]
    assert sorted(r.pos for r in flatten_users(df).where("page_no = 3").collect())[:2] == [1, 2]


def test_users_pipeline_loads_table_and_report(spark, work):
    record_answers(f"{work}/answers", 120, complete=True)
    staged = users_pipeline(spark, f"file://{work}/answers", f"{work}/run", report="user_reports_rest")
    assert staged.count() == 120
    assert spark.read.parquet(f"{work}/run/users").count() == 120
    assert [(r.gender, r.num_users) for r in spark.table("user_reports_rest").collect()] == [("male", 120)]


def test_users_pipeline_rejects_nulls(spark, work):
    record_answers(f"{work}/answers", 60)
    users_pipeline(spark, f"file://{work}/answers", f"{work}/run", report="user_reports_rej")
    assert "country__null" in spark.read.json(f"{work}/run/rejected").first().reason


def test_a_stopped_stream_resumes_at_the_first_unread_record(spark, work):
    def extract():
        pages = stream_rest(spark, f"file://{work}/answers", "users", USER)
        finish(pages.writeStream.option("checkpointLocation", f"{work}/checkpoint")
               .trigger(availableNow=True).format("parquet").start(f"{work}/pages"))
        stored = spark.read.parquet(f"{work}/pages")
        return stored.count(), sorted(r.id for r in stored.selectExpr("explode(users.id) AS id").collect())

    record_answers(f"{work}/answers", 70)
    assert extract() == (2, list(range(70)))
    assert extract() == (2, list(range(70)))
    # The second page was half full; its new records come in a row of their own.
    record_answers(f"{work}/answers", 160)
    assert extract() == (5, list(range(160)))
    # An answer that lacks announced records stops the stream; nothing is lost once it is whole.
    record_answers(f"{work}/answers", 230)
    with open(f"{work}/answers/skip=200.json") as f:
        whole = f.read()
    with open(f"{work}/answers/skip=200.json", "w") as f:
        json.dump({"users": [], "total": 230}, f)
    with pytest.raises(Exception, match="were announced"):
        extract()
    with open(f"{work}/answers/skip=200.json", "w") as f:
        f.write(whole)
    assert extract()[1] == list(range(230))
