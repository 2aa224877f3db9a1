"""User and product page rules on pages built here: repeated fetches, growing totals,
records repeated across pages, empty pages and NULL fields."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.plans import users as U

PAGE = ("page_no int, fetched_at timestamp, total bigint, skip bigint, page_size int, "
        f"users array<{U.USER_RECORD}>")


def user(i, first="A", age=20, gender="male", country="FR"):
    # made-up user record for the test
    return {"id": i, "firstName": first, "lastName": "L", "age": age, "gender": gender,
            "email": f"u{i}@example.com", "username": f"u{i}", "password": 'p,"q',
            "address": None if country is None else {"address": None, "city": None,
                                                      "postalCode": None, "country": country}}


def t(minute):
    return dt.datetime(2024, 7, 1, 0, minute)


def pages(spark):
    rows = [
        (1, t(0), 3, 0, 2, [user(1, "old"), user(2)]),
        (1, t(5), 4, 0, 2, [user(1, "new"), user(2, age=31)]),   # page 1 fetched again later
        (2, t(1), 4, 2, 2, [user(2, "dup", age=None), user(3, country=None)]),  # id 2 repeats
        (3, t(2), 4, 4, 2, []),                                   # the page after the last
    ]
    return spark.createDataFrame(rows, PAGE)


def test_flatten_keeps_repeats_and_positions(spark):
    flat = U.flatten_users(pages(spark)).collect()
    assert len(flat) == 6
    assert sorted((r.page_no, r.pos, r.id) for r in flat)[:3] == [(1, 1, 1), (1, 1, 1), (1, 2, 2)]
    assert [r.country for r in flat if r.id == 3] == [None]


def test_latest_record_per_id(spark):
    latest = {r.id: r for r in U.latest_users(pages(spark)).collect()}
    assert latest[1].firstname == "new"
    # id 2: latest fetched_at wins over the higher page number
    assert (latest[2].page_no, latest[2].age) == (1, 31)
    assert set(latest) == {1, 2, 3}


def test_distinct_pages_and_page_count(spark):
    chosen = U.distinct_pages(pages(spark)).collect()
    assert sorted((r.page_no, r.fetched_at) for r in chosen) == [(1, t(5)), (2, t(1)), (3, t(2))]
    assert U.pages_to_read(pages(spark), 2) == 2


def test_first_record_of_each_page_row(spark):
    firsts = (pages(spark).where(F.size("users") > 0)
              .select("page_no", F.element_at("users", 1)["firstName"].alias("f")).collect())
    assert sorted((r.page_no, r.f) for r in firsts) == [(1, "new"), (1, "old"), (2, "dup")]


def test_schema_check_and_report(spark):
    latest = U.latest_users(pages(spark))
    nulls = sorted((r.id, r.column_name) for r in U.null_cells(latest).collect())
    assert nulls == [(3, "country")]
    report = {r.gender: r.num_users for r in U.gender_report(latest).collect()}
    assert report == {"male": 3}


def test_seeded_pick_is_stable(spark):
    flat = U.flatten_users(pages(spark))
    a = {r.page_no: r.id for r in U.seeded_pick(flat, "0").collect()}
    b = {r.page_no: r.id for r in U.seeded_pick(flat, "0").collect()}
    assert a == b and set(a) == {1, 2}
    import hashlib
    for page, chosen in a.items():
        ids = {r.id for r in flat.where(F.col("page_no") == page).collect()}
        assert chosen == min(ids, key=lambda i: hashlib.md5(f"0-{i}".encode()).hexdigest())


def test_products_load_keeps_latest_record_and_declared_columns(spark, work):
    def product(i, title, brand):
        # made-up product record for the test
        return {"id": i, "title": title, "description": "d", "category": "c", "price": 1.5, "brand": brand}

    fetched = spark.createDataFrame(
        [(1, t(0), [product(1, "old", "b"), product(2, 'x,"y"\nz', None)]), (2, t(5), [product(1, "new", "b")])],
        f"page_no int, fetched_at timestamp, products array<{U.PRODUCT_RECORD}>")
    loaded = U.load_products(fetched, work, f"{work}/products")
    assert loaded.columns == ["id", "title", "brand", "category", "price"]
    assert sorted(map(tuple, loaded.collect())) == [(1, "new", "b", "c", 1.5), (2, 'x,"y"\nz', None, "c", 1.5)]


def test_load_of_many_pages_runs_in_few_tasks(spark, work, most_tasks):
    def load(rows):
        fetched = spark.createDataFrame([(n, at, 40 * 50, 0, 50, users) for n, at, users in rows], PAGE)
        staged = U.load_users(fetched, work, f"{work}/users", "report_many_pages")
        return sorted((r.id or 0, r.firstname) for r in staged.collect())

    stored = [(n, t(0), [user(n)]) for n in range(1, 41)]
    # a page fetched again, a user repeated on a later page, a page without users and one past the last
    stored += [(3, t(9), [user(3, "again")]), (8, t(9), [user(7, "later"), user(8)]), (9, t(9), []),
               (41, t(9), [user(41)])]
    expected = sorted(({n: "A" for n in range(1, 41) if n != 9} | {3: "again", 7: "later"}).items())
    found, tasks = most_tasks(lambda: load(stored))
    assert found == expected and tasks <= max(8, spark.sparkContext.defaultParallelism)
    assert sorted((r.id, r.firstname) for r in spark.read.parquet(f"{work}/users").collect()) == expected
    # a user without id is staged, but rejects the load
    assert load([(1, t(0), [user(None), user(5)])]) == [(0, "A"), (5, "A")]
    assert spark.read.parquet(f"{work}/users").count() == len(expected)


def test_tasks_grow_with_the_staged_pages(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [U.page_tasks(spark, n) for n in (0, 1, 100_000)] == [cores, cores, 1000]
    assert U.page_tasks(spark, 10**18) < 2**31
