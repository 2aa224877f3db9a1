"""Users and products from the paged REST services (``user_pages``, ``product_pages``):
flattening, page selection, staging as text, NOT NULL loads, routing and the gender report."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from lakeshore.operators.dedupe import first_per_key, last_per_key
from lakeshore.operators.records import flatten_records, pick
from lakeshore.operators.routing import route, split_routes
from lakeshore.session import work_dir
from lakeshore.sinks.files import write_staged
from lakeshore.sinks.tables import (
    LoadRejected, load_append, load_replace, read_report, refresh_report, store_report,
)
from lakeshore.sinks.versions import Part, VersionedTable
from lakeshore.sources.files import read_staged, read_table
from lakeshore.sources.rest import read_rest

USER_PAGES = "user_pages"
PRODUCT_PAGES = "product_pages"
PAGE_SIZE = 50
# Staged pages are small files; a task reads so many of them.
PAGES_PER_TASK = 100

# Declared users table: seven core columns, then age and gender; all NOT NULL.
USERS_7 = StructType([
    StructField("id", LongType(), False),
    StructField("firstname", StringType(), False),
    StructField("lastname", StringType(), False),
    StructField("country", StringType(), False),
    StructField("username", StringType(), False),
    StructField("password", StringType(), False),
    StructField("email", StringType(), False),
])
USERS_9 = StructType(USERS_7.fields + [
    StructField("age", IntegerType(), False),
    StructField("gender", StringType(), False),
])
USER_COLUMNS = USERS_9.fieldNames()

PRODUCTS = StructType([
    StructField("id", LongType(), False),
    StructField("title", StringType()),
    StructField("brand", StringType()),
    StructField("category", StringType()),
    StructField("price", DoubleType()),
])
PRODUCT_COLUMNS = PRODUCTS.fieldNames()

# Element types of the services' record arrays.
USER_RECORD = ("struct<id bigint, firstName string, lastName string, age int, gender string, "
               "email string, username string, password string, address struct<address string, "
               "city string, postalCode string, country string>>")
PRODUCT_RECORD = ("struct<id bigint, title string, description string, category string, "
                  "price double, discountPercentage double, rating double, stock int, "
                  "brand string, tags array<string>>")

# Staged user rows carry their 1-based position in the page.
STAGED_USERS = StructType([StructField("pos", IntegerType())]
                          + [StructField(f.name, f.dataType) for f in USERS_9.fields])


def with_page(schema: StructType) -> StructType:
    """Nullable copy of ``schema`` followed by the ``page_no`` partition column."""
    return StructType([StructField(f.name, f.dataType) for f in schema.fields]
                      + [StructField("page_no", IntegerType())])


# Flat user columns and where each sits in a nested user record.
USER_MAPPING = {
    "id": "id",
    "firstname": "firstName",
    "lastname": "lastName",
    "country": "address.country",
    "username": "username",
    "password": "password",
    "email": "email",
    "age": "age",
    "gender": "gender",
}

# Product columns kept from a nested product record.
PRODUCT_MAPPING = {"id": "id", "title": "title", "brand": "brand", "category": "category",
                   "price": "price"}

# Columns of the table that collects the products of all pages, repeats included.
PAGE_PRODUCTS = ("page_no int, id bigint, title string, description string, category string, price double, "
                 "brand string, stock int")
PAGE_PRODUCT_COLUMNS = [column.split()[0] for column in PAGE_PRODUCTS.split(", ")]


def user_fields(u) -> list:
    """The nine flat user columns from one nested user record."""
    return [pick(u, path).alias(name) for name, path in USER_MAPPING.items()]


def flatten_users(pages: DataFrame, keep: Sequence[str] = ("page_no",)) -> DataFrame:
    """One row per user of every page row (repeats kept): ``keep`` columns, ``pos``
    (1-based) and the nine user columns."""
    return flatten_records(pages, "users", USER_MAPPING, keep)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_no: the latest fetch of a page stored several times."""
    return last_per_key(pages, ["page_no"], ["fetched_at"])


def latest_users(pages: DataFrame) -> DataFrame:
    """One row per user id: the record from the latest fetched_at, then highest page_no."""
    flat = flatten_users(pages, ("page_no", "fetched_at"))
    return last_per_key(flat, ["id"], ["fetched_at", "page_no"],
                        ["page_no", "pos"] + [c for c in USER_COLUMNS if c != "id"])


def pages_to_read(pages: DataFrame, page_size: int = PAGE_SIZE) -> int:
    """Number of pages to read: ceil(total / page_size) with the largest reported total."""
    total = pages.agg(F.max("total")).first()[0] or 0
    return math.ceil(total / page_size)


def page_tasks(spark: SparkSession, pages: int) -> int:
    """Tasks for reading that many staged pages: they grow with the pages and use every core."""
    most = 2**31 - 1  # page numbers are ints, whatever total a service reports
    return max(spark.sparkContext.defaultParallelism, math.ceil(min(pages, most) / PAGES_PER_TASK))


def null_cells(users: DataFrame, columns: Sequence[str] = USER_COLUMNS) -> DataFrame:
    """(id, column_name) for every NULL among ``columns``."""
    stacked = users.select("id", F.explode(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in columns])).alias("column_name"))
    return stacked.where(F.col("column_name").isNotNull())


def gender_report(users: DataFrame) -> DataFrame:
    """Users per gender value exactly as given (NULL is its own row)."""
    return users.groupBy("gender").agg(F.count(F.lit(1)).alias("num_users"))


def seeded_pick(flat: DataFrame, seed: str = "0") -> DataFrame:
    """Per page_no, the user whose md5(seed || '-' || id) is smallest (reproducible
    random choice; equal ids give the same choice)."""
    keyed = flat.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}-"), F.col("id").cast("string"))))
    return first_per_key(keyed.where(F.col("_h").isNotNull()), ["page_no"], ["_h"],
                         USER_COLUMNS)


# -- jobs --------------------------------------------------------------------------------

def user_pages(spark: SparkSession, base: str) -> DataFrame:
    """The fetched pages of the users service."""
    return read_table(spark, base, USER_PAGES)


def user_pages_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Every user of every fetched page as a flat row (repeats kept)."""
    return flatten_users(user_pages(spark, base))


def user_pages_fixed_fetch(spark: SparkSession, base: str, pages: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Users of the listed pages (latest fetch of each page)."""
    chosen = distinct_pages(user_pages(spark, base).where(F.col("page_no").isin(*pages)))
    return flatten_users(chosen)


def users_age_routing(spark: SparkSession, base: str, max_age: int = 30) -> DataFrame:
    """Every flattened user routed 'kept' (age at most ``max_age``) or 'skipped'."""
    flat = flatten_users(user_pages(spark, base))
    return route(flat, F.col("age") <= max_age).select("id", "age", "route")


def users_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Every (id, column) whose value is NULL among the latest users; an empty result allows
    the load."""
    return null_cells(latest_users(user_pages(spark, base)))


def user_gender_report(spark: SparkSession, base: str, name: str = "user_reports",
                       root: str | None = None) -> DataFrame:
    """Users per gender value, swapped into the report ``name`` in one step."""
    root = root or work_dir(spark, "user_reports")
    report = gender_report(latest_users(user_pages(spark, base)))
    return refresh_report(report, name, root)


def refresh_user_report(pages: DataFrame, path: str) -> DataFrame:
    """Refresh the stored users-by-gender report at ``path`` from ``pages`` and show what changed:
    each gender's users before and after, 0 where the report has no row for it."""
    spark = pages.sparkSession
    fresh = gender_report(latest_users(pages).where(F.col("id").isNotNull()))
    before = read_report(spark, path)
    after = store_report(fresh, path)
    none = F.lit(0).cast("bigint")
    both = after.select("gender", none.alias("previous_users"), "num_users")
    if before is not None:
        both = both.unionByName(before.select("gender", F.col("num_users").alias("previous_users"),
                                              none.alias("num_users")))
    return both.groupBy("gender").agg(F.sum("previous_users").alias("previous_users"),
                                      F.sum("num_users").alias("num_users"))


def staged_users_round_trip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stage every flattened user as headerless text, one folder per page, and read it back
    by position with the declared schema."""
    path = (out or work_dir(spark, "staged_users")) + "/staged"
    flat = flatten_users(user_pages(spark, base))
    write_staged(flat.select("page_no", *STAGED_USERS.fieldNames()), path, by=["page_no"])
    back = read_staged(spark, path, with_page(STAGED_USERS))
    return back.select("page_no", *STAGED_USERS.fieldNames())


def load_users(pages: DataFrame, work: str, target: str, report: str = "user_reports",
               page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages 1..ceil(total/page_size) (latest fetch of each), latest record per id, staged as
    text per page, read back by position, then the users table replaced and its report
    refreshed when every value is present and well typed. A rejected load leaves both as
    they were and records the reason. Returns the staged rows."""
    spark = pages.sparkSession
    n = pages_to_read(pages, page_size)
    chosen = distinct_pages(pages.where(F.col("page_no").between(1, n)))
    staged_path = f"{work}/staged"
    write_staged(latest_users(chosen).select("page_no", *USER_COLUMNS), staged_path, by=["page_no"])
    staged = read_staged(spark, staged_path, with_page(USERS_9), tasks=page_tasks(spark, n))
    try:
        load_replace(staged, target, USERS_9)
        refresh_report(gender_report(spark.read.parquet(target)), report, f"{work}/reports")
    except LoadRejected as exc:
        spark.createDataFrame([(str(exc),)], "reason string").write.mode("overwrite") \
            .json(f"{work}/rejected")
    return staged.select(*USER_COLUMNS)


def users_rest_load(spark: SparkSession, base: str, target: str | None = None,
                    report: str = "user_reports") -> DataFrame:
    """:func:`load_users` over the stored answers of the users service."""
    work = work_dir(spark, "users_rest_load")
    return load_users(user_pages(spark, base), work, target or f"{work}/users", report)


def users_pipeline(spark: SparkSession, url: str, root: str, page_size: int = PAGE_SIZE,
                   report: str = "user_reports") -> DataFrame:
    """Extract every page of the live users service, then :func:`load_users` into
    ``{root}/users``."""
    pages = read_rest(spark, url, "users", USER_RECORD, page_size)
    pages.write.mode("overwrite").parquet(f"{root}/pages")
    return load_users(spark.read.parquet(f"{root}/pages"), root, f"{root}/users", report, page_size)


def users_load_append(spark: SparkSession, base: str, target: str | None = None,
                      runs: int = 2) -> DataFrame:
    """Append the flattened users to a seven-column NOT NULL table ``runs`` times; a load
    with any NULL adds nothing. Returns the table's rows afterwards."""
    target = target or work_dir(spark, "users_append") + "/users"
    flat = flatten_users(user_pages(spark, base)).select(*USERS_7.fieldNames())
    for _ in range(runs):
        try:
            load_append(flat, target, USERS_7)
        except LoadRejected:
            pass
    return spark.read.parquet(target)


def users_branch_load(spark: SparkSession, base: str, seed: str = "0", max_age: int = 30,
                      target: str | None = None) -> DataFrame:
    """Per page, a seeded random user; kept users are appended to the users table and
    skipped pages are recorded. Returns the kept users."""
    work = work_dir(spark, "users_branch")
    target = target or f"{work}/users"
    picked = seeded_pick(flatten_users(user_pages(spark, base)), seed)
    picked.write.mode("overwrite").parquet(f"{work}/picked")
    picked = spark.read.parquet(f"{work}/picked")
    kept, skipped = split_routes(picked, F.col("age") <= max_age)
    skipped.select("page_no", "id", "age").write.mode("overwrite").parquet(f"{work}/skipped")
    try:
        load_append(kept, target, USERS_9)
    except LoadRejected as exc:
        spark.createDataFrame([(str(exc),)], "reason string").write.mode("overwrite") \
            .json(f"{work}/rejected")
    return kept.select("page_no", *USER_COLUMNS)


def users_first_record_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The first user of every page row, staged as headerless text and appended to the
    seven-column users table. Returns the staged rows."""
    work = work_dir(spark, "users_first")
    target = target or f"{work}/users"
    pages = user_pages(spark, base).where(F.size("users") > 0)
    first = pages.select("page_no", *user_fields(F.element_at("users", 1)))
    cols = ["page_no"] + USERS_7.fieldNames()
    write_staged(first.select(*cols), f"{work}/staged")
    staged = read_staged(spark, f"{work}/staged",
                         StructType([StructField("page_no", IntegerType())]
                                    + [StructField(f.name, f.dataType) for f in USERS_7.fields]))
    try:
        load_append(staged, target, USERS_7)
    except LoadRejected as exc:
        spark.createDataFrame([(str(exc),)], "reason string").write.mode("overwrite") \
            .json(f"{work}/rejected")
    return staged


def latest_products(pages: DataFrame) -> DataFrame:
    """One row per product id: the record from the latest fetch, then highest page_no."""
    flat = flatten_records(distinct_pages(pages), "products", PRODUCT_MAPPING,
                           ("page_no", "fetched_at"), position=None)
    return last_per_key(flat, ["id"], ["fetched_at", "page_no"], PRODUCT_COLUMNS[1:])


def load_products(pages: DataFrame, work: str, target: str) -> DataFrame:
    """Latest record per product id, staged as headerless quoted text and loaded into the
    products table, replacing earlier contents. Returns the table's rows."""
    spark = pages.sparkSession
    write_staged(latest_products(pages), f"{work}/staged")
    staged = read_staged(spark, f"{work}/staged",
                         StructType([StructField(f.name, f.dataType) for f in PRODUCTS.fields]))
    load_replace(staged, target, PRODUCTS)
    return spark.read.parquet(target)


def products_rest_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """:func:`load_products` over the stored answers of the products service."""
    work = work_dir(spark, "products_rest_load")
    return load_products(read_table(spark, base, PRODUCT_PAGES), work, target or f"{work}/products")


def append_pages(pages: DataFrame, table: VersionedTable) -> list[Part]:
    """Store the products of some pages in ``table``, each load's in files of their own and not yet
    visible to its readers."""
    products = flatten_records(pages, "products", dict(PRODUCT_MAPPING, description="description", stock="stock"),
                               ("load", "page_no"), position=None)
    return table.write(products.select("load", *PAGE_PRODUCT_COLUMNS), "products", F.col("load"))


def products_parallel_load(spark: SparkSession, base: str, path: str | None = None, writers: int = 8) -> DataFrame:
    """Append every fetched product page to one table, a load per page; returns the table.

    ``writers`` work at the same time. Each stores its pages in one Spark job and then commits them
    load by load. The load of the first page is lost before it commits and is run again.
    """
    work = work_dir(spark, "products_parallel")
    path = path or f"{work}/products"
    (read_table(spark, base, PRODUCT_PAGES).withColumn("load", F.monotonically_increasing_id())
     .write.parquet(f"{work}/pages"))
    pages = spark.read.parquet(f"{work}/pages")
    table = VersionedTable(spark, path)

    def run(writer: int) -> None:
        loads: dict[str, list[Part]] = {}
        for part in append_pages(pages.where(F.pmod(F.xxhash64("load"), F.lit(writers)) == writer), table):
            loads.setdefault(part.key, []).append(part)
        for parts in loads.values():
            table.commit(parts)

    first = pages.select("load").orderBy("page_no", "fetched_at", "load").first()
    if first:
        append_pages(pages.where(F.col("load") == first.load), table)
    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(run, range(writers)))
    return table.read(table.parts(), PAGE_PRODUCTS)


def user_report_changes(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Refresh the stored users report, of which an earlier session has stored the first page."""
    path = path or work_dir(spark, "user_report_changes") + "/user_reports"
    refresh_user_report(user_pages(spark.newSession(), base).where(F.col("page_no") == 1), path)
    return refresh_user_report(user_pages(spark, base), path)


def products_pipeline(spark: SparkSession, url: str, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Extract every page of the live products service, then :func:`load_products`."""
    pages = read_rest(spark, url, "products", PRODUCT_RECORD, page_size)
    pages.write.mode("overwrite").parquet(f"{root}/pages")
    return load_products(spark.read.parquet(f"{root}/pages"), root, f"{root}/products")


# -- reference SQL (DuckDB, tables registered as views under their names) -----------------

_USER_COLS_DUCKDB = ("u.id AS id, u.firstName AS firstname, u.lastName AS lastname, "
                     "u.address.country AS country, u.username AS username, "
                     "u.\"password\" AS password, u.email AS email, u.age AS age, u.gender AS gender")


def _flat_users_duckdb(pages: str = "user_pages") -> str:
    return f"""
SELECT page_no, fetched_at, pos::INTEGER AS pos, {_USER_COLS_DUCKDB}
FROM (SELECT page_no, fetched_at, unnest(users) AS u, generate_subscripts(users, 1) AS pos
      FROM {pages})
"""


_LATEST_PAGES_DUCKDB = """
(SELECT * FROM user_pages QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY fetched_at DESC) = 1)
"""

_LATEST_USERS_DUCKDB = f"""
SELECT * FROM ({_flat_users_duckdb()})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC) = 1
"""

_NINE = "id, firstname, lastname, country, username, password, email, age, gender"
_SEVEN = "id, firstname, lastname, country, username, password, email"

USER_PAGES_FLATTEN_DUCKDB = f"SELECT page_no, pos, {_NINE} FROM ({_flat_users_duckdb()})"

STAGED_USERS_ROUND_TRIP_DUCKDB = USER_PAGES_FLATTEN_DUCKDB

USER_PAGES_FIXED_FETCH_DUCKDB = f"""
SELECT page_no, pos, {_NINE}
FROM ({_flat_users_duckdb(f"(SELECT * FROM {_LATEST_PAGES_DUCKDB} WHERE page_no IN (1, 2, 3))")})
"""

USERS_AGE_ROUTING_DUCKDB = f"""
SELECT id, age, CASE WHEN age <= 30 THEN 'kept' ELSE 'skipped' END AS route
FROM ({_flat_users_duckdb()})
"""

USERS_SCHEMA_CHECK_DUCKDB = "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS column_name FROM ({_LATEST_USERS_DUCKDB}) WHERE {c} IS NULL"
    for c in _NINE.split(", "))

USER_GENDER_REPORT_DUCKDB = f"""
SELECT gender, count(*) AS num_users FROM ({_LATEST_USERS_DUCKDB}) GROUP BY gender
"""

USERS_REST_LOAD_DUCKDB = f"""
WITH pages AS (
  SELECT * FROM {_LATEST_PAGES_DUCKDB}
  WHERE page_no BETWEEN 1 AND (SELECT ceil(max(total) / 50) FROM user_pages))
SELECT {_NINE} FROM ({_flat_users_duckdb("pages")})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC) = 1
"""

USERS_LOAD_APPEND_DUCKDB = f"""
WITH flat AS (SELECT {_SEVEN} FROM ({_flat_users_duckdb()}))
SELECT flat.* FROM flat, range(2)
WHERE NOT EXISTS (SELECT 1 FROM flat WHERE id IS NULL OR firstname IS NULL OR lastname IS NULL
                  OR country IS NULL OR username IS NULL OR password IS NULL OR email IS NULL)
"""

USERS_BRANCH_LOAD_DUCKDB = f"""
SELECT page_no, {_NINE} FROM (
  SELECT * FROM ({_flat_users_duckdb()}) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY md5('0-' || id::VARCHAR)) = 1)
WHERE age <= 30
"""

USERS_FIRST_RECORD_LOAD_DUCKDB = f"""
SELECT page_no, {_SEVEN} FROM (SELECT page_no, users[1] AS u FROM user_pages WHERE len(users) > 0),
  LATERAL (SELECT {_USER_COLS_DUCKDB})
"""

PRODUCTS_REST_LOAD_DUCKDB = """
WITH pages AS (SELECT * FROM product_pages
               QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY fetched_at DESC) = 1),
flat AS (SELECT page_no, fetched_at, unnest(products) AS p FROM pages)
SELECT p.id AS id, p.title AS title, p.brand AS brand, p.category AS category, p.price AS price
FROM flat
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC, page_no DESC) = 1
"""

PRODUCTS_PARALLEL_LOAD_DUCKDB = """
SELECT page_no, p.id, p.title, p.description, p.category, p.price, p.brand, p.stock
FROM (SELECT page_no, unnest(products) AS p FROM product_pages)
"""

USER_REPORT_CHANGES_DUCKDB = """
WITH u AS (SELECT page_no, fetched_at, unnest(users) AS u FROM user_pages),
a AS (SELECT u.gender AS gender FROM u WHERE page_no = 1 AND u.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY fetched_at DESC, page_no DESC) = 1),
b AS (SELECT u.gender AS gender FROM u WHERE u.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY fetched_at DESC, page_no DESC) = 1)
SELECT gender, sum(p)::BIGINT AS previous_users, sum(n)::BIGINT AS num_users
FROM (SELECT gender, 1 AS p, 0 AS n FROM a UNION ALL SELECT gender, 0, 1 FROM b) GROUP BY gender
"""
