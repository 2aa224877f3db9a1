"""Paged REST services as a Spark data source.

A service answers ``GET {url}?limit={page_size}&skip={(page-1)*page_size}`` with a JSON object
holding the records under ``field`` and the number of records under ``total``. The source
plans one input partition per page, so executors fetch pages in parallel (cap concurrency
with ``max_partitions`` to respect the service's rate limits), and emits one row per page:
``page_no``, ``fetched_at``, ``total``, ``skip``, ``page_size`` and the page's records as
JSON text. :func:`read_rest` types the records with ``from_json`` inside the JVM, giving the
same layout as a stored table of fetched pages.

:func:`stream_rest` follows a growing service as a stream. Its offset is the number of records
read, so a stopped extract resumes at the first unread record.

``file://`` URLs read pre-fetched answers named ``skip=<skip>.json`` from a folder, which is
how recorded answers are replayed.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import time
import urllib.parse
import urllib.request
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, InputPartition,
)

PAGE_SCHEMA = ("page_no int, fetched_at timestamp, total bigint, skip bigint, page_size int, "
               "records string")


def fetch_page(url: str, page_size: int, skip: int, timeout: float = 30.0, retries: int = 3) -> dict:
    """One page of the service, with a timeout and a bounded number of retries."""
    if url.startswith("file://"):
        with open(f"{url[len('file://'):].rstrip('/')}/skip={skip}.json", encoding="utf-8") as f:
            return json.load(f)
    query = urllib.parse.urlencode({"limit": page_size, "skip": skip})
    sep = "&" if "?" in url else "?"
    for attempt in range(retries):
        try:
            with urllib.request.urlopen(f"{url}{sep}{query}", timeout=timeout) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except OSError:
            if attempt == retries - 1:
                raise
            time.sleep(2 ** attempt)
    raise RuntimeError("unreachable")


class PageRange(InputPartition):
    """The page numbers one task fetches."""
    def __init__(self, pages: list[int]):
        super().__init__(pages)
        self.pages = pages


class PagedRestReader(DataSourceReader):
    """Plans page ranges and fetches them on executors."""
    def __init__(self, options: dict):
        self.url = options["url"]
        self.field = options["field"]
        self.page_size = int(options.get("page_size", 50))
        self.max_partitions = int(options.get("max_partitions", 16))
        pages = options.get("pages")
        self.pages = [int(p) for p in pages.split(",")] if pages else None

    def page_numbers(self) -> list[int]:
        if self.pages is not None:
            return self.pages
        total = int(fetch_page(self.url, self.page_size, 0).get("total") or 0)
        return list(range(1, math.ceil(total / self.page_size) + 1))

    def partitions(self) -> Sequence[InputPartition]:
        pages = self.page_numbers()
        n = max(1, min(self.max_partitions, len(pages)))
        return [PageRange(pages[i::n]) for i in range(n)] if pages else [PageRange([])]

    def read(self, partition: PageRange):
        for page in partition.pages:
            skip = (page - 1) * self.page_size
            answer = fetch_page(self.url, self.page_size, skip)
            yield (page, dt.datetime.now(dt.timezone.utc), answer.get("total"), skip, self.page_size,
                   json.dumps(answer.get(self.field) or [], ensure_ascii=False))


class RecordRange(InputPartition):
    """The pages one task fetches, as (first record, end) within each page."""
    def __init__(self, parts: list[tuple[int, int]]):
        super().__init__(parts)
        self.parts = parts


class PagedRestStreamReader(DataSourceStreamReader):
    """Follows a service whose records are only ever appended; offsets count records."""
    def __init__(self, options: dict):
        self.url = options["url"]
        self.field = options["field"]
        self.page_size = int(options.get("page_size", 50))
        self.max_partitions = int(options.get("max_partitions", 16))

    def initialOffset(self) -> dict:
        return {"records": 0}

    def latestOffset(self) -> dict:
        return {"records": int(fetch_page(self.url, self.page_size, 0).get("total") or 0)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        first, last, size = start["records"], end["records"], self.page_size
        parts = [(max(first, skip), min(last, skip + size))
                 for skip in range(first // size * size, last, size)]
        n = min(self.max_partitions, len(parts))
        return [RecordRange(parts[i::n]) for i in range(n)]

    def read(self, partition: RecordRange):
        for first, end in partition.parts:
            page, inside = divmod(first, self.page_size)
            skip = page * self.page_size
            answer = fetch_page(self.url, self.page_size, skip)
            records = (answer.get(self.field) or [])[inside:end - skip]
            if len(records) < end - first:
                raise ValueError(f"{self.url}: records {first} to {end} were announced, "
                                 f"but only {len(records)} came")
            yield (page + 1, dt.datetime.now(dt.timezone.utc), answer.get("total"), first,
                   self.page_size, json.dumps(records, ensure_ascii=False))


class PagedRestSource(DataSource):
    """The ``paged_rest`` data source (options: url, field, page_size, pages, max_partitions)."""

    @classmethod
    def name(cls) -> str:
        return "paged_rest"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedRestReader(self.options)

    def streamReader(self, schema):
        return PagedRestStreamReader(self.options)


def read_rest(spark: SparkSession, url: str, field: str, record_schema: str, page_size: int = 50,
              pages: Sequence[int] | None = None, max_partitions: int = 16) -> DataFrame:
    """Fetched pages with their records typed as ``array<record_schema>`` in column
    ``field``. Without ``pages``, the first answer's ``total`` decides how many pages
    (ceil(total / page_size)) are fetched."""
    spark.dataSource.register(PagedRestSource)
    reader = (spark.read.format("paged_rest").option("url", url).option("field", field)
              .option("page_size", page_size).option("max_partitions", max_partitions))
    if pages is not None:
        reader = reader.option("pages", ",".join(str(p) for p in pages))
    return typed(reader.load(), field, record_schema)


def stream_rest(spark: SparkSession, url: str, field: str, record_schema: str, page_size: int = 50,
                max_partitions: int = 16) -> DataFrame:
    """The service as a stream of pages, typed as in :func:`read_rest`.

    Every record comes once, in one page row; ``skip`` is the position of the row's first record.
    A page that was partly read before brings only its new records. A page with fewer records than
    announced stops the query, which can then be started again. A service that shrank has to be
    extracted anew, with a new checkpoint.
    """
    spark.dataSource.register(PagedRestSource)
    return typed(spark.readStream.format("paged_rest").option("url", url).option("field", field)
                 .option("page_size", page_size).option("max_partitions", max_partitions).load(),
                 field, record_schema)


def typed(pages: DataFrame, field: str, record_schema: str) -> DataFrame:
    """Pages with their records as ``array<record_schema>`` in column ``field``."""
    return pages.select("page_no", "fetched_at", "total", "skip", "page_size",
                        F.from_json("records", f"array<{record_schema}>").alias(field))
