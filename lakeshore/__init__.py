"""lakeshore: batch and streaming analytics for a web shop, built on Spark DataFrames.

Sub-packages:

* ``sources``   – readers for Parquet/CSV/JSON/Avro files, paged REST answers, JDBC and topics.
* ``sinks``     – file, table and JDBC writers, schema checks and atomic report refreshes.
* ``functions`` – column expressions (gender vocabularies, user-agent families, URL countries,
  event time, message decoding, tokenizing).
* ``operators`` – DataFrame -> DataFrame building blocks (aggregates, windows, top-k, dedupe,
  keyed upserts, routing, layout).
* ``plans``     – the jobs: each takes ``(spark, base_dir, **params)`` and returns a DataFrame.
* ``streaming`` – Structured Streaming jobs: word counts, topic mirror, decoding, document
  upserts, click warehouse loading and snapshot refreshes.
"""

__version__ = "0.1.0"
