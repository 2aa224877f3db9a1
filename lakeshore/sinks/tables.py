"""Loading path-based Parquet tables with NOT NULL checks, and atomic report refreshes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LoadRejected(Exception):
    """A load was refused before writing anything; the target is unchanged."""


def null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """NULLs per column, counted in one pass."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c] or 0) for c in columns}


def enforce_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> None:
    """Raise :class:`LoadRejected` when any listed column holds a NULL."""
    columns = list(columns or df.columns)
    bad = {c: n for c, n in null_counts(df, columns).items() if n}
    if bad:
        raise LoadRejected(f"NOT NULL violated: {bad}")


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema`` and reject the load when a value does not fit the type (a
    non-NULL value that casts to NULL) or a non-nullable column holds NULL."""
    checks, out = [], []
    for f in schema.fields:
        cast = F.col(f.name).try_cast(f.dataType)
        checks.append(F.count_if(F.col(f.name).isNotNull() & cast.isNull()).alias(f"{f.name}__type"))
        if not f.nullable:
            checks.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__null"))
        out.append(cast.alias(f.name))
    row = df.agg(*checks).first()
    bad = {k: v for k, v in row.asDict().items() if v}
    if bad:
        raise LoadRejected(f"schema violated: {bad}")
    return df.select(*out)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is there and holds anything.

    Only the path is looked at: a table that is there but can't be read must fail its reader,
    never pass for a missing one and be written over.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(folder) and any(
        not entry.getPath().getName().startswith(("_", ".")) for entry in files.listStatus(folder))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself and needs no more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists; one that
    can't be read is an error."""
    if table_exists(spark, path):
        spark.read.parquet(path)
    else:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def load_append(df: DataFrame, path: str, schema: StructType) -> None:
    """Create the table when absent, check every row, then append (reruns duplicate)."""
    create_if_absent(df.sparkSession, path, schema)
    checked = enforce_schema(df.select(*schema.fieldNames()), schema)
    checked.write.mode("append").parquet(path)


def load_replace(df: DataFrame, path: str, schema: StructType) -> None:
    """Check every row, then replace the table's contents. A rejected load leaves the
    table as it was. ``df`` must not read from ``path`` itself."""
    checked = enforce_schema(df.select(*schema.fieldNames()), schema)
    checked.write.mode("overwrite").parquet(path)


def _commits(spark: SparkSession, path: str) -> list[str]:
    """Names of a stored report's versions, in the order they were committed."""
    folder = f"{path}/_commits"
    if not path_exists(spark, folder):
        return []
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(files)
    return sorted(entry.getPath().getName() for entry in listed)


def read_report(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the stored report at ``path`` as last committed, from any session; None where
    there is no report yet."""
    commits = _commits(spark, path)
    return spark.read.parquet(f"{path}/{commits[-1]}") if commits else None


def store_report(df: DataFrame, path: str) -> DataFrame:
    """Replace all rows of the stored report at ``path`` in one step, creating it when absent.

    The rows go to a folder of their own; the report changes when an empty file with that
    folder's name appears among the commits. Readers see the old rows or the new ones, and keep
    what they have begun to read. A change of columns or types is refused.
    """
    spark = df.sparkSession
    old = read_report(spark, path)
    if old is not None and [(f.name, f.dataType) for f in old.schema] != [
            (f.name, f.dataType) for f in df.schema]:
        raise LoadRejected(f"report {path} would change definition: {old.schema} -> {df.schema}")
    version = f"v{len(_commits(spark, path)):09d}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    commit = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_commits/{version}")
    commit.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(commit, False).close()
    return read_report(spark, path)


def refresh_report(df: DataFrame, name: str, root: str, temporary: bool = True) -> DataFrame:
    """:func:`store_report` under ``{root}/{name}``, with a view ``name`` on its latest rows.

    A view of other columns or types is left as it is and the refresh refused.
    ``temporary=False`` keeps the view in the session catalog (a metastore-backed catalog
    shares it with other sessions).
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        old = spark.table(name).schema
        if [(f.name, f.dataType) for f in old] != [(f.name, f.dataType) for f in df.schema]:
            raise LoadRejected(f"report {name} would change definition: {old} -> {df.schema}")
    path = f"{root.rstrip('/')}/{name}"
    store_report(df, path)
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {name} AS SELECT * FROM parquet.`{path}/{_commits(spark, path)[-1]}`")
    return spark.table(name)
