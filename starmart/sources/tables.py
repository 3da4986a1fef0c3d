"""Publishing tables: replace a table atomically and read it back.

A published table lives in a folder of versions.  Each write goes to a new
version folder; Spark's commit protocol writes the ``_SUCCESS`` marker only
after every task has committed, so a version without the marker is an
unfinished or failed write and readers skip it.  Replacing a table therefore
never overwrites the data a reader may be scanning, and a failed write leaves
the previous version readable.  Old versions are left in place for the
operator's retention policy; this module never deletes data.

A keyed table can also grow by changes: a folder of them holds only the rows
that a load added or replaced, numbered in the same order, and belongs to the
version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import warehouse_dir

_MARKER = "_SUCCESS"
_VERSION, _CHANGES = "v", "d"
# Number of the folder of changes that a row comes from.
CHANGE_NUMBER = "_change_number"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, table_dir: str, committed_only: bool) -> list[str]:
    """Names of version and change folders in publication order."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name[0] in (_VERSION, _CHANGES) and name[1:].isdigit()):
            continue
        if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
            continue
        names.append(name)
    return sorted(names, key=lambda n: int(n[1:]))


def _committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    return _versions(spark, table_dir, committed_only=True)


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_dir(spark)).rstrip('/')}/{name}"


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    return table_parts(spark, table_dir)[0]


def table_parts(spark: SparkSession, table_dir: str) -> tuple[str | None, list[str]]:
    """Folder of the latest committed version, and of the changes committed since."""
    version, changes = None, []
    for name in _committed_versions(spark, table_dir):
        if name.startswith(_VERSION):
            version, changes = f"{table_dir}/{name}", []
        else:
            changes.append(f"{table_dir}/{name}")
    return version, changes


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, changes: bool = False) -> str:
    """Write ``df`` as the new version of the table at ``table_dir``; return its folder.

    With ``changes``, ``df`` holds only rows added or replaced since; each gets
    the number of its folder as ``CHANGE_NUMBER``.

    Versions are numbered one above every existing version folder, finished
    or not, so numbers follow publication order and a failed attempt's
    folder is never reused.  Tables have a single writer at a time.
    """
    existing = _versions(df.sparkSession, table_dir, committed_only=False)
    number = int(existing[-1][1:]) + 1 if existing else 1
    version = f"{table_dir}/{_CHANGES if changes else _VERSION}{number:09d}"
    if changes:
        df = df.withColumn(CHANGE_NUMBER, F.lit(number))
    # Surrogate keys are hexadecimal text, which zstd halves and the default codec leaves as it is.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest committed version of a published table."""
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version of {table_dir}")
    return spark.read.parquet(version)


def materialize(df: DataFrame, name: str, kind: str = "table", root: str | None = None) -> DataFrame:
    """Publish a result in its layer and return it as published.

    ``kind`` is ``'view'`` (a temporary view over the lazy plan) or ``'table'``
    (a replaced table, read back from storage).
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"unknown materialization: {kind}")
    spark = df.sparkSession
    table_dir = table_location(spark, name, root)
    version = publish(df, table_dir)
    return spark.read.parquet(version)
