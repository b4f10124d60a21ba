"""Files and versions of stored tables, on any file system that Spark can reach.

A table that jobs renew is a folder of versions.  Each version is written as a folder of its own,
and Spark marks a folder as complete at the end of a write, so the current version is the last
complete one.  A write that was stopped leaves the version before it current, and readers of an
older version are not disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adtrail.session import fresh_path

COMPLETE = "_SUCCESS"
# Where jobs keep the tables they renew, and look for them before the folder of given tables.
STORE_KEY = "spark.adtrail.storeDir"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as its kind of path."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system."""
    files, found = file_system(spark, path)
    return files.makeQualified(found).toUri().toString().rstrip("/")


def versions(spark: SparkSession, table: str) -> list[str]:
    """The complete versions in the folder ``table``, oldest first."""
    files, folder = file_system(spark, table)
    if not files.exists(folder):
        return []
    names = sorted(status.getPath().getName() for status in files.listStatus(folder) if status.isDirectory())
    return [f"{table}/{name}" for name in names
            if files.exists(file_system(spark, f"{table}/{name}/{COMPLETE}")[1])]


def store_path(spark: SparkSession, name: str) -> str | None:
    """The folder of versions of the table ``name``, if the session names a store."""
    store = spark.conf.get(STORE_KEY, None)
    return f"{store.rstrip('/')}/{name}" if store else None


def current_version(spark: SparkSession, name: str) -> str | None:
    """The path of the current version of the table ``name``, if the store has one."""
    table = store_path(spark, name)
    found = versions(spark, table) if table else []
    return found[-1] if found else None


def write_version(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the new current version of the table ``name`` and read it back.  Without a
    store it goes to a folder of its own, which later runs do not look for."""
    spark = df.sparkSession
    table = store_path(spark, name) or fresh_path(spark, name)
    found = versions(spark, table)
    number = int(found[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if found else 1
    path = f"{table}/{number:010d}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
