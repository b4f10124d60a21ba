"""Reading tables and keeping intermediate results, shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.session import checkpoint_root
from adtrail.storage import file_system

# Rows of a few numbers that fit in a broadcast: about 16 MB.
BROADCAST_ROWS = 1_000_000


# The folders that ``stored`` has written since ``last_stored`` began, if it is at work.
written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared checkpoint folder and read
    back: later steps neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if written.get() is not None:
        written.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def last_stored(first: DataFrame, steps: list[tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """The result of the last of ``steps`` (name and function), each applied to the stored result of
    the one before.  What the steps stored on the way is removed as soon as it is no longer read."""
    outer = written.set([])
    try:
        df = first
        for name, step in steps:
            df = stored(step(df), name)
            for path in written.get()[:-1]:
                files, folder = file_system(df.sparkSession, path)
                files.delete(folder, True)
            del written.get()[:-1]
        return df
    finally:
        written.reset(outer)


def small_side(rows: DataFrame) -> DataFrame:
    """``rows`` (stored, and of a few numbers each) for joining with texts: broadcast if they are
    counted to be few, so that the texts stay where they are; else joined by a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
