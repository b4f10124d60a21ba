"""File sinks for report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON lines.  A sorted ``df`` is written in its order: a global sort
    range-partitions the rows, so file ``part-i`` holds the ``i``-th range."""
    df.write.mode(mode).json(path)


def write_json_partitioned(df: DataFrame, path: str, by: list[str],
                           mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON with one directory level per column of ``by``.  By default an
    existing path makes the job fail."""
    df.write.mode(mode).partitionBy(*by).json(path)


def read_json_partitioned(df_schema: str, path: str, by: list[str], spark) -> DataFrame:
    """Read partitioned JSON back with the directory values as text.  An empty value is written
    as the default partition and reads back as NULL; it is restored to ''."""
    df = spark.read.schema(df_schema).json(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in by],
                     *[c for c in df.columns if c not in by])
