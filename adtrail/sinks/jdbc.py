"""Relational sinks through Spark's JDBC writer.

Rows are written in batches by each task, and a failed insert fails the job rather than being
skipped, so a finished job has written every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _props(user: str | None, password: str | None, driver: str | None) -> dict:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def write_jdbc(df: DataFrame, url: str, table: str, user: str | None = None,
               password: str | None = None, driver: str | None = None,
               batch_size: int = 1000) -> None:
    """Append ``df`` to ``table``, creating the table when it does not exist."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=_props(user, password, driver)))


def write_jdbc_mapped(df: DataFrame, url: str, table: str, columns: dict[str, str],
                      user: str | None = None, password: str | None = None,
                      driver: str | None = None, batch_size: int = 1000) -> DataFrame:
    """Insert ``df`` into an existing ``table``, every value as text.  ``columns`` maps each
    table column to a column of ``df``.  Fails when the table does not exist.  Returns the rows
    inserted."""
    spark = df.sparkSession
    props = _props(user, password, driver)
    # Reading zero rows proves the table exists before anything is written.
    spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) existing", properties=props)
    rows = df.select(*[F.col(src).cast("string").alias(dst) for dst, src in columns.items()])
    rows.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=props)
    return rows
