"""Data-quality checks over the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, name: str) -> Column:
    # Doubles compare by value: -0.0 equals 0.0, so both are written as 0.0.
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(F.col(name) == 0, F.lit(0.0)).otherwise(F.col(name)).cast("string")
    return F.col(name).cast("string")


def row_digest(df: DataFrame) -> Column:
    """The SHA-256 of all columns, which are of plain types: equal for equal rows only.

    The lengths of all values stand before the values, so different rows are never written alike; a
    null has no length.
    """
    values = F.array(*[_as_text(df, c) for c in df.columns])
    lengths = F.to_json(F.transform(values, F.octet_length))
    return F.unhex(F.sha2(F.concat_ws("", lengths, values).cast("binary"), 256))


def repeated_rows(log: DataFrame, report: tuple[str, ...] = ("sessionid", "requestmode",
                                                             "requestdate")) -> DataFrame:
    """Distinct full rows that occur at least twice, as the ``report`` columns and ``copies``.

    One pass over the log.  Only the ``report`` columns and a digest of the whole row are shuffled, so
    what is moved does not depend on how many columns the log has or how many of its rows repeat.
    """
    return (log.select(*report, row_digest(log).alias("_digest"))
            .groupBy("_digest", *report).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(*report, "copies"))
