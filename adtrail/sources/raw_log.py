"""Ingest: raw comma-separated log lines to the typed 85-column log.

A line is split at every comma, empty fields kept, trailing ones included; quotes mean
nothing, so a quoted comma splits too and shifts later fields.  Lines with fewer than 85 fields
are dropped (and can be listed); extra fields are ignored.  Fields are typed by position, and a
number that does not parse becomes 0, so ingest never writes NULL.

Everything here is one narrow projection: read, split, filter, type, write - no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.parse import (lenient_double, lenient_int, parses_as_double,
                                     parses_as_int)
from adtrail.schema import LOG_FIELDS, N_LOG_FIELDS


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a line at every comma, keeping empty and trailing fields."""
    return F.split(strip_carriage_return(line), ",", -1)


def read_raw_log(lines: DataFrame) -> DataFrame:
    """``(line_id, fields)`` for every raw line; no line is dropped."""
    return lines.select("line_id", split_fields(F.col("line")).alias("fields"))


def read_raw_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines from text files as ``(line, file)``, one row per line."""
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


def drop_short_records(fields: DataFrame) -> DataFrame:
    """Keep split records with at least 85 fields, extra fields kept."""
    return fields.filter(F.size("fields") >= N_LOG_FIELDS)


def ingest_rejected_lines(lines: DataFrame) -> DataFrame:
    """The raw lines ingest drops, with their field count (an empty line has one field)."""
    n = F.size(split_fields(F.col("line")))
    return (lines.select("line_id", "file", "line_no", n.cast("int").alias("n_fields"))
            .filter(F.col("n_fields") < N_LOG_FIELDS))


def typed_columns(fields: Column) -> list[Column]:
    """The 85 typed log columns taken by position from a field array."""
    out = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        raw = F.get(fields, i)
        if kind == "i":
            value = lenient_int(raw)
        elif kind == "d":
            value = lenient_double(raw)
        else:
            value = F.coalesce(raw, F.lit(""))
        out.append(value.alias(name))
    return out


def bad_numbers(fields: Column) -> Column:
    """How many numeric fields of a split record do not parse."""
    def failing(kind: str, parses: Callable[[Column], Column]) -> Column:
        of_kind = F.array(*[F.get(fields, i) for i, (_, k) in enumerate(LOG_FIELDS) if k == kind])
        return F.size(F.filter(of_kind, lambda c: ~parses(c)))

    return failing("i", parses_as_int) + failing("d", parses_as_double)


def apply_log_schema(fields: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Name and type the 85 columns of split records.  ``keep`` carries extra columns along."""
    return fields.select(*(keep or []), *typed_columns(F.col("fields")))


def typed_log_from_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw lines (a ``line`` column) to typed log rows, short lines dropped."""
    split = lines.select(*(keep or []), split_fields(F.col("line")).alias("fields"))
    return apply_log_schema(drop_short_records(split), keep)


def ingest_to_parquet(lines: DataFrame, out: str, mode: str = "errorifexists") -> DataFrame:
    """Type raw lines and write them as Parquet at ``out``; fails if ``out`` exists by default.
    Returns the written log, read back."""
    typed_log_from_lines(lines).write.mode(mode).parquet(out)
    return lines.sparkSession.read.parquet(out)
