"""Ingest and side-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators.quality import repeated_rows
from adtrail.plans import sql_parts as SQL
from adtrail.plans.inputs import Inputs
from adtrail.schema import LOG_COLUMNS
from adtrail.session import fresh_path
from adtrail.sources import dictionaries as D
from adtrail.sources import raw_log as RL


def read_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split into its comma-separated fields."""
    return RL.read_raw_log(Inputs(spark, tables_dir).lines)


def drop_short_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split records with at least 85 fields."""
    return RL.drop_short_records(RL.read_raw_log(Inputs(spark, tables_dir).lines))


def ingest_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that ingest drops for having fewer than 85 fields."""
    return RL.ingest_rejected_lines(Inputs(spark, tables_dir).lines)


def ingest_log_to_parquet(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Type the raw lines and write them as a Parquet log at ``out`` (a new folder by
    default); returns the written log."""
    return RL.ingest_to_parquet(Inputs(spark, tables_dir).lines, out or fresh_path(spark, "ad_log"))


def read_app_dict(spark: SparkSession, tables_dir: str, name_field: int = 1) -> DataFrame:
    """The app dictionary as one name per app id."""
    return D.read_app_dict(Inputs(spark, tables_dir).app_dict_lines, name_field)


def app_dict_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids with more than one name in the dictionary, with the name that wins."""
    return D.app_dict_conflicts(Inputs(spark, tables_dir).app_dict_lines)


def read_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word list, one row per distinct word."""
    return Inputs(spark, tables_dir).stop_words


def repeated_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows that occur more than once with every column equal."""
    return repeated_rows(Inputs(spark, tables_dir).log)


# ---------------------------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables (DuckDB dialect).

READ_RAW_LOG_SQL = f"SELECT line_id, {SQL.split_line()} AS fields FROM ad_log_lines"
DROP_SHORT_RECORDS_SQL = f"SELECT * FROM ({READ_RAW_LOG_SQL}) WHERE len(fields) >= 85"
INGEST_REJECTED_LINES_SQL = f"""SELECT line_id, file, line_no, n_fields FROM
 (SELECT line_id, file, line_no, CAST(len({SQL.split_line()}) AS INTEGER) AS n_fields
  FROM ad_log_lines) WHERE n_fields < 85"""
INGEST_LOG_TO_PARQUET_SQL = f"SELECT * EXCLUDE (line_id) FROM {SQL.typed_lines()}"
READ_APP_DICT_SQL = f"SELECT * FROM {SQL.APPS}"
APP_DICT_CONFLICTS_SQL = f"""SELECT f[5] AS appid, count(DISTINCT f[2]) AS n_names,
  arg_max(f[2], line_no) AS kept_name
FROM (SELECT line_no, string_split(regexp_replace(line, {SQL.CR_END}, ''), {SQL.TAB}) AS f
      FROM app_dict)
WHERE len(f) >= 5 GROUP BY f[5] HAVING count(DISTINCT f[2]) >= 2"""
READ_STOPWORDS_SQL = f"SELECT * FROM {SQL.STOP_WORDS}"
_ALL_COLUMNS = ", ".join(f'"{c}"' for c in LOG_COLUMNS)
REPEATED_LOG_ROWS_SQL = f"""SELECT sessionid, requestmode, requestdate, count(*) AS copies
FROM ad_log GROUP BY {_ALL_COLUMNS} HAVING count(*) > 1"""
