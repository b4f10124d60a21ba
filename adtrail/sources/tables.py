"""Reading the stored tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside one folder.  Reads are lazy,
so a job that needs two columns of the 85-column log reads only those two from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtrail.schema import LOG_SCHEMA
from adtrail.storage import current_version

AD_LOG = "ad_log"
AD_LOG_LINES = "ad_log_lines"
APP_DICT = "app_dict"
APP_LOOKUP = "app_lookup"
STOP_WORDS = "stop_words"
GEO_CELLS = "geo_cells"
GEO_RESPONSES = "geo_responses"
PROFILE_HISTORY = "profile_history"


# The stored tables' schemas.  Reading with a known schema skips the footer scan Spark would
# otherwise run to infer it on every read.
SCHEMAS = {
    AD_LOG: LOG_SCHEMA,
    AD_LOG_LINES: "line_id bigint, file string, line_no int, received_at timestamp_ntz, line string",
    APP_DICT: "line_no bigint, line string",
    APP_LOOKUP: "lookup_key string, lookup_value string",
    STOP_WORDS: "word string",
    GEO_CELLS: "geohash string, areas string",
    GEO_RESPONSES: "geohash string, fetched_at timestamp_ntz, body string",
    PROFILE_HISTORY: "rowkey string, dt string, tags string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, infer: bool = False) -> DataFrame:
    """Read the Parquet table ``name``: its current version if a job has renewed it in the
    session's store, else the one in ``tables_dir``.  It has its known schema unless ``infer`` is
    set or the table is not one of the known ones."""
    path = current_version(spark, name) or table_path(tables_dir, name)
    if infer or name not in SCHEMAS:
        return spark.read.parquet(path)
    schema = T.StructType.fromDDL(SCHEMAS[name]) if isinstance(SCHEMAS[name], str) else SCHEMAS[name]
    # A folder per load, as the log has, would add a column.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed ad log written by ingest, from a local or distributed file system."""
    return spark.read.parquet(path)
