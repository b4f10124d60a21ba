"""Stored tables that jobs update: the app lookup, the geo cell table and the profile store.

A table is never rewritten in place while it is being read.  Key-value tables are written as a
new version to a new path; the profile store is a Parquet table partitioned by day, and a run
replaces only its own day's folder, so other days are never
touched and a rerun of a day replaces that day instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.profiles import profile_text


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def profile_store_rows(profiles: DataFrame, dt: str) -> DataFrame:
    """Profiles in store form: ``(rowkey, tags, dt)`` with the profile text."""
    return profiles.select(F.col("user_id").alias("rowkey"),
                           profile_text("tags", "ids").alias("tags"),
                           F.lit(dt).alias("dt"))


def init_profile_store(history: DataFrame, path: str) -> None:
    """Create a profile store at ``path`` from existing ``(rowkey, dt, tags)`` rows."""
    history.select("rowkey", "tags", "dt").write.mode("errorifexists").partitionBy("dt") \
        .parquet(path)


def write_profile_day(profiles: DataFrame, path: str, dt: str) -> None:
    """Write one day's profiles into the store, replacing that day only."""
    rows = profile_store_rows(profiles, dt).drop("dt")
    # The day's own folder is replaced, so a day without profiles becomes empty.
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/dt={dt}")


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """The store as ``(rowkey, dt, tags)``, ``dt`` as text."""
    return (spark.read.option("basePath", path)
            .schema("rowkey string, tags string, dt string").parquet(path)
            .select("rowkey", "dt", "tags"))


def merge_profile_history(history: DataFrame, profiles: DataFrame, dt: str) -> DataFrame:
    """What the store holds after writing day ``dt``: other days' rows unchanged, day ``dt``
    replaced by ``profiles`` in text form."""
    kept = history.select("rowkey", "dt", "tags").filter(~F.col("dt").eqNullSafe(F.lit(dt)))
    return kept.unionByName(profile_store_rows(profiles, dt).select("rowkey", "dt", "tags"))
