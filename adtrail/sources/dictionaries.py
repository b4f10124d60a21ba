"""Side tables: the app dictionary, the stored app lookup and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.sources.raw_log import strip_carriage_return

APP_ID_FIELD = 4
MIN_DICT_FIELDS = 5


def _dict_fields(app_dict: DataFrame) -> DataFrame:
    fields = F.split(strip_carriage_return(F.col("line")), "\t", -1)
    return (app_dict.select("line_no", fields.alias("f"))
            .filter(F.size("f") >= MIN_DICT_FIELDS))


def read_app_dict(app_dict: DataFrame, name_field: int = 1) -> DataFrame:
    """One ``(appid, appname)`` per app id from tab-separated dictionary lines.

    Lines with fewer than five fields are dropped; field 4 is the app id and ``name_field`` the
    name, both untrimmed.  When an app id is on several lines the last line (greatest
    ``line_no``) wins; ``max_by`` combines partially in each task before the shuffle.
    """
    return (_dict_fields(app_dict)
            .select(F.col("f")[APP_ID_FIELD].alias("appid"),
                    F.col("f")[name_field].alias("appname"), "line_no")
            .groupBy("appid")
            .agg(F.max_by("appname", "line_no").alias("appname")))


def app_dict_conflicts(app_dict: DataFrame) -> DataFrame:
    """App ids that the dictionary maps to more than one distinct name, with the name on the
    last line."""
    return (_dict_fields(app_dict)
            .select(F.col("f")[APP_ID_FIELD].alias("appid"), F.col("f")[1].alias("name"),
                    "line_no")
            .groupBy("appid")
            .agg(F.count_distinct("name").alias("n_names"),
                 F.max_by("name", "line_no").alias("kept_name"))
            .filter(F.col("n_names") >= 2))


def read_stopwords(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, exact and untrimmed; NULL left out."""
    return stop_words.select("word").filter(F.col("word").isNotNull()).distinct()


def upsert_lookup(current: DataFrame, updates: DataFrame, key: str = "lookup_key",
                  value: str = "lookup_value") -> DataFrame:
    """Load ``updates`` into a key-value table: new values replace old, other keys stay.

    Both inputs have columns ``key`` and ``value``; ``updates`` has one row per key.
    """
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.select(key, value).unionByName(updates.select(key, value))


def app_lookup_updates(app_dict: DataFrame) -> DataFrame:
    """The pairs the app dictionary loads into the stored lookup: app id to field 0."""
    return read_app_dict(app_dict, name_field=0).select(
        F.col("appid").alias("lookup_key"), F.col("appname").alias("lookup_value"))


def upsert_app_lookup(app_lookup: DataFrame, app_dict: DataFrame) -> DataFrame:
    """The stored app lookup updated from the dictionary."""
    return upsert_lookup(app_lookup, app_lookup_updates(app_dict))
