"""Filling app names from the dictionary or from the stored lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators.joins import lookup_join
from adtrail.operators.reports import OTHER

_DICT_NAME = "_dict_appname"


def with_dict_name(log: DataFrame, apps: DataFrame) -> DataFrame:
    """``log`` plus the dictionary name of each row's ``appid`` (NULL when absent), as
    ``_dict_appname``.  ``apps`` has one row per ``appid``."""
    lookup = apps.select("appid", F.col("appname").alias(_DICT_NAME))
    return lookup_join(log, lookup, "appid", "left")


def filled_app_name(default: str | None = OTHER) -> Column:
    """The row's own non-empty app name, else the dictionary name, else ``default``."""
    own = F.when(F.col("appname") != "", F.col("appname"))
    parts = [own, F.col(_DICT_NAME)] + ([F.lit(default)] if default is not None else [])
    return F.coalesce(*parts)


def fill_app_name(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Fill empty app names from the dictionary, ``其他`` for ids it does not know.  A dictionary
    name of '' stays ''."""
    return (with_dict_name(log, apps)
            .withColumn("appname", filled_app_name())
            .drop(_DICT_NAME))


def fill_app_name_from_lookup(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill empty app names from a stored ``(lookup_key, lookup_value)`` table, with no default:
    an id missing from the table gives NULL."""
    table = lookup.select(F.col("lookup_key").alias("appid"),
                          F.col("lookup_value").alias(_DICT_NAME))
    return (lookup_join(log, table, "appid", "left")
            .withColumn("appname", filled_app_name(default=None))
            .drop(_DICT_NAME))
