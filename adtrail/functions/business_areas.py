"""Business-area names from stored reverse-geocoder replies, as Column expressions.

A reply looks like ``{"status": "1", "regeocode": {"addressComponent": {"businessAreas":
[{"name": ...}, ...]}}}``.  The names are the string ``name`` of each object in the
``businessAreas`` array, in array order, repeats kept.  Items that are not objects, or objects
without a string name, are skipped.  A status that is 0 or missing, a missing level or one of
another kind, a NULL body and malformed JSON all give an empty list.  Of a key that an object
repeats, the last value counts; the session must allow such keys (``allow_repeated_keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser accept objects that repeat a key, which it otherwise takes for
    malformed.  The setting is read when a job runs, so it stays."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def business_area_names(body: Column, reply_key: str = "regeocode") -> Column:
    """``array<string>`` of business-area names in a geocoder reply (never NULL)."""
    # Text after the reply makes it malformed.  A parser that stops at the end of the first value
    # notices it only inside brackets, and a stray closing bracket only inside the other kind.
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    reply = F.try_parse_json(F.concat(F.lit('{"reply":'), body, F.lit("}")))
    status = F.try_variant_get(reply, "$.reply.status", "string").try_cast("int")
    areas = F.try_variant_get(
        reply, f"$.reply.{reply_key}.addressComponent.businessAreas", "array<variant>")
    names = F.transform(
        F.filter(areas, lambda item: F.schema_of_variant(
            F.try_variant_get(item, "$.name", "variant")) == "STRING"),
        lambda item: F.try_variant_get(item, "$.name", "string"))
    return F.when(alone & (status != 0) & names.isNotNull(), names).otherwise(
        F.array().cast("array<string>"))


def split_areas(areas_text: Column) -> Column:
    """A stored comma-joined areas text as a list, empty names dropped; NULL stays NULL."""
    return F.filter(F.split(areas_text, ",", -1), lambda n: n != "")
