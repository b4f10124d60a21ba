"""Event tagging: one log row to many ``(tag, weight)`` pairs.

Most taggers give a fixed list of tags, each a Column that is NULL where the row does not have it; those
for business areas and keywords give an ``array<string>``.  Keywords are the raw words and come last, so a
word is known by its place, gets its prefix after the tags are exploded, and can be checked there.  No tagger uses a
lambda: Spark would interpret the whole explosion instead of generating code for it.  All taggers run
in one projection over one scan: their arrays are concatenated and exploded once, and the stop-word
filter is a single anti-join against the stop-word table (broadcast when Spark knows it is small) -
no stop-word list passes through the driver.

Users can add taggers of their own: any Column of ``array<struct<tag string, weight int>>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators.geo import with_business_areas
from adtrail.operators.lookups import with_dict_name
from adtrail.operators.reports import OTHER

# Operating system tags by `client` code; any other code gets the last one.
OS_TAGS = {1: "1 Android D00010001", 2: "2 IOS D00010002", 3: "3 WinPhone D00010003"}
OS_OTHER_TAG = "4 其他 D00010004"

# Network tags by upper-cased `networkmannername`; anything else gets the fallback code.
NETWORK_TAGS = {"WIFI": "WIFI D00020001", "4G": "4G D00020002", "3G": "3G D00020003",
                "2G": "2G D00020004"}
NETWORK_OTHER_TAG = "D00010005"

# Carrier tags by exact `ispname` (China Mobile, China Unicom, China Telecom); else the last.
CARRIER_TAGS = {"移动": "移动 D00030001", "联通": "联通 D00030002", "电信": "电信 D00030003"}
CARRIER_OTHER_TAG = "D00030004"

# Tag prefixes: ad slot type and name, app, channel, keyword, province and city.
SLOT_TYPE, SLOT_NAME, APP, CHANNEL, KEYWORD, REGION = "LC", "LN", "APP", "CN", "K", "ZP"

KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def ad_slot_tags() -> list[Column]:
    """``LC`` + slot type (two digits below 10, none for 0 or less) and ``LN`` + slot name."""
    slot = F.col("adspacetype")
    lc = F.when(slot.between(1, 9), F.concat(F.lit(SLOT_TYPE + "0"), slot.cast("string"))) \
          .when(slot > 9, F.concat(F.lit(SLOT_TYPE), slot.cast("string")))
    ln = F.when(_text("adspacetypename") != "",
                F.concat(F.lit(SLOT_NAME), F.col("adspacetypename")))
    return [lc, ln]


def app_tags() -> list[Column]:
    """``APP`` + the app name, filled from the dictionary (``_dict_appname``) when empty; no tag
    when both name and id are empty."""
    name = F.when(_text("appname") != "", F.col("appname")) \
            .when(_text("appid") != "", F.coalesce(F.col("_dict_appname"), F.lit(OTHER)))
    return [F.concat(F.lit(APP), name)]


def channel_tags() -> list[Column]:
    """``CN`` + the channel id, for every row."""
    channel = F.coalesce(F.col("adplatformproviderid"), F.lit(0)).cast("string")
    return [F.concat(F.lit(CHANNEL), channel)]


def _lookup(value: Column, table: dict, other: str) -> Column:
    expr = None
    for key, tag in table.items():
        expr = (F.when(value == key, F.lit(tag)) if expr is None
                else expr.when(value == key, F.lit(tag)))
    return expr.otherwise(F.lit(other))


def os_tags() -> list[Column]:
    return [_lookup(F.col("client"), OS_TAGS, OS_OTHER_TAG)]


def network_tags() -> list[Column]:
    return [_lookup(F.upper(_text("networkmannername")), NETWORK_TAGS, NETWORK_OTHER_TAG)]


def carrier_tags() -> list[Column]:
    return [_lookup(_text("ispname"), CARRIER_TAGS, CARRIER_OTHER_TAG)]


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units: a character outside the Basic Multilingual Plane counts 2."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def keywords() -> Column:
    """Each ``|``-separated keyword, repeats kept, still without its prefix.  Words of the wrong
    length and stop words are removed after exploding (see ``keep_keyword``)."""
    return F.split(_text("keywords"), r"\|", -1)


def keep_keyword(word: Column) -> Column:
    """True for a non-keyword tag (NULL word) or a keyword of 3 to 8 UTF-16 code units."""
    return word.isNull() | utf16_length(word).between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN)


def region_tags() -> list[Column]:
    """``ZP`` + province and ``ZP`` + city, each when non-empty."""
    return [F.when(_text(name) != "", F.concat(F.lit(REGION), F.col(name)))
            for name in ("provincename", "cityname")]


def business_area_tags() -> Column:
    """One tag per business area of the row's cell (the ``areas`` list), without a prefix."""
    return F.coalesce(F.col("areas"), F.array().cast("array<string>"))


# The nine taggers with the side inputs they need.
TAGGERS: dict[str, tuple[Callable[[], Column | list[Column]], str | None]] = {
    "ad_slot": (ad_slot_tags, None),
    "app": (app_tags, "apps"),
    "channel": (channel_tags, None),
    "os": (os_tags, None),
    "network": (network_tags, None),
    "carrier": (carrier_tags, None),
    "keywords": (keywords, "stop_words"),
    "region": (region_tags, None),
    "business_area": (business_area_tags, "cells"),
}


def remove_stop_words(tags: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop keyword tags whose word is a stop word.  Non-keyword tags have a NULL word and
    never match."""
    words = stop_words.select("word").filter(F.col("word").isNotNull()).distinct()
    return tags.join(words, "word", "left_anti")


def tag_events(log: DataFrame, apps: DataFrame | None = None, stop_words: DataFrame | None = None,
               cells: DataFrame | None = None, keep: list[str] | None = None,
               taggers: list[str] | None = None) -> DataFrame:
    """Run ``taggers`` (default: all nine) over every row in one pass.

    Returns one row per emitted tag: the ``keep`` columns (default sessionid, requestmode),
    ``tag`` and ``weight`` (always 1).  A row that emits nothing gives no rows.
    """
    keep = keep if keep is not None else ["sessionid", "requestmode"]
    names = taggers or list(TAGGERS)
    needs = {TAGGERS[n][1] for n in names} - {None}
    given = {"apps": apps, "stop_words": stop_words, "cells": cells}
    missing = sorted(k for k in needs if given[k] is None)
    if missing:
        raise ValueError(f"taggers {names} need side tables {missing}")
    rows = log
    if "apps" in needs:
        rows = with_dict_name(rows, apps)
    if "cells" in needs:
        rows = with_business_areas(rows, cells)
    fixed = [tag for n in names if n not in ("business_area", "keywords") for tag in TAGGERS[n][0]()]
    areas = business_area_tags() if "business_area" in names else F.array().cast("array<string>")
    words = keywords() if "keywords" in names else F.array().cast("array<string>")
    exploded = rows.select(*keep, (F.size(areas) + len(fixed)).alias("_before"), F.posexplode(
        F.concat(F.array(*fixed).cast("array<string>"), areas, words)).alias("_at", "_item")).filter("_item is not null")
    if "keywords" not in names:
        return exploded.select(*keep, F.col("_item").alias("tag"), F.lit(1).alias("weight"))
    is_word = F.col("_at") >= F.col("_before")
    tags = exploded.select(
        *keep, F.when(is_word, F.concat(F.lit(KEYWORD), "_item")).otherwise(F.col("_item")).alias("tag"),
        F.lit(1).alias("weight"), F.when(is_word, F.col("_item")).alias("word"))
    return remove_stop_words(tags.filter(keep_keyword(F.col("word"))), stop_words).select(*keep, "tag", "weight")


def tag_events_custom(log: DataFrame, taggers: list[Column],
                      keep: list[str] | None = None) -> DataFrame:
    """Apply user-supplied taggers, each a Column of ``array<struct<tag, weight>>`` with any
    integer weights, and combine their tags in one pass.  NULL arrays count as empty."""
    keep = keep if keep is not None else ["sessionid", "requestmode"]
    norm = [F.transform(F.coalesce(t, F.array().cast("array<struct<tag:string,weight:int>>")),
                        lambda x: F.struct(x["tag"].cast("string").alias("tag"),
                                           x["weight"].cast("int").alias("weight")))
            for t in taggers]
    combined = F.concat(*norm) if len(norm) > 1 else norm[0]
    return log.select(*keep, F.inline(combined))


def custom_tag(tag: Column, weight: int | Column = 1, when: Column | None = None) -> Column:
    """A one-tag custom tagger: ``tag`` with ``weight``, only where ``when`` holds."""
    item = F.array(F.struct(tag.cast("string").alias("tag"),
                            (weight if isinstance(weight, Column) else F.lit(weight))
                            .cast("int").alias("weight")))
    if when is None:
        return item
    return F.when(when, item).otherwise(F.array().cast("array<struct<tag:string,weight:int>>"))


__all__ = ["tag_events", "tag_events_custom", "custom_tag", "TAGGERS"]
