"""Tag profiles per device and per person, and the audience counts built on them.

Profiles are kept in long form, one row per (user, tag), for as long as possible: every sum is a
partial aggregate, so a user with very many events - a shared placeholder id - costs one row
per task and tag before the shuffle.  Log rows are joined to the person table *before* they are
tagged, so one narrow row is moved for all of its tags, and a very frequent id's rows are split
by adaptive execution.  Only the final packed form gathers a person's tags and ids into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.ids import has_device_id, primary_id
from adtrail.operators.identity import (connected_components, id_rows, identity_vertices,
                                        log_components, log_links)
from adtrail.operators.tags import tag_events
from adtrail.session import checkpoint_root


def identified_events(log: DataFrame) -> DataFrame:
    """Rows that carry any of the five device ids."""
    return log.filter(has_device_id())


def with_primary_id(log: DataFrame) -> DataFrame:
    """``log`` plus ``user_id``: ``IM:`` + its first non-empty device id, or ``未知``."""
    return log.withColumn("user_id", primary_id())


def device_profiles(log: DataFrame, apps: DataFrame, stop_words: DataFrame,
                    cells: DataFrame) -> DataFrame:
    """``(user_id, tag, weight)``: tags of identified rows summed per primary user key."""
    rows = identified_events(log).withColumn("user_id", primary_id())
    tags = tag_events(rows, apps, stop_words, cells, keep=["user_id"])
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def first_id_tags(log: DataFrame, apps: DataFrame, stop_words: DataFrame, cells: DataFrame,
                  ignore: list[str] | None = None) -> DataFrame:
    """``(first_id, tag, weight)``: tags of identified rows summed per first id."""
    rows = id_rows(log, keep=log.columns, ignore=ignore)
    return (tag_events(rows, apps, stop_words, cells, keep=["first_id"])
            .groupBy("first_id", "tag").agg(F.sum("weight").alias("weight")))


def with_person(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with ``user_id``, the person of their ``first_id``."""
    return rows.join(components.select(F.col("id").alias("first_id"),
                                       F.col("component").alias("user_id")), "first_id")


def person_events(log: DataFrame, apps: DataFrame, stop_words: DataFrame, cells: DataFrame,
                  components: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """``(user_id, tag, weight)`` of every tag of every identified row.  A row is much smaller than
    its tags, so it is brought to its person before it is tagged."""
    rows = with_person(id_rows(log, keep=log.columns, ignore=ignore), components)
    return tag_events(rows, apps, stop_words, cells, keep=["user_id"])


def summed_tags(tags: DataFrame) -> DataFrame:
    """``tags`` (``user_id``, ``tag``, ``weight``) with one row per person and tag."""
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def unified_profile_tags(log: DataFrame, apps: DataFrame, stop_words: DataFrame,
                         cells: DataFrame, components: DataFrame,
                         ignore: list[str] | None = None) -> DataFrame:
    """Long form of the person profiles: ``(user_id, tag, weight)`` per person and tag."""
    return summed_tags(person_events(log, apps, stop_words, cells, components, ignore))


def pack_profiles(tags_long: DataFrame, components: DataFrame) -> DataFrame:
    """One row per person: ``user_id``, ``ids`` sorted by code point and ``tags`` as a map."""
    members = (components.groupBy(F.col("component").alias("user_id"))
               .agg(F.array_sort(F.collect_list("id")).alias("ids")))
    packed = (tags_long.groupBy("user_id")
              .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("tag", "weight"))))
                   .alias("tags")))
    return (members.join(packed, "user_id", "left")
            .select("user_id", "ids",
                    F.coalesce("tags", F.create_map().cast("map<string,bigint>")).alias("tags")))


def unified_profiles(log: DataFrame, apps: DataFrame, stop_words: DataFrame,
                     cells: DataFrame, components: DataFrame | None = None,
                     ignore: list[str] | None = None) -> DataFrame:
    """One profile per person: linked ids and the summed tags of every row they appear in.
    ``ignore`` lists placeholder ids that should link nobody (by default every id counts)."""
    comps = components if components is not None else log_components(log, ignore=ignore)
    return pack_profiles(unified_profile_tags(log, apps, stop_words, cells, comps, ignore), comps)


def lifetime_profiles(log: DataFrame, apps: DataFrame, stop_words: DataFrame, cells: DataFrame,
                      history: DataFrame, dt: str) -> DataFrame:
    """One lasting profile per person from the log of day ``dt`` and all profiles stored before it.

    Log rows and stored profiles link ids in one graph, so that a person is found again although
    their key or devices changed.  Returns ``user_id``, ``ids``, ``tags`` summed over all days, and
    ``last_dt``, the last day that the person was seen.
    """
    before = history.filter(F.col("dt") < dt)
    checkpoint_root(log.sparkSession)
    items = parse_profile_text(before).checkpoint()  # read several times below
    keys = before.select(F.col("rowkey").alias("src"), F.col("rowkey").alias("dst"), "dt").distinct()
    stored = keys.unionByName(items.filter("weight = 0").select(
        F.col("rowkey").alias("src"), F.col("item").alias("dst"), "dt"))
    ids = identity_vertices(log)
    links = log_links(log).unionByName(stored.select("src", "dst"))
    components = connected_components(ids.union(stored.select("dst")), links)

    kept = items.filter("weight <> 0").select(F.col("rowkey").alias("first_id"), F.col("item").alias("tag"), "weight")
    tags = person_events(log, apps, stop_words, cells, components).unionByName(
        with_person(kept, components).select("user_id", "tag", "weight"))
    seen = ids.select("id", F.lit(dt).alias("dt")).unionByName(stored.select(F.col("dst").alias("id"), "dt"))
    last = (seen.groupBy("id").agg(F.max("dt").alias("dt")).join(components, "id")
            .groupBy(F.col("component").alias("user_id")).agg(F.max("dt").alias("last_dt")))
    return pack_profiles(summed_tags(tags), components).join(last, "user_id")


def audience_by_tag(tags_long: DataFrame) -> DataFrame:
    """Per tag, the number of persons carrying it and their summed weight.  ``tags_long`` has
    one row per (user_id, tag)."""
    return tags_long.groupBy("tag").agg(F.count(F.lit(1)).alias("people"),
                                        F.sum("weight").cast("bigint").alias("weight"))


def approx_audience_by_tag(device_tags: DataFrame) -> DataFrame:
    """Per tag, the number of distinct users carrying it.  ``device_tags`` already holds one
    row per (user_id, tag), so a partial-aggregated count is exact and cheaper than a
    distinct-count sketch per tag (there can be millions of keyword tags)."""
    return device_tags.groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("users_est"))


def approx_devices_by_city(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per province and city, an estimate of the distinct primary user keys of identified
    rows (HyperLogLog++, relative standard deviation ``rsd``: 5% is five deviations).  Each
    task keeps a fixed-size sketch per city, so a huge city costs no more."""
    return (identified_events(log)
            .groupBy("provincename", "cityname")
            .agg(F.approx_count_distinct(primary_id(), rsd).cast("double").alias("users_est")))


def top_tags(tags: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tags emitted most often, ties by tag; a per-task top-k, then a final merge."""
    return (tags.groupBy("tag").agg(F.sum("weight").cast("bigint").alias("weight"))
            .orderBy(F.desc("weight"), F.asc("tag"))
            .limit(k))


def profile_text(tags: str = "tags", ids: str = "ids") -> Column:
    """The stored text of a profile: ``(tag,weight)`` items by tag, then ``(id,0)`` per id."""
    tag_items = F.transform(
        F.array_sort(F.map_entries(F.col(tags))),
        lambda e: F.concat(F.lit("("), e["key"], F.lit(","), e["value"].cast("string"), F.lit(")")))
    id_items = F.transform(F.array_sort(F.col(ids)),
                           lambda i: F.concat(F.lit("("), i, F.lit(",0)")))
    return F.array_join(F.concat(tag_items, id_items), ",")


# One stored item: a name (up to the last comma) and an integer weight.
ITEM_PATTERN = r"(?s)^(.*),([+-]?[0-9]+)\z"


def parse_profile_text(history: DataFrame) -> DataFrame:
    """Stored profile rows to ``(rowkey, dt, item, weight)``; exact repeats count once, an item
    repeated within one text has its weights summed.  An item's name is everything before its
    last comma."""
    body = F.regexp_extract(F.col("tags"), r"(?s)^\((.*)\)\z", 1)
    items = (history.select("rowkey", "dt", "tags").distinct()
             .filter(F.col("tags") != "")
             .select("rowkey", "dt", F.explode(F.split(body, r"\),\(", -1)).alias("raw")))
    parsed = items.select(
        "rowkey", "dt",
        F.regexp_extract("raw", ITEM_PATTERN, 1).alias("item"),
        F.regexp_extract("raw", ITEM_PATTERN, 2).alias("w"),
    ).filter(F.col("w") != "")
    return parsed.groupBy("rowkey", "dt", "item").agg(
        F.sum(F.col("w").cast("bigint")).alias("weight"))
