"""Profile jobs: per-device and per-person tag profiles, their store and audience counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import identity as I
from adtrail.operators import profiles as P
from adtrail.plans import sql_parts as SQL
from adtrail.plans.inputs import Inputs
from adtrail.sinks import stores as S

SNAPSHOT_DAY = "2026-12-08"


def device_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags summed per primary user key over identified rows."""
    inp = Inputs(spark, tables_dir)
    return P.device_profiles(inp.log, inp.apps, inp.stop_words, inp.cells)


def _unified(inp: Inputs, ignore: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    components = I.log_components(inp.log, ignore=ignore)
    tags = P.unified_profile_tags(inp.log, inp.apps, inp.stop_words, inp.cells, components,
                                  ignore)
    return components, tags


def unified_profiles(spark: SparkSession, tables_dir: str,
                     ignore_ids: tuple[str, ...] = ()) -> DataFrame:
    """One profile per person: linked ids and summed tags.  ``ignore_ids`` lists placeholder
    ids that should link nobody; by default every id counts."""
    components, tags = _unified(Inputs(spark, tables_dir), list(ignore_ids))
    return P.pack_profiles(tags, components)


def lifetime_profiles(spark: SparkSession, tables_dir: str, dt: str = SNAPSHOT_DAY) -> DataFrame:
    """One lasting profile per person from the log of day ``dt`` and all profiles stored before."""
    inp = Inputs(spark, tables_dir)
    return P.lifetime_profiles(inp.log, inp.apps, inp.stop_words, inp.cells, inp.history, dt)


def audience_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, the persons carrying it and their total weight."""
    _, tags = _unified(Inputs(spark, tables_dir))
    return P.audience_by_tag(tags)


def approx_audience_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, an estimate of the distinct devices carrying it."""
    return P.approx_audience_by_tag(device_profiles(spark, tables_dir))


def approx_devices_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and city, an estimate of the distinct devices."""
    return P.approx_devices_by_city(Inputs(spark, tables_dir).log)


def read_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profile text as one row per person, day and item."""
    return P.parse_profile_text(Inputs(spark, tables_dir).history)


def preview_profile_store(spark: SparkSession, tables_dir: str,
                          dt: str = SNAPSHOT_DAY) -> DataFrame:
    """What the stored profiles would hold after writing day ``dt``, without writing: other
    days as stored, day ``dt`` replaced by today's persons in text form."""
    inp = Inputs(spark, tables_dir)
    return S.merge_profile_history(inp.history, unified_profiles(spark, tables_dir), dt)


def write_profile_snapshot(spark: SparkSession, tables_dir: str, store: str,
                           dt: str = SNAPSHOT_DAY) -> DataFrame:
    """Link ids into persons, sum their tags and write day ``dt`` into the profile store at
    ``store`` (a Parquet table partitioned by ``dt``), replacing that day only.  Returns the
    persons with ``dt``."""
    profiles = unified_profiles(spark, tables_dir).checkpoint()
    S.write_profile_day(profiles, store, dt)
    day = _dt.date.fromisoformat(dt)
    return profiles.withColumn("dt", F.lit(day))


def profile_changes(spark: SparkSession, tables_dir: str, dt: str = SNAPSHOT_DAY) -> DataFrame:
    """Persons of day ``dt`` against their last profile stored before it, tag by tag.

    Persons are matched across days through shared ids, since a person's smallest id (its
    key) can change as it grows.  Each person is compared with the stored profile that shares
    an id with it on the latest stored day (most shared ids, then smallest key, on ties).
    Returns ``user_id``, ``prev_rowkey``, ``prev_dt``, ``tag``, ``old_weight``,
    ``new_weight`` and ``change`` (added, removed, changed or same); a person with no stored
    match has every tag added and NULL previous key.
    """
    inp = Inputs(spark, tables_dir)
    components, new_tags = _unified(inp)
    # Read several times below, so the texts are parsed once.
    stored = P.parse_profile_text(inp.history.filter(F.col("dt") < dt)).checkpoint()
    stored_ids = stored.filter(F.col("weight") == 0).select(
        F.col("item").alias("id"), "rowkey", "dt")
    stored_tags = stored.filter(F.col("weight") != 0).select(
        "rowkey", "dt", F.col("item").alias("tag"), F.col("weight").alias("old_weight"))
    shared = (components.join(stored_ids, "id")
              .groupBy(F.col("component").alias("user_id"), "rowkey", "dt")
              .agg(F.count(F.lit(1)).alias("shared")))
    top = shared.groupBy("user_id").agg(F.max(F.struct("dt", "shared")).alias("top"))
    best = (shared.join(top, "user_id")
            .filter((F.col("dt") == F.col("top.dt")) & (F.col("shared") == F.col("top.shared")))
            .groupBy("user_id")
            .agg(F.min("rowkey").alias("prev_rowkey"), F.max("dt").alias("prev_dt")))
    people = components.select(F.col("component").alias("user_id")).distinct()
    matched = people.join(best, "user_id", "left")
    old = (best.join(stored_tags, (F.col("rowkey") == F.col("prev_rowkey"))
                     & (F.col("dt") == F.col("prev_dt")))
           .select("user_id", "tag", "old_weight"))
    new = new_tags.select("user_id", "tag", F.col("weight").alias("new_weight"))
    change = (F.when(F.col("old_weight").isNull(), "added")
              .when(F.col("new_weight").isNull(), "removed")
              .when(F.col("old_weight") != F.col("new_weight"), "changed")
              .otherwise("same"))
    return (new.join(old, ["user_id", "tag"], "full_outer")
            .join(matched, "user_id", "left")
            .select("user_id", "prev_rowkey", "prev_dt", "tag", "old_weight", "new_weight",
                    change.alias("change")))


# ---------------------------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables (DuckDB dialect).

def device_profiles_sql(source: str = "ad_log") -> str:
    """Device profiles over ``source``, a relation of typed log rows."""
    base = f"(SELECT *, {SQL.PRIMARY_ID} AS user_id FROM {source} WHERE {SQL.HAS_ID})"
    return f"""SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight
FROM ({SQL.tag_rows('user_id', SQL.enriched_log(base))}) GROUP BY user_id, tag"""


def unified_ctes(source: str = "ad_log") -> str:
    base = f"(SELECT *, ({SQL.TYPED_IDS})[1] AS first_id FROM {source} WHERE len({SQL.TYPED_IDS}) > 0)"
    return f"""{SQL.components_ctes(source)},
person_tags AS (
  SELECT c.component AS user_id, x.tag, CAST(sum(x.weight) AS BIGINT) AS weight
  FROM ({SQL.tag_rows('first_id', SQL.enriched_log(base))}) x JOIN comps c ON x.first_id = c.id
  GROUP BY c.component, x.tag),
members AS (SELECT component AS user_id, list(id ORDER BY id) AS ids FROM comps GROUP BY component),
packed AS (SELECT user_id, map_from_entries(list({{'k': tag, 'v': weight}} ORDER BY tag)) AS tags
           FROM person_tags GROUP BY user_id),
profiles AS (SELECT m.user_id, m.ids, p.tags FROM members m LEFT JOIN packed p ON m.user_id = p.user_id)"""


def unified_profiles_sql(source: str = "ad_log") -> str:
    return f"WITH RECURSIVE {unified_ctes(source)} SELECT * FROM profiles"


DEVICE_PROFILES_SQL = device_profiles_sql()
UNIFIED_PROFILES_SQL = unified_profiles_sql()
AUDIENCE_BY_TAG_SQL = f"""WITH RECURSIVE {unified_ctes()}
SELECT tag, count(*) AS people, CAST(sum(weight) AS BIGINT) AS weight FROM person_tags GROUP BY tag"""

_ITEM = "'(?s)^(.*),([+-]?[0-9]+)$'"
READ_PROFILE_HISTORY_SQL = f"""SELECT rowkey, dt, item, CAST(sum(w) AS BIGINT) AS weight FROM (
  SELECT rowkey, dt, regexp_extract(raw, {_ITEM}, 1) AS item,
         TRY_CAST(regexp_extract(raw, {_ITEM}, 2) AS BIGINT) AS w
  FROM (SELECT rowkey, dt, unnest(string_split(regexp_extract(tags, '(?s)^\\((.*)\\)$', 1), '),(')) AS raw
        FROM (SELECT DISTINCT rowkey, dt, tags FROM profile_history WHERE tags <> '')))
WHERE w IS NOT NULL GROUP BY rowkey, dt, item"""


def profile_history_merge_sql(dt: str = SNAPSHOT_DAY) -> str:
    """The store after writing day ``dt``: other days unchanged, day ``dt`` replaced."""
    return f"""WITH RECURSIVE {unified_ctes()}
SELECT rowkey, dt, tags FROM profile_history WHERE dt IS DISTINCT FROM '{dt}'
UNION ALL
SELECT user_id AS rowkey, '{dt}' AS dt, {SQL.profile_text_sql('tags', 'ids')} AS tags FROM profiles"""


def unified_profile_snapshot_sql(dt: str = SNAPSHOT_DAY) -> str:
    return f"WITH RECURSIVE {unified_ctes()} SELECT *, DATE '{dt}' AS dt FROM profiles"

APPROX_AUDIENCE_BY_TAG_SQL = f"""SELECT tag, CAST(count(*) AS DOUBLE) AS users_est
FROM ({DEVICE_PROFILES_SQL}) GROUP BY tag"""

LIFETIME_PROFILES_SQL = f"""WITH RECURSIVE items AS (
  SELECT * FROM ({READ_PROFILE_HISTORY_SQL}) WHERE dt < '{SNAPSHOT_DAY}'),
stored AS (SELECT rowkey AS src, rowkey AS dst, dt FROM profile_history WHERE dt < '{SNAPSHOT_DAY}'
           UNION SELECT rowkey, item, dt FROM items WHERE weight = 0),
base AS (SELECT *, ({SQL.TYPED_IDS})[1] AS first_id FROM ad_log WHERE len({SQL.TYPED_IDS}) > 0),
log_ids AS (SELECT first_id AS src, unnest({SQL.TYPED_IDS}) AS dst FROM base),
e AS (SELECT src, dst FROM log_ids UNION SELECT src, dst FROM stored),
und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(id, r) AS (SELECT a, a FROM und UNION SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id),
tags AS (
  SELECT c.component AS user_id, x.tag, CAST(sum(x.weight) AS BIGINT) AS weight FROM (
    {SQL.tag_rows('first_id', SQL.enriched_log('base'))}
    UNION ALL SELECT rowkey, item, weight FROM items WHERE weight <> 0) x JOIN comps c ON x.first_id = c.id
  GROUP BY c.component, x.tag),
packed AS (SELECT user_id, map_from_entries(list({{'k': tag, 'v': weight}} ORDER BY tag)) AS tags
           FROM tags GROUP BY user_id),
seen AS (SELECT dst AS id, '{SNAPSHOT_DAY}' AS dt FROM log_ids UNION SELECT dst, dt FROM stored),
people AS (SELECT c.component AS user_id, list(DISTINCT c.id ORDER BY c.id) AS ids, max(s.dt) AS last_dt
           FROM comps c JOIN seen s ON c.id = s.id GROUP BY c.component)
SELECT p.user_id, p.ids, coalesce(t.tags, MAP {{}}) AS tags, p.last_dt
FROM people p LEFT JOIN packed t ON p.user_id = t.user_id"""
