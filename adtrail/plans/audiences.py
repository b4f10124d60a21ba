"""Audience jobs: reach and frequency of ad orders, and people who resemble clickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators import audiences as A
from adtrail.operators import identity as I
from adtrail.operators import profiles as P
from adtrail.plans import sql_parts as SQL
from adtrail.plans.inputs import Inputs
from adtrail.plans.profiles import unified_ctes


def campaign_reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad order, how many people saw it once, twice and so on, and how many clicked."""
    log = Inputs(spark, tables_dir).log
    shown = log.filter((A.delivered(2) | A.delivered(3)) & (log.adorderid != 0))
    keep = ["adorderid", "sessionid", "requestmode", "iseffective"]
    return A.reach_frequency(I.attach_component(shown, I.log_components(log), keep))


def lookalike_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who has not clicked an ad, scored by their likeness to those who have."""
    inp = Inputs(spark, tables_dir)
    components = I.log_components(inp.log)
    tags = P.unified_profile_tags(inp.log, inp.apps, inp.stop_words, inp.cells, components)
    clicks = I.attach_component(inp.log.filter(A.delivered(3)), components, keep=[])
    return A.lookalikes(components.withColumnRenamed("component", "user_id"), tags, clicks)


# ---------------------------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables (DuckDB dialect).

_PEOPLE = f"""people AS (
  SELECT c.component AS user_id, l.* FROM (SELECT *, ({SQL.TYPED_IDS})[1] AS first_id FROM ad_log) l
  JOIN comps c ON l.first_id = c.id)"""

CAMPAIGN_REACH_FREQUENCY_SQL = f"""WITH RECURSIVE {SQL.components_ctes()}, {_PEOPLE},
seen AS (SELECT adorderid, user_id,
  count(DISTINCT sessionid) FILTER (requestmode = 2 AND iseffective = 1) AS frequency,
  bool_or(requestmode = 3 AND iseffective = 1) AS clicked
  FROM people WHERE adorderid <> 0 GROUP BY adorderid, user_id)
SELECT adorderid, frequency, count(*) AS people, count(*) FILTER (clicked) AS clickers
FROM seen WHERE frequency > 0 GROUP BY adorderid, frequency"""

LOOKALIKE_AUDIENCE_SQL = f"""WITH RECURSIVE {unified_ctes()}, {_PEOPLE},
everyone AS (SELECT DISTINCT component AS user_id, component IN (
  SELECT user_id FROM people WHERE requestmode = 3 AND iseffective = 1) AS clicked FROM comps),
carried AS (SELECT t.user_id, t.tag, e.clicked FROM person_tags t JOIN everyone e ON t.user_id = e.user_id),
affinity AS (SELECT tag,
  ln((count(*) FILTER (clicked) + 1) / ((SELECT count(*) FROM everyone WHERE clicked) + 2))
  - ln((count(*) FILTER (NOT clicked) + 1) / ((SELECT count(*) FROM everyone WHERE NOT clicked) + 2)) AS a
  FROM carried GROUP BY tag)
SELECT e.user_id, coalesce(sum(a.a), 0.0) AS score
FROM everyone e LEFT JOIN carried c ON e.user_id = c.user_id LEFT JOIN affinity a ON c.tag = a.tag
WHERE NOT e.clicked GROUP BY e.user_id"""
