"""Identity jobs: device ids, their links and the persons they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.ids import primary_id, typed_ids
from adtrail.operators import identity as I
from adtrail.plans import sql_parts as SQL
from adtrail.plans.inputs import Inputs


def with_primary_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's primary user key."""
    return Inputs(spark, tables_dir).log.select("sessionid", "requestmode",
                                                primary_id().alias("user_id"))


def with_all_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's typed device ids."""
    return Inputs(spark, tables_dir).log.select("sessionid", "requestmode",
                                                typed_ids().alias("ids"))


def identity_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct typed device id of the log."""
    return I.identity_vertices(Inputs(spark, tables_dir).log)


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from each row's first id to all of its ids."""
    return I.identity_edges(Inputs(spark, tables_dir).log)


def connected_components(spark: SparkSession, tables_dir: str,
                         ignore_ids: tuple[str, ...] = ()) -> DataFrame:
    """Each device id with its person: the smallest id connected to it.  ``ignore_ids`` lists
    placeholder ids that should link nobody; by default every id counts."""
    return I.log_components(Inputs(spark, tables_dir).log, ignore=list(ignore_ids))


def attach_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each identified row keyed by the person of its first id."""
    log = Inputs(spark, tables_dir).log
    return I.attach_component(log, I.log_components(log))


def shared_device_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids seen with several different ids of one other kind, such as placeholders."""
    return I.shared_ids(Inputs(spark, tables_dir).log)


def identity_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many persons have each number of ids, and their log rows."""
    log = Inputs(spark, tables_dir).log
    return I.identity_component_sizes(log, I.log_components(log)).select(
        "n_ids", "components", F.col("log_rows"))


# ---------------------------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables (DuckDB dialect).

WITH_PRIMARY_ID_SQL = f"SELECT sessionid, requestmode, {SQL.PRIMARY_ID} AS user_id FROM ad_log"
WITH_ALL_IDS_SQL = f"SELECT sessionid, requestmode, {SQL.TYPED_IDS} AS ids FROM ad_log"
IDENTITY_VERTICES_SQL = f"SELECT DISTINCT unnest({SQL.TYPED_IDS}) AS id FROM ad_log"
IDENTITY_EDGES_SQL = f"""SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst
FROM (SELECT {SQL.TYPED_IDS} AS ids FROM ad_log) WHERE len(ids) > 0"""


SHARED_DEVICE_IDS_SQL = f"""WITH rows AS (SELECT DISTINCT {SQL.TYPED_IDS} AS ids FROM ad_log),
pairs AS (SELECT id, unnest(ids) AS other FROM (SELECT unnest(ids) AS id, ids FROM rows))
SELECT id, split_part(other, ':', 1) AS other_kind, count(DISTINCT other) AS n_ids
FROM pairs WHERE id <> other GROUP BY id, other_kind HAVING count(DISTINCT other) >= 2"""


def connected_components_sql(source: str = "ad_log") -> str:
    return f"WITH RECURSIVE {SQL.components_ctes(source)} SELECT id, component FROM comps"


def attach_component_sql(source: str = "ad_log") -> str:
    return f"""WITH RECURSIVE {SQL.components_ctes(source)},
rows AS (SELECT sessionid, requestmode, {SQL.TYPED_IDS} AS ids FROM {source})
SELECT r.sessionid, r.requestmode, r.ids[1] AS first_id, c.component AS user_id
FROM rows r JOIN comps c ON r.ids[1] = c.id WHERE len(r.ids) > 0"""


CONNECTED_COMPONENTS_SQL = connected_components_sql()
ATTACH_COMPONENT_SQL = attach_component_sql()
IDENTITY_COMPONENT_SIZES_SQL = f"""WITH RECURSIVE {SQL.components_ctes()},
rows AS (SELECT ({SQL.TYPED_IDS})[1] AS first_id FROM ad_log),
per_rows AS (SELECT c.component, count(*) AS n FROM rows r JOIN comps c ON r.first_id = c.id
             GROUP BY c.component),
sizes AS (SELECT component, count(*) AS n_ids FROM comps GROUP BY component)
SELECT s.n_ids, count(*) AS components, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS log_rows
FROM sizes s LEFT JOIN per_rows p ON s.component = p.component GROUP BY s.n_ids"""
