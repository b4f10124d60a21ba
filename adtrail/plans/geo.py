"""Geo enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators import geo as G
from adtrail.plans import sql_parts as SQL
from adtrail.plans.inputs import Inputs
from adtrail.sinks.stores import write_table
from adtrail.sources.tables import GEO_CELLS
from adtrail.storage import write_version


def with_geo_cell(spark: SparkSession, tables_dir: str, precision: int = 6) -> DataFrame:
    """Each row's geohash cell next to its stored coordinates."""
    log = Inputs(spark, tables_dir).log
    return G.with_geo_cell(log, precision).select("sessionid", "requestmode", "long", "lat",
                                                  "geohash")


def extract_business_areas(spark: SparkSession, tables_dir: str,
                           reply_key: str = "regeocode") -> DataFrame:
    """Business-area names of every stored geocoder reply."""
    return G.extract_business_areas(Inputs(spark, tables_dir).responses, reply_key)


def unresolved_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells the log needs without stored areas, each with one point to look up."""
    inp = Inputs(spark, tables_dir)
    return G.unresolved_cells(inp.log, inp.cells)


def with_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's cell and the stored business areas of that cell."""
    inp = Inputs(spark, tables_dir)
    return G.with_business_areas(inp.log, inp.cells).select(
        "sessionid", "requestmode", "geohash", "areas")


def refresh_geo_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fill unresolved cells from stored replies and write the new cell table, which becomes the
    current one for later runs (or goes to ``out``); returns it."""
    inp = Inputs(spark, tables_dir)
    refreshed = G.refresh_geo_cells(inp.log, inp.cells, inp.responses)
    return write_table(refreshed, out) if out else write_version(refreshed, GEO_CELLS)


def events_by_geo_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cell and whether its business areas are stored."""
    inp = Inputs(spark, tables_dir)
    return G.events_by_geo_cell(inp.log, inp.cells)


# ---------------------------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables (DuckDB dialect).

_CELLS = SQL.geohash_relation("ad_log")

WITH_GEO_CELL_SQL = f'SELECT sessionid, requestmode, "long", lat, geohash FROM {_CELLS}'

_AREAS_PATH = "$.regeocode.addressComponent.businessAreas"
EXTRACT_BUSINESS_AREAS_SQL = f"""SELECT geohash, fetched_at,
  CASE WHEN json_valid(body)
        AND TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) <> 0
        AND json_type(body, '$.regeocode') = 'OBJECT'
        AND json_type(body, '$.regeocode.addressComponent') = 'OBJECT'
        AND json_type(body, '{_AREAS_PATH}') = 'ARRAY'
   THEN list_transform(
          list_filter(json_extract(body, '{_AREAS_PATH}[*]'),
                      lambda i: json_type(i) = 'OBJECT' AND json_type(i, '$.name') = 'VARCHAR'),
          lambda i: json_extract_string(i, '$.name'))
   ELSE CAST([] AS VARCHAR[]) END AS areas
FROM geo_responses"""

_RESOLVED = "(SELECT geohash FROM geo_cells WHERE areas <> '')"
_UNRESOLVED = f"""(SELECT geohash, m.lon AS lon, m.lat AS lat FROM
  (SELECT geohash, min({{'lon': {SQL.lenient_double('"long"')}, 'lat': {SQL.lenient_double('lat')}}}) AS m
   FROM {_CELLS} WHERE geohash IS NOT NULL GROUP BY geohash)
  WHERE geohash NOT IN {_RESOLVED})"""
UNRESOLVED_CELLS_SQL = f"SELECT * FROM {_UNRESOLVED}"

WITH_BUSINESS_AREAS_SQL = f"""SELECT g.sessionid, g.requestmode, g.geohash,
  CASE WHEN c.geohash IS NOT NULL THEN list_filter(string_split(c.areas, ','), lambda a: a <> '')
  END AS areas
FROM {_CELLS} g LEFT JOIN geo_cells c ON g.geohash = c.geohash"""

REFRESH_GEO_CELLS_SQL = f"""WITH replies AS (
  SELECT geohash, max({{'f': fetched_at, 'a': array_to_string(areas, ',')}}).a AS areas
  FROM ({EXTRACT_BUSINESS_AREAS_SQL.replace("FROM geo_responses", "FROM geo_responses WHERE body IS NOT NULL")})
  GROUP BY geohash),
filled AS (SELECT * FROM replies WHERE geohash IN (SELECT geohash FROM {_UNRESOLVED}))
SELECT c.geohash, c.areas FROM geo_cells c ANTI JOIN filled f ON c.geohash = f.geohash
UNION ALL SELECT geohash, areas FROM filled"""

EVENTS_BY_GEO_CELL_SQL = f"""SELECT e.geohash, e.events, r.geohash IS NOT NULL AS cached
FROM (SELECT geohash, count(*) AS events FROM {_CELLS} GROUP BY geohash) e
LEFT JOIN {_RESOLVED} r ON e.geohash = r.geohash"""
