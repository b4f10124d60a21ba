"""Geo enrichment: map cells, stored business areas and their refresh.

Events are bucketed into geohash cells with a pure column expression.  Business areas are held
per cell in a stored table, and replies from a reverse geocoder are stored as raw JSON; a
refresh fills only the cells the log needs that have no stored areas, and a cell with non-empty
areas is never looked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.business_areas import allow_repeated_keys, business_area_names, split_areas
from adtrail.functions.geohash import (add_geohash, add_log_geohash, parsed_coordinates,
                                       valid_point)
from adtrail.operators.joins import lookup_join


def with_geo_cell(log: DataFrame, precision: int = 6) -> DataFrame:
    """``log`` plus its ``geohash`` cell, computed from the ``lat`` and ``long`` text columns."""
    return add_log_geohash(log, "geohash", precision)


def extract_business_areas(responses: DataFrame, reply_key: str = "regeocode") -> DataFrame:
    """``(geohash, fetched_at, areas)`` for every stored reply, areas as a list of names."""
    allow_repeated_keys(responses.sparkSession)
    return responses.select("geohash", "fetched_at",
                            business_area_names(F.col("body"), reply_key).alias("areas"))


def _stored_areas(cells: DataFrame) -> DataFrame:
    # Split here, once for each cell and not for each row of the log.
    return cells.select("geohash", split_areas(F.col("areas")).alias("_areas"))


def with_business_areas(log: DataFrame, cells: DataFrame, precision: int = 6) -> DataFrame:
    """``log`` with ``geohash`` and ``areas``: the cell's stored names (empty list for a stored
    '' and NULL for a cell without a stored row).  The cell table is broadcast when proven
    small, else shuffle-joined with skewed cells split by adaptive execution."""
    joined = lookup_join(with_geo_cell(log, precision), _stored_areas(cells), "geohash", "left")
    return joined.withColumn("areas", F.col("_areas")).drop("_areas")


def unresolved_cells(log: DataFrame, cells: DataFrame, precision: int = 6) -> DataFrame:
    """Cells the log needs whose stored areas are absent or '', each with the smallest
    ``(lon, lat)`` of its rows as the point to look up.  The minimum is taken per task
    before the shuffle, so a very busy cell costs one row per task."""
    lat, lon = parsed_coordinates()
    # Out-of-range points have no cell; they are dropped on the parsed coordinates, which keeps
    # the filter that Spark pushes to the scan small.
    coords = (log.select(lat.alias("lat"), lon.alias("lon"))
              .filter(valid_point(F.col("lat"), F.col("lon"))))
    points = (add_geohash(coords, F.col("lat"), F.col("lon"), "geohash", precision,
                          valid_only=True)
              .groupBy("geohash").agg(F.min(F.struct("lon", "lat")).alias("p")))
    resolved = cells.filter(F.col("areas") != "").select("geohash")
    return (points.join(resolved, "geohash", "left_anti")
            .select("geohash", "p.lon", "p.lat"))


def latest_reply_areas(responses: DataFrame, reply_key: str = "regeocode") -> DataFrame:
    """Per cell, the comma-joined names of its latest reply with a body (ties: the greatest
    names text, so the choice never depends on partitioning)."""
    allow_repeated_keys(responses.sparkSession)
    return (responses.filter(F.col("body").isNotNull())
            .select("geohash",
                    F.struct("fetched_at",
                             F.array_join(business_area_names(F.col("body"), reply_key), ",")
                             .alias("areas")).alias("r"))
            .groupBy("geohash").agg(F.max("r").alias("r"))
            .select("geohash", "r.areas"))


def refresh_geo_cells(log: DataFrame, cells: DataFrame, responses: DataFrame,
                      reply_key: str = "regeocode", precision: int = 6) -> DataFrame:
    """The new cell table: unresolved cells that have a usable reply get its areas; every other
    stored row stays as it was."""
    todo = unresolved_cells(log, cells, precision).select("geohash")
    filled = latest_reply_areas(responses, reply_key).join(todo, "geohash", "left_semi")
    kept = cells.select("geohash", "areas").join(filled.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(filled)


def events_by_geo_cell(log: DataFrame, cells: DataFrame, precision: int = 6) -> DataFrame:
    """Rows per cell (NULL cell included) and whether the cell's areas are stored non-empty.
    Counts are combined before the small join to the cell table."""
    counts = (add_log_geohash(log.select("lat", "long"), "geohash", precision)
              .groupBy("geohash").agg(F.count(F.lit(1)).alias("events")))
    stored = cells.filter(F.col("areas") != "").select("geohash", F.lit(True).alias("_stored"))
    return (lookup_join(counts, stored, "geohash", "left")
            .select("geohash", "events",
                    F.coalesce(F.col("_stored"), F.lit(False)).alias("cached")))
