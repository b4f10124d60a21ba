"""Geohash cells computed with column expressions only - no Python in the row path.

A geohash halves the longitude and latitude ranges alternately, longitude first, taking bit 1
when the value is at or above the midpoint, and writes each 5 bits as one base-32 character.
Halving ``n`` times is the same as scaling the value into ``[0, 2**n)`` and flooring, so each
coordinate becomes an integer.  The two integers are bit-interleaved, the code is written in
base 32 with ``conv`` and its digits are mapped to the geohash alphabet with ``translate``.
Points outside the valid range, NaN included, have no cell.

Each coordinate occurs once per bit in the expression; generated code evaluates such repeated
subexpressions once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.parse import lenient_double

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o), and the
# digits `conv` writes in base 32.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"
CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def _cell_index(value: Column, low: float, span: float, bits: int) -> Column:
    scaled = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits)))
    # Subtracting ``low`` can round a value just below a cell's edge up to it; edges are exact.
    edge = scaled * F.lit(span / (1 << bits)) + F.lit(low)
    index = scaled - F.when(value < edge, 1).otherwise(0)
    return F.least(index, F.lit((1 << bits) - 1)).cast("long")


def _interleave_sql(index: str, bits: int, offset: int) -> str:
    """SQL moving bit ``i`` of column ``index`` to position ``2 * i + offset``."""
    return " | ".join(f"shiftleft(shiftright({index}, {i}) & 1, {2 * i + offset})"
                      for i in range(bits))


def _layout(precision: int) -> tuple[int, int, int]:
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    # The most significant bit is a longitude bit, so longitude takes the odd positions when
    # the total is even.
    return (total + 1) // 2, total // 2, 1 if total % 2 == 0 else 0


def valid_point(lat: Column, lon: Column) -> Column:
    """True for a point with a cell: latitude and longitude in range and not NaN."""
    return ~F.isnan(lat) & ~F.isnan(lon) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def _spell_sql(x: str, y: str, precision: int) -> str:
    """SQL spelling the cell of integer indices ``x`` (longitude) and ``y`` (latitude).  It is
    written as one SQL expression so that building it costs a single call into Spark."""
    lon_bits, lat_bits, lon_offset = _layout(precision)
    code = (f"({_interleave_sql(x, lon_bits, lon_offset)}) | "
            f"({_interleave_sql(y, lat_bits, 1 - lon_offset)})")
    digits = f"lpad(conv(cast({code} AS STRING), 10, 32), {precision}, '0')"
    return f"translate(lower({digits}), '{CONV_DIGITS}', '{BASE32}')"


def add_geohash(df: DataFrame, lat: Column, lon: Column, out: str = "geohash",
                precision: int = 6, valid_only: bool = False) -> DataFrame:
    """``df`` plus column ``out`` holding the geohash of ``(lat, lon)``.

    The coordinates and then their cell indices are computed in projections of their own:
    the spelling refers to each index once per bit, so Spark keeps the projections apart and
    parses every coordinate once per row.

    With ``valid_only`` the caller has already kept only valid points.  The cell is then
    declared non-NULL, so a NULL test that Spark infers for a join on it folds away instead of
    being pushed, with the whole expression, below the projections."""
    lon_bits, lat_bits, _ = _layout(precision)
    t_lat, t_lon, t_x, t_y = "__geohash_lat", "__geohash_lon", "__geohash_x", "__geohash_y"
    staged = df.withColumns({t_lat: lat, t_lon: lon})
    la, lo = F.col(t_lat), F.col(t_lon)
    x = _cell_index(lo, -180.0, 360.0, lon_bits)
    y = _cell_index(la, -90.0, 180.0, lat_bits)
    if valid_only:
        staged = staged.withColumns({t_x: x, t_y: y})
        spelled = F.coalesce(F.expr(_spell_sql(t_x, t_y, precision)), F.lit(""))
    else:
        staged = staged.withColumns({t_x: F.when(valid_point(la, lo), x),
                                     t_y: F.when(valid_point(la, lo), y)})
        spelled = F.when(F.col(t_x).isNotNull(), F.expr(_spell_sql(t_x, t_y, precision)))
    return staged.withColumn(out, spelled).drop(t_lat, t_lon, t_x, t_y)


def parsed_coordinates() -> tuple[Column, Column]:
    """``(lat, lon)`` parsed from the log's text columns as ingest parses doubles."""
    return lenient_double(F.col("lat")), lenient_double(F.col("long"))


def add_log_geohash(log: DataFrame, out: str = "geohash", precision: int = 6) -> DataFrame:
    """``log`` plus the geohash cell of each row from its ``lat`` and ``long`` text columns."""
    lat, lon = parsed_coordinates()
    return add_geohash(log, lat, lon, out, precision)
