"""Delivery reports and row counts.

Every report is one ``groupBy().agg()`` over the log: the nine measures are computed inside the
partial aggregate, so each task combines its rows before the shuffle and only one row per key
and task crosses the network, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions import measures as M
from adtrail.schema import MEASURE_COLUMNS, PRINT_ORDER

OTHER = "其他"  # the default name, "other", for an app or carrier that cannot be named
REGION_KEYS = ["provincename", "cityname"]


def kpi_report(log: DataFrame, keys: list[str | Column], rules: str = "funnel") -> DataFrame:
    """The nine delivery measures summed per distinct combination of ``keys``."""
    return log.groupBy(*keys).agg(*M.measure_aggregates(rules))


def region_report(log: DataFrame) -> DataFrame:
    """Measures per province and city under the funnel rules."""
    return kpi_report(log, REGION_KEYS, "funnel")


def region_report_exclusive(log: DataFrame) -> DataFrame:
    """Measures per province and city under the exclusive rules."""
    return kpi_report(log, REGION_KEYS, "exclusive")


def channel_report(log: DataFrame, rules: str = "exclusive") -> DataFrame:
    """Measures per ad channel (``adplatformproviderid``)."""
    return kpi_report(log, ["adplatformproviderid"], rules)


def carrier_report(log: DataFrame, carriers: DataFrame | None = None,
                   rules: str = "exclusive") -> DataFrame:
    """Measures per carrier name: ``ispname``, else the optional ``carriers`` dictionary
    (``ispid``, ``carrier``) by ``ispid``, else ``其他``."""
    name = F.when(F.col("ispname") != "", F.col("ispname"))
    if carriers is not None:
        from adtrail.operators.joins import lookup_join
        log = lookup_join(log, carriers.select("ispid", F.col("carrier").alias("_carrier")),
                          "ispid")
        name = F.coalesce(name, F.col("_carrier"))
    return kpi_report(log, [F.coalesce(name, F.lit(OTHER)).alias("ispname")], rules)


def kpi_report_by_day(log: DataFrame, rules: str = "funnel") -> DataFrame:
    """Measures per request day: the first ten characters of ``requestdate``, as text."""
    return kpi_report(log, [F.substring("requestdate", 1, 10).alias("day")], rules)


def city_row_counts(log: DataFrame) -> DataFrame:
    """All rows per (province, city)."""
    return log.groupBy(*REGION_KEYS).count()


def city_counts(log: DataFrame) -> DataFrame:
    """Rows with a non-NULL city per (province, city)."""
    return log.groupBy(*REGION_KEYS).agg(F.count("cityname").alias("counts"))


def city_counts_sorted(log: DataFrame) -> DataFrame:
    """City counts, largest first, ties by province then city."""
    return city_counts(log).orderBy(F.desc("counts"), *REGION_KEYS)


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a region report by raw requests ascending, then valid requests
    descending.  ``orderBy().limit()`` runs as a per-task top-n, not a full sort."""
    return (report.orderBy(F.asc("raw_requests"), F.desc("valid_requests"), *REGION_KEYS)
            .limit(n))


def region_report_preview(log: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the funnel region report in preview order."""
    return preview(region_report(log), n)


def _printed(c: str) -> Column:
    # Counts print as doubles (2.0), as the text form of the report always has.
    return F.col(c).cast("double").cast("string")


def report_lines(report: DataFrame, keys: list[str], sep: str = ",") -> DataFrame:
    """Render a report as text lines: the keys, then the measures in print order (spend before
    cost), every measure as a double.  ``sep`` goes between the keys and the measures."""
    values = F.concat_ws(",", *[_printed(c) for c in PRINT_ORDER])
    head = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
    return report.select(F.concat(head, F.lit(sep), values).alias("line"))


FULL_WIDTH_SEP = " ： "  # a space, the full-width colon U+FF1A, a space


def named_report_lines(report: DataFrame, key: str) -> DataFrame:
    """Render a one-key report as ``name ： v1,...,v9`` lines."""
    return report_lines(report, [key], sep=FULL_WIDTH_SEP)


def region_report_lines(log: DataFrame) -> DataFrame:
    """The exclusive region report as ``province,city,v1,...,v9`` lines."""
    return report_lines(region_report_exclusive(log), REGION_KEYS, sep=",")


__all__ = [
    "MEASURE_COLUMNS", "kpi_report", "region_report", "region_report_exclusive",
    "channel_report", "carrier_report", "kpi_report_by_day", "city_row_counts", "city_counts",
    "city_counts_sorted", "region_report_preview", "report_lines", "named_report_lines",
    "region_report_lines",
]
