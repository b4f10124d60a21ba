"""Report jobs: delivery measures and row counts over the stored log.

Each function takes a session and the folder holding the tables and returns the result as a
DataFrame; jobs that also print or write say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import measures as MO
from adtrail.operators import reports as R
from adtrail.operators import lookups as L
from adtrail.plans.inputs import Inputs
from adtrail.plans.sql_parts import APPS, kpi_sql
from adtrail.sinks.files import read_json_partitioned, write_json, write_json_partitioned
from adtrail.sinks.stores import write_table
from adtrail.session import fresh_path
from adtrail.sources.dictionaries import app_lookup_updates, upsert_lookup
from adtrail.sources.tables import APP_LOOKUP
from adtrail.storage import write_version

PREVIEW_ROWS = 20


def print_lines(lines: DataFrame) -> None:
    """Print report lines to standard output.  They come over one partition at a time, so the
    driver never holds the whole report."""
    for row in lines.toLocalIterator():
        print(row.line)


def region_report(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Funnel measures per province and city - the flagship report.  With ``show``, prints
    its first 20 rows in preview order.  The report (one row per city) is cached so showing
    it does not aggregate the log twice."""
    report = R.region_report(Inputs(spark, tables_dir).log)
    if show:
        report = report.cache()
        R.preview(report, PREVIEW_ROWS).show(PREVIEW_ROWS, truncate=False)
    return report


def region_report_exclusive(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Exclusive-rule measures per province and city.  With ``show``, prints one
    ``province,city,values`` line per group."""
    report = R.region_report_exclusive(Inputs(spark, tables_dir).log)
    if show:
        report = report.cache()
        print_lines(R.report_lines(report, R.REGION_KEYS, sep=","))
    return report


def region_report_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of the funnel region report by raw requests ascending, then valid
    requests descending."""
    return R.region_report_preview(Inputs(spark, tables_dir).log, n)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exclusive region report as printable ``province,city,values`` lines."""
    return R.region_report_lines(Inputs(spark, tables_dir).log)


def app_report(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Exclusive-rule measures per app name, empty names filled from the dictionary.  With
    ``show``, prints one ``name ： values`` line per app."""
    inp = Inputs(spark, tables_dir)
    report = R.kpi_report(L.fill_app_name(inp.log, inp.apps), ["appname"], "exclusive")
    if show:
        report = report.cache()
        print_lines(R.named_report_lines(report, "appname"))
    return report


def app_report_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive-rule measures per app name and day of request, for daily trends."""
    inp = Inputs(spark, tables_dir)
    return R.kpi_report(L.fill_app_name(inp.log, inp.apps),
                        ["appname", F.substring("requestdate", 1, 10).alias("day")], "exclusive")


def app_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app report as ``name ： values`` lines."""
    return R.named_report_lines(app_report(spark, tables_dir, show=False), "appname")


def app_report_from_lookup(spark: SparkSession, tables_dir: str,
                           lookup_out: str | None = None) -> DataFrame:
    """Load the dictionary into the stored app lookup (written as a new version at
    ``lookup_out``), then report exclusive measures per app name resolved from it; names it
    cannot resolve form one NULL group."""
    updated = upsert_app_lookup(spark, tables_dir, lookup_out)
    return R.kpi_report(L.fill_app_name_from_lookup(Inputs(spark, tables_dir).log, updated),
                        ["appname"], "exclusive")


def fill_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's app name, filled from the dictionary when empty, ``其他`` when unknown."""
    inp = Inputs(spark, tables_dir)
    return L.fill_app_name(inp.log, inp.apps).select("sessionid", "requestmode", "appid",
                                                      "appname")


def fill_app_name_from_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's app name, filled from the stored lookup table when empty, NULL when
    unknown."""
    inp = Inputs(spark, tables_dir)
    return L.fill_app_name_from_lookup(inp.log, inp.app_lookup).select(
        "sessionid", "requestmode", "appid", "appname")


def upsert_app_lookup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the stored app lookup updated from the dictionary, which becomes the current one for
    later runs (or goes to ``out``); returns it."""
    inp = Inputs(spark, tables_dir)
    merged = upsert_lookup(inp.app_lookup, app_lookup_updates(inp.app_dict_lines))
    return write_table(merged, out) if out else write_version(merged, APP_LOOKUP)


def channel_report(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Exclusive-rule measures per ad channel.  With ``show``, prints one
    ``channel ： values`` line per channel."""
    report = R.channel_report(Inputs(spark, tables_dir).log)
    if show:
        report = report.cache()
        print_lines(R.named_report_lines(report, "adplatformproviderid"))
    return report


def channel_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel report as ``channel ： values`` lines."""
    return R.named_report_lines(channel_report(spark, tables_dir, show=False),
                                "adplatformproviderid")


def carrier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive-rule measures per carrier name."""
    return R.carrier_report(Inputs(spark, tables_dir).log)


def kpi_report_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel measures per request day."""
    return R.kpi_report_by_day(Inputs(spark, tables_dir).log)


def kpi_report_by_keys(spark: SparkSession, tables_dir: str,
                       keys: tuple[str, ...] = ("client", "networkmannername"),
                       rules: str = "funnel") -> DataFrame:
    """Measures summed by any log columns; by default client and network under funnel."""
    return R.kpi_report(Inputs(spark, tables_dir).log, list(keys), rules)


def request_measures(spark: SparkSession, tables_dir: str, rules: str = "funnel") -> DataFrame:
    """Each row flagged as a raw, valid and ad request."""
    return MO.request_measures(Inputs(spark, tables_dir).log, rules)


def auction_measures(spark: SparkSession, tables_dir: str, rules: str = "funnel") -> DataFrame:
    """Each row's bid and win flags, cost and spend."""
    return MO.auction_measures(Inputs(spark, tables_dir).log, rules)


def delivery_measures(spark: SparkSession, tables_dir: str, rules: str = "funnel") -> DataFrame:
    """Each row flagged as an impression and a click."""
    return MO.delivery_measures(Inputs(spark, tables_dir).log, rules)


def city_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All log rows per province and city."""
    return R.city_row_counts(Inputs(spark, tables_dir).log)


def city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows with a city value per province and city."""
    return R.city_counts(Inputs(spark, tables_dir).log)


def city_counts_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-city counts, largest first."""
    return R.city_counts_sorted(Inputs(spark, tables_dir).log)


CITY_COUNTS_SCHEMA = "provincename string, cityname string, counts bigint"


def city_counts_to_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the city counts as JSON lines, largest first, and return the rows written."""
    path = out or fresh_path(spark, "city_counts_json")
    write_json(R.city_counts_sorted(Inputs(spark, tables_dir).log), path)
    return (spark.read.schema(CITY_COUNTS_SCHEMA).json(path)
            .orderBy(F.desc("counts"), "provincename", "cityname"))


def city_counts_to_partitioned_json(spark: SparkSession, tables_dir: str, out: str | None = None,
                                    mode: str = "errorifexists") -> DataFrame:
    """Write the city counts as JSON under one directory per province and city, and return the
    written rows read back with '' restored for empty directory values."""
    path = out or fresh_path(spark, "city_counts_by_region")
    by = ["provincename", "cityname"]
    write_json_partitioned(R.city_counts(Inputs(spark, tables_dir).log), path, by, mode)
    return read_json_partitioned(CITY_COUNTS_SCHEMA, path, by, spark)


# ---------------------------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables (DuckDB dialect).

REGION_REPORT_SQL = kpi_sql("provincename, cityname")
REGION_REPORT_EXCLUSIVE_SQL = kpi_sql("provincename, cityname", rules="exclusive")
REGION_REPORT_PREVIEW_SQL = f"""SELECT * FROM ({REGION_REPORT_SQL})
ORDER BY raw_requests ASC, valid_requests DESC, provincename, cityname LIMIT 20"""

_FILLED_FROM_DICT = f"""(SELECT l.* REPLACE (CASE WHEN l.appname <> '' THEN l.appname
                                       ELSE coalesce(d.appname, '其他') END AS appname)
 FROM ad_log l LEFT JOIN {APPS} d ON l.appid = d.appid)"""

FILL_APP_NAME_SQL = f"SELECT sessionid, requestmode, appid, appname FROM {_FILLED_FROM_DICT}"
APP_REPORT_SQL = kpi_sql("appname", _FILLED_FROM_DICT, "exclusive")
APP_REPORT_BY_DAY_SQL = kpi_sql("appname, substr(requestdate, 1, 10) AS day", _FILLED_FROM_DICT, "exclusive")

_LOOKUP_UPDATES = f"""(SELECT f[5] AS lookup_key, arg_max(f[1], line_no) AS lookup_value
 FROM (SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM app_dict)
 WHERE len(f) >= 5 GROUP BY f[5])"""

UPSERT_APP_LOOKUP_SQL = f"""SELECT a.lookup_key, a.lookup_value FROM app_lookup a
ANTI JOIN {_LOOKUP_UPDATES} u ON a.lookup_key = u.lookup_key
UNION ALL SELECT lookup_key, lookup_value FROM {_LOOKUP_UPDATES}"""


def _filled_from_lookup(lookup: str) -> str:
    return f"""(SELECT l.* REPLACE (CASE WHEN l.appname <> '' THEN l.appname
                                     ELSE u.lookup_value END AS appname)
 FROM ad_log l LEFT JOIN {lookup} u ON l.appid = u.lookup_key)"""


FILL_APP_NAME_FROM_LOOKUP_SQL = (
    f"SELECT sessionid, requestmode, appid, appname FROM {_filled_from_lookup('app_lookup')}")
APP_REPORT_FROM_LOOKUP_SQL = kpi_sql(
    "appname", _filled_from_lookup(f"({UPSERT_APP_LOOKUP_SQL})"), "exclusive")

CHANNEL_REPORT_SQL = kpi_sql("adplatformproviderid", rules="exclusive")
CARRIER_REPORT_SQL = kpi_sql("CASE WHEN ispname <> '' THEN ispname ELSE '其他' END AS ispname",
                             rules="exclusive")
KPI_REPORT_BY_DAY_SQL = kpi_sql("substr(requestdate, 1, 10) AS day")
KPI_REPORT_BY_KEYS_SQL = kpi_sql("client, networkmannername")

REQUEST_MEASURES_SQL = """SELECT sessionid, requestmode, processnode,
  CAST(requestmode = 1 AND processnode >= 1 AS INTEGER) AS raw_request,
  CAST(requestmode = 1 AND processnode >= 2 AS INTEGER) AS valid_request,
  CAST(requestmode = 1 AND processnode >= 3 AS INTEGER) AS ad_request
FROM ad_log"""

AUCTION_MEASURES_SQL = """SELECT sessionid, requestmode,
  CAST(iseffective = 1 AND isbilling = 1 AND isbid = 1 AS INTEGER) AS bid,
  CAST(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 AS INTEGER) AS win,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000.0 ELSE 0.0 END
    AS ad_cost,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000.0 ELSE 0.0 END
    AS ad_spend
FROM ad_log"""

DELIVERY_MEASURES_SQL = """SELECT sessionid, requestmode,
  CAST(requestmode = 2 AND iseffective = 1 AS INTEGER) AS impression,
  CAST(requestmode = 3 AND iseffective = 1 AS INTEGER) AS click
FROM ad_log"""

CITY_ROW_COUNTS_SQL = """SELECT provincename, cityname, count(*) AS count
FROM ad_log GROUP BY provincename, cityname"""
CITY_COUNTS_SQL = """SELECT provincename, cityname, count(cityname) AS counts
FROM ad_log GROUP BY provincename, cityname"""
CITY_COUNTS_SORTED_SQL = f"""SELECT * FROM ({CITY_COUNTS_SQL})
ORDER BY counts DESC, provincename, cityname"""
