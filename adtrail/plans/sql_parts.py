"""Plain-SQL statements of what the jobs compute, in DuckDB's dialect.

Each job module keeps, next to its jobs, SQL constants that state their results over the
stored tables (registered as views under their table names).  They are independent of the
Spark implementation - plain relational SQL, no lambdas over Spark internals - and the tests
compare every job with its statement.  This module holds the fragments they share.
"""

from __future__ import annotations

from adtrail.schema import LOG_FIELDS, N_LOG_FIELDS

TAB = "chr(9)"
CR_END = r"'\r$'"

# Numbers as the JVM parses them: an int is sign and digits only; a double may carry blanks
# around it and a type suffix.
INT_GRAMMAR = "'[+-]?[0-9]+'"
DOUBLE_GRAMMAR = r"'[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))'"


def lenient_int(e: str) -> str:
    return (f"(CASE WHEN regexp_full_match({e}, {INT_GRAMMAR}) "
            f"THEN coalesce(TRY_CAST({e} AS INTEGER), 0) ELSE 0 END)")


def lenient_double(e: str) -> str:
    t = rf"regexp_replace({e}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, {DOUBLE_GRAMMAR}) "
            f"THEN coalesce(TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE), 0.0) "
            f"ELSE 0.0 END)")


def split_line(e: str = "line") -> str:
    return f"string_split(regexp_replace({e}, {CR_END}, ''), ',')"


def typed_fields(f: str = "f") -> str:
    """The 85 typed log columns from a list of fields (1-based in SQL)."""
    cols = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        raw = f"{f}[{i + 1}]"
        expr = lenient_int(raw) if kind == "i" else lenient_double(raw) if kind == "d" else raw
        cols.append(f'{expr} AS "{name}"')
    return ",\n  ".join(cols)


def typed_lines(lines: str = "ad_log_lines") -> str:
    """A relation of typed log rows from raw lines (short lines dropped), with line_id."""
    return (f"(SELECT line_id, {typed_fields('f')} FROM "
            f"(SELECT line_id, {split_line()} AS f FROM {lines}) WHERE len(f) >= {N_LOG_FIELDS})")


def file_accounts_sql(lines: str = "ad_log_lines") -> str:
    """Per file: its lines, those loaded and rejected, and the numbers that do not parse."""
    t = r"regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    parses = {"i": f"regexp_full_match(x, {INT_GRAMMAR}) AND TRY_CAST(x AS INTEGER) IS NOT NULL",
              "d": f"regexp_full_match({t}, {DOUBLE_GRAMMAR})"}
    bad = " + ".join(
        f"len(list_filter([{', '.join(f'f[{i + 1}]' for i, (_, k) in enumerate(LOG_FIELDS) if k == kind)}], "
        f"lambda x: NOT ({rule})))" for kind, rule in parses.items())
    return f"""SELECT file, count(*) AS lines, count(*) FILTER (len(f) >= {N_LOG_FIELDS}) AS loaded,
  count(*) FILTER (len(f) < {N_LOG_FIELDS}) AS rejected,
  CAST(coalesce(sum({bad}) FILTER (len(f) >= {N_LOG_FIELDS}), 0) AS BIGINT) AS bad_numbers
FROM (SELECT file, {split_line()} AS f FROM {lines}) GROUP BY file"""


_PAID = "iseffective = 1 AND isbilling = 1"


def _count(cond: str, name: str) -> str:
    return f"CAST(count_if({cond}) AS BIGINT) AS {name}"


def _money(cond: str, col: str, name: str) -> str:
    return f"CAST(coalesce(sum(CASE WHEN {cond} THEN {col} END), 0) / 1000.0 AS DOUBLE) AS {name}"


FUNNEL_MEASURES = ",\n  ".join([
    _count("requestmode = 1 AND processnode >= 1", "raw_requests"),
    _count("requestmode = 1 AND processnode >= 2", "valid_requests"),
    _count("requestmode = 1 AND processnode >= 3", "ad_requests"),
    _count(f"{_PAID} AND isbid = 1", "bids"),
    _count(f"{_PAID} AND iswin = 1 AND adorderid <> 0", "wins"),
    _count("requestmode = 2 AND iseffective = 1", "impressions"),
    _count("requestmode = 3 AND iseffective = 1", "clicks"),
    _money(f"{_PAID} AND iswin = 1", "adpayment", "ad_cost"),
    _money(f"{_PAID} AND iswin = 1", "winprice", "ad_spend"),
])

_BID = f"({_PAID} AND isbid = 1 AND adorderid <> 0)"
_WIN = f"({_PAID} AND iswin = 1 AND NOT {_BID})"

EXCLUSIVE_MEASURES = ",\n  ".join([
    _count("requestmode = 1 AND processnode >= 1", "raw_requests"),
    "CAST(0 AS BIGINT) AS valid_requests",
    "CAST(0 AS BIGINT) AS ad_requests",
    _count(_BID, "bids"),
    _count(_WIN, "wins"),
    _count("requestmode = 1 AND iseffective = 1", "impressions"),
    _count("requestmode = 3 AND iseffective = 1", "clicks"),
    _money(_WIN, "adpayment", "ad_cost"),
    _money(_WIN, "winprice", "ad_spend"),
])


def kpi_sql(keys: str, source: str = "ad_log", rules: str = "funnel") -> str:
    measures = FUNNEL_MEASURES if rules == "funnel" else EXCLUSIVE_MEASURES
    return f"SELECT {keys},\n  {measures}\nFROM {source}\nGROUP BY ALL"


def geohash_relation(source: str, precision: int = 6) -> str:
    """``source`` plus a ``geohash`` column from its ``lat`` and ``long`` text columns."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    lon_off = 1 if total % 2 == 0 else 0
    terms = [f"(((_gx >> {i}) & 1) << {2 * i + lon_off})" for i in range(lon_bits)]
    terms += [f"(((_gy >> {i}) & 1) << {2 * i + 1 - lon_off})" for i in range(lat_bits)]
    alphabet = "'0123456789bcdefghjkmnpqrstuvwxyz'"
    chars = " || ".join(
        f"substr({alphabet}, CAST(((_gc >> {5 * (precision - 1 - k)}) & 31) + 1 AS INTEGER), 1)"
        for k in range(precision))
    ok = ("NOT isnan(_glat) AND NOT isnan(_glon) AND _glat BETWEEN -90 AND 90 "
          "AND _glon BETWEEN -180 AND 180")
    return f"""(SELECT * EXCLUDE (_glat, _glon, _gok, _gx, _gy, _gc),
       CASE WHEN _gok THEN {chars} END AS geohash
FROM (SELECT *, CASE WHEN _gok THEN {' | '.join(terms)} END AS _gc
      FROM (SELECT *,
                   CASE WHEN _gok THEN CAST(least(floor((_glon + 180.0) / 360.0 * {1 << lon_bits}) - CAST(_glon < floor((_glon + 180.0) / 360.0 * {1 << lon_bits}) * {360.0 / (1 << lon_bits)} - 180.0 AS INT),
                        {(1 << lon_bits) - 1}) AS BIGINT) END AS _gx,
                   CASE WHEN _gok THEN CAST(least(floor((_glat + 90.0) / 180.0 * {1 << lat_bits}) - CAST(_glat < floor((_glat + 90.0) / 180.0 * {1 << lat_bits}) * {180.0 / (1 << lat_bits)} - 90.0 AS INT),
                        {(1 << lat_bits) - 1}) AS BIGINT) END AS _gy
            FROM (SELECT *, {ok} AS _gok
                  FROM (SELECT *, {lenient_double('lat')} AS _glat,
                               {lenient_double(chr(34) + 'long' + chr(34))} AS _glon FROM {source})))))"""


TYPED_IDS = """list_filter([
    CASE WHEN imei <> '' THEN 'IM:' || upper(imei) END,
    CASE WHEN idfa <> '' THEN 'DF:' || upper(idfa) END,
    CASE WHEN mac <> '' THEN 'MC:' || upper(mac) END,
    CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END,
    CASE WHEN openudid <> '' THEN 'OU:' || upper(openudid) END], lambda x: x IS NOT NULL)"""

PRIMARY_ID = ("coalesce('IM:' || coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), "
              "nullif(openudid, ''), nullif(androidid, '')), '未知')")

HAS_ID = ("(imei <> '' OR mac <> '' OR idfa <> '' OR openudid <> '' OR androidid <> '')")

APPS = f"""(SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
 FROM (SELECT line_no, string_split(regexp_replace(line, {CR_END}, ''), {TAB}) AS f FROM app_dict)
 WHERE len(f) >= 5 GROUP BY f[5])"""

STOP_WORDS = "(SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL)"

UTF16_LEN = "(length({w}) + length(regexp_replace({w}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def tag_rows(keys: str, source: str, taggers: list[str] | None = None) -> str:
    """UNION ALL of the taggers' rows ``keys, tag, weight`` over ``source``, a relation of log
    rows with ``_dict_appname`` (dictionary name of appid) and ``_areas`` (stored areas text)."""
    len16 = UTF16_LEN.format(w="w")
    parts = {
        "ad_slot": f"""SELECT {keys}, CASE WHEN adspacetype BETWEEN 1 AND 9 THEN 'LC0' || CAST(adspacetype AS VARCHAR)
                 WHEN adspacetype > 9 THEN 'LC' || CAST(adspacetype AS VARCHAR) END AS tag, 1 AS weight
  FROM {source} WHERE adspacetype >= 1
  UNION ALL SELECT {keys}, 'LN' || adspacetypename, 1 FROM {source} WHERE adspacetypename <> ''""",
        "app": f"""SELECT {keys}, 'APP' || CASE WHEN appname <> '' THEN appname
                   ELSE coalesce(_dict_appname, '其他') END AS tag, 1 AS weight
  FROM {source} WHERE appname <> '' OR appid <> ''""",
        "channel": f"SELECT {keys}, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag, 1 AS weight FROM {source}",
        "os": f"""SELECT {keys}, CASE client WHEN 1 THEN '1 Android D00010001' WHEN 2 THEN '2 IOS D00010002'
                   WHEN 3 THEN '3 WinPhone D00010003' ELSE '4 其他 D00010004' END AS tag, 1 AS weight FROM {source}""",
        "network": f"""SELECT {keys}, CASE upper(networkmannername) WHEN 'WIFI' THEN 'WIFI D00020001'
                   WHEN '4G' THEN '4G D00020002' WHEN '3G' THEN '3G D00020003'
                   WHEN '2G' THEN '2G D00020004' ELSE 'D00010005' END AS tag, 1 AS weight FROM {source}""",
        "carrier": f"""SELECT {keys}, CASE ispname WHEN '移动' THEN '移动 D00030001' WHEN '联通' THEN '联通 D00030002'
                   WHEN '电信' THEN '电信 D00030003' ELSE 'D00030004' END AS tag, 1 AS weight FROM {source}""",
        "keywords": f"""SELECT {keys}, 'K' || w AS tag, 1 AS weight FROM (SELECT *, unnest(string_split(keywords, '|')) AS w
                   FROM {source} WHERE keywords <> '')
  WHERE {len16} BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM {STOP_WORDS})""",
        "region": f"""SELECT {keys}, 'ZP' || provincename AS tag, 1 AS weight FROM {source} WHERE provincename <> ''
  UNION ALL SELECT {keys}, 'ZP' || cityname, 1 FROM {source} WHERE cityname <> ''""",
        "business_area": f"""SELECT {keys}, a AS tag, 1 AS weight FROM (SELECT *, unnest(string_split(_areas, ',')) AS a
                   FROM {source} WHERE _areas IS NOT NULL) WHERE a <> ''""",
    }
    names = taggers or list(parts)
    return "\nUNION ALL\n".join(f"SELECT * FROM ({parts[n]})" for n in names)


def enriched_log(source: str = "ad_log") -> str:
    """Log rows with their cell, the dictionary name of their app id and their cell's stored
    areas text, for the taggers."""
    return f"""(SELECT g.*, d.appname AS _dict_appname, c.areas AS _areas
 FROM {geohash_relation(source)} g
 LEFT JOIN {APPS} d ON g.appid = d.appid
 LEFT JOIN geo_cells c ON g.geohash = c.geohash)"""


def components_ctes(source: str = "ad_log") -> str:
    """CTEs ending in ``comps(id, component)``: the smallest id reachable from each typed id of
    ``source``.  Use after ``WITH RECURSIVE``."""
    return f"""id_rows AS (SELECT {TYPED_IDS} AS ids FROM {source}),
v AS (SELECT DISTINCT unnest(ids) AS id FROM id_rows),
e AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM id_rows WHERE len(ids) > 0),
und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(id, r) AS (SELECT id, id FROM v UNION SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id)"""


def profile_text_sql(tags: str = "tags", ids: str = "ids") -> str:
    """The stored text of a profile: (tag,weight) items by tag, then (id,0) per sorted id."""
    return (f"array_to_string(list_concat("
            f"list_transform(list_sort(map_entries({tags})), "
            f"lambda e: '(' || e.key || ',' || CAST(e.value AS VARCHAR) || ')'), "
            f"list_transform(list_sort({ids}), lambda i: '(' || i || ',0)')), ',')")
