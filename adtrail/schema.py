"""The typed ad log: 85 positional columns.

Raw log lines carry these fields in exactly this order, comma-separated.  Ingest names and
types them by position; every later job reads them by name.  Only three types occur:
string, 32-bit int and double.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ad log's columns in positional order, with their types (s = string, i = int, d = double).
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"), ("tagid", "s"),
    ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

N_LOG_FIELDS = len(LOG_FIELDS)

_SPARK_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS]
)

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]

# Device id columns, in the order the primary user key looks at them.
PRIMARY_ID_ORDER = ["imei", "mac", "idfa", "openudid", "androidid"]

# Typed device ids: (prefix, column) in the order a row's id list holds them.
TYPED_ID_ORDER = [("IM:", "imei"), ("DF:", "idfa"), ("MC:", "mac"), ("AD:", "androidid"),
                  ("OU:", "openudid")]

# The nine delivery measures in report column order.
MEASURE_COLUMNS = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "ad_cost", "ad_spend",
]

# The order in which printed report lines list the measures (spend before cost).
PRINT_ORDER = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "ad_spend", "ad_cost", "impressions", "clicks",
]
