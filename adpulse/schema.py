"""Data model of the ad exchange log and the fixed code tables used by the reports.

Everything here is plain data: the positional layout of the 85-field log line,
the device-identifier priority, and the tag code tables. Operators read these
tables instead of repeating literals, so each value is declared once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields of one raw log line, in their positional order, with the stored type.
LOG_FIELDS: tuple[tuple[str, str], ...] = (
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("long", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
)

LOG_WIDTH = len(LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

EVENT_SCHEMA = T.StructType([T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS])

# Device identifier columns in priority order (highest first) with the prefix put
# before the upper-cased value. androididsha1 shares IMS: with imeisha1 on purpose.
DEVICE_ID_PREFIXES: tuple[tuple[str, str], ...] = (
    ("imei", "IM:"),
    ("imeimd5", "IMD:"),
    ("imeisha1", "IMS:"),
    ("idfa", "ID:"),
    ("idfamd5", "IDM:"),
    ("idfasha1", "IDS:"),
    ("mac", "MAC:"),
    ("macmd5", "MACM:"),
    ("macsha1", "MACS:"),
    ("androidid", "AD:"),
    ("androididmd5", "ADM:"),
    ("androididsha1", "IMS:"),
    ("openudid", "OP:"),
    ("openudidmd5", "OPM:"),
    ("openudidsha1", "OPS:"),
)

DEVICE_ID_COLUMNS: tuple[str, ...] = tuple(c for c, _ in DEVICE_ID_PREFIXES)

# Operating-system tag codes by client value, and the code for any other value.
OS_CODES: tuple[tuple[int, str], ...] = ((1, "D00010001"), (2, "D00010002"), (3, "D00010003"))
OS_OTHER = "D00010004"

# Network tag codes by exact networkmannername, and the code for any other value.
NETWORK_CODES: tuple[tuple[str, str], ...] = (
    ("WIFI", "D00020001"),
    ("4G", "D00020002"),
    ("3G", "D00020003"),
    ("2G", "D00020004"),
)
NETWORK_OTHER = "D00020005"

# Carrier tag codes by exact ispname (China Mobile, China Unicom, China Telecom).
CARRIER_CODES: tuple[tuple[str, str], ...] = (("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003"))
CARRIER_OTHER = "D00030004"

# Tag prefixes of the standard taggers.
TAG_AD_SLOT_TYPE = "LC"
TAG_AD_SLOT_TYPE_PADDED = "LC0"
TAG_AD_SLOT_NAME = "LN"
TAG_APP = "APP"
TAG_CHANNEL = "CN"
TAG_KEYWORD = "K"
TAG_REGION = "ZP"
TAG_DISTRICT = "BD"

# Placeholder app names: "unknown" when the dictionary misses an id (funnel report),
# "uncertain" when the key-value store misses it, "unclear" for the app tagger.
APP_NAME_UNKNOWN = "不知道"
APP_NAME_UNCERTAIN = "不确定"
APP_NAME_UNCLEAR = "不明确"

# Keyword tags keep words whose UTF-16 length lies in this closed range.
KEYWORD_MIN_LEN = 3
KEYWORD_MAX_LEN = 8

# Thresholds of the KPI rules.
PAID_CHANNEL_MIN = 100000
MONEY_ID_THRESHOLD = 200000

# JSONP wrapper of stored reverse-geocoder replies.
GEOCODER_WRAPPER = "renderReverse&&renderReverse("

# Table names inside a data folder.
AD_EVENTS = "ad_events"
AD_LOG_LINES = "ad_log_lines"
APP_DICT_LINES = "app_dict_lines"
APP_STORE = "app_store"
STOP_WORDS = "stop_words"
GEO_RESPONSES = "geo_responses"
