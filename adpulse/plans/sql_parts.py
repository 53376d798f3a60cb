"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

The fragments restate the report definitions independently of the Spark code:
both KPI rule sets as conditions on an event, and raw-log parsing with list functions.
"""

from __future__ import annotations

from adpulse.functions.parsing import non_ascii_digits

PAID_SQL = "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1"
MONEY_SQL = f"{PAID_SQL} AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000"

KPI_SQL_RULES = f"""
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  count(*) FILTER (WHERE {PAID_SQL} AND isbid = 1 AND adorderid <> 0) AS bids,
  count(*) FILTER (WHERE {PAID_SQL} AND iswin = 1) AS wins,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS billed_impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS billed_clicks,
  coalesce(sum(winprice / 1000) FILTER (WHERE {MONEY_SQL}), 0.0) AS spend,
  coalesce(sum(adpayment / 1000) FILTER (WHERE {MONEY_SQL}), 0.0) AS cost"""

_BID = "(isbid = 1 AND adorderid <> 0)"

# When an event counts under the branch rules. Valid and ad requests are always 0 there.
BRANCH_CONDITIONS = {
    "raw_requests": "requestmode = 1 AND processnode >= 1",
    "valid_requests": "false",
    "ad_requests": "false",
    "bids": f"{PAID_SQL} AND ({_BID} OR iswin = 1)",
    "wins": f"{PAID_SQL} AND iswin = 1 AND NOT {_BID}",
    "impressions": "requestmode IN (2, 3) AND iseffective = 1",
    "clicks": "requestmode = 3 AND iseffective = 1",
    "billed_impressions": "requestmode IN (2, 3) AND iseffective = 1 AND isbilling = 1",
    "billed_clicks": "requestmode = 3 AND iseffective = 1 AND isbilling = 1",
}
_BRANCH_MONEY = {"spend": "winprice", "cost": "adpayment"}

KPI_BRANCH_RULES = ",\n  ".join(
    [f"count(*) FILTER (WHERE {condition}) AS {name}" for name, condition in BRANCH_CONDITIONS.items()]
    + [
        f"coalesce(sum({price} / 1000) FILTER (WHERE {PAID_SQL} AND iswin = 1), 0.0) AS {name}"
        for name, price in _BRANCH_MONEY.items()
    ]
)

# The same, for each event.
KPI_BRANCH_FLAGS = ",\n  ".join(
    [f"CAST(({condition}) AS INTEGER) AS {name}" for name, condition in BRANCH_CONDITIONS.items()]
    + [f"if({PAID_SQL} AND iswin = 1, {price} / 1000, 0.0) AS {name}" for name, price in _BRANCH_MONEY.items()]
)

_SRC, _DST = non_ascii_digits()


def int_field_sql(expr: str) -> str:
    """DuckDB: a raw text field read as a 32-bit integer, 0 when not a plain integer."""
    digits = f"translate({expr}, '{_SRC}', '{_DST}')"
    return f"coalesce(CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]+') THEN TRY_CAST({digits} AS INTEGER) END, 0)"


def double_field_sql(expr: str) -> str:
    """DuckDB: a raw text field read as a double with Java float syntax, 0 otherwise.

    Surrounding control characters and spaces are ignored, a trailing type letter
    (f, F, d, D) is dropped; hexadecimal floats are not covered.
    """
    core = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    number = "[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    plain = f"regexp_replace({core}, '[fFdD]$', '')"
    return f"coalesce(CASE WHEN regexp_full_match({core}, '{number}') THEN TRY_CAST({plain} AS DOUBLE) END, 0.0)"


# Raw log lines split into fields; f[i + 1] is field i. Only lines of 85 fields or more.
RAW_FIELDS_SQL = (
    "SELECT f FROM (SELECT string_split(line, ',') AS f FROM ad_log_lines) WHERE len(f) >= 85"
)

# Effective app dictionary: per appid the name from the line with the largest line_no.
DICTIONARY_SQL = """
SELECT appid, arg_max(appname, line_no) AS appname FROM (
  SELECT line_no, split_part(line, ':', 1) AS appid, split_part(line, ':', 2) AS appname
  FROM app_dict_lines WHERE contains(line, ':')
) GROUP BY appid"""


def utf16_length_sql(expr: str) -> str:
    """DuckDB: length in UTF-16 code units (characters beyond the BMP count twice)."""
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


OS_TAG_SQL = (
    "CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END"
)
NETWORK_TAG_SQL = (
    "CASE WHEN networkmannername = 'WIFI' THEN 'D00020001' WHEN networkmannername = '4G' THEN 'D00020002'"
    " WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004'"
    " ELSE 'D00020005' END"
)
CARRIER_TAG_SQL = (
    "CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'"
    " WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END"
)

# Keyword words per numbered event row (CTE "ev"): distinct, UTF-16 length 3..8, not a stop word.
KEYWORD_WORDS_SQL = f"""
SELECT rid, sessionid, w FROM (
  SELECT rid, sessionid, unnest(list_distinct(string_split(coalesce(keywords, ''), '|'))) AS w FROM ev
) WHERE {utf16_length_sql('w')} BETWEEN 3 AND 8
  AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = w)"""

GEOCODER_WRAPPER_SQL = "'renderReverse&&renderReverse('"

# District per coordinate from the stored replies.
DISTRICT_TABLE_SQL = f"""
SELECT lat, long, max(business) AS business FROM (
  SELECT lat, long,
    CASE WHEN starts_with(body, {GEOCODER_WRAPPER_SQL}) AND json_valid(p) AND json_type(p) = 'OBJECT'
          AND coalesce(json_type(p, '$.result'), 'NULL') <> 'NULL'
      THEN coalesce(nullif(json_extract_string(p, '$.result.business'), ''), json_extract_string(p, '$.pois[0].tag'), '')
      ELSE '' END AS business
  FROM (SELECT lat, long, body, regexp_extract(replace(body, {GEOCODER_WRAPPER_SQL}, ''), '(?s)^(.*)\\)', 1) AS p
        FROM geo_responses)
) GROUP BY lat, long"""


def event_tags_cte(with_districts: bool = False) -> str:
    """DuckDB: CTEs ``ev`` (numbered events) and ``t`` (rid, sessionid, tag), one row per tag source."""
    district = ""
    if with_districts:
        district = f"""
  UNION ALL SELECT ev.rid, ev.sessionid, 'BD' || g.business FROM ev JOIN ({DISTRICT_TABLE_SQL}) g
    ON g.lat = ev.lat AND g.long = ev.long WHERE ev.lat <> '' AND ev.long <> '' AND g.business <> ''"""
    return f"""
WITH ev AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ad_events),
d AS MATERIALIZED ({DICTIONARY_SQL}),
t AS (
  SELECT rid, sessionid, CASE WHEN adspacetype > 9 THEN 'LC' ELSE 'LC0' END || CAST(adspacetype AS VARCHAR) AS tag
    FROM ev
  UNION ALL SELECT rid, sessionid, 'LN' || adspacetypename FROM ev WHERE coalesce(adspacetypename, '') <> ''
  UNION ALL SELECT ev.rid, ev.sessionid,
    'APP' || CASE WHEN coalesce(ev.appname, '') = '' THEN coalesce(d.appname, '不明确') ELSE ev.appname END
    FROM ev LEFT JOIN d ON d.appid = ev.appid
  UNION ALL SELECT rid, sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM ev
  UNION ALL SELECT rid, sessionid, {OS_TAG_SQL} FROM ev
  UNION ALL SELECT rid, sessionid, {NETWORK_TAG_SQL} FROM ev
  UNION ALL SELECT rid, sessionid, {CARRIER_TAG_SQL} FROM ev
  UNION ALL SELECT rid, sessionid, 'ZP' || provincename FROM ev WHERE coalesce(provincename, '') <> ''
  UNION ALL SELECT rid, sessionid, 'ZP' || cityname FROM ev WHERE coalesce(cityname, '') <> ''
  UNION ALL SELECT rid, sessionid, 'K' || w FROM ({KEYWORD_WORDS_SQL}){district}
)"""


def user_key_sql() -> str:
    """DuckDB: the user key expression over one event row."""
    from adpulse.schema import DEVICE_ID_PREFIXES

    entries = ", ".join(f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}' || upper({c}) END" for c, p in DEVICE_ID_PREFIXES)
    return f"coalesce({entries})"


def user_profiles_sql(with_districts: bool = False) -> str:
    """DuckDB: (user_key, tag, weight) over identifiable events."""
    return (
        event_tags_cte(with_districts)
        + f"""
SELECT user_key, tag, count(*) AS weight FROM (
  SELECT DISTINCT t.rid, t.tag, k.user_key FROM t JOIN (SELECT rid, {user_key_sql()} AS user_key FROM ev) k
    ON k.rid = t.rid WHERE k.user_key IS NOT NULL
) GROUP BY user_key, tag"""
    )
