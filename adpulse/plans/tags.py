"""Device identity, event tags and user tag profiles over the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import new_run_dir
from adpulse.functions import identity, tags
from adpulse.operators import profiles
from adpulse.operators.app_names import TAG_FILL, fill_app_names
from adpulse.operators.identity_graph import identity_components as merge_identities
from adpulse.operators.identity_graph import unified_profiles
from adpulse.operators.tagging import event_tag_rows, keyword_tag_rows, region_tag_rows, tagger_columns
from adpulse.plans.apps import dictionary
from adpulse.plans.sql_parts import (
    CARRIER_TAG_SQL,
    DICTIONARY_SQL,
    KEYWORD_WORDS_SQL,
    NETWORK_TAG_SQL,
    OS_TAG_SQL,
    event_tags_cte,
    user_profiles_sql,
)
from adpulse.schema import AD_EVENTS, DEVICE_ID_COLUMNS, DEVICE_ID_PREFIXES, STOP_WORDS
from adpulse.sinks import files
from adpulse.sources.stop_words import scan_stop_words
from adpulse.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS)


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_stop_words(read_table(spark, data_dir, STOP_WORDS))


def device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's normalised device identifiers in priority order."""
    return _events(spark, data_dir).select("sessionid", identity.device_ids().alias("device_ids"))


def user_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user key of every identifiable event."""
    ev = _events(spark, data_dir)
    return ev.where(identity.has_device_id()).select("sessionid", identity.user_key().alias("user_key"))


_ID_ENTRIES_SQL = ", ".join(
    f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}' || upper({c}) END" for c, p in DEVICE_ID_PREFIXES
)
USER_KEY_EXPRESSION_SQL = f"coalesce({_ID_ENTRIES_SQL})"
USER_KEY_SQL = (
    f"SELECT sessionid, {USER_KEY_EXPRESSION_SQL} AS user_key FROM ad_events"
    f" WHERE {USER_KEY_EXPRESSION_SQL} IS NOT NULL"
)


DEVICE_IDS_SQL = (
    "SELECT sessionid, list_filter(["
    + ", ".join(f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}' || upper({c}) END" for c, p in DEVICE_ID_PREFIXES)
    + "], lambda x: x IS NOT NULL) AS device_ids FROM ad_events"
)


def _tag_of(spark: SparkSession, data_dir: str, tag) -> DataFrame:
    return _events(spark, data_dir).select("sessionid", tag.alias("tag"))


def tag_ad_slot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad slot type tag (LC..) of every event."""
    return _tag_of(spark, data_dir, tags.ad_slot_type_tag())


TAG_AD_SLOT_TYPE_SQL = (
    "SELECT sessionid, CASE WHEN adspacetype > 9 THEN 'LC' ELSE 'LC0' END || CAST(adspacetype AS VARCHAR) AS tag"
    " FROM ad_events"
)


def tag_ad_slot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad slot name tag (LN..) of events with a slot name."""
    return _tag_of(spark, data_dir, tags.ad_slot_name_tag()).where(F.col("tag").isNotNull())


TAG_AD_SLOT_NAME_SQL = (
    "SELECT sessionid, 'LN' || adspacetypename AS tag FROM ad_events WHERE coalesce(adspacetypename, '') <> ''"
)


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tag (APP..) of every event, empty names filled from the dictionary (不明确 on a miss)."""
    ev = _events(spark, data_dir).select("sessionid", "appid", "appname")
    filled = fill_app_names(ev, dictionary(spark, data_dir), TAG_FILL, out="_name")
    return filled.select("sessionid", tags.app_tag(F.col("_name")).alias("tag"))


TAG_APP_SQL = f"""
SELECT e.sessionid, 'APP' || CASE WHEN coalesce(e.appname, '') = '' THEN coalesce(d.appname, '不明确') ELSE e.appname END
  AS tag
FROM ad_events e LEFT JOIN ({DICTIONARY_SQL}) d ON d.appid = e.appid"""


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel tag (CN..) of every event."""
    return _tag_of(spark, data_dir, tags.channel_tag())


TAG_CHANNEL_SQL = "SELECT sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag FROM ad_events"


def tag_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system tag of every event."""
    return _tag_of(spark, data_dir, tags.os_code())


TAG_OS_SQL = f"SELECT sessionid, {OS_TAG_SQL} AS tag FROM ad_events"


def tag_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-type tag of every event."""
    return _tag_of(spark, data_dir, tags.network_code())


TAG_NETWORK_SQL = f"SELECT sessionid, {NETWORK_TAG_SQL} AS tag FROM ad_events"


def tag_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier tag of every event."""
    return _tag_of(spark, data_dir, tags.carrier_code())


TAG_CARRIER_SQL = f"SELECT sessionid, {CARRIER_TAG_SQL} AS tag FROM ad_events"


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags (K..) of every event, stop words removed."""
    ev = _events(spark, data_dir).select("sessionid", "keywords")
    return keyword_tag_rows(ev, _stop_words(spark, data_dir))


TAG_KEYWORDS_SQL = (
    "WITH ev AS (SELECT row_number() OVER () AS rid, * FROM ad_events)\n"
    f"SELECT sessionid, 'K' || w AS tag FROM ({KEYWORD_WORDS_SQL})"
)


def tag_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags (ZP..) of every event."""
    return region_tag_rows(_events(spark, data_dir).select("sessionid", "provincename", "cityname"))


TAG_REGION_SQL = """
SELECT DISTINCT ON (rid, tag) sessionid, tag FROM (
  SELECT rid, sessionid, 'ZP' || provincename AS tag FROM (SELECT row_number() OVER () AS rid, * FROM ad_events)
  WHERE coalesce(provincename, '') <> ''
  UNION ALL
  SELECT rid, sessionid, 'ZP' || cityname FROM (SELECT row_number() OVER () AS rid, * FROM ad_events)
  WHERE coalesce(cityname, '') <> '')"""


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct tag set of every event: the union of all standard taggers."""
    ev = _events(spark, data_dir).select("sessionid", *tagger_columns())
    return event_tag_rows(ev, dictionary(spark, data_dir), _stop_words(spark, data_dir))


EVENT_TAGS_SQL = event_tags_cte() + "\nSELECT sessionid, tag FROM (SELECT DISTINCT rid, sessionid, tag FROM t)"


def user_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_key, tag, weight) over all identifiable events."""
    return profiles.user_tag_profiles(_events(spark, data_dir), dictionary(spark, data_dir), _stop_words(spark, data_dir))


USER_TAG_PROFILES_SQL = user_profiles_sql()


def user_tag_profiles_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """User tag profiles written as one ``(user,List((tag,n), ...))`` text line per user.

    The profile is computed once and stored as Parquet under ``out/_profiles``; the
    text lines (``out/lines``) and the returned rows both read that table.
    """
    out = out or new_run_dir(spark, "user_tag_profiles")
    table = f"{out}/_profiles"
    user_tag_profiles(spark, data_dir).write.mode("overwrite").parquet(table)
    result = spark.read.parquet(table)
    files.write_text(profiles.profile_lines(result), f"{out}/lines")
    return result


def profile_tag_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's profile as one tag -> weight map."""
    return profiles.profile_maps(user_tag_profiles(spark, data_dir))


PROFILE_TAG_MAP_SQL = (
    "SELECT user_key, map_from_entries(list(struct_pack(k := tag, v := weight))) AS tags"
    f" FROM ({USER_TAG_PROFILES_SQL}) GROUP BY user_key"
)


def tag_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and events behind every tag."""
    return profiles.tag_user_counts(user_tag_profiles(spark, data_dir))


TAG_USER_COUNTS_SQL = (
    f"SELECT tag, count(*) AS users, sum(weight) AS events FROM ({USER_TAG_PROFILES_SQL}) GROUP BY tag"
)


def device_type_tag(df: DataFrame):
    """Example caller tagger: DT + device type code."""
    return F.array(F.concat(F.lit("DT"), F.col("devicetype").cast("string")))


def media_type_tag(df: DataFrame):
    """Example caller tagger: MT + media type code, when it is positive."""
    return F.array(F.when(F.col("mediatype") > 0, F.concat(F.lit("MT"), F.col("mediatype").cast("string"))))


def custom_tagger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """User profiles with two caller-supplied taggers (device type, media type) added to the standard ones."""
    return profiles.user_tag_profiles(
        _events(spark, data_dir),
        dictionary(spark, data_dir),
        _stop_words(spark, data_dir),
        taggers=[device_type_tag, media_type_tag],
        tagger_inputs=["devicetype", "mediatype"],
    )


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device identifiers merged transitively into identities."""
    return merge_identities(_events(spark, data_dir).select(*DEVICE_ID_COLUMNS))


def unified_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag profiles per merged identity."""
    events = _events(spark, data_dir)
    components = merge_identities(events.select(*DEVICE_ID_COLUMNS))
    profile = profiles.user_tag_profiles(events, dictionary(spark, data_dir), _stop_words(spark, data_dir))
    return unified_profiles(profile, components)
