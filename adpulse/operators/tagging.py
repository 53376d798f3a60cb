"""Event tagging: every tagger's output for an event, as a set, one row per tag.

For each event the non-keyword tags form one de-duplicated array and the keyword
candidates another. Both become (tag, stop_key) entries that are exploded once;
keyword entries carry their word as ``stop_key`` and one anti join against the
stop list removes stop words, while every other entry has a null key and passes.
Because each array is de-duplicated per event before the explode, an event counts
once per tag without any event id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.tags import district_tag, keyword_candidates, keyword_tag, region_tags, standard_tags
from adpulse.operators.app_names import TAG_FILL, fill_app_names
from adpulse.operators.districts import attach_district
from adpulse.operators.joins import anti_join

# Event columns the standard taggers read.
TAGGER_COLUMNS: tuple[str, ...] = (
    "appid",
    "appname",
    "adspacetype",
    "adspacetypename",
    "adplatformproviderid",
    "client",
    "networkmannername",
    "ispname",
    "keywords",
    "provincename",
    "cityname",
)

Tagger = Callable[[DataFrame], Column] | Column


def _caller_tags(df: DataFrame, taggers: Sequence[Tagger]) -> Column:
    arrays = [t(df) if callable(t) else t for t in taggers]
    return F.array_distinct(F.array_compact(F.concat(*arrays)))


def tag_entries(df: DataFrame, app_name: Column, extra: list[Column], taggers: Sequence[Tagger] = ()) -> Column:
    """The event's tag entries: array<struct<tag, stop_key>>, one per distinct tag."""
    fixed = standard_tags(app_name, extra)
    words = keyword_candidates()
    no_key = F.lit(None).cast("string")
    if taggers:
        custom = _caller_tags(df, taggers)
        keyword_tags = F.transform(words, keyword_tag)
        # A caller tag equal to a keyword tag is represented by the keyword entry,
        # which then is exempt from stop-word removal.
        fixed = F.array_distinct(F.concat(fixed, F.array_except(custom, keyword_tags)))
        keyword_entries = F.transform(
            words,
            lambda w: F.struct(
                keyword_tag(w).alias("tag"),
                F.when(F.array_contains(custom, keyword_tag(w)), no_key).otherwise(w).alias("stop_key"),
            ),
        )
    else:
        keyword_entries = F.transform(words, lambda w: F.struct(keyword_tag(w).alias("tag"), w.alias("stop_key")))
    fixed_entries = F.transform(fixed, lambda t: F.struct(t.alias("tag"), no_key.alias("stop_key")))
    return F.concat(fixed_entries, keyword_entries)


def event_tag_rows(
    events: DataFrame,
    dictionary: DataFrame,
    stop_words: DataFrame,
    carry: Sequence[str] = ("sessionid",),
    districts: DataFrame | None = None,
    taggers: Sequence[Tagger] = (),
) -> DataFrame:
    """One row per event and distinct tag: ``carry`` columns plus ``tag``.

    ``dictionary`` (appid, appname) resolves empty app names; ``stop_words`` (word)
    removes keywords; ``districts`` (lat, long, business), when given, adds district
    tags; ``taggers`` are caller-supplied array<string> tag expressions (or functions of
    the event DataFrame returning one).
    """
    # Tags are mostly counted per carried column afterwards, which combines rows that are together.
    df = fill_app_names(events, dictionary, TAG_FILL, out="_tag_app_name", dealt_by=carry)
    extra = []
    if districts is not None:
        df = attach_district(df, districts, out="_tag_business")
        extra.append(district_tag(F.col("_tag_business")))
    entries = tag_entries(df, F.col("_tag_app_name"), extra, taggers)
    exploded = df.select(*carry, F.explode(entries).alias("_e")).select(*carry, "_e.tag", "_e.stop_key")
    stops = stop_words.select(F.col("word").alias("stop_key"))
    return anti_join(exploded, stops, ["stop_key"], [*carry, "tag"]).drop("stop_key")


def tagger_columns(districts: bool = False) -> list[str]:
    cols = list(TAGGER_COLUMNS)
    if districts:
        cols += ["lat", "long"]
    return cols


def keyword_tag_rows(events: DataFrame, stop_words: DataFrame, carry: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Keyword tags alone: distinct length-filtered words per event minus stop words."""
    words = events.select(*carry, F.explode(keyword_candidates()).alias("stop_key"))
    kept = anti_join(words, stop_words.select(F.col("word").alias("stop_key")), ["stop_key"])
    return kept.select(*carry, keyword_tag(F.col("stop_key")).alias("tag"))


def region_tag_rows(events: DataFrame, carry: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Province and city tags, one row per event and distinct tag."""
    return events.select(*carry, F.explode(region_tags()).alias("tag"))

