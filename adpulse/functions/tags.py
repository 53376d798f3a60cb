"""Tag expressions: each tagger turns event columns into tag strings.

All are built-in Column expressions. A tagger that may not apply to an event
yields null, and arrays of tags drop nulls and repeats before use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse import schema as S


def text(column: str) -> Column:
    """A text column with null read as ""."""
    return F.coalesce(F.col(column), F.lit(""))


def code_from_table(value: Column, table, other: str) -> Column:
    """Map exact values to codes through a small constant table; anything else is ``other``."""
    expr = None
    for key, code in table:
        expr = F.when(value == key, code) if expr is None else expr.when(value == key, code)
    return expr.otherwise(other)


def ad_slot_type_tag() -> Column:
    """LC + type above 9, else LC0 + type (9 gives LC09, -1 gives LC0-1)."""
    kind = F.col("adspacetype")
    prefix = F.when(kind > 9, S.TAG_AD_SLOT_TYPE).otherwise(S.TAG_AD_SLOT_TYPE_PADDED)
    return F.concat(prefix, kind.cast("string"))


def ad_slot_name_tag() -> Column:
    """LN + slot name when the name is non-empty."""
    name = text("adspacetypename")
    return F.when(name != "", F.concat(F.lit(S.TAG_AD_SLOT_NAME), name))


def app_tag(name: Column) -> Column:
    return F.concat(F.lit(S.TAG_APP), name)


def channel_tag() -> Column:
    """CN + ad platform channel in decimal."""
    return F.concat(F.lit(S.TAG_CHANNEL), F.col("adplatformproviderid").cast("string"))


def os_code() -> Column:
    return code_from_table(F.col("client"), S.OS_CODES, S.OS_OTHER)


def network_code() -> Column:
    return code_from_table(F.col("networkmannername"), S.NETWORK_CODES, S.NETWORK_OTHER)


def carrier_code() -> Column:
    return code_from_table(F.col("ispname"), S.CARRIER_CODES, S.CARRIER_OTHER)


def region_tags(province_prefix: str = S.TAG_REGION, city_prefix: str = S.TAG_REGION) -> Column:
    """ZP + province and ZP + city, each when non-empty.

    Both share one prefix by default, so a province equal to its city gives one tag;
    a distinct ``city_prefix`` keeps them apart.
    """
    tags = [
        F.when(text(c) != "", F.concat(F.lit(prefix), F.col(c)))
        for c, prefix in (("provincename", province_prefix), ("cityname", city_prefix))
    ]
    return F.array_distinct(F.array_compact(F.array(*tags)))


def district_tag(business: Column) -> Column:
    return F.when(F.coalesce(business, F.lit("")) != "", F.concat(F.lit(S.TAG_DISTRICT), business))


def utf16_length(word: Column) -> Column:
    """Length in UTF-16 code units (an emoji counts 2)."""
    return (F.octet_length(F.encode(word, "UTF-16BE")) / 2).cast("int")


def keyword_candidates() -> Column:
    """Distinct pipe-separated keywords of UTF-16 length 3 to 8, untrimmed.

    Stop words are removed later by an anti join against the stop list.
    """
    words = F.array_distinct(F.split(text("keywords"), r"\|", -1))
    return F.filter(words, lambda w: utf16_length(w).between(S.KEYWORD_MIN_LEN, S.KEYWORD_MAX_LEN))


def keyword_tag(word: Column) -> Column:
    return F.concat(F.lit(S.TAG_KEYWORD), word)


def standard_tags(app_name: Column, extra: list[Column] | tuple = ()) -> Column:
    """The non-keyword tags of one event, de-duplicated.

    ``app_name`` is the already resolved app name; ``extra`` holds further
    nullable tag strings (a district tag, say).
    """
    singles = F.array(
        ad_slot_type_tag(),
        ad_slot_name_tag(),
        app_tag(app_name),
        channel_tag(),
        os_code(),
        network_code(),
        carrier_code(),
        *extra,
    )
    return F.array_distinct(F.concat(F.array_compact(singles), region_tags()))
