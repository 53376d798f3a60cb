"""Stored reverse-geocoder replies turned into a business district per coordinate.

A reply is JSONP: ``renderReverse&&renderReverse({...})``. Only a reply that starts
with that wrapper yields a district: the wrapper text is removed everywhere, the rest
is cut at its last ``)`` and read as a JSON object. The district is
``result.business`` when present and non-empty, else the ``tag`` of the first element
of the top-level ``pois`` array. Anything else (no wrapper, unreadable JSON, no
``result``) gives "". A coordinate answered several times keeps the largest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.schema import GEOCODER_WRAPPER


def reply_business(body: Column) -> Column:
    """District text of one reply, "" when the reply does not resolve."""
    payload = F.regexp_extract(F.replace(body, F.lit(GEOCODER_WRAPPER), F.lit("")), r"(?s)\A(.*)\)", 1)
    # Exactly one complete JSON object: wrapped in brackets it must parse as a
    # one-element array (trailing text fails), and that element must be an object.
    whole = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    readable = whole & F.json_object_keys(payload).isNotNull()
    has_result = F.get_json_object(payload, "$.result").isNotNull()
    business = F.nullif(F.get_json_object(payload, "$.result.business"), F.lit(""))
    first_poi_tag = F.get_json_object(payload, "$.pois[0].tag")
    resolved = F.coalesce(business, first_poi_tag, F.lit(""))
    return F.when(body.startswith(GEOCODER_WRAPPER) & readable & has_result, resolved).otherwise(F.lit(""))


def district_table(responses: DataFrame) -> DataFrame:
    """(lat, long, business), unique on the exact coordinate text pair."""
    return responses.groupBy("lat", "long").agg(F.max(reply_business(F.col("body"))).alias("business"))
