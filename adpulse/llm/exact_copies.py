"""Documents with the same text, found by progressive refinement.

Texts can only be equal if their lengths are, and then only if their beginnings are. One
pass counts lengths with a hash of the first characters; a second one hashes a whole text
only where both occur more than once. Hashes are taken where the text is read, so no text
is ever shuffled. White space ([\\x20\\x09-\\x0D]) does not count.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import write_once

PREFIX_CHARACTERS = 200
TABLE_WORDS = 2**13  # numbers of 64 bits in the table of repeated lengths and beginnings


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _bit(outline: Column) -> Column:
    return F.shiftrightunsigned(outline, 58).cast("int")


def _may_repeat(outline: Column, outlines: DataFrame) -> Column:
    """False only where ``outline``, a hash, occurs no more than once in ``outlines``.

    Repeated hashes set bits in a table of fixed size. Where a corpus has so many that most
    bits are set, more texts than needed are hashed in full; the result is the same.
    """
    repeated = outlines.groupBy("outline").agg(F.count("*").alias("n")).where("n > 1").select("outline")
    single_bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("outline")))
    place = lambda column: F.pmod(column, F.lit(TABLE_WORDS)).cast("int")
    table = [0] * TABLE_WORDS
    for row in repeated.groupBy(place(F.col("outline")).alias("place")).agg(F.bit_or(single_bit).alias("bits")).collect():
        table[row["place"]] = row["bits"]
    return F.getbit(F.get(F.from_json(F.lit(json.dumps(table)), "array<bigint>"), place(outline)), _bit(outline)) == 1


def exact_copies(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs`` (doc_id, text).

    Of equal texts the one with the most code points in its original text stays, then the
    one with the smallest doc_id; keep_id names it. A null text counts as empty.
    text_sha256 is the digest of the text without white space; it is null for a text
    without copies unless ``digest_all`` is set. Rows without a doc_id stay only if no
    row of their group that is as long has one; rows that repeat the doc_id that stays
    all stay.
    """
    plain = without_white_space(F.col("text"))
    outline = F.xxhash64(F.length(plain), F.substring(plain, 1, PREFIX_CHARACTERS))
    refined = _may_repeat(outline, docs.select(outline.alias("outline")))
    digest = F.sha2(plain, 256)
    rows = write_once(
        docs.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).alias("characters"),
            refined.alias("refined"),
            (digest if digest_all else F.when(refined, digest)).alias("text_sha256"),
        ),
        "text-digests",
    )
    candidates = rows.where("refined")
    best = F.min(F.struct(-F.col("characters"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id")))
    groups = candidates.groupBy("text_sha256").agg(
        best["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    grouped = candidates.join(groups, "text_sha256").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    if not digest_all:
        grouped = grouped.withColumn("text_sha256", F.when(F.col("group_size") > 1, F.col("text_sha256")))
    single = rows.where("not refined").select(
        "*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return grouped.select(columns).unionByName(single.select(columns))
