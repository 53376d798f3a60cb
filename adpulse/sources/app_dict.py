"""The app dictionary file: ``appid:appname`` per line, the last line for an id winning.

A line without a colon is skipped. The id is the text before the first colon and the
name the text between the first and second colon; anything after a second colon is
dropped. Nothing is trimmed, so a space-padded id is its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_app_dict(lines: DataFrame) -> DataFrame:
    """(line_no, appid, appname) for every dictionary line holding a colon."""
    parts = F.split(F.col("line"), ":", -1)
    return lines.where(F.col("line").contains(":")).select(
        "line_no", F.get(parts, 0).alias("appid"), F.get(parts, 1).alias("appname")
    )


def dict_last_wins(parsed: DataFrame) -> DataFrame:
    """One name per app id: the one on the line with the largest line number."""
    return parsed.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


def dict_updates(parsed: DataFrame) -> DataFrame:
    """(appid, appname, line_no): each id's winning line, with its line number kept for later merges."""
    winner = F.max_by(F.struct("appname", "line_no"), "line_no")
    return parsed.groupBy("appid").agg(winner.alias("w")).select("appid", "w.appname", "w.line_no")


def app_dictionary(lines: DataFrame) -> DataFrame:
    """The effective dictionary (appid, appname), unique on appid."""
    return dict_last_wins(scan_app_dict(lines))
