"""The keyword stop list: one word per line, untrimmed; repeats collapse."""

from __future__ import annotations

from pyspark.sql import DataFrame


def scan_stop_words(words: DataFrame) -> DataFrame:
    """The distinct stop words, compared exactly (case and spaces matter, "" kept)."""
    return words.select("word").distinct()
