"""The request time of an event, as the whole seconds since 1970 that its text names.

The log writes times without a zone. They are counted as written, so neither the session's
time zone nor a change to summer time moves them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_A_DAY = 86_400

_WRITTEN = r"\A[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_second(column: str = "requestdate") -> Column:
    """Seconds of a valid ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``; null for any other text."""
    text = F.translate(F.col(column), "/", "-")
    time = F.when(F.col(column).rlike(_WRITTEN), text.try_cast("timestamp_ntz"))
    clock = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.unix_date(time.cast("date")).cast("long") * SECONDS_A_DAY + clock


def day_number(second: Column) -> Column:
    """Whole days since 1970."""
    return F.floor(second / SECONDS_A_DAY)


def time_text(second: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` for seconds since 1970; null stays null."""
    day = day_number(second)
    clock = second - day * SECONDS_A_DAY
    parts = [F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60]
    return F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.format_string(" %02d:%02d:%02d", *parts))


EVENT_TIME_SQL = """CASE WHEN regexp_full_match(requestdate,
  '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(replace(requestdate, '/', '-') AS TIMESTAMP) END"""


def time_text_sql(time: str) -> str:
    """DuckDB: a timestamp as the log writes it."""
    return f"strftime({time}, '%Y-%m-%d %H:%M:%S')"
