"""The raw ad log: one event per line, fields joined by commas.

There is no header, quoting or escaping, so a line is split on every comma and
empty fields, trailing ones included, are kept. Lines with at least 85 fields
become events (extra fields are ignored); shorter ones are rejected. The CSV
reader is deliberately not used: it would turn "" into null, honour quotes and
pad short lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.parsing import parse_double, parse_int
from adpulse.schema import LOG_FIELDS, LOG_WIDTH


def split_line(line: Column) -> Column:
    """All comma-separated fields of a line; "" gives one empty field."""
    return F.split(line, ",", -1)


def scan_raw_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every line as its field array and field count."""
    fields = split_line(F.col(column))
    return lines.select(fields.alias("fields")).select("fields", F.size("fields").alias("n_fields"))


def rejected_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that ingest drops because they have fewer than 85 fields."""
    n = F.size(split_line(F.col(column)))
    return lines.select(F.col(column).alias("line"), n.alias("n_fields")).where(F.col("n_fields") < LOG_WIDTH)


def _typed(fields: Column, position: int, kind: str) -> Column:
    raw = F.get(fields, position)
    if kind == "int":
        return parse_int(raw)
    if kind == "double":
        return parse_double(raw)
    return raw


def typed_events(lines: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed 85-column events from raw lines of at least 85 fields.

    ``keep`` restricts the output to some columns, so a report that needs four
    fields does not parse the other 81. Bad numbers become 0; strings stay as they are.
    """
    wanted = set(keep) if keep is not None else None
    columns = [
        _typed(F.col("fields"), i, kind).alias(name)
        for i, (name, kind) in enumerate(LOG_FIELDS)
        if wanted is None or name in wanted
    ]
    return (
        lines.select(split_line(F.col(column)).alias("fields"))
        .where(F.size("fields") >= LOG_WIDTH)
        .select(*columns)
    )


def raw_region_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """Province and city (fields 24 and 25) of every accepted line, untrimmed."""
    return typed_events(lines, column, keep=["provincename", "cityname"])
