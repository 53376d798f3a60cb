"""Console reports: one ``(key,List(values))`` line per group.

Lines are printed by the executors that hold them, as with ``rdd.foreach(println)``;
nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import ensure_checkpoint_dir


def report_line(keys: Sequence[str], values: Sequence[str]) -> Column:
    """``(k,List(v1, v2, ...))`` for one key, ``((k1,k2),List(...))`` for two or more."""
    key_fmt = "%s" if len(keys) == 1 else "(" + ",".join(["%s"] * len(keys)) + ")"
    key = F.format_string(key_fmt, *[F.col(k) for k in keys])
    parts = F.concat_ws(", ", *[F.col(v).cast("string") for v in values])
    return F.format_string("(%s,List(%s))", key, parts)


def report_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return df.select(report_line(keys, values).alias("value"))


def print_report(report: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Print ``report`` one line per group and return it, computed only once.

    The report is checkpointed to the shared checkpoint folder first, so printing
    and the caller's later use read the same stored rows instead of recomputing.
    """
    ensure_checkpoint_dir(report.sparkSession)
    stored = report.checkpoint(eager=True)
    print_lines(report_lines(stored, keys, values))
    return stored


def print_lines(lines: DataFrame) -> None:
    """Print every line on the executor that holds it."""

    def emit(rows):
        for row in rows:
            print(row["value"])

    lines.foreachPartition(emit)
