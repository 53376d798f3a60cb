"""KPI reports: the eleven metrics grouped by any key, in one scan and one shuffle.

Every metric is a conditional count or sum, so the aggregation is combined
map-side (partial then final ``HashAggregate``) and a hot key costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from adpulse.functions.kpi import METRICS, event_kpi_values, kpi_aggregations


def kpi_report(
    events: DataFrame,
    keys: list[str | Column],
    rules: str = "sql",
    metrics: tuple[str, ...] = METRICS,
) -> DataFrame:
    """One row per distinct key with the chosen metrics."""
    return events.groupBy(*keys).agg(*kpi_aggregations(rules, metrics))


def kpi_totals(events: DataFrame, rules: str = "sql", metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """The metrics over all events, as one row."""
    return events.agg(*kpi_aggregations(rules, metrics))


def event_kpi_flags(events: DataFrame, rules: str = "branch", carry: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """Each event's contribution to every metric; grouping and summing gives the report."""
    return events.select(*carry, *event_kpi_values(rules))
