"""The eleven advertising KPIs as Column predicates and aggregate expressions.

Two rule sets exist. ``"sql"`` (the default) is the report definition: each metric
is an independent predicate. ``"branch"`` is the per-event rule set that builds a
metric vector per event with if/else chains; its first-match order makes valid and
ad requests always 0, counts a winning bid as a bid but not a win, counts clicks as
impressions and ignores the money thresholds.

Metrics 1-9 count matching events; ``spend`` sums winprice/1000 and ``cost`` sums
adpayment/1000 over matching events. A group with no match reports 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import MONEY_ID_THRESHOLD, PAID_CHANNEL_MIN

COUNT_METRICS: tuple[str, ...] = (
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "bids",
    "wins",
    "impressions",
    "clicks",
    "billed_impressions",
    "billed_clicks",
)
MONEY_METRICS: tuple[str, ...] = ("spend", "cost")
METRICS: tuple[str, ...] = COUNT_METRICS + MONEY_METRICS
REQUEST_METRICS: tuple[str, ...] = ("raw_requests", "valid_requests", "ad_requests")

# The columns the KPI rules read; selecting only these keeps the scan narrow.
KPI_INPUT_COLUMNS: tuple[str, ...] = (
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adplatformproviderid",
    "adorderid",
    "adcreativeid",
    "winprice",
    "adpayment",
)

RULE_SETS = ("sql", "branch")


def metric_conditions(rules: str = "sql") -> dict[str, Column]:
    """Predicate per metric under the chosen rule set."""
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, got {rules!r}")
    mode, node = F.col("requestmode"), F.col("processnode")
    effective = F.col("iseffective") == 1
    billing = F.col("isbilling") == 1
    win = F.col("iswin") == 1
    paid = (F.col("adplatformproviderid") >= PAID_CHANNEL_MIN) & effective & billing
    bid = (F.col("isbid") == 1) & (F.col("adorderid") != 0)
    request = mode == 1
    if rules == "sql":
        money = (
            paid
            & win
            & (F.col("adorderid") > MONEY_ID_THRESHOLD)
            & (F.col("adcreativeid") > MONEY_ID_THRESHOLD)
        )
        shown, clicked = mode == 2, mode == 3
        return {
            "raw_requests": request & (node >= 1),
            "valid_requests": request & (node >= 2),
            "ad_requests": request & (node == 3),
            "bids": paid & bid,
            "wins": paid & win,
            "impressions": shown & effective,
            "clicks": clicked & effective,
            "billed_impressions": shown & effective & billing,
            "billed_clicks": clicked & effective & billing,
            "spend": money,
            "cost": money,
        }
    shown, clicked = mode.isin(2, 3), mode == 3
    return {
        "raw_requests": request & (node >= 1),
        "valid_requests": F.lit(False),
        "ad_requests": F.lit(False),
        "bids": paid & (bid | win),
        "wins": paid & win & ~bid,
        "impressions": shown & effective,
        "clicks": clicked & effective,
        "billed_impressions": shown & effective & billing,
        "billed_clicks": clicked & effective & billing,
        "spend": paid & win,
        "cost": paid & win,
    }


def _money_value(metric: str) -> Column:
    price = "winprice" if metric == "spend" else "adpayment"
    return F.col(price) / 1000


def kpi_aggregations(rules: str = "sql", metrics: tuple[str, ...] = METRICS) -> list[Column]:
    """One aggregate per metric; all of them evaluate in a single pass."""
    cond = metric_conditions(rules)
    out = []
    for m in metrics:
        if m in MONEY_METRICS:
            value = F.when(cond[m], _money_value(m)).otherwise(F.lit(0.0))
            out.append(F.coalesce(F.sum(value), F.lit(0.0)).alias(m))
        else:
            out.append(F.count_if(cond[m]).alias(m))
    return out


def kpi_merge_aggregations(metrics: tuple[str, ...] = METRICS) -> list[Column]:
    """Combine partial KPI rows: every metric is a sum of its parts."""
    return [F.sum(m).alias(m) for m in metrics]


def event_kpi_values(rules: str = "branch", metrics: tuple[str, ...] = METRICS) -> list[Column]:
    """Per-event contribution of each metric: 1/0 for counts, the price share for money."""
    cond = metric_conditions(rules)
    out = []
    for m in metrics:
        if m in MONEY_METRICS:
            out.append(F.when(cond[m], _money_value(m)).otherwise(F.lit(0.0)).alias(m))
        else:
            out.append(F.when(cond[m], F.lit(1)).otherwise(F.lit(0)).alias(m))
    return out
