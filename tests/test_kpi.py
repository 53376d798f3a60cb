from pyspark.sql import functions as F

from adpulse.functions.kpi import METRICS
from adpulse.operators.kpi_reports import event_kpi_flags, kpi_report, kpi_totals
from adpulse.plans import kpi
from helpers import make_events

INPUTS = ("requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
          "adplatformproviderid", "adorderid", "adcreativeid")

# (case, inputs, SQL-rule metrics, branch-rule metrics); every event has winprice 2000, adpayment 500.
CASES = [
    ("stage0", (1, 0, 0, 0, 0, 0, 0, 0, 0), (0,) * 9 + (0, 0), (0,) * 9 + (0, 0)),
    ("stage1", (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ("stage2", (1, 2, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ("stage3", (1, 3, 0, 0, 0, 0, 0, 0, 0), (1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ("stage4", (1, 4, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ("unbilled_imp", (2, 0, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0)),
    ("billed_click", (3, 0, 1, 1, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 1, 0, 1, 0, 0), (0, 0, 0, 0, 0, 1, 1, 1, 1, 0, 0)),
    ("win_shown", (2, 0, 1, 1, 1, 1, 100000, 200001, 200001),
     (0, 0, 0, 1, 1, 1, 0, 1, 0, 2, 0.5), (0, 0, 0, 1, 0, 1, 0, 1, 0, 2, 0.5)),
    ("losing_bid", (0, 0, 1, 1, 1, 0, 100000, 5, 0), (0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0)),
    ("win_order0", (0, 0, 1, 1, 1, 1, 100000, 0, 200001),
     (0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 1, 1, 0, 0, 0, 0, 2, 0.5)),
    ("order_at_threshold", (0, 0, 1, 1, 1, 1, 100000, 200000, 200001),
     (0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 1, 0, 0, 0, 0, 0, 2, 0.5)),
    ("creative_at_threshold", (0, 0, 1, 1, 1, 1, 100000, 200001, 200000),
     (0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 1, 0, 0, 0, 0, 0, 2, 0.5)),
    ("channel_below", (0, 0, 1, 1, 1, 1, 99999, 200001, 200001), (0,) * 11, (0,) * 11),
    ("not_effective", (3, 0, 0, 1, 1, 1, 100000, 200001, 200001), (0,) * 11, (0,) * 11),
]


def _events(spark):
    rows = []
    for name, inputs, _, _ in CASES:
        row = dict(zip(INPUTS, inputs))
        row.update(sessionid=name, provincename=name, cityname="c", winprice=2000.0, adpayment=500.0)
        rows.append(row)
    return make_events(spark, rows)


def _check(spark, rules, position):
    report = {r.provincename: r for r in kpi_report(_events(spark), ["provincename", "cityname"], rules).collect()}
    for case in CASES:
        got = tuple(report[case[0]][m] for m in METRICS)
        assert got == tuple(float(x) if i >= 9 else x for i, x in enumerate(case[position])), case[0]


def test_sql_rules(spark):
    _check(spark, "sql", 2)


def test_branch_rules(spark):
    _check(spark, "branch", 3)


def test_flags_sum_to_branch_report(spark):
    ev = _events(spark)
    flags = event_kpi_flags(ev.select("sessionid", *INPUTS, "winprice", "adpayment"), rules="branch")
    summed = flags.agg(*[F.sum(m).alias(m) for m in METRICS]).first()
    totals = kpi_totals(ev, "branch").first()
    assert tuple(summed) == tuple(totals)


def test_group_with_no_match_reports_zero(spark):
    ev = make_events(spark, [{"provincename": "P", "requestmode": 9}])
    row = kpi_report(ev, ["provincename"]).first()
    assert all(row[m] == 0 for m in METRICS)
    assert isinstance(row["spend"], float)


def test_whole_table_totals(spark, sf0001, sf001):
    expected = {
        sf0001: None,
        sf001: None,
    }
    for data_dir in expected:
        totals = kpi.kpi_grand_totals(spark, data_dir).first()
        by_region = kpi.region_kpi_report(spark, data_dir).agg(*[F.sum(m).alias(m) for m in METRICS]).first()
        for m in METRICS:
            assert abs(totals[m] - by_region[m]) < 1e-6 * max(1.0, abs(totals[m]))
        assert totals.raw_requests >= totals.valid_requests >= totals.ad_requests


def test_branch_flags_law_on_table(spark, sf001):
    flags = kpi.event_kpi_flags(spark, sf001)
    events = spark.read.parquet(f"{sf001}/ad_events.parquet")
    assert flags.count() == events.count()
    assert flags.agg(F.sum("valid_requests"), F.sum("ad_requests")).first() == (0, 0)


def sql_rules_model(e):
    paid = e["adplatformproviderid"] >= 100000 and e["iseffective"] == 1 and e["isbilling"] == 1
    money = paid and e["iswin"] == 1 and e["adorderid"] > 200000 and e["adcreativeid"] > 200000
    m, n, eff, bill = e["requestmode"], e["processnode"], e["iseffective"] == 1, e["isbilling"] == 1
    return (
        int(m == 1 and n >= 1), int(m == 1 and n >= 2), int(m == 1 and n == 3),
        int(paid and e["isbid"] == 1 and e["adorderid"] != 0), int(paid and e["iswin"] == 1),
        int(m == 2 and eff), int(m == 3 and eff), int(m == 2 and eff and bill), int(m == 3 and eff and bill),
        e["winprice"] / 1000 if money else 0.0, e["adpayment"] / 1000 if money else 0.0,
    )


def branch_rules_model(e):
    effective = e["iseffective"] == 1
    billed = effective and e["isbilling"] == 1
    paid = billed and e["adplatformproviderid"] >= 100000
    won = paid and e["iswin"] == 1
    bid = paid and e["isbid"] == 1 and e["adorderid"] != 0
    shown, clicked = e["requestmode"] in (2, 3), e["requestmode"] == 3
    counts = {
        "raw_requests": e["requestmode"] == 1 and e["processnode"] >= 1,
        "bids": bid or won,
        "wins": won and not bid,
        "impressions": effective and shown,
        "clicks": effective and clicked,
        "billed_impressions": billed and shown,
        "billed_clicks": billed and clicked,
    }
    money = {"spend": won * e["winprice"] / 1000, "cost": won * e["adpayment"] / 1000}
    return tuple(money[m] if m in money else int(counts.get(m, False)) for m in METRICS)


def test_rule_sets_match_models(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    small = st.integers(-1, 4)
    event = st.fixed_dictionaries(
        {
            "requestmode": small, "processnode": small, "iseffective": small, "isbilling": small,
            "isbid": small, "iswin": small,
            "adplatformproviderid": st.sampled_from([0, 99999, 100000, 100001]),
            "adorderid": st.sampled_from([0, 5, 200000, 200001]),
            "adcreativeid": st.sampled_from([0, 200000, 200001]),
            "winprice": st.sampled_from([0.0, 1.5, 2000.0]), "adpayment": st.sampled_from([0.0, 0.5, 500.0]),
        }
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(event, min_size=1, max_size=150))
    def check(rows):
        events = make_events(spark, [dict(r, sessionid=str(i)) for i, r in enumerate(rows)])
        for rules, model in (("sql", sql_rules_model), ("branch", branch_rules_model)):
            flags = {r.sessionid: tuple(r[m] for m in METRICS) for r in event_kpi_flags(events, rules=rules).collect()}
            assert flags == {str(i): model(r) for i, r in enumerate(rows)}, rules

    check()


def test_totals_of_no_events_are_zero(spark):
    from adpulse.functions.kpi import kpi_aggregations

    none = make_events(spark, [{"sessionid": "x"}]).where("sessionid is null")
    for rules in ("sql", "branch"):
        assert set(none.agg(*kpi_aggregations(rules)).first()) == {0}
