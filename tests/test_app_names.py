from adpulse.operators import app_names
from adpulse.sources.app_dict import app_dictionary, scan_app_dict
from helpers import make_events

DICT_LINES = [(1, "a1:Old"), (2, "a1:News"), (3, "a2:"), (4, "a3:Maps:Pro"), (5, "nocolon"), (6, ""), (7, " a1 :Pad")]
# (appid, appname, dictionary fill, store fill, tag name)
CASES = [
    ("a1", "Own", "Own", "Own", "Own"),
    ("a1", "", "News", "News", "News"),
    ("a1", " ", "News", "News", " "),
    ("a1", "  ", "  ", "  ", "  "),
    ("a2", "", "", "不确定", ""),
    ("a3", "", "Maps", "Maps", "Maps"),
    ("a9", "", "不知道", "不确定", "不明确"),
    ("a1", None, "News", "News", "News"),
]


def _dictionary(spark):
    return app_dictionary(spark.createDataFrame(DICT_LINES, "line_no long, line string"))


def _events(spark):
    return make_events(spark, [{"sessionid": str(i), "appid": c[0], "appname": c[1]} for i, c in enumerate(CASES)])


def _filled(spark, names, policy):
    out = app_names.fill_app_names(_events(spark), names, policy, out="filled")
    return [r.filled for r in sorted(out.collect(), key=lambda r: int(r.sessionid))]


def test_dictionary_parsing(spark):
    parsed = scan_app_dict(spark.createDataFrame(DICT_LINES, "line_no long, line string"))
    assert sorted(tuple(r) for r in parsed.collect()) == [
        (1, "a1", "Old"), (2, "a1", "News"), (3, "a2", ""), (4, "a3", "Maps"), (7, " a1 ", "Pad")
    ]
    assert dict(tuple(r) for r in _dictionary(spark).collect()) == {"a1": "News", "a2": "", "a3": "Maps", " a1 ": "Pad"}


def test_fill_policies(spark):
    names = _dictionary(spark)
    assert _filled(spark, names, app_names.DICTIONARY_FILL) == [c[2] for c in CASES]
    assert _filled(spark, names, app_names.STORE_FILL) == [c[3] for c in CASES]
    assert _filled(spark, names, app_names.TAG_FILL) == [c[4] for c in CASES]


def test_fill_on_shuffle_path_matches_broadcast(spark, monkeypatch):
    names = _dictionary(spark)
    expected = _filled(spark, names, app_names.DICTIONARY_FILL)
    spark.conf.set("spark.adpulse.maxBroadcastRows", "0")
    try:
        assert _filled(spark, names, app_names.DICTIONARY_FILL) == expected
    finally:
        spark.conf.unset("spark.adpulse.maxBroadcastRows")


def test_funnel_drops_empty_ids_and_merges_names(spark):
    rows = [
        {"appid": "a1", "appname": "", "requestmode": 1, "processnode": 3},
        {"appid": "a4", "appname": "News", "requestmode": 1, "processnode": 2},
        {"appid": "", "appname": "Own", "requestmode": 1, "processnode": 1},
        {"appid": " ", "appname": "Space", "requestmode": 1, "processnode": 1},
    ]
    report = app_names.app_kpi_report(make_events(spark, rows), _dictionary(spark), metrics=("raw_requests", "valid_requests", "ad_requests"))
    got = {r.appname: (r.raw_requests, r.valid_requests, r.ad_requests) for r in report.collect()}
    assert got == {"News": (2, 2, 1), "Space": (1, 0, 0)}


def test_fill_keeps_row_count(spark, sf001):
    from adpulse.plans import apps

    events = spark.read.parquet(f"{sf001}/ad_events.parquet")
    assert apps.app_name_fill(spark, sf001).count() == events.count()
    assert apps.app_name_fill_store(spark, sf001).count() == events.count()
