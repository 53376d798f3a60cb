from pyspark.sql import functions as F

from adpulse.functions import identity
from adpulse.operators.profiles import profile_lines, profile_maps, tag_user_counts, user_tag_profiles
from adpulse.operators.tagging import event_tag_rows
from helpers import make_events

STOP = ["the"]
DICT = [("a1", "News")]


def _lookups(spark):
    return (
        spark.createDataFrame(DICT, "appid string, appname string"),
        spark.createDataFrame([(w,) for w in STOP], "word string"),
    )


def _worked_events(spark):
    common = {"appid": "a1", "appname": "News", "client": 1}
    return make_events(
        spark,
        [
            dict(common, sessionid="e1", imei="abc", mac="m1", adspacetype=9, adspacetypename="banner",
                 adplatformproviderid=100000, networkmannername="WIFI", ispname="移动",
                 keywords="tv|car|car|the", provincename="P1", cityname="P1"),
            dict(common, sessionid="e2", imei="ABC", adspacetype=123, adplatformproviderid=7,
                 networkmannername="Wifi", keywords="car|football|languages|The", provincename="P1", cityname="C2"),
            dict(common, sessionid="e3", mac="m1", adspacetype=1),
            dict(common, sessionid="e4"),
            dict(common, sessionid="e5", imeisha1="x"),
            dict(common, sessionid="e6", androididsha1="x"),
        ],
    )


def test_worked_profile(spark):
    dictionary, stop = _lookups(spark)
    prof = {(r.user_key, r.tag): r.weight for r in user_tag_profiles(_worked_events(spark), dictionary, stop).collect()}
    user = {t: w for (u, t), w in prof.items() if u == "IM:ABC"}
    assert {t for t, w in user.items() if w == 2} == {"APPNews", "D00010001", "Kcar", "ZPP1"}
    assert {t for t, w in user.items() if w == 1} == {
        "LC09", "LC123", "LNbanner", "CN100000", "CN7", "D00020001", "D00020005",
        "D00030001", "D00030004", "Kfootball", "KThe", "ZPC2",
    }
    users = {u for u, _ in prof}
    assert users == {"IM:ABC", "MAC:M1", "IMS:X"}
    assert prof[("IMS:X", "D00010001")] == 2


def test_event_tags_distinct_per_event(spark):
    dictionary, stop = _lookups(spark)
    rows = event_tag_rows(_worked_events(spark), dictionary, stop).where(F.col("sessionid") == "e1")
    tags = [r.tag for r in rows.collect()]
    assert len(tags) == len(set(tags))
    assert "ZPP1" in tags and "Kthe" not in tags and "Ktv" not in tags


def test_caller_tagger_collisions(spark):
    dictionary, stop = _lookups(spark)
    events = make_events(spark, [{"sessionid": "e", "imei": "d", "keywords": "car|the", "appid": "a1", "appname": "X"}])
    taggers = [lambda df: F.array(F.lit("Kcar"), F.lit("Kthe"), F.lit("CUSTOM"), F.lit("CN0"))]
    prof = {r.tag: r.weight for r in user_tag_profiles(events, dictionary, stop, taggers=taggers).collect()}
    # Union semantics: one Kcar, Kthe kept because the caller emits it, no duplicate CN0.
    assert prof["Kcar"] == 1 and prof["Kthe"] == 1 and prof["CUSTOM"] == 1 and prof["CN0"] == 1


def test_profile_exports(spark):
    dictionary, stop = _lookups(spark)
    prof = user_tag_profiles(_worked_events(spark), dictionary, stop)
    maps = {r.user_key: r.tags for r in profile_maps(prof).collect()}
    assert maps["MAC:M1"]["LC01"] == 1 and maps["IM:ABC"]["Kcar"] == 2
    lines = {r.user_key: r.value for r in profile_lines(prof).collect()}
    assert lines["IMS:X"].startswith("(IMS:X,List((APPNews,2), (CN0,2), ")
    counts = {r.tag: (r.users, r.events) for r in tag_user_counts(prof).collect()}
    assert counts["D00010001"] == (3, 5)


def test_profile_laws_on_table(spark, sf001):
    from adpulse.plans import tags

    prof = tags.user_tag_profiles(spark, sf001)
    events = spark.read.parquet(f"{sf001}/ad_events.parquet")
    keyed = events.where(identity.has_device_id()).select(identity.user_key().alias("user_key"))
    per_user = keyed.groupBy("user_key").count()
    os_weights = prof.where(F.col("tag").startswith("D0001")).groupBy("user_key").agg(F.sum("weight").alias("n"))
    joined = per_user.join(os_weights, "user_key", "full")
    assert joined.where(F.col("count").isNull() | F.col("n").isNull() | (F.col("count") != F.col("n"))).count() == 0
    assert prof.where(F.col("weight") < 1).count() == 0
    counts = tags.tag_user_counts(spark, sf001)
    assert counts.where(F.col("users") > F.col("events")).count() == 0
    total = counts.where(F.col("tag").startswith("D0001")).agg(F.sum("events")).first()[0]
    assert total == keyed.count()


def test_districts_only_add_bd_tags(spark, sf001):
    from adpulse.plans import geo, tags

    plain = tags.user_tag_profiles(spark, sf001)
    with_districts = geo.user_tag_profiles_with_districts(spark, sf001)
    without_bd = with_districts.where(~F.col("tag").startswith("BD"))
    assert without_bd.exceptAll(plain).count() == 0 and plain.exceptAll(without_bd).count() == 0
    assert with_districts.where(F.col("tag").startswith("BD")).count() > 0


def test_profile_map_holds_the_same_content(spark, odd):
    from adpulse.plans import tags

    maps = tags.profile_tag_map(spark, odd)
    flat = maps.select("user_key", F.explode("tags").alias("tag", "weight"))
    plain = tags.user_tag_profiles(spark, odd)
    assert flat.exceptAll(plain).count() == 0 and plain.exceptAll(flat).count() == 0
    assert maps.where(F.size("tags") == 0).count() == 0
    assert maps.count() == maps.select("user_key").distinct().count()


def test_custom_taggers_only_add_their_tags(spark, sf0001):
    from adpulse.plans import tags

    custom = tags.custom_tagger_profile(spark, sf0001)
    standard = tags.user_tag_profiles(spark, sf0001)
    extra = F.col("tag").startswith("DT") | F.col("tag").startswith("MT")
    base = custom.where(~extra)
    assert base.exceptAll(standard).count() == 0 and standard.exceptAll(base).count() == 0
    dt = custom.where(F.col("tag").startswith("DT")).agg(F.sum("weight")).first()[0]
    assert dt == standard.where(F.col("tag").startswith("D0001")).agg(F.sum("weight")).first()[0]


def test_column_taggers_are_accepted(spark):
    dictionary, stop = _lookups(spark)
    events = make_events(spark, [{"sessionid": "e", "imei": "d", "appid": "a1", "appname": "X", "devicetype": 2}])
    taggers = [F.array(F.concat(F.lit("DT"), F.col("devicetype").cast("string")))]
    prof = user_tag_profiles(events, dictionary, stop, taggers=taggers, tagger_inputs=["devicetype"])
    assert {r.tag for r in prof.collect()} >= {"DT2", "APPX", "LC00"}


def test_prefix_tables_are_parameters(spark):
    from adpulse.functions.tags import region_tags
    from adpulse.schema import DEVICE_ID_PREFIXES

    ev = make_events(spark, [{"provincename": "P1", "cityname": "P1", "imeisha1": "x"}, {"androididsha1": "x"}])
    assert ev.select(region_tags()).first()[0] == ["ZPP1"]
    assert sorted(ev.select(region_tags(city_prefix="ZC")).first()[0]) == ["ZCP1", "ZPP1"]
    dictionary, stop = _lookups(spark)
    own = tuple((c, "ADS:" if c == "androididsha1" else p) for c, p in DEVICE_ID_PREFIXES)
    users = {r.user_key for r in user_tag_profiles(ev, dictionary, stop, prefixes=own).collect()}
    assert users == {"IMS:X", "ADS:X"}


def keyword_model(keywords, stop):
    """Python statement of the keyword rule, for comparison."""
    words = []
    for w in (keywords or "").split("|"):
        if w not in words:
            words.append(w)
    return sorted("K" + w for w in words if 3 <= len(w.encode("utf-16-le")) // 2 <= 8 and w not in stop)


def test_keyword_tags_match_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from adpulse.operators.tagging import keyword_tag_rows

    word = st.text(alphabet="abT |😀中", max_size=10)
    stop_list = ["the", "The ", "", "😀😀", "中中中"]

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.one_of(st.none(), word), min_size=1, max_size=150))
    def check(values):
        events = make_events(spark, [{"sessionid": str(i), "keywords": v} for i, v in enumerate(values)])
        stop = spark.createDataFrame([(w,) for w in stop_list], "word string")
        got = {}
        for r in keyword_tag_rows(events, stop).collect():
            got.setdefault(r.sessionid, []).append(r.tag)
        want = {str(i): keyword_model(v, set(stop_list)) for i, v in enumerate(values)}
        assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in want.items() if v}

    check()


def test_device_ids_match_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from adpulse.schema import DEVICE_ID_COLUMNS, DEVICE_ID_PREFIXES

    value = st.one_of(st.none(), st.just(""), st.text(alphabet="abXZ09éß -", min_size=1, max_size=6))
    event = st.fixed_dictionaries({c: value for c in DEVICE_ID_COLUMNS})

    @settings(max_examples=5, deadline=None)
    @given(st.lists(event, min_size=1, max_size=100))
    def check(rows):
        events = make_events(spark, [dict(r, sessionid=str(i)) for i, r in enumerate(rows)])
        got = {
            r.sessionid: (r.ids, r.key)
            for r in events.select("sessionid", identity.device_ids().alias("ids"), identity.user_key().alias("key")).collect()
        }
        for i, r in enumerate(rows):
            ids = [p + r[c].upper() for c, p in DEVICE_ID_PREFIXES if r[c]]
            assert got[str(i)] == (ids, ids[0] if ids else None)

    check()
