from adpulse.operators.districts import attach_district
from adpulse.sources.geocoder import district_table
from helpers import make_events


def W(x):
    return "renderReverse&&renderReverse(" + x + ")"


REPLIES = [
    ("30.1", "120.1", W('{"result":{"business":"a(b),c"}}'), "a(b),c"),
    ("30.2", "120.1", W('{"result":{"business":""},"pois":[{"tag":"x;y"}]}'), "x;y"),
    ("30.3", "120.1", W('{"result":{"business":"","pois":[{"tag":"x"}]}}'), ""),
    ("30.4", "120.1", '{"status":1}', ""),
    ("30.1", "120.2", W('{"status":1}'), ""),
    ("30.5", "120.1", W('{"result":{"business":"cut'), ""),
    ("30.6", "120.1", W('{"pois":[{"tag":"t"}]}'), ""),
    ("30.7", "120.1", W('{"result":{"business":""},"pois":[]}'), ""),
]


def test_reply_parsing(spark):
    replies = spark.createDataFrame([r[:3] for r in REPLIES], "lat string, long string, body string")
    got = {(r.lat, r.long): r.business for r in district_table(replies).collect()}
    assert got == {(r[0], r[1]): r[3] for r in REPLIES}


def test_repeated_coordinate_keeps_largest(spark):
    replies = spark.createDataFrame(
        [("1", "2", W('{"result":{"business":"b"}}')), ("1", "2", W('{"result":{"business":"a"}}'))],
        "lat string, long string, body string",
    )
    assert [tuple(r) for r in district_table(replies).collect()] == [("1", "2", "b")]


def test_attach_district_keeps_every_event(spark):
    replies = spark.createDataFrame([r[:3] for r in REPLIES], "lat string, long string, body string")
    events = make_events(
        spark,
        [
            {"sessionid": "1", "lat": "30.1", "long": "120.1"},
            {"sessionid": "2", "lat": "30.1", "long": "120.1"},
            {"sessionid": "3", "lat": "", "long": "120.1"},
            {"sessionid": "4", "lat": "30.10", "long": "120.1"},
            {"sessionid": "5", "lat": None, "long": None},
        ],
    )
    got = sorted((r.sessionid, r.business) for r in attach_district(events, district_table(replies)).collect())
    assert got == [("1", "a(b),c"), ("2", "a(b),c"), ("3", ""), ("4", ""), ("5", "")]


def test_join_district_law(spark, sf001):
    from adpulse.plans import geo

    events = spark.read.parquet(f"{sf001}/ad_events.parquet")
    joined = geo.join_district(spark, sf001)
    assert joined.count() == events.count()
    tagged = geo.tag_district(spark, sf001)
    assert tagged.count() == joined.where("business <> ''").count()


def test_geocoder_called_once_per_unresolved_coordinate(spark, sf0001, scratch):
    from adpulse.plans import geo

    def fake_geocoder(lat, lon):
        # Made-up reply for the test: every coordinate lies in one invented district.
        return 'renderReverse&&renderReverse({"result":{"business":"test district ' + lat + '"}})'

    stored = geo.geocode_new_coordinates(spark, sf0001, fake_geocoder, out=f"{scratch}/replies")
    unresolved = geo.unresolved_coordinates(spark, sf0001)
    assert stored.count() == unresolved.count()
    assert stored.select("lat", "long").distinct().count() == stored.count()
    resolved = {r.lat: r.business for r in district_table(stored).collect()}
    assert all(v == "test district " + k for k, v in resolved.items())


WRAPPER = "renderReverse&&renderReverse("


def reply_model(body: str) -> str:
    """Python statement of the reply rule, for comparison."""
    import json

    if not body.startswith(WRAPPER):
        return ""
    stripped = body.replace(WRAPPER, "")
    cut = stripped.rfind(")")
    if cut < 0:
        return ""
    try:
        obj = json.loads(stripped[:cut])
    except ValueError:
        return ""
    if not isinstance(obj, dict) or obj.get("result") is None:
        return ""
    business = obj["result"].get("business") if isinstance(obj["result"], dict) else None
    if business:
        return business
    pois = obj.get("pois")
    if isinstance(pois, list) and pois and isinstance(pois[0], dict) and pois[0].get("tag") is not None:
        return pois[0]["tag"]
    return ""


def test_reply_parser_matches_model(spark):
    import json

    from hypothesis import given, settings
    from hypothesis import strategies as st

    text = st.text(alphabet="ab,;()中区 \\\"{}&", max_size=8)
    result = st.one_of(st.none(), st.fixed_dictionaries({}, optional={"business": text}))
    poi = st.fixed_dictionaries({}, optional={"tag": text, "name": text})
    reply = st.fixed_dictionaries(
        {}, optional={"result": result, "pois": st.lists(poi, max_size=2), "status": st.integers(0, 2)}
    )
    body = st.builds(
        lambda obj, wrapped, ascii_only, tail: (WRAPPER if wrapped else "") + json.dumps(obj, ensure_ascii=ascii_only) + tail,
        reply,
        st.booleans(),
        st.booleans(),
        st.sampled_from([")", ")", "", "))", ") "]),
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(body, min_size=1, max_size=200))
    def check(bodies):
        rows = [(str(i), "0", b) for i, b in enumerate(bodies)]
        got = {r.lat: r.business for r in district_table(spark.createDataFrame(rows, "lat string, long string, body string")).collect()}
        assert got == {str(i): reply_model(b) for i, b in enumerate(bodies)}

    check()
