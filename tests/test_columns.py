"""Column expressions on small hand-made rows, including the awkward ones."""

import datetime as dt
import hashlib
import math

from stockyard.functions import columns as C

UTC = dt.timezone.utc


def test_time_key_and_utc_text(spark):
    rows = [
        (dt.datetime(2024, 6, 3, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=-4))),),
        (dt.datetime(2024, 6, 3, 4, 0, 0, 120000, tzinfo=UTC),),
        (dt.datetime(2024, 6, 3, 4, 0, 0, 1, tzinfo=UTC),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r[0] for r in df.select(C.time_key("ts")).collect()]
    assert got == ["2024-06-03 04:00:00+00", "2024-06-03 04:00:00.12+00", "2024-06-03 04:00:00.000001+00", None]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame(
        [(None, None), (None, 5.0), (2.0, None), (float("nan"), 1.0), (6.0, 0.0), (6.0, -0.0), (6.0, 3.0)], "a double, b double"
    )
    out = df.select(C.safe_add("a", "b"), C.safe_subtract("a", "b"), C.safe_divide("a", "b")).collect()
    assert out[0][0] == 0 and out[0][1] == 0 and out[0][2] is None
    assert out[1][0] == 5.0 and out[1][1] == -5.0 and out[1][2] is None
    assert out[2][2] is None
    assert math.isnan(out[3][0]) and math.isnan(out[3][2])
    assert out[4][2] is None and out[5][2] is None
    assert out[6][2] == 2.0


def test_safe_subtract_many_fields(spark):
    df = spark.createDataFrame([(None, None, 2)], "a int, b int, c int")
    assert df.select(C.safe_subtract("a", "b", "c")).first()[0] == -2


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(-7.0,), (0.0,), (2.0,), (10.0,), (12.0,), (None,)], "v double")
    got = [r[0] for r in df.select(C.width_bucket("v", 0, 10, 5)).collect()]
    assert got == [0, 1, 2, 6, 6, None]


def test_haversine_distance(spark):
    df = spark.createDataFrame(
        [(40.0, -100.0, 40.0, -100.0), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 1.0, 1.0), (float("nan"), 1.0, 1.0, 1.0)],
        "a double, b double, c double, d double",
    )
    mi = [r[0] for r in df.select(C.haversine_distance("a", "b", "c", "d")).collect()]
    assert mi[0] == 0.0
    assert abs(mi[1] - math.pi * 3961) < 1e-6
    assert mi[2] is None
    assert math.isnan(mi[3])
    km = df.select(C.haversine_distance("a", "b", "c", "d", unit="km")).collect()[1][0]
    assert abs(km - math.pi * 3961 * 1.60934) < 1e-6


def test_haversine_known_pair(spark):
    # About 267 miles and 430 km between these two points.
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    mi, km = df.select(C.haversine_distance("a", "b", "c", "d"), C.haversine_distance("a", "b", "c", "d", "km")).first()
    assert round(mi) == 267 and round(km) == 430


def test_surrogate_key(spark):
    df = spark.createDataFrame([("a", "b", "c"), (None, "b", None)], "x string, y string, z string")
    got = [r[0] for r in df.select(C.surrogate_key(["x", "y", "z"])).collect()]
    assert got[0] == hashlib.md5(b"a-b-c").hexdigest()
    sentinel = C.SURROGATE_KEY_NULL
    assert got[1] == hashlib.md5(f"{sentinel}-b-{sentinel}".encode()).hexdigest()


def test_url_helpers(spark):
    # Request URLs made up for the test.
    urls = [
        "https://Quotes.Feed.test:8443/v8/chart/AB?period=1mo&interval=1d#top",
        "android-app://com.example.app/api.host.example/quote/X?period=&interval=1h",
        "host.example/history/Y/?xperiod=max&period=5d",
        "host.example",
        "h?x=1",
        "http://a.example/",
        None,
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = df.select(C.url_host("url"), C.url_path("url"), C.url_parameter("url", "period")).collect()
    assert [r[0] for r in rows] == ["Quotes.Feed.test:8443", "com.example.app", "host.example", "host.example", "h", "a.example", None]
    assert [r[1] for r in rows] == [
        "v8/chart/AB",
        "/com.example.app/api.host.example/quote/X",
        "history/Y/",
        "host.example",
        "",
        "",
        None,
    ]
    assert [r[2] for r in rows] == ["1mo", None, "max", None, None, None, None]


def test_json_fields(spark):
    # Payloads made up for the test.
    rows = [
        ('{"shortName": "A\\u00e9", "enterpriseValue": 12, "city": 5, "zip": null}',),
        ('{"shortName": "B", "enterpriseValue": "12"}',),
        ('{"enterpriseValue": 1.5e3}',),
        ("{}",),
        ('{"shortName": ',),
        ("[1, 2]",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "p string")
    v = C.json_object("p")
    out = df.select(
        C.json_string_field(v, "shortName"), C.json_integer_field(v, "enterpriseValue"), C.json_string_field(v, "city"), C.is_json_object(v)
    ).collect()
    assert [tuple(r) for r in out] == [
        ("Aé", 12, None, True),
        ("B", None, None, True),
        (None, None, None, True),
        (None, None, None, True),
        (None, None, None, False),
        (None, None, None, False),
        (None, None, None, False),
    ]


def test_blank_to_null_keeps_spaces(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("a",)], "s string")
    assert [r[0] for r in df.select(C.blank_to_null("s")).collect()] == [None, " ", None, "a"]
