"""Column expressions against plain-Python versions on random inputs."""

import math
import random

from stockyard.functions import columns as C

ALPHABET = ["a", "B", "/", "?", "&", "=", "#", ":", ".", "period=", "xperiod=", "http://", "https://", "android-app://", "%3D", " "]


def random_urls(n=400, seed=5):
    rng = random.Random(seed)
    urls = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]
    return urls + ["", None]


def host(u):
    for p in ("android-app://", "http://", "https://"):
        u = u.replace(p, "")
    return u.split("/", 1)[0].split("?", 1)[0]


def path(u):
    for p in ("http://", "https://"):
        u = u.replace(p, "")
    if "/" in u:
        rest = u[u.index("/") + 1 :]
    elif "?" in u:
        rest = u[u.index("?") :]
    else:
        rest = u
    return rest.split("?", 1)[0]


def parameter(u, name):
    marker = name + "="
    if marker not in u:
        return None
    value = u[u.index(marker) + len(marker) :].split("&", 1)[0]
    return value or None


def test_url_functions_match_python(spark):
    urls = random_urls()
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = df.select("url", C.url_host("url"), C.url_path("url"), C.url_parameter("url", "period")).collect()
    for r in rows:
        u = r[0]
        if u is None:
            assert (r[1], r[2], r[3]) == (None, None, None)
            continue
        assert (r[1], r[2], r[3]) == (host(u), path(u), parameter(u, "period")), u


def test_width_bucket_matches_python(spark):
    rng = random.Random(9)
    values = [rng.uniform(-2e11, 1.3e12) for _ in range(500)] + [k * 1e11 for k in range(-1, 12)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(C.width_bucket("v", 0, 1e12, 10)).collect()]
    for v, b in zip(values, got):
        expected = 0 if v < 0 else 11 if v >= 1e12 else math.floor(v / 1e11) + 1
        assert b == expected, v


def test_haversine_matches_python(spark):
    rng = random.Random(13)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(C.haversine_distance("a", "b", "c", "d")).collect()]
    for (a, b, c, d), mi in zip(pts, got):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        assert math.isclose(mi, 2 * 3961 * math.asin(math.sqrt(min(h, 1.0))), rel_tol=1e-9, abs_tol=1e-9)


def test_order_within_matches_struct_order(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    rng = random.Random(21)
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(600):
        if rng.random() < 0.5:
            ts = base + dt.timedelta(microseconds=rng.randint(0, 86_400_000_000 - 1))
        else:
            ts = base + dt.timedelta(seconds=rng.randint(0, 3))
        tie = rng.choice([rng.randint(-(2**63), 2**63 - 1), -(2**63), 2**63 - 1, rng.randint(0, 5), None])
        value = float((int(ts.timestamp() * 1e6) * 31 + (tie or 7)) % 1_000_003)
        rows.append((rng.choice(["a", "b", "c"]), ts, tie, value))
    df = spark.createDataFrame(rows, "g string, ts timestamp, tie long, v double").withColumn("d", F.date_trunc("day", "ts"))
    key = C.order_within("ts", "d", "tie")
    by_key = df.groupBy("g").agg(F.min_by("v", key).alias("lo"), F.max_by("v", key).alias("hi"))
    by_struct = df.groupBy("g").agg(F.min_by("v", F.struct("ts", "tie")).alias("lo"), F.max_by("v", F.struct("ts", "tie")).alias("hi"))
    assert sorted(map(tuple, by_key.collect())) == sorted(map(tuple, by_struct.collect()))
