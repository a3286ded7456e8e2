import datetime as dt

from pyspark.sql import functions as F

from repopulse.functions import (age_seconds, batch_end, is_recent, parse_pushed_at, round1,
                                 route_language, tokenize)
from repopulse.functions.text import clean_description


def test_round1_matches_python_on_exact_doubles(spark):
    values = [0.15, 0.25, 0.35, 0.05, 2.675, 1234.55, -0.05, 0.0, 7.0, 1 / 3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round1("x")).collect()]
    assert got == [round(v, 1) for v in values]


def test_round1_on_many_ratios(spark):
    pairs = [(s, n) for n in range(1, 60) for s in range(0, 400, 7)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(round1(F.col("s") / F.col("n"))).collect()]
    assert got == [round(s / n, 1) for s, n in pairs]


def test_tokenize_deletes_rather_than_replaces(spark):
    rows = [("A real-time C++ API, v2.0",), ("API api",), ("café 数据",), ("123",), ("a\tb",),
            (None,), ("",), ("  lead  and trail  ",), ("emoji 🙂 ok",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(tokenize("d")).collect()]
    assert got == [["A", "realtime", "C", "API", "v"], ["API", "api"], ["caf"], [], ["ab"], None, [],
                   ["lead", "and", "trail"], ["emoji", "ok"]]
    cleaned = [r[0] for r in df.select(clean_description("d")).collect()]
    assert cleaned[0] == "A realtime C API v"


def test_batches_ages_and_recency(spark):
    t = dt.datetime
    rows = [(t(2022, 4, 1, 0, 0, 15), t(2022, 4, 1, 0, 0, 0)),   # age exactly 60 s at 00:01:00
            (t(2022, 4, 1, 0, 0, 15), t(2022, 3, 31, 23, 59, 59)),  # 61 s
            (t(2022, 4, 1, 0, 1, 15), t(2022, 4, 1, 0, 2, 30)),   # a push after the batch end
            (t(2022, 4, 1, 0, 1, 0), None)]                        # on the minute; unknown push
    df = spark.createDataFrame(rows, "obs timestamp, pushed timestamp")
    out = df.select(batch_end("obs").alias("b"), age_seconds("pushed", batch_end("obs")).alias("a"),
                    is_recent("pushed", batch_end("obs")).alias("r")).collect()
    assert [r.b for r in out] == [t(2022, 4, 1, 0, 1), t(2022, 4, 1, 0, 1), t(2022, 4, 1, 0, 2), t(2022, 4, 1, 0, 2)]
    assert [r.a for r in out] == [60, 61, -30, None]
    assert [r.r for r in out] == [True, False, True, False]


def test_parse_pushed_at_accepts_z_and_offsets(spark):
    rows = [("2026-03-02T00:22:32Z",), ("2026-03-02T00:22:32.000+00:00",), ("2026-03-02T02:22:32+02:00",),
            ("garbage",), (None,), ("2026-03-02 00:22:32",)]
    got = [r[0] for r in spark.createDataFrame(rows, "p string").select(parse_pushed_at("p")).collect()]
    want = dt.datetime(2026, 3, 2, 0, 22, 32)
    assert got == [want, want, want, None, None, None]


def test_route_language_is_exact_and_catch_all(spark):
    rows = [("Python",), ("Java",), ("Go",), ("python",), ("Ruby",), ("JavaScript",)]
    got = [r[0] for r in spark.createDataFrame(rows, "l string").select(route_language("l")).collect()]
    assert got == ["Python", "Java", "Go", "Go", "Go", "Go"]
