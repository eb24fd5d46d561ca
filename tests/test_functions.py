"""Column functions against Python's own parsing, on generated odd inputs."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationseries.functions.time import hour_bucket, parse_iso_instant, utc_day
from stationseries.functions.values import float_cell, float_text

PIECES = ["0", "1", "7", "12", "_", ".", "e", "E", "+", "-", " ", "\t", "\n", "nan", "NaN", "inf", "Infinity", "d", "x", ",", "1_000"]
texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join)


def python_float(text):
    try:
        return float(text.strip())
    except ValueError:
        return None


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=40, max_size=40))
def test_float_text_agrees_with_python_float(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["f"] for r in df.select("i", float_text("v").alias("f")).collect()}
    for i, v in enumerate(values):
        want = python_float(v)
        g = got[i]
        if want is None:
            assert g is None, (v, g)
        elif math.isnan(want):
            assert g is not None and math.isnan(g), (v, g)
        else:
            assert g == want, (v, g, want)


def test_float_cell_follows_the_json_type(spark):
    cells = ["NaN", "Infinity", "-Infinity", "true", "false", "5", "1.5e3", '"5"', '" nan "', '"true"', '"\\"NaN\\""', "null", "[1]", '{"a":1}']
    want = ["nan", math.inf, -math.inf, 1.0, 0.0, 5.0, 1500.0, 5.0, "nan", None, None, None, None, None]
    df = spark.createDataFrame([(f'{{"v": [{", ".join(cells)}]}}',)], "body string")
    read = F.from_json("body", "v array<variant>", {"allowNonNumericNumbers": "true"})["v"]
    got = df.select(F.transform(read, float_cell).alias("f")).first()["f"]
    assert ["nan" if g is not None and math.isnan(g) else g for g in got] == want


def test_time_buckets_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2025-02-17T23:45:10+01:00",), ("2025-02-17T00:50:00",), ("soon",)], "t string")
        rows = df.select(
            parse_iso_instant("t").alias("ts"),
            hour_bucket(parse_iso_instant("t")).alias("h"),
            utc_day(parse_iso_instant("t")).alias("d"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = dt.timezone.utc
    assert rows[0]["ts"].astimezone(utc) == dt.datetime(2025, 2, 17, 22, 45, 10, tzinfo=utc)
    assert rows[0]["h"].astimezone(utc) == dt.datetime(2025, 2, 17, 22, 0, tzinfo=utc)
    assert rows[0]["d"] == dt.date(2025, 2, 17)
    assert rows[1]["ts"].astimezone(utc) == dt.datetime(2025, 2, 17, 0, 50, tzinfo=utc)
    assert rows[2]["ts"] is None and rows[2]["h"] is None
