"""Hand-built documents and readings covering the edge cases of each rule.

All station ids, coordinates, times and values here are made up for the test.
"""

import copy
import datetime as dt
import json
import math

import pytest

from stationseries import schema as S
from stationseries.jobs import oracle, readings
from stationseries.operators import rollup
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

UTC = dt.timezone.utc

# A made-up response for one station and one day, three ten-minute points.
BASE = {
    "inspiregloss:Identifier": "06260",
    "domain": {"axes": {
        "x": {"values": [5.18]},
        "y": {"values": [52.1]},
        "t": {"values": ["2025-02-17T00:00:00Z", "2025-02-17T00:50:00Z", "2025-02-17T01:00:00Z"]},
    }},
    "ranges": {
        "dd_10": {"values": [350, 10, 90]},
        "ff_10m_10": {"values": [2.0, 3.0, 4.0]},
        "fx_10m_10": {"values": [4.0, 6.0, 7.0]},
        "p_nap_msl_10": {"values": [1020.0, 1021.0, 1022.0]},
        "tn_10cm_past_6h_10": {"values": [-5.0, -6.0, -6.0]},
        "t_dryb_10": {"values": [-1.0, -2.0, -3.0]},
        "tn_dryb_10": {"values": [-1.5, -2.5, -3.5]},
        "tx_dryb_10": {"values": [-0.5, -1.5, -2.5]},
        "unused": {"values": ["ignored"]},
    },
}


def variant(change):
    doc = copy.deepcopy(BASE)
    change(doc)
    return json.dumps(doc, allow_nan=True)


def _set(path, value):
    def change(doc):
        d = doc
        for k in path[:-1]:
            d = d[k]
        d[path[-1]] = value
    return change


def _drop(path):
    def change(doc):
        d = doc
        for k in path[:-1]:
            d = d[k]
        del d[path[-1]]
    return change


GOOD = json.dumps(BASE)
CASES = [
    # (doc_seq, status, body, expected reason)
    (1, 200, GOOD, None),
    (2, 503, None, "http_status"),
    (3, 301, GOOD, "http_status"),
    (4, 200, GOOD[:-20], "malformed_json"),
    (5, 200, GOOD.replace('"', "'"), "malformed_json"),
    (6, 200, GOOD + " trailing", "malformed_json"),
    (7, 200, "", "malformed_json"),
    (8, 200, "[1, 2]", "malformed_json"),
    (9, 200, variant(_drop(["ranges", "fx_10m_10"])), "missing_field"),
    (10, 200, variant(_drop(["domain", "axes", "t"])), "missing_field"),
    (11, 200, variant(_set(["ranges", "dd_10", "values"], "not an array")), "missing_field"),
    (12, 200, variant(lambda d: (d["ranges"]["dd_10"]["values"].pop(), d["ranges"]["t_dryb_10"]["values"].append(1.0))), "length_mismatch"),
    (13, 200, variant(_set(["ranges", "unused"], 5)), None),
    (14, 200, variant(lambda d: [v.update(values=[]) for v in [d["domain"]["axes"]["t"], *[d["ranges"][p] for p in S.PARAMS]]]), None),
    (15, 200, variant(_set(["ranges", "ff_10m_10", "values"], [2.0, "n/a", 4.0])), "bad_value"),
    (16, 200, variant(_set(["ranges", "ff_10m_10", "values"], [1, "1e3", " 1.5 "])), None),
    (17, 200, variant(_set(["ranges", "ff_10m_10", "values"], ["nan", "inf", float("nan")])), None),
    (18, 200, variant(_set(["ranges", "ff_10m_10", "values"], [True, "1_000", 2.5])), None),
    (19, 200, variant(_set(["ranges", "ff_10m_10", "values"], ["1.5d", 2.0, 3.0])), "bad_value"),
    (20, 200, variant(_set(["ranges", "ff_10m_10", "values"], ["0x1p3", 2.0, 3.0])), "bad_value"),
    (21, 200, variant(_set(["ranges", "ff_10m_10", "values"], ["", "1,5", None])), "bad_value"),
    (22, 200, variant(_set(["ranges", "ff_10m_10", "values"], [[1], 2.0, 3.0])), "bad_value"),
    (23, 200, variant(_set(["domain", "axes", "t", "values"], ["soon", "2025-02-17T00:50:00Z", "2025-02-17T01:00:00Z"])), "bad_timestamp"),
    (24, 200, variant(_set(["domain", "axes", "t", "values"], ["T01:00", "2025-02-17T00:50:00Z", "2025-02-17T01:00:00Z"])), "bad_timestamp"),
    (25, 200, variant(_set(["domain", "axes", "t", "values"], [None, "2025-02-17T00:50:00Z", "2025-02-17T01:00:00Z"])), "bad_timestamp"),
    (26, 200, variant(_set(["domain", "axes", "x", "values"], [])), "bad_location"),
    (27, 200, variant(_set(["domain", "axes", "x", "values"], ["5.18"])), "bad_location"),
    (28, 200, variant(_drop(["inspiregloss:Identifier"])), "missing_identifier"),
    (29, 200, variant(_set(["inspiregloss:Identifier"], 6260)), "missing_identifier"),
    (30, 200, variant(lambda d: d["ranges"]["dd_10"]["values"].pop()), "length_mismatch"),
    (31, 200, json.dumps(BASE, indent=2), None),
]
# A second day at another made-up station, with an offset time and a second x value.
SECOND = variant(lambda d: (
    d["domain"]["axes"]["x"].update(values=[5.1800001, 9.0]),
    d["domain"]["axes"]["t"].update(values=["2025-02-17T01:00:00+01:00", "2025-02-17T00:50:00Z", "2025-02-17T01:03:00Z"]),
))
CASES.append((32, 200, SECOND, None))
CASES.append((33, 200, variant(_set(["domain", "axes", "x", "values"], [5.18, "s"])), None))
CASES.append((34, 200, GOOD + ' {"another": "object"}', "malformed_json"))
CASES.append((35, 200, GOOD + "}", "malformed_json"))
CASES += [
    (37, 200, GOOD + ",{}", "malformed_json"),
    (38, 200, GOOD + "],[{}", "malformed_json"),
    (39, 200, variant(_set(["domain", "axes", "x", "values"], ["NaN"])), "bad_location"),
    (40, 200, variant(_set(["ranges", "ff_10m_10", "values"], ["true", 2.0, 3.0])), "bad_value"),
    # A nested field of the identifier's name, before the real one, decides nothing.
    (41, 200, json.dumps({"note": {"inspiregloss:Identifier": 5}, **BASE}), None),
    (42, 200, json.dumps({"note": {"inspiregloss:Identifier": "5"}, **BASE, "inspiregloss:Identifier": 6260}), "missing_identifier"),
]
CASES.append((36, 200, variant(_set(["inspiregloss:Identifier"], "06260 } { [")), None))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    fetched = dt.datetime(2025, 2, 18, 6, 0, tzinfo=UTC)
    rows = [(seq, "06260", "2025-02-17T00:00:00Z/2025-02-18T00:00:00Z", st, fetched, body) for seq, st, body, _ in CASES]
    rows.append(rows[0])  # a re-landed copy of document 1
    spark.createDataFrame(rows, S.API_RESPONSES).coalesce(1).write.parquet(str(root / "api_responses.parquet"))
    stations = [(7, "06260", None, 4.0, 51.0)]
    spark.createDataFrame(stations, S.STATION_LOCATIONS).coalesce(1).write.parquet(str(root / "station_locations.parquet"))
    spark.createDataFrame([], S.TEN_MINUTE_READINGS).coalesce(1).write.parquet(str(root / "ten_minute_readings.parquet"))
    spark.createDataFrame([], S.HOURLY_ROLLUP).coalesce(1).write.parquet(str(root / "hourly_rollup.parquet"))
    spark.createDataFrame([], S.SCRAPE_TARGETS).coalesce(1).write.parquet(str(root / "scrape_targets.parquet"))
    return str(root)


def test_policy_window_clamps_month_end():
    start, end = rollup.policy_window("2025-03-31T06:20:00Z")
    assert start == dt.datetime(2025, 2, 28, 6, 20, tzinfo=UTC)
    assert end == dt.datetime(2025, 3, 30, 18, 20, tzinfo=UTC)


def test_neighbour_outlier_found(spark, tmp_path):
    root = tmp_path / "tables"
    # Five made-up stations a few km apart; station 5 reports 10 degrees more.
    stations = [(i, f"0{i}", None, 5.0 + 0.02 * i, 52.0) for i in range(1, 6)]
    spark.createDataFrame(stations, S.STATION_LOCATIONS).write.parquet(str(root / "station_locations.parquet"))
    t0 = dt.datetime(2024, 10, 1, 12, 0, tzinfo=UTC)
    rows = []
    for i in range(1, 6):
        for k in range(6):
            temp = 12.0 + 0.1 * i + (10.0 if i == 5 else 0.0)
            rows.append((t0 + dt.timedelta(minutes=10 * k), i, 0.0, 1.0, 2.0, 1000.0, 10.0, temp, temp - 1, temp + 1, t0))
    rows.append(rows[0])  # an exact copy
    spark.createDataFrame(rows, S.TEN_MINUTE_READINGS).write.parquet(str(root / "ten_minute_readings.parquet"))
    got = readings.neighbor_outliers(spark, str(root))
    assert [(r["location_id"], r["n_neighbours"]) for r in got.collect()] == [(5, 4)]
    expected = duck(str(root), oracle.sql_text("neighbor_outliers"))
    assert_same_rows(rows_of_spark(got), rows_of_duck(expected, got.columns))


def _buckets(st):
    return {r["hour_bucket"].astimezone(UTC).hour: r for r in st.hourly(8).collect()}
