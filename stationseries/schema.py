"""Table schemas shared by every module.

All instants are ``TimestampType`` (UTC instants).  Every measure is a
64-bit ``DoubleType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight ten-minute measures, in the order the API documents and the
# stored tables list them: wind direction, mean wind speed, maximum gust,
# sea-level pressure, 6-hour minimum at 10 cm, air temperature, its minimum
# and its maximum.
PARAMS: tuple[str, ...] = (
    "dd_10",
    "ff_10m_10",
    "fx_10m_10",
    "p_nap_msl_10",
    "tn_10cm_past_6h_10",
    "t_dryb_10",
    "tn_dryb_10",
    "tx_dryb_10",
)

# Key of the station identifier inside a response document.
IDENTIFIER_KEY = "inspiregloss:Identifier"


def _measures(params=PARAMS) -> list[T.StructField]:
    return [T.StructField(p, T.DoubleType()) for p in params]


API_RESPONSES = T.StructType(
    [
        T.StructField("doc_seq", T.LongType()),
        T.StructField("knmi_id", T.StringType()),
        T.StructField("request_datetime", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STATION_LOCATIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("knmi_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
    ]
)

TEN_MINUTE_READINGS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("location_id", T.LongType()),
        *_measures(),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

HOURLY_ROLLUP = T.StructType(
    [
        T.StructField("hour_bucket", T.TimestampType()),
        T.StructField("location_id", T.LongType()),
        *_measures(),
        T.StructField("n_readings", T.LongType()),
    ]
)

SCRAPE_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("knmi_id", T.StringType()),
        T.StructField("start_datetime", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("doc_seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rejected_at", T.TimestampType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "api_responses": API_RESPONSES,
    "station_locations": STATION_LOCATIONS,
    "ten_minute_readings": TEN_MINUTE_READINGS,
    "hourly_rollup": HOURLY_ROLLUP,
    "scrape_targets": SCRAPE_TARGETS,
}

READING_KEY = ("location_id", "timestamp")
READING_COLUMNS: list[str] = [f.name for f in TEN_MINUTE_READINGS.fields]
HOURLY_COLUMNS: list[str] = [f.name for f in HOURLY_ROLLUP.fields]
