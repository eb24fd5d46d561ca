"""Queries over the stored ten-minute readings and hourly rollup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationseries.functions.values import finite, usable
from stationseries.operators import energy, forecast, models, quality, rollup, series, spatial, stats
from stationseries.plans.store import as_instant
from stationseries.schema import PARAMS, READING_COLUMNS
from stationseries.sources import tables


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.ten_minute_readings(spark, tables_dir)


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain daily means of all eight measures per station and UTC day, from distinct readings."""
    out = stats.daily_means(_readings(spark, tables_dir))
    return out.select("location_id", "day", *PARAMS, "n_readings")


def daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minimum and maximum temperature and the strongest gust with its earliest time, per station."""
    return stats.daily_extremes(_readings(spark, tables_dir))


def hourly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly extremes of temperature, gust and pressure per station, null and NaN ignored."""
    return stats.hourly_extremes(_readings(spark, tables_dir))


def hourly_wind_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly vector-mean wind (direction averaged correctly across north) next to the plain mean speed."""
    return stats.hourly_wind_vector(_readings(spark, tables_dir))


def frost_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frost readings, frost hours and ground-frost readings per station and UTC day."""
    return stats.frost(_readings(spark, tables_dir))


def degree_days(spark: SparkSession, tables_dir: str, base: float = 18.0) -> DataFrame:
    """Heating degree days per station and UTC day from the mean air temperature."""
    return stats.degree_days(_readings(spark, tables_dir), base)


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each station's readings per direction sector and speed class."""
    return stats.wind_rose(_readings(spark, tables_dir))


def range_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that break named plausibility rules (ranges, gust below mean, temperature order, NaN)."""
    return stats.range_flags(_readings(spark, tables_dir))


def network_hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means over all stations per UTC hour, with the stations and readings behind them."""
    out = stats.network_hourly(_readings(spark, tables_dir))
    return out.select("hour_bucket", *PARAMS, "n_stations", "n_readings")


def latest_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's most recent stored reading."""
    out = stats.latest_per_station(tables.ten_minute_readings(spark, tables_dir), READING_COLUMNS)
    return out.select("location_id", "timestamp", *PARAMS, "inserted_at")


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per station: identity, position and extent of its stored readings."""
    return stats.station_summary(tables.station_locations(spark, tables_dir), _readings(spark, tables_dir))


def hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means on a gap-free hourly grid per station, empty hours included."""
    from stationseries.operators.grid import hourly_grid as grid

    return grid(_readings(spark, tables_dir))


def station_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day, on-grid readings present and missing, and off-grid readings."""
    return series.completeness(_readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of missing ten-minute slots between two stored readings of a station."""
    return series.reading_gaps(_readings(spark, tables_dir))


def gap_interpolation(spark: SparkSession, tables_dir: str, max_gap: int = 3) -> DataFrame:
    """Linearly interpolated rows for gaps of at most ``max_gap`` slots; wind direction the short way round."""
    return series.gap_interpolation(_readings(spark, tables_dir), max_gap)


def rolling_wind_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing one-hour mean wind speed and peak gust at every stored reading."""
    return series.rolling_wind(_readings(spark, tables_dir))


def pressure_tendency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-hour pressure change at every reading against the same station exactly three hours earlier."""
    return series.pressure_tendency(_readings(spark, tables_dir))


def gust_episodes(spark: SparkSession, tables_dir: str, threshold: float = 15.0) -> DataFrame:
    """Maximal runs of consecutive ten-minute readings with gusts of at least ``threshold`` m/s."""
    return series.gust_episodes(_readings(spark, tables_dir), threshold)


def top_gusts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` strongest gusts per station, ties to the earlier reading."""
    return series.top_gusts(_readings(spark, tables_dir), k)


def approx_wind_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of wind speed per station-day, exact counts."""
    return models.wind_quantiles(_readings(spark, tables_dir))


def sample_readings_per_station(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of distinct readings (``fraction``, ``seed``)."""
    return models.sample_per_station(_readings(spark, tables_dir), fraction, seed)


def sigma_clip_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust daily mean temperature per station by repeated three-sigma clipping."""
    return models.sigma_clip_days(_readings(spark, tables_dir))


def gust_factor_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line from mean wind speed to maximum gust per station, with its r2."""
    return models.gust_factor_fit(_readings(spark, tables_dir))


def temperature_normals_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from the station's normal for that UTC hour of day."""
    return models.temperature_anomalies(_readings(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and repeated keys of the station and readings tables, one row per check."""
    return quality.key_violations(tables.station_locations(spark, tables_dir), _readings(spark, tables_dir))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and rollup rows whose station id the station table does not know."""
    return quality.foreign_key_check(
        _readings(spark, tables_dir), tables.hourly_rollup(spark, tables_dir), tables.station_locations(spark, tables_dir)
    )


def day_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, stations and load-time extremes per UTC day of stored readings."""
    return quality.day_partition_stats(_readings(spark, tables_dir))


def rollup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets where the stored rollup disagrees with the current readings: missing, orphan, count or value."""
    current = rollup.hourly_averages(_readings(spark, tables_dir))
    return quality.rollup_drift(tables.hourly_rollup(spark, tables_dir), current)


def neighbor_outliers(spark: SparkSession, tables_dir: str, radius_km: float = 25.0, limit: float = 5.0) -> DataFrame:
    """Hourly station temperatures far from the median of stations within ``radius_km``."""
    stations = tables.station_locations(spark, tables_dir)
    hourly = rollup.hourly_averages(_readings(spark, tables_dir))
    ids = stations.select(F.col("id").alias("location_id"))
    t = hourly.join(ids, "location_id", "left_semi").where(usable("t_dryb_10"))
    t = t.select("hour_bucket", "location_id", F.col("t_dryb_10").alias("value"))
    return spatial.neighbour_outliers(t, stations, radius_km, limit)


def nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's nearest other station by great-circle distance."""
    s = tables.station_locations(spark, tables_dir)
    pts = s.select("id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    return spatial.nearest_station(pts)


def station_proximity_components(spark: SparkSession, tables_dir: str, radius_km: float = 10.0) -> DataFrame:
    """Clusters of stations linked by chains of distances of at most ``radius_km``."""
    return spatial.proximity_components(tables.station_locations(spark, tables_dir), radius_km)


def near_duplicate_coordinates(spark: SparkSession, tables_dir: str, eps: float = 0.002) -> DataFrame:
    """Pairs of stations whose coordinates differ by at most ``eps`` degrees but are not equal."""
    return spatial.near_duplicates(tables.station_locations(spark, tables_dir), eps)


def wind_speed_forecast(spark: SparkSession, tables_dir: str, horizon_hours: int = 24) -> DataFrame:
    """Next hours' mean wind speed per station, from readings and the stored rollup."""
    from stationseries.operators import forecast

    history = forecast.hourly_speed_history(_readings(spark, tables_dir), tables.hourly_rollup(spark, tables_dir))
    return forecast.wind_speed_forecast(history, horizon_hours)


def gap_imputation_model(spark: SparkSession, tables_dir: str, max_gap: int | None = None) -> DataFrame:
    """Values for missing ten-minute slots from station history and neighbours."""
    from stationseries.operators import forecast

    return forecast.impute_gaps(_readings(spark, tables_dir), tables.station_locations(spark, tables_dir), max_gap)


def wind_power_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly wind power per square metre and air density per station."""
    return energy.wind_power_density(tables.ten_minute_readings(spark, tables_dir))


def wind_forecast_backtest(spark: SparkSession, tables_dir: str, first_origin: str = "2024-10-25T00:00:00Z") -> DataFrame:
    """Day-ahead wind speed forecasts for past days, beside what came and the last value known."""
    hourly = rollup.hourly_averages(tables.ten_minute_readings(spark, tables_dir)).where(finite("ff_10m_10"))
    history = hourly.select("location_id", "hour_bucket", F.col("ff_10m_10").alias("speed"))
    return forecast.forecast_backtest(history, as_instant(first_origin))


def weather_at_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly wind, pressure and temperature at positions without readings, from the nearest stations."""
    readings, stations = tables.ten_minute_readings(spark, tables_dir), tables.station_locations(spark, tables_dir)
    measures = ["ff_10m_10", "p_nap_msl_10", "t_dryb_10"]
    hourly = rollup.hourly_averages(readings).where(reduce(Column.__and__, map(finite, measures)))
    sites = stations.join(readings.select(F.col("location_id").alias("id")).distinct(), "id", "left_anti")
    found = spatial.estimate_at(sites, stations, hourly.select("hour_bucket", "location_id", *measures), measures)
    return found.select("hour_bucket", "site_id", *measures, "n_stations", "nearest_km")
