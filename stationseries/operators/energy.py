"""Wind energy at the stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.functions.time import hour_bucket
from stationseries.functions.values import finite
from stationseries.operators.rollup import clustered_distinct

#: Specific gas constant of dry air in J/(kg K), and 0 degrees Celsius in kelvin.
DRY_AIR, FREEZING = 287.05, 273.15


def wind_power_density(readings: DataFrame) -> DataFrame:
    """Hourly means of air density (kg/m3) and wind power (W/m2) per station.

    Power is taken reading by reading, as it grows with the cube of the
    speed: an hour of gusts gives more than its mean speed suggests.
    Readings without a possible speed, pressure and temperature are left out.
    """
    speed, pressure, temperature = F.col("ff_10m_10"), F.col("p_nap_msl_10"), F.col("t_dryb_10")
    possible = finite(speed) & finite(pressure) & finite(temperature) & (speed >= 0) & (pressure > 0) & (temperature > -FREEZING)
    density = 100 * pressure / (DRY_AIR * (temperature + FREEZING))
    used = clustered_distinct(readings.where(possible).withColumn("hour_bucket", hour_bucket("timestamp")), ["location_id", "hour_bucket"])
    return used.groupBy("hour_bucket", "location_id").agg(
        F.avg(density).alias("air_density"),
        F.avg(0.5 * density * speed * speed * speed).alias("power_density"),
        F.count(F.lit(1)).alias("n_readings"),
    )
