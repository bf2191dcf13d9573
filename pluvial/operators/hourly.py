"""Checks over the landed hourly feed.

The feed repeats rows, revises readings, lands rows late, skips hours and
carries cities the registry does not know. These reports expose each of
those so the daily table can be trusted: coverage per city-day, days with no
temperature, revised hours, late landings, missing days and unregistered
cities. All of them aggregate first (with partial aggregation before the
shuffle) and join the small results, so a city holding a large share of the
readings never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvial import schemas
from pluvial.functions import duckdb_sql as q
from pluvial.functions.numeric import READING_LIMIT, exact_sum, round2
from pluvial.operators.daily import clean_readings, local_day, with_local_day

# Local readings are Asia/Kolkata wall-clock times, a fixed UTC+05:30 offset.
LOCAL_UTC_OFFSET = "+05:30"
LATE_AFTER_HOURS = 24.0


def broken_readings(hourly: DataFrame) -> DataFrame:
    """Readings that daily rows can't use: a time without a calendar day, or a value that is no measurement.

    ``broken`` lists the columns at fault.
    """
    faults = [F.when(local_day(F.col("time")).isNull(), F.lit("time"))]
    faults += [F.when(~(F.abs(F.col(m)) < READING_LIMIT), F.lit(m)) for m in schemas.MEASURES]
    return (hourly.withColumn("broken", F.array_compact(F.array(*faults))).where(F.size("broken") > 0)
            .select("city", "time", *schemas.MEASURES, "fetched_at", "broken"))


def incomplete_days(hourly: DataFrame) -> DataFrame:
    """City-days with readings but no temperature: what the daily table drops."""
    return (with_local_day(clean_readings(hourly))
            .groupBy("city", "date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("precipitation").alias("rain_readings"),
                 round2(F.coalesce(exact_sum(F.col("precipitation")), F.lit(0.0))).alias("total_precipitation_mm"),
                 F.count("temperature_2m").alias("_temps"))
            .where(F.col("_temps") == 0)
            .drop("_temps"))


def unregistered_cities(hourly: DataFrame, locations: DataFrame) -> DataFrame:
    """Feed cities missing from the registry, with their reading count and time span.

    Aggregated per city first, then anti-joined to the registry on the exact name.
    """
    per_city = hourly.groupBy("city").agg(F.count(F.lit(1)).alias("readings"),
                                          F.min("time").alias("first_time"),
                                          F.max("time").alias("last_time"))
    return per_city.join(locations.select("city"), "city", "left_anti")


def hourly_revisions(hourly: DataFrame) -> DataFrame:
    """City-hours whose reading landed again with different values.

    ``versions`` counts distinct measure combinations (NULL equal to NULL).
    The first aggregation collapses repeated landings of the same values
    inside each task before the shuffle, so an hour landed many times never
    travels whole; the second counts the distinct versions per hour.
    """
    versions = (hourly.groupBy("city", "time", *schemas.MEASURES)
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min("fetched_at").alias("_first"),
                     F.max("fetched_at").alias("_last")))
    return (versions.groupBy("city", "time")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum("_n").alias("landings"),
                 (F.max("temperature_2m") - F.min("temperature_2m")).alias("temp_spread"),
                 F.min("_first").alias("first_fetched_at"),
                 F.max("_last").alias("last_fetched_at"))
            .where(F.col("versions") > 1)
            .select("city", "time", F.col("versions").cast("bigint"), F.col("landings").cast("bigint"),
                    "temp_spread", "first_fetched_at", "last_fetched_at"))


def reading_instant(time: Column) -> Column:
    """UTC instant of a local ``yyyy-MM-ddTHH:mm`` reading time (NULL if malformed)."""
    return F.try_to_timestamp(F.concat(time, F.lit(":00" + LOCAL_UTC_OFFSET)),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def delay_hours(time: Column, fetched_at: Column) -> Column:
    """Hours between a reading's hour and its landing (negative for forecasts)."""
    return (F.unix_micros(fetched_at) - F.unix_micros(reading_instant(time))) / F.lit(3.6e9)


def late_readings(hourly: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per city: readings that landed more than a day after their hour, and the worst delay."""
    delay = delay_hours(F.col("time"), F.col("fetched_at"))
    return (hourly.withColumn("_delay", delay)
            .where(F.col("_delay") > late_after_hours)
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("late_readings"), F.max("_delay").alias("max_delay_hours")))


def missing_city_days(hourly: DataFrame, locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Registry city-days from each city's first reading to ``as_of`` with no reading.

    Distinct reading days come from a partial aggregation; the calendar per
    city is generated with ``sequence`` and the gaps found by an anti join.
    """
    days = (hourly.select("city", local_day(F.col("time")).alias("date"))
            .where(F.col("date").isNotNull())
            .join(locations.select("city"), "city", "left_semi")
            .distinct())
    first = days.groupBy("city").agg(F.min("date").alias("_first")).where(F.col("_first") <= F.lit(as_of))
    calendar = first.select("city", F.explode(F.sequence(F.col("_first"), F.lit(as_of))).alias("date"))
    return calendar.join(days, ["city", "date"], "left_anti")


def city_day_coverage(hourly: DataFrame) -> DataFrame:
    """Per city and local day: readings, distinct hours and temperature readings."""
    return (with_local_day(hourly)
            .groupBy("city", "date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("time").alias("distinct_hours"),
                 F.count("temperature_2m").alias("temp_readings")))


def approx_distinct_hours(hourly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city: exact reading count and a HyperLogLog++ estimate of distinct hours."""
    return (hourly.groupBy("city")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("time", rsd).cast("bigint").alias("distinct_hours_approx")))


DAILY_ROLLUP_SQL = q.daily_select("hourly_readings")

INCOMPLETE_DAYS_SQL = f"""
select city, cast(substr(time, 1, 10) as date) as date, count(*) as readings,
       count(precipitation) as rain_readings,
       {q.exact_sum0('precipitation')} as total_precipitation_mm
from hourly_readings group by all having count(temperature_2m) = 0
"""

UNREGISTERED_CITIES_SQL = """
select city, count(*) as readings, min(time) as first_time, max(time) as last_time
from hourly_readings where city not in (select city from locations) group by city
"""

HOURLY_REVISIONS_SQL = """
select city, time, count(distinct (temperature_2m, precipitation, windspeed_10m, relativehumidity_2m)) as versions,
       count(*) as landings, max(temperature_2m) - min(temperature_2m) as temp_spread,
       min(fetched_at) as first_fetched_at, max(fetched_at) as last_fetched_at
from hourly_readings group by city, time
having count(distinct (temperature_2m, precipitation, windspeed_10m, relativehumidity_2m)) > 1
"""

LATE_READINGS_SQL = """
select city, count(*) as late_readings, max(d) as max_delay_hours from (
  select city, (epoch_us(fetched_at) - epoch_us(strptime(time || ':00+05:30', '%Y-%m-%dT%H:%M:%S%z'))) / 3.6e9 as d
  from hourly_readings) where d > 24 group by city
"""

MISSING_CITY_DAYS_SQL = """
with days as (select distinct city, cast(substr(time, 1, 10) as date) as date from hourly_readings
              where city in (select city from locations)),
first as (select city, min(date) as f from days group by city having min(date) <= date '{as_of}'),
cal as (select city, cast(unnest(generate_series(f, date '{as_of}', interval 1 day)) as date) as date from first)
select city, date from cal except select city, date from days
"""

CITY_DAY_COVERAGE_SQL = """
select city, cast(substr(time, 1, 10) as date) as date, count(*) as readings,
       count(distinct time) as distinct_hours, count(temperature_2m) as temp_readings
from hourly_readings group by all
"""

WEATHER_DAILY_FROM_HOURLY_SQL = q.scored_select(q.daily_select("hourly_readings"), "{as_of}")

HOURLY_DAILY_LOAD_SQL = q.scored_select(q.daily_select("""(
    select * from (select *, row_number() over (partition by city, time order by fetched_at desc,
        temperature_2m desc nulls last, precipitation desc nulls last, windspeed_10m desc nulls last,
        relativehumidity_2m desc nulls last) as r from hourly_readings) where r = 1)"""), "{as_of}")
