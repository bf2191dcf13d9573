"""Hourly readings -> scored daily rows.

One transform serves every input path (decoded payloads, the hourly feed and
the streaming loads): roll readings up per key and local day, drop days with
no temperature, zero-fill the optional measures, then classify, flag and
score. Each step is a Column expression, so the whole chain runs in
whole-stage generated code after a single aggregation shuffle, and partial
aggregation collapses each partition's readings before that shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvial import schemas
from pluvial.functions.numeric import READING_LIMIT, exact_mean, exact_sum, round2
from pluvial.functions.weather import feels_like_category, is_rainy, marketing_score

DAILY_MEASURES = [
    "temp_max_c", "temp_min_c", "temp_mean_c", "total_precipitation_mm",
    "max_windspeed_kmh", "mean_humidity_pct",
]
# Optional daily measures that are stored as 0.0 when no reading had them.
FILLED_MEASURES = ["temp_max_c", "temp_min_c", "max_windspeed_kmh", "mean_humidity_pct"]


def local_day(time: Column) -> Column:
    """Local calendar day of a reading: the first ten characters of its time."""
    return F.try_to_date(F.substring(time, 1, 10), "yyyy-MM-dd")


def with_local_day(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("date", local_day(F.col("time")))


def clean_readings(hourly: DataFrame) -> DataFrame:
    """NaN and values beyond ``READING_LIMIT`` are no measurements: read them as missing."""
    return hourly.withColumns({m: F.when(F.abs(F.col(m)) < READING_LIMIT, F.col(m))
                               for m in schemas.MEASURES if m in hourly.columns})


def rollup_measures() -> list[Column]:
    """Aggregates of one day's readings, before any day is dropped or filled."""
    return [
        F.max("temperature_2m").alias("temp_max_c"),
        F.min("temperature_2m").alias("temp_min_c"),
        exact_mean(F.col("temperature_2m")).alias("temp_mean_c"),
        round2(F.coalesce(exact_sum(F.col("precipitation")), F.lit(0.0))).alias("total_precipitation_mm"),
        F.max("windspeed_10m").alias("max_windspeed_kmh"),
        exact_mean(F.col("relativehumidity_2m")).alias("mean_humidity_pct"),
    ]


def daily_rollup(hourly: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Per key and local day: temperature extremes and mean, rain, wind, humidity.

    ``hourly`` needs ``time`` and the four measures. Every row counts, repeats
    and revisions included; days without a temperature are kept (NULL mean).
    """
    return (with_local_day(clean_readings(hourly))
            .groupBy(*keys, "date")
            .agg(*rollup_measures()))


def drop_incomplete_days(daily: DataFrame) -> DataFrame:
    """Drop days that had readings but no temperature at all."""
    return daily.where(F.col("temp_mean_c").isNotNull())


def fill_missing(daily: DataFrame) -> DataFrame:
    """Missing temperature extremes, wind maximum and humidity mean become 0.0."""
    return daily.fillna(0.0, subset=FILLED_MEASURES)


def score_days(daily: DataFrame) -> DataFrame:
    """Add category, rain flag and score from the rounded, filled measures."""
    return (daily
            .withColumn("feels_like_category", feels_like_category(F.col("temp_mean_c")))
            .withColumn("is_rainy_day", is_rainy(F.col("total_precipitation_mm")))
            .withColumn("weather_marketing_score",
                        marketing_score(F.col("temp_mean_c"), F.col("total_precipitation_mm"),
                                        F.col("max_windspeed_kmh"))))


def stamp_days(daily: DataFrame, locations: DataFrame, run_date: dt.date | Column) -> DataFrame:
    """Attach registry coordinates (dropping unregistered cities) and the run day.

    The join is on the exact city name. The registry is a small dimension;
    the planner broadcasts it when its statistics are under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    run = run_date if isinstance(run_date, Column) else F.lit(run_date)
    return (daily.join(locations.select("city", "lat", "lon"), "city", "inner")
            .withColumn("pipeline_run_date", run.cast("date")))


def scored_daily(hourly: DataFrame, locations: DataFrame, run_date: dt.date | Column,
                 keys: Sequence[str] = ("city",)) -> DataFrame:
    """The whole transform: hourly readings -> scored, stamped daily rows.

    Extra ``keys`` (for example ``payload_id``) are kept beside the 14 columns.
    Readings whose time gives no calendar day cannot form a daily row and
    are left out.
    """
    daily = daily_rollup(hourly, keys).where(F.col("date").isNotNull())
    daily = score_days(fill_missing(drop_incomplete_days(daily)))
    extra = [k for k in keys if k != "city"]
    return stamp_days(daily, locations, run_date).select(*schemas.WEATHER_DAILY_COLUMNS, *extra)


def to_daily_schema(daily: DataFrame) -> DataFrame:
    """Project the 14 daily columns in order with their declared types."""
    return daily.select([F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in schemas.WEATHER_DAILY.fields])


def require_filled(daily: DataFrame, columns: Sequence[str] = tuple(schemas.WEATHER_DAILY_REQUIRED)) -> DataFrame:
    """Fail the job at run time if a required column holds NULL.

    The check is part of the projection, so it costs no extra pass.
    """
    checked = []
    for name in daily.columns:
        col = F.col(name)
        if name in columns:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"required column {name} is NULL"))).otherwise(col)
        checked.append(col.alias(name))
    return daily.select(checked)


def latest_readings(hourly: DataFrame) -> DataFrame:
    """Per city and hour, the reading that landed last.

    Ties on ``fetched_at`` between different readings go to the greatest
    temperature, then precipitation, wind and humidity, NULL lowest. The
    ``row_number() == 1`` filter lets Spark keep only the best row per key
    inside each map task before the shuffle.
    """
    order = [F.col("fetched_at").desc()] + [F.col(m).desc_nulls_last() for m in schemas.MEASURES]
    w = Window.partitionBy("city", "time").orderBy(*order)
    return (hourly.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))
