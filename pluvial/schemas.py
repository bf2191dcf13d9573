"""Declared schemas of every table the package reads or writes.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

LOCATION_SELECTIONS = T.StructType([
    T.StructField("selection_id", T.LongType()),
    T.StructField("cities", T.StringType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("as_of", T.DateType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEATHER_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HOURLY_READINGS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("windspeed_10m", T.DoubleType()),
    T.StructField("relativehumidity_2m", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

WEATHER_DAILY = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("temp_max_c", T.DoubleType()),
    T.StructField("temp_min_c", T.DoubleType()),
    T.StructField("temp_mean_c", T.DoubleType()),
    T.StructField("total_precipitation_mm", T.DoubleType()),
    T.StructField("max_windspeed_kmh", T.DoubleType()),
    T.StructField("mean_humidity_pct", T.DoubleType()),
    T.StructField("feels_like_category", T.StringType()),
    T.StructField("is_rainy_day", T.BooleanType()),
    T.StructField("weather_marketing_score", T.DoubleType()),
    T.StructField("pipeline_run_date", T.DateType()),
])

WEATHER_DAILY_COLUMNS = [f.name for f in WEATHER_DAILY.fields]

# Columns of the daily table that must never hold NULL.
WEATHER_DAILY_REQUIRED = [
    "city", "date", "lat", "lon", "temp_mean_c", "total_precipitation_mm",
    "feels_like_category", "is_rainy_day", "weather_marketing_score",
    "pipeline_run_date",
]

CHANNEL_DAILY = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("spend", T.DecimalType(18, 2)),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CHANNEL_DAILY_COLUMNS = [f.name for f in CHANNEL_DAILY.fields]
CHANNEL_KEY = ["brand", "channel", "city", "date"]

CHANNEL_SYNCS = T.StructType([
    T.StructField("sync_id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("synced_at", T.TimestampType()),
    T.StructField("connected", T.BooleanType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error", T.StringType()),
])

# Hourly measures carried by a payload and by the hourly feed, in order.
MEASURES = ["temperature_2m", "precipitation", "windspeed_10m", "relativehumidity_2m"]

TABLES = {
    "locations": LOCATIONS,
    "location_selections": LOCATION_SELECTIONS,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather_replies": WEATHER_REPLIES,
    "hourly_readings": HOURLY_READINGS,
    "weather_daily": WEATHER_DAILY,
    "channel_daily": CHANNEL_DAILY,
    "channel_syncs": CHANNEL_SYNCS,
}
