"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pluvial import schemas
from pluvial.operators import channels
from pluvial.plans import loads
from pluvial.sources import payloads as P
from pluvial.sources.tables import read_daily_table, read_table
from pluvial.streaming import jobs as S
from tests.conftest import data_root
from tests.oracle import spark_rows

NOW = dt.datetime(2026, 5, 31, tzinfo=dt.timezone.utc)



def _paths():
    base = tempfile.mkdtemp(prefix="pluvial-stream-")
    return S.StreamPaths(f"{base}/ckpt", f"{base}/out", f"{base}/quarantine")


def _land_in_parts(df, order_col, parts):
    """Write ``df`` as ``parts`` files in landing order; returns (folder, list of part folders)."""
    base = tempfile.mkdtemp(prefix="pluvial-landed-")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    folders = []
    for i in range(1, parts + 1):
        folder = f"{base}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _stream_from(spark, folder, schema):
    return S.read_stream(spark, folder, schema, glob="*.parquet", files_per_batch=1)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_payload_stream_matches_batch(spark, odd_dir):
    pay = read_table(spark, odd_dir, "weather_payloads")
    paths = _paths()
    S.payload_stream_ingest(spark, S.read_stream(spark, odd_dir, schemas.WEATHER_PAYLOADS,
                                                 glob="weather_payloads.parquet"), paths)
    decoded = P.decode_payloads(pay)
    assert spark_rows(S.ingested_hourly(spark, paths)) == spark_rows(P.explode_hourly(decoded))
    assert spark_rows(S.quarantined(spark, paths)) == spark_rows(P.payload_rejects(pay))


def test_payload_stream_restart_matches_batch(spark, odd_dir):
    pay = read_table(spark, odd_dir, "weather_payloads")
    parts = _land_in_parts(pay, "fetched_at", 3)
    landing = tempfile.mkdtemp(prefix="pluvial-landing-")
    paths = _paths()
    # Copies of a payload may land in different files; the stream counts each id once.
    spark.read.parquet(parts[0]).unionByName(spark.read.parquet(parts[1]).limit(5)).write.mode("append").parquet(landing)
    S.payload_stream_ingest(spark, _stream_from(spark, landing, schemas.WEATHER_PAYLOADS), paths)
    for folder in parts[1:]:
        spark.read.parquet(folder).write.mode("append").parquet(landing)
    S.payload_stream_ingest(spark, _stream_from(spark, landing, schemas.WEATHER_PAYLOADS), paths)
    decoded = P.decode_payloads(pay)
    assert spark_rows(S.ingested_hourly(spark, paths)) == spark_rows(P.explode_hourly(decoded))
    assert spark_rows(S.quarantined(spark, paths)) == spark_rows(P.payload_rejects(pay))


def test_hourly_stream_restart_matches_batch(spark, odd_dir):
    hourly = read_table(spark, odd_dir, "hourly_readings")
    locs = read_table(spark, odd_dir, "locations")
    parts = _land_in_parts(hourly, "fetched_at", 4)
    landing = tempfile.mkdtemp(prefix="pluvial-landing-")
    paths = _paths()
    # First run sees the first two landings; the restart sees all four.
    for folder in parts[:2]:
        spark.read.parquet(folder).write.mode("append").parquet(landing)
    S.hourly_stream_daily(spark, _stream_from(spark, landing, schemas.HOURLY_READINGS), locs, paths)
    for folder in parts[2:]:
        spark.read.parquet(folder).write.mode("append").parquet(landing)
    S.hourly_stream_daily(spark, _stream_from(spark, landing, schemas.HOURLY_READINGS), locs, paths)
    got = S.streamed_daily(spark, paths).drop("pipeline_run_date")
    want = loads.hourly_daily_rows(hourly, locs, dt.date(2026, 5, 30)).drop("pipeline_run_date")
    assert spark_rows(got) == spark_rows(want)


def test_channel_totals_stream_restart_matches_batch(spark, odd_dir):
    facts = read_table(spark, odd_dir, "channel_daily")
    parts = _land_in_parts(facts, "loaded_at", 3)
    landing = tempfile.mkdtemp(prefix="pluvial-landing-")
    paths = _paths()
    spark.read.parquet(parts[0]).write.mode("append").parquet(landing)
    S.channel_stream_totals(spark, _stream_from(spark, landing, schemas.CHANNEL_DAILY), paths)
    for folder in parts[1:]:
        spark.read.parquet(folder).write.mode("append").parquet(landing)
    S.channel_stream_totals(spark, _stream_from(spark, landing, schemas.CHANNEL_DAILY), paths)
    want = (channels.current_facts(facts).groupBy("brand", "channel", "date")
            .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
                 F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")))
    assert spark_rows(S.streamed_totals(spark, paths)) == spark_rows(want)


def test_freshness_stream_out_of_order_matches_batch(spark, odd_dir):
    syncs = read_table(spark, odd_dir, "channel_syncs")
    # Land the newest reports first, so instants arrive out of order.
    parts = _land_in_parts(syncs, F.col("synced_at").desc(), 3)
    landing = tempfile.mkdtemp(prefix="pluvial-landing-")
    paths = _paths()
    for folder in parts:
        spark.read.parquet(folder).write.mode("append").parquet(landing)
        S.channel_stream_freshness(spark, _stream_from(spark, landing, schemas.CHANNEL_SYNCS), paths)
    pairs = syncs.select("brand", "channel").distinct()
    want = channels.freshness_rows(pairs, channels.latest_sync_state(syncs, NOW), NOW)
    assert spark_rows(S.streamed_freshness(spark, paths, NOW)) == spark_rows(want)


@pytest.mark.parametrize("job, name", [
    (S.payload_stream_ingest_job, "weather_payloads"), (S.hourly_stream_daily_job, "hourly_readings"),
    (S.channel_stream_totals_job, "channel_daily"), (S.channel_stream_freshness_job, "channel_syncs")])
def test_tables_stored_as_folders_stream_like_single_files(spark, sf0001, tmp_path, job, name):
    for table in {name, "locations"}:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    one, many = job(spark, sf0001), job(spark, str(tmp_path))
    assert many.count() == one.count() > 0
    columns = [c for c in one.columns if c != "pipeline_run_date"]
    assert one.select(columns).exceptAll(many.select(columns)).isEmpty()


def test_batches_read_one_version_of_each_date(spark):
    """Hand-made readings of two days, corrected again and again; the last correction takes a day away."""
    locations = spark.createDataFrame([("Pune", 18.5, 73.9)], schemas.LOCATIONS)
    landing, paths = tempfile.mkdtemp(prefix="pluvial-landing-"), _paths()
    read = []
    for batch, temperature in enumerate([20.0, 21.0, 22.0, 23.0, None]):
        seen = dt.datetime(2026, 5, 3, batch, tzinfo=dt.timezone.utc)
        days = ["2026-05-01", "2026-05-02"] if batch == 0 else ["2026-05-01"]
        rows = [("Pune", f"{day}T05:00", temperature, 0.0, 5.0, 50.0, seen) for day in days]
        spark.createDataFrame(rows, schemas.HOURLY_READINGS).coalesce(1).write.mode("append").parquet(landing)
        S.hourly_stream_daily(spark, _stream_from(spark, landing, schemas.HOURLY_READINGS), locations, paths)
        hours = read_daily_table(spark, f"{paths.output}/hours", S.HOUR_ROWS)
        read.append(hours.select(F.input_file_name().alias("file")).distinct().count())
        want = {dt.date(2026, 5, 1): temperature, dt.date(2026, 5, 2): 20.0}
        got = {r.date: r.temp_mean_c for r in S.streamed_daily(spark, paths).collect()}
        assert got == {day: value for day, value in want.items() if value is not None}
    assert read == [2] * 5
