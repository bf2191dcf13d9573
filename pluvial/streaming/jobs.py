"""Structured Streaming versions of the loads and the freshness view.

Each job reads a folder of landed Parquet files as a stream, keeps its
progress in a checkpoint under the shared checkpoint folder. Decoded payloads never change
and are appended; everything else is merged into tables that always hold
one row per key, so reading them costs the same after any number of batches.
A restart from the checkpoint neither loses nor doubles output. ``run`` drives a query to
the end of the available input (``availableNow``); a long-running
deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvial import schemas
from pluvial.operators import channels
from pluvial.operators.daily import local_day, scored_daily
from pluvial.plans.tables import batch_dates, merge_changes, read_table_or_empty
from pluvial.session import fresh_path
from pluvial.sources import payloads as payload_src
from pluvial.sources.tables import read_daily_table, read_table
from pluvial.streaming import changelog


@dataclass
class StreamPaths:
    """Checkpoint and output folders of one streaming job; reuse them to restart it."""

    checkpoint: str
    output: str
    quarantine: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = fresh_path(spark, name)
        return cls(f"{base}/checkpoint", f"{base}/output", f"{base}/quarantine")


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files of ``folder`` matching ``glob`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run(query_writer) -> None:
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()


# -- payloads -> hourly readings, with a quarantine ------------------------------

HOURLY_OUT = T.StructType([T.StructField("payload_id", T.LongType()), T.StructField("city", T.StringType()),
                           T.StructField("time", T.StringType())]
                          + [T.StructField(m, T.DoubleType()) for m in schemas.MEASURES])
REJECTS_OUT = T.StructType([T.StructField("payload_id", T.LongType()), T.StructField("city", T.StringType()),
                            T.StructField("status", T.StringType()), T.StructField("http_status", T.IntegerType()),
                            T.StructField("reason", T.StringType())])


def payload_stream_ingest(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> None:
    """Decode each new payload (ids de-duplicated across the whole stream, after decoding, so no body is shuffled)."""
    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.persist()
        changelog.write_batch(payload_src.explode_hourly(decoded), paths.output, batch_id)
        changelog.write_batch(payload_src.rejected_payloads(decoded).select(REJECTS_OUT.fieldNames()),
                              paths.quarantine, batch_id)
        decoded.unpersist()

    run(payload_src.decode_payloads(stream).writeStream.foreachBatch(each)
        .option("checkpointLocation", paths.checkpoint))


def ingested_hourly(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return changelog.read_all(spark, paths.output, HOURLY_OUT).drop(changelog.BATCH_COLUMN)


def quarantined(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return changelog.read_all(spark, paths.quarantine, REJECTS_OUT).drop(changelog.BATCH_COLUMN)


# -- hourly feed -> current daily rows -----------------------------------------

HOUR_ROWS = T.StructType([T.StructField("city", T.StringType()), T.StructField("date", T.DateType()),
                          T.StructField("time", T.StringType())]
                         + [T.StructField(m, T.DoubleType()) for m in schemas.MEASURES]
                         + [T.StructField("fetched_at", T.TimestampType())])


def _latest_hour_key() -> Column:
    """Ordering of an hour's landings: latest first, then greatest measures, NULL lowest."""
    parts = [F.col("fetched_at")]
    for m in schemas.MEASURES:
        parts += [F.col(m).isNotNull(), F.coalesce(F.col(m), F.lit(0.0))]
    return F.struct(*parts)


def hourly_stream_daily(spark: SparkSession, stream: DataFrame, locations: DataFrame, paths: StreamPaths) -> None:
    """Keep per-city daily rows current as readings land, however late.

    Spark's streaming state keeps the latest landing of every city-hour
    (``max_by`` over the landing order), all in the JVM. Each micro-batch
    merges its changed hours into a table by date, then recomputes only the touched
    days from it, with the same transform as the batch load. A day whose latest
    readings lost their temperature is removed. Times without a calendar day are left out.
    """
    registered = (stream.join(locations.select("city"), "city", "left_semi")
                  .withColumn("date", local_day(F.col("time"))).where(F.col("date").isNotNull()))
    value = F.struct(*[F.col(m) for m in schemas.MEASURES], F.col("fetched_at"))
    latest = (registered.groupBy("city", "date", "time")
              .agg(F.max_by(value, _latest_hour_key()).alias("_v"))
              .select("city", "date", "time", *[F.col(f"_v.{m}").alias(m) for m in schemas.MEASURES],
                      F.col("_v.fetched_at").alias("fetched_at")))
    hours_table = f"{paths.output}/hours"

    def each(batch: DataFrame, batch_id: int) -> None:
        changed, load = changelog.write_batch(batch, f"{paths.output}/changes", batch_id), f"batch-{batch_id}"
        dates = batch_dates(changed)
        merge_changes(changed, changed.select("city", "date", "time"), dates, hours_table, load, HOUR_ROWS)
        touched = changed.select("city", "date").distinct()
        hours = (read_daily_table(spark, hours_table, HOUR_ROWS).where(F.col("date").isin(dates))
                 .join(touched, ["city", "date"], "left_semi"))
        merge_changes(scored_daily(hours, locations, F.current_date()), touched, dates, f"{paths.output}/days", load,
                      schemas.WEATHER_DAILY)

    run(latest.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", paths.checkpoint))


def streamed_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_table_or_empty(spark, f"{paths.output}/days")


# -- ad facts -> daily totals per brand and channel ------------------------------

FACT_ROWS = T.StructType(list(schemas.CHANNEL_DAILY.fields))
TOTALS = T.StructType([T.StructField("brand", T.StringType()), T.StructField("channel", T.StringType()),
                       T.StructField("date", T.DateType()), T.StructField("spend", T.DecimalType(28, 2)),
                       T.StructField("impressions", T.LongType()), T.StructField("clicks", T.LongType()),
                       T.StructField("conversions", T.LongType())])


def _latest_fact_key() -> Column:
    """Ordering of a fact's landings: latest first, then greatest measures, NULL lowest."""
    parts = [F.col("loaded_at")]
    for m in ("conversions", "clicks", "spend", "impressions"):
        parts += [F.col(m).isNotNull(), F.coalesce(F.col(m), F.lit(0).cast(schemas.CHANNEL_DAILY[m].dataType))]
    return F.struct(*parts)


def channel_stream_totals(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> None:
    """Daily totals per brand and channel; a restated fact replaces the older one.

    Spark's streaming state keeps the latest landing of every fact key
    (brand, channel, city, date), ranked as in the batch merge. Each
    micro-batch merges its changed facts into a table by date and re-sums only the touched
    brand-channel-dates from it. Facts without a date have no daily total.
    """
    measures = ["spend", "impressions", "clicks", "conversions"]
    value = F.struct(*[F.col(m) for m in measures], F.col("loaded_at"))
    latest = (stream.where(F.col("date").isNotNull()).groupBy(*schemas.CHANNEL_KEY)
              .agg(F.max_by(value, _latest_fact_key()).alias("_v"))
              .select(*schemas.CHANNEL_KEY, *[F.col(f"_v.{m}").alias(m) for m in measures],
                      F.col("_v.loaded_at").alias("loaded_at")))
    facts_table = f"{paths.output}/facts"
    group = ["brand", "channel", "date"]

    def each(batch: DataFrame, batch_id: int) -> None:
        changed, load = changelog.write_batch(batch, f"{paths.output}/changes", batch_id), f"batch-{batch_id}"
        dates = batch_dates(changed)
        merge_changes(changed, changed.select(*schemas.CHANNEL_KEY), dates, facts_table, load, FACT_ROWS)
        touched = changed.select(*group).distinct()
        same = [F.equal_null(f"f.{key}", f"t.{key}") for key in group]
        current = (read_daily_table(spark, facts_table, FACT_ROWS).where(F.col("date").isin(dates)).alias("f")
                   .join(touched.alias("t"), same, "left_semi"))
        totals = (current.groupBy(*group)
                  .agg(F.sum("spend").cast("decimal(28,2)").alias("spend"), F.sum("impressions").alias("impressions"),
                       F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")))
        merge_changes(totals, touched, dates, f"{paths.output}/totals", load, TOTALS)

    run(latest.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", paths.checkpoint))


def streamed_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_table_or_empty(spark, f"{paths.output}/totals", TOTALS)


# -- sync log -> connector freshness --------------------------------------------

SYNC_INSTANTS = T.StructType([T.StructField("brand", T.StringType()), T.StructField("channel", T.StringType()),
                              T.StructField("synced_at", T.TimestampType()),
                              T.StructField("_disc", T.BooleanType()), T.StructField("_err", T.StringType()),
                              T.StructField("date", T.DateType())])


def channel_stream_freshness(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> None:
    """Fold sync reports per pair and instant with Spark's own streaming state.

    Out-of-order reports simply update their instant; the freshness view
    picks each pair's latest instant when it is read. Instants are stored by day, those
    without a time under the first day of 1970.
    """
    day = F.coalesce(F.to_date("synced_at"), F.lit(dt.date(1970, 1, 1)))
    per_instant = (stream.groupBy("brand", "channel", "synced_at")
                   .agg(F.bool_or(~F.col("connected")).alias("_disc"),
                        F.min(F.when(~F.col("connected"), F.col("error"))).alias("_err"))
                   .withColumn("date", day))

    def each(batch: DataFrame, batch_id: int) -> None:
        changed = changelog.write_batch(batch, f"{paths.output}/changes", batch_id)
        merge_changes(changed, changed.select("brand", "channel", "synced_at"), batch_dates(changed), paths.output,
                      f"batch-{batch_id}", SYNC_INSTANTS)

    run(per_instant.writeStream.outputMode("update").foreachBatch(each)
        .option("checkpointLocation", paths.checkpoint))


def streamed_freshness(spark: SparkSession, paths: StreamPaths, now: dt.datetime) -> DataFrame:
    instants = read_table_or_empty(spark, paths.output, SYNC_INSTANTS)
    pairs = instants.select(*channels.PAIR).distinct()
    seen = instants.where(F.col("synced_at") <= F.lit(now))
    latest = F.max_by(F.struct("synced_at", "_disc", "_err"), F.col("synced_at"))
    state = (seen.groupBy(*channels.PAIR).agg(latest.alias("_l"))
             .select(*channels.PAIR, F.col("_l.synced_at").alias("last_synced_at"),
                     F.col("_l._disc").alias("disconnected"), F.col("_l._err").alias("error")))
    return channels.freshness_rows(pairs, state, now)


# -- whole jobs over a data folder ------------------------------------------------

def _source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of files."""
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet*", schemas.TABLES[name])


def payload_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "payload-stream")
    payload_stream_ingest(spark, _source(spark, data_dir, "weather_payloads"), paths)
    return ingested_hourly(spark, paths)


def hourly_stream_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "hourly-stream")
    hourly_stream_daily(spark, _source(spark, data_dir, "hourly_readings"), read_table(spark, data_dir, "locations"),
                        paths)
    return streamed_daily(spark, paths)


def channel_stream_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "channel-totals-stream")
    channel_stream_totals(spark, _source(spark, data_dir, "channel_daily"), paths)
    return streamed_totals(spark, paths)


def channel_stream_freshness_job(spark: SparkSession, data_dir: str,
                                 now: dt.datetime = dt.datetime(2026, 5, 31, tzinfo=dt.timezone.utc)) -> DataFrame:
    paths = StreamPaths.fresh(spark, "channel-freshness-stream")
    channel_stream_freshness(spark, _source(spark, data_dir, "channel_syncs"), paths)
    return streamed_freshness(spark, paths, now)


def _stream_freshness_sql() -> str:
    pairs_all = ("select distinct brand, channel from channel_syncs union "
                 "select distinct brand, channel from channel_daily")
    return channels.CHANNEL_FRESHNESS_SQL.replace(pairs_all, "select distinct brand, channel from channel_syncs")


CHANNEL_STREAM_FRESHNESS_SQL = _stream_freshness_sql()
