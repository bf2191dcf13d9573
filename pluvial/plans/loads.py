"""Load jobs: payloads or the hourly feed -> the stored daily table.

Every load stages its batch in the shared checkpoint folder before writing
the target, so the target write reads a finished, lineage-free table, and a
restart finds the staged batch instead of decoding the payloads again.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvial import schemas
from pluvial.operators import channels, stored
from pluvial.operators.daily import latest_readings, scored_daily
from pluvial.operators.payload_daily import payload_daily_rows, run_summary_from_batch
from pluvial.plans import tables
from pluvial.session import fresh_path
from pluvial.sources import payloads as payload_src
from pluvial.sources.tables import read_daily_table

log = logging.getLogger(__name__)
#: The daily table load by load: its columns, and the run day that superseded each row.
HISTORY = T.StructType([*schemas.WEATHER_DAILY.fields, T.StructField("superseded_on", T.DateType())])


class EmptyLoadError(RuntimeError):
    """A load that produced no daily row; nothing is written."""


@dataclass
class LoadResult:
    """Where a payload load put its outputs."""

    batch: DataFrame
    batch_path: str
    quarantine_path: str
    summary_path: str


def staged(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a folder of the run's own and read them back with the same schema."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def reported(rows: DataFrame, path: str) -> DataFrame:
    """``staged`` for rows that point to a fault: also logs a warning with their number, counted while writing."""
    count = Observation()
    out = staged(rows.observe(count, F.count("*").alias("rows")), path)
    if count.get.get("rows"):
        log.warning("%d rows reported in %s", count.get["rows"], path)
    return out


def stage_payload_batch(spark: SparkSession, payloads: DataFrame, locations: DataFrame, run_date: dt.date,
                        work: str) -> LoadResult:
    """Decode payloads once, write rejects, the payload-day rows and per-city counts.

    Everything lands in ``work`` (the run's own folder); the batch keeps
    ``payload_id`` and ``fetched_at`` so upserts can pick the latest fetch
    per key. Fails before any target is written when no daily row results.
    """
    # Decoded once; the three outputs read what was written.
    decoded = staged(payload_src.decode_payloads(payloads), f"{work}/decoded")
    quarantine = f"{work}/quarantine"
    (payload_src.rejected_payloads(decoded).select("payload_id", "city", "status", "http_status", "reason")
     .write.mode("overwrite").parquet(quarantine))
    batch_path = f"{work}/batch"
    batch = staged(tables.require_filled(payload_daily_rows(decoded, locations, run_date)), batch_path)
    summary = f"{work}/run_summary"
    run_summary_from_batch(decoded, locations, batch).write.mode("overwrite").parquet(summary)
    if batch.isEmpty():
        raise EmptyLoadError("payload load: no daily row results")
    return LoadResult(batch, batch_path, quarantine, summary)


def nightly_payload_load(spark: SparkSession, payloads: DataFrame, locations: DataFrame, target: str,
                         run_date: dt.date, work: str | None = None) -> LoadResult:
    """Turn landed payloads into scored daily rows and append them to ``target``."""
    work = work or fresh_path(spark, "payload-load")
    result = stage_payload_batch(spark, payloads, locations, run_date, work)
    tables.append_daily(result.batch.select(schemas.WEATHER_DAILY_COLUMNS), target)
    return result


def latest_per_key(batch: DataFrame) -> DataFrame:
    """One batch row per (city, date): the latest fetch, then the highest payload id."""
    w = Window.partitionBy("city", "date").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return (batch.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(schemas.WEATHER_DAILY_COLUMNS))


def payload_set_id(payloads: DataFrame, run_date: dt.date) -> str:
    """A name for a run day and a set of payloads, the same for the same payloads."""
    ids = payloads.select("payload_id", "fetched_at").distinct()
    row = ids.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("payload_id", "fetched_at")).alias("x")).first()
    return f"{run_date.isoformat()}-{row['n']}-{(row['x'] or 0) % (1 << 64):016x}"


def staged_once(spark: SparkSession, payloads: DataFrame, locations: DataFrame, run_date: dt.date,
                work: str) -> DataFrame:
    """The run's rows, latest fetch per key; decoded unless an earlier attempt finished all outputs.

    An attempt without a daily row fails and leaves no mark, so a retry fails too.
    """
    if not tables.finished(spark, f"{work}/staged"):
        stage_payload_batch(spark, payloads, locations, run_date, work)
        spark.range(1).write.mode("overwrite").parquet(f"{work}/staged")
    return latest_per_key(spark.read.parquet(f"{work}/batch"))


def scheduled_upsert(spark: SparkSession, payloads: DataFrame, locations: DataFrame, target: str,
                     run_date: dt.date, run_id: str | None = None) -> str:
    """Idempotent scheduled load: merge the latest payload row per key into ``target``.

    ``run_id`` names the run's progress folder; rerunning with the same id
    resumes an interrupted run. By default it stands for the day and the
    payloads, so that later payloads of the same day are a new run. Returns the run id.
    """
    run_id = run_id or f"upsert-{payload_set_id(payloads, run_date)}"
    batch = staged_once(spark, payloads, locations, run_date, f"{target.rstrip('/')}/_loads/{run_id}/payloads")
    tables.upsert_daily(spark, batch, target, run_id)
    return run_id


def scheduled_replace(spark: SparkSession, payloads: DataFrame, locations: DataFrame, target: str,
                      run_date: dt.date, run_id: str | None = None) -> str:
    """Reload by date: the batch replaces every stored row on the dates it covers."""
    run_id = run_id or f"replace-{payload_set_id(payloads, run_date)}"
    batch = staged_once(spark, payloads, locations, run_date, f"{target.rstrip('/')}/_loads/{run_id}/payloads")
    tables.replace_date_range(spark, batch, target, run_id)
    return run_id


def hourly_daily_rows(hourly: DataFrame, locations: DataFrame, run_date: dt.date) -> DataFrame:
    """Daily rows from the hourly feed, counting the latest landing of each city-hour.

    Unregistered cities are dropped first with a semi join on the (small)
    registry, so the window over (city, time) sees only rows that count.
    """
    registered = hourly.join(locations.select("city"), "city", "left_semi")
    return scored_daily(latest_readings(registered), locations, run_date)


def weather_backfill(spark: SparkSession, daily: DataFrame, locations: DataFrame, payloads: DataFrame, hourly: DataFrame,
                     target: str, start: dt.date, end: dt.date, run_date: dt.date, work: str) -> DataFrame:
    """Fill the holes of the stored ``daily`` table from landed data and plan fetches for the rest.

    Appends the filled rows to the table at ``target`` and writes one request per city and range
    still to fetch to ``work``/requests. Returns all holes (see ``stored.backfill``).
    """
    batch = latest_per_key(payload_daily_rows(payload_src.decode_payloads(payloads), locations, run_date))
    holes = staged(stored.backfill(daily, locations, batch, hourly_daily_rows(hourly, locations, run_date), start, end),
                   f"{work}/holes")
    tables.append_daily(holes.where("source != 'none'").select(schemas.WEATHER_DAILY_COLUMNS), target)
    ranges = holes.where("source = 'none'").select("city", F.col("fetch_start").alias("start_date"), F.col("fetch_end").alias("end_date"))
    ranges.distinct().write.mode("overwrite").parquet(f"{work}/requests")
    return holes


def weather_history_rebuild(spark: SparkSession, payloads: DataFrame, locations: DataFrame, target: str) -> DataFrame:
    """Rebuild the daily table load by load from every landed payload and switch readers of ``target`` to it at once.

    ``stored.as_of_night`` reads the result as it stood after any night.
    """
    rows = payload_daily_rows(payload_src.decode_payloads(payloads), locations, F.lit(None).cast("date"))
    tables.write_table(stored.load_history(rows), target)
    return read_daily_table(spark, target, HISTORY)


def hourly_daily_load(spark: SparkSession, hourly: DataFrame, locations: DataFrame, target: str,
                      run_date: dt.date) -> DataFrame:
    """Build the daily table from the hourly feed and write it partitioned by date."""
    tables.write_daily_table(hourly_daily_rows(hourly, locations, run_date), target)
    return read_daily_table(spark, target)


def channel_daily_merge(spark: SparkSession, facts: DataFrame, target: str) -> DataFrame:
    """Write the current fact table (one row per brand, channel, city, date), by date.

    The target is fully derived from the landed facts, so a rerun rewrites
    the same rows.
    """
    current = channels.current_facts(facts)
    (current.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(target))
    return spark.read.schema(schemas.CHANNEL_DAILY).parquet(target).select(schemas.CHANNEL_DAILY_COLUMNS)


def _selection_load_sql() -> str:
    from pluvial.operators.payload_daily import PAYLOAD_DAYS_SQL
    from pluvial.sources.selections import SELECT_LOCATIONS_SQL
    return PAYLOAD_DAYS_SQL + f""",
sel as ({SELECT_LOCATIONS_SQL.strip()}),
plan as (select sel.selection_id, sel.city, s.as_of - (coalesce(s.days, 7) - 1) as start_date, s.as_of as end_date
         from sel join location_selections s on s.selection_id = sel.selection_id where coalesce(s.days, 7) >= 1),
chosen as (select selection_id, payload_id, end_date as as_of from (
             select pl.selection_id, d.payload_id, pl.end_date,
                    row_number() over (partition by pl.selection_id, pl.city
                                       order by d.fetched_at desc, d.payload_id desc) as r
             from plan pl join decoded d on d.city = pl.city and d.start_date = pl.start_date
                                         and d.end_date = pl.end_date
             where d.reason is null) where r = 1)
select c.selection_id, pd.* exclude (payload_id, fetched_at, pipeline_run_date), c.as_of as pipeline_run_date
from chosen c join payload_days pd on pd.payload_id = c.payload_id
"""


SELECTION_LOAD_RUN_SQL = _selection_load_sql()
