"""Views and checks over the stored daily weather table.

The nightly load appends, so a date is stored once per load that covered
it. ``daily_latest_version`` collapses the table to the current row per
city and date; the other functions report on repeats, drift between loads,
freshness and rows that break the schema or the scoring rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvial import schemas
from pluvial.functions import duckdb_sql as q
from pluvial.functions.numeric import REPORT_DECIMAL, half_up_round
from pluvial.functions.weather import feels_like_category, is_rainy, marketing_score


def _nulls_low_desc(names: list[str]) -> list[Column]:
    return [F.col(n).desc_nulls_last() for n in names]


def daily_latest_version(daily: DataFrame) -> DataFrame:
    """One current row per (city, date): the one from the latest load.

    Distinct rows of the same load are ranked by score, mean temperature,
    rain and wind (greatest first, NULL lowest), then by the remaining
    columns so the choice never depends on row order. Applying it twice
    changes nothing. The rank filter is planned as a per-task group limit
    ahead of the shuffle, so repeats are dropped before they move.
    """
    order = _nulls_low_desc(["pipeline_run_date", "weather_marketing_score", "temp_mean_c",
                             "total_precipitation_mm", "max_windspeed_kmh", "temp_max_c",
                             "temp_min_c", "mean_humidity_pct", "lat", "lon",
                             "feels_like_category", "is_rainy_day"])
    w = Window.partitionBy("city", "date").orderBy(*order)
    return (daily.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select(schemas.WEATHER_DAILY_COLUMNS))


def duplicate_daily_keys(daily: DataFrame) -> DataFrame:
    """City-dates stored more than once: copies, loads, identical repeats, score range.

    The first aggregation (distinct rows with their counts) collapses
    identical copies inside each task before the shuffle, so a row copied
    many times never travels whole; the second works on distinct rows.
    """
    distinct_rows = (daily.groupBy(*schemas.WEATHER_DAILY_COLUMNS)
                     .agg(F.count(F.lit(1)).alias("_n")))
    return (distinct_rows.groupBy("city", "date")
            .agg(F.sum("_n").alias("copies"),
                 F.count_distinct("pipeline_run_date").alias("loads"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("identical_repeats"),
                 F.min("weather_marketing_score").alias("score_min"),
                 F.max("weather_marketing_score").alias("score_max"))
            .where(F.col("copies") >= 2)
            .select("city", "date", F.col("copies").cast("bigint"), F.col("loads").cast("bigint"),
                    F.col("identical_repeats").cast("bigint"), "score_min", "score_max"))


def table_staleness(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Exactly one row: the latest load day and whether it is before ``as_of``.

    An empty table is stale.
    """
    last = F.max("pipeline_run_date")
    return daily.agg(last.alias("last_run_date"),
                     F.coalesce(last < F.lit(as_of), F.lit(True)).alias("is_stale"))


def weather_freshness(daily: DataFrame, locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Per registry city: latest stored date and load day, and its lag in days."""
    latest = daily.groupBy("city").agg(F.max("date").alias("last_date"),
                                       F.max("pipeline_run_date").alias("last_run_date"))
    return (locations.select("city").join(latest, "city", "left")
            .withColumn("lag_days", F.datediff(F.lit(as_of), F.col("last_run_date")).cast("int")))


def load_history(payload_rows: DataFrame) -> DataFrame:
    """Daily rows load by load: one per city, date and run day, and the run day that superseded it.

    ``payload_rows`` are payload-day rows with ``payload_id`` and ``fetched_at``. The run day is the
    local (UTC+05:30) calendar day of the fetch; of several fetches on it the latest counts.
    """
    local_day = F.date_from_unix_date(F.floor((F.unix_micros("fetched_at") / 1_000_000 + 19_800) / 86_400).cast("int"))
    latest = (Window.partitionBy("city", "date", "pipeline_run_date")
              .orderBy(F.desc("fetched_at"), F.desc("payload_id")))
    nights = Window.partitionBy("city", "date").orderBy("pipeline_run_date")
    return (payload_rows.withColumn("pipeline_run_date", local_day)
            .withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .withColumn("superseded_on", F.lead("pipeline_run_date").over(nights))
            .select(*schemas.WEATHER_DAILY_COLUMNS, "superseded_on"))


def as_of_night(history: DataFrame, night: dt.date) -> DataFrame:
    """The daily table as it stood after ``night``: at most one row per city and date."""
    stood = (F.col("pipeline_run_date") <= F.lit(night)) & (F.col("superseded_on").isNull() | (F.col("superseded_on") > F.lit(night)))
    return history.where(stood).select(schemas.WEATHER_DAILY_COLUMNS)


def backfill(daily: DataFrame, locations: DataFrame, payload_rows: DataFrame, feed_rows: DataFrame, start: dt.date,
             end: dt.date) -> DataFrame:
    """A row for every registry city and date that the stored table lacks, filled from landed data where possible.

    ``source`` says whether a payload or the hourly feed filled it. Dates that neither knows carry the
    unbroken range to fetch (``fetch_start`` to ``fetch_end``).
    """
    key = ["city", "date"]
    calendar = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    missing = locations.select("city", calendar).join(daily.select(key).distinct(), key, "left_anti")
    values = [c for c in schemas.WEATHER_DAILY_COLUMNS if c not in key]

    def offered(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("date").between(F.lit(start), F.lit(end))).select(*key, F.struct(*values).alias(name))

    filled = (missing.join(offered(payload_rows, "payload"), key, "left").join(offered(feed_rows, "feed"), key, "left")
              .withColumn("source", F.when(F.col("payload").isNotNull(), "payload").when(F.col("feed").isNotNull(), "feed").otherwise("none"))
              .withColumn("_row", F.coalesce("payload", "feed")))
    # Dates of an unbroken run differ from their rank by the same number.
    to_fetch = F.col("source") == "none"
    rank = F.row_number().over(Window.partitionBy("city", "source").orderBy("date"))
    run = Window.partitionBy("city", "source", "_run")
    return (filled.withColumn("_run", F.date_sub("date", rank))
            .withColumns({"fetch_start": F.when(to_fetch, F.min("date").over(run)), "fetch_end": F.when(to_fetch, F.max("date").over(run))})
            .select(*key, "source", *[F.col(f"_row.{c}").alias(c) for c in values], "fetch_start", "fetch_end"))


def nightly_load_history(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Per night from the first load on: rows and cities stored, rows stored twice, and cities missed.

    A city counts as missed when an earlier load stored it and this one did not. Nights up to
    ``as_of`` without a load have a row of their own. Cities are counted by the night
    they first appear, so no table of cities by nights is built.
    """
    distinct_rows = daily.groupBy(*schemas.WEATHER_DAILY_COLUMNS).agg(F.count("*").alias("_n"))
    nights = (distinct_rows.groupBy(F.col("pipeline_run_date").alias("run_date"))
              .agg(F.sum("_n").alias("stored_rows"), F.count_distinct("city").alias("cities"),
                   (F.sum("_n") - F.count("*")).alias("repeated_rows")))
    first_seen = (daily.groupBy("city").agg(F.min("pipeline_run_date").alias("run_date"))
                  .groupBy("run_date").agg(F.count("*").alias("_new")))
    calendar = (daily.agg(F.min("pipeline_run_date").alias("first"), F.max("pipeline_run_date").alias("last"))
                .select(F.explode(F.sequence("first", F.greatest("last", F.lit(as_of)))).alias("run_date")))
    counts = ["stored_rows", "cities", "repeated_rows", "_new"]
    # One row per night, so a single ordered pass over them is small.
    known_before = F.sum("_new").over(Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1))
    return (calendar.join(nights, "run_date", "left").join(first_seen, "run_date", "left").fillna(0, counts)
            .withColumn("missed_cities", F.coalesce(known_before, F.lit(0)) - (F.col("cities") - F.col("_new")))
            .select("run_date", *counts[:3], "missed_cities"))


def source_agreement(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Per city: how far the stored daily rows agree with those that the hourly feed gives.

    Both sides have one row per city and date. Days on one side only are counted,
    and the temperature, category and rain flag are compared on the others.
    """
    compared = ["temp_mean_c", "feels_like_category", "is_rainy_day"]
    both = (feed.select("city", "date", F.struct(*compared).alias("f"))
            .join(current.select("city", "date", F.struct(*compared).alias("s")), ["city", "date"], "full"))
    on_both = F.col("f").isNotNull() & F.col("s").isNotNull()

    def differ(name: str) -> Column:
        return F.count_if(on_both & ~F.equal_null(f"f.{name}", f"s.{name}"))

    return both.groupBy("city").agg(
        F.count_if(on_both).alias("both_days"), F.count_if(F.col("s").isNull()).alias("feed_only_days"),
        F.count_if(F.col("f").isNull()).alias("stored_only_days"),
        F.avg(F.abs(F.col("f.temp_mean_c") - F.col("s.temp_mean_c"))).alias("mean_temp_gap"),
        differ("feels_like_category").alias("category_mismatches"), differ("is_rainy_day").alias("rain_mismatches"))


def conform_flag(daily: DataFrame) -> Column:
    ok = F.lit(True)
    for name in schemas.WEATHER_DAILY_REQUIRED:
        ok = ok & F.col(name).isNotNull()
    return ok


def conform_daily(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (conforming, rejected) by the ten required columns.

    The rejected rows carry ``missing``, the required columns that are NULL.
    """
    typed = daily.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.WEATHER_DAILY.fields])
    missing = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in schemas.WEATHER_DAILY_REQUIRED]))
    flagged = typed.withColumn("_ok", conform_flag(typed))
    good = flagged.where(F.col("_ok")).drop("_ok")
    bad = flagged.where(~F.col("_ok")).drop("_ok").withColumn("missing", missing)
    return good, bad


def unreported_values(daily: DataFrame) -> DataFrame:
    """Stored rows with a number that reports leave out, and the ``columns`` that hold one.

    Reports add up numbers as decimals; NaN, infinite values and those of 1e16 or more have none that fits.
    """
    lost = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(REPORT_DECIMAL).isNull(), F.lit(f.name))
            for f in schemas.WEATHER_DAILY.fields if isinstance(f.dataType, T.DoubleType)]
    return daily.withColumn("columns", F.array_compact(F.array(*lost))).where(F.size("columns") > 0)


def score_audit(daily: DataFrame) -> DataFrame:
    """Stored rows whose category, rain flag or score disagree with the rules."""
    t, p = F.col("temp_mean_c"), F.col("total_precipitation_mm")
    w = F.coalesce(F.col("max_windspeed_kmh"), F.lit(0.0))
    checked = (daily.withColumn("expected_category", feels_like_category(t))
               .withColumn("expected_rainy", is_rainy(p))
               .withColumn("expected_score", marketing_score(t, p, w)))
    differs = (~F.col("feels_like_category").eqNullSafe(F.col("expected_category"))
               | ~F.col("is_rainy_day").eqNullSafe(F.col("expected_rainy"))
               | ~F.col("weather_marketing_score").eqNullSafe(F.col("expected_score")))
    return checked.where(differs).select(
        "city", "date", "pipeline_run_date", "feels_like_category", "is_rainy_day",
        "weather_marketing_score", "expected_category", "expected_rainy", "expected_score")


def revision_drift(daily: DataFrame) -> DataFrame:
    """Per city: how far scores move between the first and latest load of a date.

    Scores are summed per (city, date, load) in decimal; the first and last
    load of each date are picked with min_by/max_by, and the mean absolute
    change is rounded half up at the end.
    """
    score = F.col("weather_marketing_score").try_cast(REPORT_DECIMAL)
    per_load = (daily.groupBy("city", "date", "pipeline_run_date")
                .agg(F.sum(score).alias("_s"), F.count(score).alias("_n"))
                .withColumn("_mean", F.try_divide(F.col("_s"), F.col("_n").cast("decimal(20,0)"))))
    per_date = (per_load.groupBy("city", "date")
                .agg(F.count(F.lit(1)).alias("_loads"),
                     F.min_by("_mean", "pipeline_run_date").alias("_first"),
                     F.max_by("_mean", "pipeline_run_date").alias("_last"))
                .where(F.col("_loads") >= 2))
    change = F.abs(F.col("_last") - F.col("_first"))
    return (per_date.groupBy("city")
            .agg(F.count(F.lit(1)).alias("dates"),
                 half_up_round(F.try_divide(F.sum(change), F.count(change).cast("decimal(20,0)")), 2)
                 .alias("mean_abs_change")))


def approx_score_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: exact count and approximate median and 90th percentile score.

    ``percentile_approx`` returns values that occur in the data; its rank
    error is at most n / accuracy.
    """
    pct = F.percentile_approx("weather_marketing_score", [0.5, 0.9], accuracy)
    return (current.groupBy("city")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("city", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")))


_LATEST_ORDER = ("pipeline_run_date desc, weather_marketing_score desc nulls last, temp_mean_c desc nulls last, "
                 "total_precipitation_mm desc nulls last, max_windspeed_kmh desc nulls last, "
                 "temp_max_c desc nulls last, temp_min_c desc nulls last, mean_humidity_pct desc nulls last, "
                 "lat desc, lon desc, feels_like_category desc, is_rainy_day desc")

DAILY_LATEST_VERSION_SQL = f"""
select * exclude (r) from (
  select *, row_number() over (partition by city, date order by {_LATEST_ORDER}) as r
  from weather_daily) where r = 1
"""

DUPLICATE_DAILY_KEYS_SQL = """
select city, date, count(*) as copies, count(distinct pipeline_run_date) as loads,
       count(*) - (select count(*) from (select distinct * from weather_daily d2
                                         where d2.city = d.city and d2.date = d.date)) as identical_repeats,
       min(weather_marketing_score) as score_min, max(weather_marketing_score) as score_max
from weather_daily d group by city, date having count(*) >= 2
"""

TABLE_STALENESS_SQL = """
select max(pipeline_run_date) as last_run_date,
       coalesce(max(pipeline_run_date) < date '{as_of}', true) as is_stale
from weather_daily
"""

WEATHER_FRESHNESS_SQL = """
select l.city, max(d.date) as last_date, max(d.pipeline_run_date) as last_run_date,
       cast(date '{as_of}' - max(d.pipeline_run_date) as integer) as lag_days
from locations l left join weather_daily d on d.city = l.city
group by l.city
"""

_REQUIRED = " and ".join(f"{c} is not null" for c in schemas.WEATHER_DAILY_REQUIRED)

CONFORM_DAILY_SQL = f"""
select * from weather_daily where {_REQUIRED}
"""

SCORE_AUDIT_SQL = f"""
select * from (
  select city, date, pipeline_run_date, feels_like_category, is_rainy_day, weather_marketing_score,
         {q.category('temp_mean_c')} as expected_category,
         total_precipitation_mm > 2e0 as expected_rainy,
         {q.score('temp_mean_c', 'total_precipitation_mm', 'coalesce(max_windspeed_kmh, 0e0)')} as expected_score
  from weather_daily)
where feels_like_category is distinct from expected_category
   or is_rainy_day is distinct from expected_rainy
   or weather_marketing_score is distinct from expected_score
"""

REVISION_DRIFT_SQL = """
with per_load as (
  select city, date, pipeline_run_date,
         sum(cast(round(weather_marketing_score * 100) as hugeint)) as s, count(*) as n
  from weather_daily group by all),
per_date as (
  select city, date, count(*) as loads,
         arg_min(s, pipeline_run_date) as s1, arg_min(n, pipeline_run_date) as n1,
         arg_max(s, pipeline_run_date) as s2, arg_max(n, pipeline_run_date) as n2
  from per_load group by city, date having count(*) >= 2)
select city, count(*) as dates,
       round(avg(abs(s2 / n2 - s1 / n1)) + 1e-7) / 100e0 as mean_abs_change
from per_date group by city
"""

DAILY_REJECTS_SQL = "select * from (select *, list_filter([" + ", ".join(
    f"case when {c} is null then '{c}' end" for c in schemas.WEATHER_DAILY_REQUIRED) + \
    "], lambda x: x is not null) as missing from weather_daily) where len(missing) > 0\n"

UNREPORTED_VALUES_SQL = "select * from (select *, list_filter([" + ", ".join(
    f"case when isnan({f.name}) or abs({f.name}) >= 1e16 then '{f.name}' end" for f in schemas.WEATHER_DAILY.fields
    if isinstance(f.dataType, T.DoubleType)) + "], lambda x: x is not null) as columns from weather_daily) where len(columns) > 0\n"

NIGHTLY_LOAD_HISTORY_SQL = """
with nights as (select unnest(generate_series(min(pipeline_run_date), greatest(max(pipeline_run_date), date '{as_of}'),
                                              interval 1 day))::date as run_date from weather_daily)
select n.run_date, (select count(*) from weather_daily d where d.pipeline_run_date = n.run_date) as stored_rows,
       (select count(distinct city) from weather_daily d where d.pipeline_run_date = n.run_date) as cities,
       (select count(*) from weather_daily d where d.pipeline_run_date = n.run_date)
       - (select count(*) from (select distinct * from weather_daily) d where d.pipeline_run_date = n.run_date) as repeated_rows,
       (select count(distinct city) from weather_daily d where d.pipeline_run_date < n.run_date
        and d.city not in (select city from weather_daily e where e.pipeline_run_date = n.run_date)) as missed_cities
from nights n
"""
