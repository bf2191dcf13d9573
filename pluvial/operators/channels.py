"""Ad-channel metrics for the marketing dashboard.

Facts land per brand, channel, city and date, with restatements and
repeats; ``current_facts`` keeps the latest landing of each key, and every
metric is computed on those current rows, per brand (never totalled across
brands). Week ``k`` before the report day ``as_of`` spans
``as_of - 7k - 6`` to ``as_of - 7k``; the weekly metrics filter the date
range first (pushed into the scan) and then use conditional sums in one
aggregation per brand and channel, so there is one shuffle of partially
aggregated rows whatever the skew between brands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvial import schemas
from pluvial.functions.numeric import half_up_round

PAIR = ["brand", "channel"]
FLAT_WITHIN_PCT = 1.0
STALE_AFTER_HOURS = 24.0
BASELINE_WEEKS = 4
HIGH_WEEKS = 6
DERIVED = {"derived": True, "formula": "spend / conversions"}


def current_facts(facts: DataFrame) -> DataFrame:
    """One row per (brand, channel, city, date): the latest landing.

    Distinct rows landed at the same instant are ranked by conversions,
    clicks, spend, then impressions, greatest first and NULL lowest. An
    older restatement never replaces a newer one, and merging again changes
    nothing.
    """
    order = [F.col("loaded_at").desc()] + [F.col(c).desc_nulls_last()
                                           for c in ("conversions", "clicks", "spend", "impressions")]
    w = Window.partitionBy(*schemas.CHANNEL_KEY).orderBy(*order)
    return (facts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(schemas.CHANNEL_DAILY_COLUMNS))


def _week(as_of: dt.date) -> Column:
    return F.floor(F.datediff(F.lit(as_of), F.col("date")) / 7)


def _weeks(facts: DataFrame, as_of: dt.date, weeks: int) -> DataFrame:
    """Rows of weeks 0 .. weeks-1 before ``as_of`` with their week number."""
    start = F.date_sub(F.lit(as_of), 7 * weeks - 1)
    return (facts.where((F.col("date") >= start) & (F.col("date") <= F.lit(as_of)))
            .withColumn("_week", _week(as_of)))


def channel_scope(current: DataFrame, as_of: dt.date, brand: str | None = None, last_days: int | None = 7,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Current rows of one brand (or all) for the last N days or a custom range."""
    if (start is None) != (end is None):
        raise ValueError("a custom range needs both a start and an end")
    if start is None:
        start, end = as_of - dt.timedelta(days=last_days - 1), as_of
    rows = current.where(F.col("date").between(F.lit(start), F.lit(end)))
    if brand is not None:
        rows = rows.where(F.col("brand") == F.lit(brand))
    return rows


def cost_per_conversion(spend: Column, conversions: Column) -> Column:
    """spend / conversions, rounded half up to 2 dp; NULL without spend or conversions."""
    ratio = F.try_divide(spend, F.when(conversions != 0, conversions).cast("decimal(20,0)"))
    return half_up_round(ratio, 2)


def channel_summary(scope: DataFrame) -> DataFrame:
    """Per brand and channel: totals and the derived cost per conversion."""
    totals = (scope.groupBy(*PAIR)
              .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
                   F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")))
    cpc = cost_per_conversion(F.col("spend"), F.col("conversions"))
    return totals.select("*", cpc.alias("cost_per_conversion", metadata=DERIVED))


def _pct_change(current: Column, previous: Column) -> Column:
    return F.try_divide((current - previous).cast("double"), F.when(previous != 0, previous).cast("double")) * 100.0


def _trend(pct: Column) -> Column:
    return (F.when(pct.isNull(), F.lit(None).cast("string"))
            .when(pct > FLAT_WITHIN_PCT, "up")
            .when(pct < -FLAT_WITHIN_PCT, "down")
            .otherwise("flat"))


def channel_wow_trend(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Per brand and channel: conversions this week against the prior week."""
    conv = F.col("conversions")
    rows = _weeks(current, as_of, 2)
    out = (rows.groupBy(*PAIR)
           .agg(F.coalesce(F.sum(F.when(F.col("_week") == 0, conv)), F.lit(0)).alias("this_week"),
                F.coalesce(F.sum(F.when(F.col("_week") == 1, conv)), F.lit(0)).alias("prior_week")))
    pct = _pct_change(F.col("this_week"), F.col("prior_week"))
    return out.withColumn("pct_change", pct).withColumn("trend", _trend(F.col("pct_change")))


def channel_baseline(current: DataFrame, as_of: dt.date, weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Per brand, channel and metric: this week against the previous ``weeks`` weeks.

    ``conversions``: the week-0 sum against the mean weekly sum of weeks
    1..weeks. ``cost_per_conversion``: the ratio of sums in week 0 against
    the ratio of sums over the baseline weeks. Both metrics come out of one
    aggregation and are unpivoted with ``inline``.
    """
    rows = _weeks(current, as_of, weeks + 1)
    now, base = F.col("_week") == 0, F.col("_week") >= 1
    agg = (rows.groupBy(*PAIR)
           .agg(F.coalesce(F.sum(F.when(now, F.col("conversions"))), F.lit(0)).alias("_c0"),
                F.coalesce(F.sum(F.when(base, F.col("conversions"))), F.lit(0)).alias("_cb"),
                F.sum(F.when(now, F.col("spend"))).alias("_s0"),
                F.sum(F.when(base, F.col("spend"))).alias("_sb")))

    def ratio(s: str, c: str) -> Column:
        return F.try_divide(F.col(s).cast("double"), F.when(F.col(c) != 0, F.col(c)).cast("double"))

    metrics = F.array(
        F.struct(F.lit("conversions").alias("metric"), F.col("_c0").cast("double").alias("current_value"),
                 (F.col("_cb").cast("double") / float(weeks)).alias("baseline")),
        F.struct(F.lit("cost_per_conversion").alias("metric"), ratio("_s0", "_c0").alias("current_value"),
                 ratio("_sb", "_cb").alias("baseline")))
    out = agg.select(*PAIR, F.inline(metrics))
    dev = F.try_divide(F.col("current_value") - F.col("baseline"),
                       F.when(F.col("baseline") != 0, F.col("baseline"))) * 100.0
    return out.withColumn("deviation_pct", dev)


def _pairs(*frames: DataFrame) -> DataFrame:
    pairs = frames[0].select(*PAIR).distinct()
    for f in frames[1:]:
        pairs = pairs.unionByName(f.select(*PAIR).distinct())
    return pairs.distinct()


def _age_hours(now: dt.datetime, ts: Column) -> Column:
    return (F.lit(int(now.timestamp() * 1_000_000)) - F.unix_micros(ts)) / F.lit(3.6e9)


def latest_sync_state(syncs: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per pair: latest sync instant, whether any sync then was disconnected, and its error.

    Syncs after ``now`` are ignored. Reported twice or not, the syncs of one
    instant are folded first, then the latest instant is taken per pair.
    """
    if now is not None:
        syncs = syncs.where(F.col("synced_at") <= F.lit(now))
    per_instant = (syncs.groupBy(*PAIR, "synced_at")
                   .agg(F.bool_or(~F.col("connected")).alias("_disc"),
                        F.min(F.when(~F.col("connected"), F.col("error"))).alias("_err")))
    latest = F.max_by(F.struct("synced_at", "_disc", "_err"), F.col("synced_at"))
    return (per_instant.groupBy(*PAIR).agg(latest.alias("_l"))
            .select(*PAIR, F.col("_l.synced_at").alias("last_synced_at"),
                    F.col("_l._disc").alias("disconnected"), F.col("_l._err").alias("error")))


def freshness_rows(pairs: DataFrame, state: DataFrame, now: dt.datetime) -> DataFrame:
    """Status rows for ``pairs`` from their latest sync ``state`` (see ``latest_sync_state``)."""
    age = _age_hours(now, F.col("last_synced_at"))
    status = (F.when(F.col("disconnected"), "disconnected")
              .when(F.col("last_synced_at").isNull() | (age > STALE_AFTER_HOURS), "stale")
              .otherwise("fresh"))
    return (pairs.join(state, PAIR, "left")
            .select(*PAIR, "last_synced_at", age.alias("age_hours"), status.alias("status"),
                    F.when(F.col("disconnected"), F.col("error")).alias("last_error")))


def channel_freshness(syncs: DataFrame, facts: DataFrame, now: dt.datetime) -> DataFrame:
    """Per pair seen in the sync log or the facts: last sync, age and status.

    Status is ``disconnected`` when the latest sync failed, else ``stale``
    with no sync or an age above 24 hours, else ``fresh``.
    """
    return freshness_rows(_pairs(syncs, facts), latest_sync_state(syncs, now), now)


def connector_outages(syncs: DataFrame) -> DataFrame:
    """Per pair whose latest sync failed: when the failing run began, its length, last error."""
    s = syncs.dropDuplicates([c for c in syncs.columns if c != "sync_id"])
    stats = s.groupBy(*PAIR).agg(F.max("synced_at").alias("_last"),
                                 F.max(F.when(F.col("connected"), F.col("synced_at"))).alias("_last_ok"))
    after_ok = F.col("_last_ok").isNull() | (F.col("synced_at") > F.col("_last_ok"))
    at_last = F.col("synced_at") == F.col("_last")
    out = (s.join(stats, PAIR)
           .groupBy(*PAIR)
           .agg(F.bool_or(at_last & ~F.col("connected")).alias("_disc"),
                F.min(F.when(after_ok, F.col("synced_at"))).alias("_start"),
                F.count_if(after_ok).alias("_failures"),
                F.count_if(at_last & ~F.col("connected")).alias("_failing_now"),
                F.max("_last").alias("_last"),
                F.min(F.when(at_last & ~F.col("connected"), F.col("error"))).alias("last_error"))
           .where(F.col("_disc")))
    return out.select(*PAIR,
                      F.coalesce(F.col("_start"), F.col("_last")).alias("outage_start"),
                      F.when(F.col("_failures") > 0, F.col("_failures")).otherwise(F.col("_failing_now"))
                      .cast("bigint").alias("failures"),
                      "last_error")


def channel_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Keys landed more than once: landings, distinct versions, first and last landing.

    Identical landings collapse in the first aggregation before the shuffle.
    """
    measures = ["spend", "impressions", "clicks", "conversions"]
    versions = (facts.groupBy(*schemas.CHANNEL_KEY, *measures)
                .agg(F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_first"),
                     F.max("loaded_at").alias("_last")))
    return (versions.groupBy(*schemas.CHANNEL_KEY)
            .agg(F.sum("_n").cast("bigint").alias("landings"), F.count(F.lit(1)).alias("versions"),
                 F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))
            .where(F.col("landings") >= 2))


def six_week_high(current: DataFrame, as_of: dt.date, weeks: int = HIGH_WEEKS) -> DataFrame:
    """Per pair: this week's conversions and whether they are the highest of ``weeks`` weeks."""
    rows = _weeks(current, as_of, weeks)
    sums = [F.coalesce(F.sum(F.when(F.col("_week") == k, F.col("conversions"))), F.lit(0)).alias(f"_w{k}")
            for k in range(weeks)]
    out = rows.groupBy(*PAIR).agg(*sums)
    top = F.greatest(*[F.col(f"_w{k}") for k in range(weeks)])
    return out.select(*PAIR, F.col("_w0").cast("bigint").alias("this_week"), top.cast("bigint").alias("six_week_max"),
                      (F.col("_w0") == top).alias("is_six_week_high"))


def paid_cost_ratio(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Per pair: this week's cost per conversion against the brand's paid channels together.

    Brand totals are a window over the per-channel aggregates (a handful of
    rows per brand), not over the facts.
    """
    paid = _weeks(current, as_of, 1).where(F.col("spend").isNotNull())
    per = paid.groupBy(*PAIR).agg(F.sum("spend").alias("_s"),
                                  F.coalesce(F.sum("conversions"), F.lit(0)).alias("_c"))
    brand = Window.partitionBy("brand")
    per = per.withColumn("_bs", F.sum("_s").over(brand)).withColumn("_bc", F.sum("_c").over(brand))

    def cpc(s: str, c: str) -> Column:
        return F.try_divide(F.col(s).cast("double"), F.when(F.col(c) != 0, F.col(c)).cast("double"))

    return (per.select(*PAIR, cpc("_s", "_c").alias("channel_cpc"), cpc("_bs", "_bc").alias("brand_paid_cpc"))
            .withColumn("ratio", F.try_divide(F.col("channel_cpc"), F.col("brand_paid_cpc"))))


def channel_weekly_trend(current: DataFrame) -> DataFrame:
    """Per brand, channel and calendar week (Monday start): totals and cost per conversion.

    The series behind a channel's trend line. One aggregation over current
    facts with partial aggregation, so a brand holding a large share of the
    rows is reduced inside each task first.
    """
    week = F.date_trunc("week", F.col("date")).cast("date")
    totals = (current.withColumn("week_start", week)
              .groupBy(*PAIR, "week_start")
              .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("spend").alias("spend"),
                   F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                   F.sum("conversions").alias("conversions")))
    cpc = cost_per_conversion(F.col("spend"), F.col("conversions"))
    return totals.select("*", cpc.alias("cost_per_conversion", metadata=DERIVED))


def focus_signal(baseline: DataFrame, freshness: DataFrame) -> DataFrame:
    """Per brand, the fresh channel and metric with the largest absolute deviation.

    Rising conversions or falling cost per conversion is over-performance.
    """
    fresh = freshness.where(F.col("status") == "fresh").select(*PAIR)
    eligible = baseline.where(F.col("deviation_pct").isNotNull()).join(fresh, PAIR, "left_semi")
    w = Window.partitionBy("brand").orderBy(F.abs(F.col("deviation_pct")).desc(), F.col("channel"), F.col("metric"))
    dev = F.col("deviation_pct")
    rising_good = F.col("metric") == "conversions"
    direction = (F.when(dev == 0, "flat")
                 .when((dev > 0) == rising_good, "over")
                 .otherwise("under"))
    return (eligible.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("brand", "channel", "metric", "current_value", "baseline", "deviation_pct",
                    direction.alias("direction")))


def focus_context(focus: DataFrame, current: DataFrame, as_of: dt.date, weeks: int = HIGH_WEEKS) -> DataFrame:
    """The focus signal with its context: a ``weeks``-week high or not, and its cost against the brand's paid channels.

    Weeks without a value, such as a cost without any spend, are passed over.
    """
    weekly = (_weeks(current, as_of, weeks).groupBy(*PAIR, "_week")
              .agg(F.coalesce(F.sum("conversions"), F.lit(0)).cast("double").alias("conversions"), F.sum("spend").cast("double").alias("spend")))
    cost = F.try_divide("spend", "conversions")
    now = F.col("_week") == 0
    # A week without any row has no conversions, which can't beat this week's.
    highs = weekly.groupBy(*PAIR).agg(*[
        (F.coalesce(F.max(F.when(now, value)), F.lit(0.0)) >= F.coalesce(F.max(F.when(~now, value)), F.lit(0.0))).alias(name)
        for name, value in (("high_conversions", F.col("conversions")), ("high_cost", cost))])
    is_high = F.when(F.col("metric") == "conversions", F.col("high_conversions")).otherwise(F.col("high_cost"))
    ratios = paid_cost_ratio(current, as_of).select(*PAIR, F.col("ratio").alias("paid_cost_ratio"))
    return (focus.join(highs, PAIR, "left").join(ratios, PAIR, "left")
            .select(*PAIR, "metric", "deviation_pct", "direction", is_high.alias("is_six_week_high"), "paid_cost_ratio"))


def channel_home_view(freshness: DataFrame, summary: DataFrame, trend: DataFrame) -> DataFrame:
    """Dashboard home rows: sync status always; totals and trend only when fresh."""
    fresh = F.col("status") == "fresh"
    shown = ["spend", "impressions", "clicks", "conversions", "cost_per_conversion", "pct_change", "trend"]
    joined = (freshness.select(*PAIR, "status", "last_synced_at", "age_hours")
              .join(summary, PAIR, "left")
              .join(trend.select(*PAIR, "pct_change", "trend"), PAIR, "left"))
    cols = [F.when(fresh, F.col(c)).alias(c) for c in shown]
    cols[4] = cols[4].alias("cost_per_conversion", metadata=DERIVED)
    return joined.select(*PAIR, "status", "last_synced_at", "age_hours", *cols)


CURRENT_FACTS_SQL = """
select * exclude (r) from (
  select *, row_number() over (partition by brand, channel, city, date order by loaded_at desc,
      conversions desc nulls last, clicks desc nulls last, spend desc nulls last, impressions desc nulls last) as r
  from channel_daily) where r = 1
"""

_CUR = "with cur as (" + CURRENT_FACTS_SQL.strip() + ")\n"


def _cpc_sql(spend: str, conv: str) -> str:
    """spend / conversions in exact cents, rounded half away from zero."""
    cents = f"cast(round(({spend}) * 100) as hugeint)"
    return (f"(case when {spend} is null or {conv} is null or {conv} = 0 then null else "
            f"sign({cents}) * ((2 * abs({cents}) + {conv}) // (2 * {conv})) / 100e0 end)")


CHANNEL_DAILY_MERGE_SQL = CURRENT_FACTS_SQL

CHANNEL_STREAM_TOTALS_SQL = _CUR + """
select brand, channel, date, sum(spend) as spend, sum(impressions) as impressions, sum(clicks) as clicks,
       sum(conversions) as conversions
from cur group by brand, channel, date
"""

CHANNEL_WEEKLY_TREND_SQL = _CUR + f"""
select brand, channel, cast(date_trunc('week', date) as date) as week_start, count(*) as fact_rows,
       sum(spend) as spend, sum(impressions) as impressions, sum(clicks) as clicks, sum(conversions) as conversions,
       {_cpc_sql('sum(spend)', 'sum(conversions)')} as cost_per_conversion
from cur group by all
"""

CHANNEL_SCOPE_SQL = _CUR + """
select * from cur where date between date '{as_of}' - 6 and date '{as_of}'
"""

CHANNEL_SUMMARY_SQL = _CUR + f"""
select brand, channel, sum(spend) as spend, sum(impressions) as impressions, sum(clicks) as clicks,
       sum(conversions) as conversions, {_cpc_sql('sum(spend)', 'sum(conversions)')} as cost_per_conversion
from cur where date between date '{{as_of}}' - 6 and date '{{as_of}}' group by brand, channel
"""

CHANNEL_WOW_TREND_SQL = _CUR + """
select *, case when pct_change is null then null when pct_change > 1 then 'up' when pct_change < -1 then 'down'
               else 'flat' end as trend
from (select brand, channel, this_week, prior_week,
             case when prior_week = 0 then null else (this_week - prior_week) / prior_week * 100e0 end as pct_change
      from (select brand, channel,
                   coalesce(sum(conversions) filter (where date >= date '{as_of}' - 6), 0) as this_week,
                   coalesce(sum(conversions) filter (where date < date '{as_of}' - 6), 0) as prior_week
            from cur where date between date '{as_of}' - 13 and date '{as_of}' group by brand, channel))
"""

CHANNEL_BASELINE_SQL = _CUR + """,
agg as (select brand, channel,
          coalesce(sum(conversions) filter (where date >= date '{as_of}' - 6), 0) as c0,
          coalesce(sum(conversions) filter (where date < date '{as_of}' - 6), 0) as cb,
          sum(spend) filter (where date >= date '{as_of}' - 6) as s0,
          sum(spend) filter (where date < date '{as_of}' - 6) as sb
        from cur where date between date '{as_of}' - 34 and date '{as_of}' group by brand, channel),
m as (select brand, channel, 'conversions' as metric, cast(c0 as double) as current_value, cb / 4e0 as baseline from agg
      union all
      select brand, channel, 'cost_per_conversion', case when c0 = 0 then null else cast(s0 as double) / c0 end,
             case when cb = 0 then null else cast(sb as double) / cb end from agg)
select *, case when current_value is null or baseline is null or baseline = 0 then null
               else (current_value - baseline) / baseline * 100e0 end as deviation_pct
from m
"""

CHANNEL_FRESHNESS_SQL = """
with pairs as (select distinct brand, channel from channel_syncs union select distinct brand, channel from channel_daily),
inst as (select brand, channel, synced_at, bool_or(not connected) as disc,
                min(case when not connected then error end) as err
         from channel_syncs where synced_at <= timestamptz '{now}' group by all),
latest as (select brand, channel, arg_max(disc, synced_at) as disc, arg_max(err, synced_at) as err,
                  max(synced_at) as last_synced_at from inst group by all)
select p.brand, p.channel, l.last_synced_at,
       (epoch_us(timestamptz '{now}') - epoch_us(l.last_synced_at)) / 3.6e9 as age_hours,
       case when l.disc then 'disconnected'
            when l.last_synced_at is null or (epoch_us(timestamptz '{now}') - epoch_us(l.last_synced_at)) / 3.6e9 > 24
            then 'stale' else 'fresh' end as status,
       case when l.disc then l.err end as last_error
from pairs p left join latest l on l.brand = p.brand and l.channel = p.channel
"""

CONNECTOR_OUTAGES_SQL = """
with s as (select distinct brand, channel, synced_at, connected, rows_loaded, error from channel_syncs),
st as (select brand, channel, max(synced_at) as last, max(synced_at) filter (where connected) as last_ok
       from s group by all),
j as (select s.*, st.last, st.last_ok from s join st using (brand, channel))
select brand, channel,
       coalesce(min(synced_at) filter (where last_ok is null or synced_at > last_ok), max(last)) as outage_start,
       case when count(*) filter (where last_ok is null or synced_at > last_ok) > 0
            then count(*) filter (where last_ok is null or synced_at > last_ok)
            else count(*) filter (where synced_at = last and not connected) end as failures,
       min(error) filter (where synced_at = last and not connected) as last_error
from j group by brand, channel
having bool_or(synced_at = last and not connected)
"""

CHANNEL_DUPLICATE_KEYS_SQL = """
select brand, channel, city, date, count(*) as landings,
       count(distinct (spend, impressions, clicks, conversions)) as versions,
       min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at
from channel_daily group by all having count(*) >= 2
"""

SIX_WEEK_HIGH_SQL = _CUR + """
select brand, channel, w0 as this_week, greatest(w0, w1, w2, w3, w4, w5) as six_week_max,
       w0 = greatest(w0, w1, w2, w3, w4, w5) as is_six_week_high
from (select brand, channel, coalesce(sum(conversions) filter (where date between date '{as_of}' - 6 and date '{as_of}' - 0), 0) as w0,
             coalesce(sum(conversions) filter (where date between date '{as_of}' - 13 and date '{as_of}' - 7), 0) as w1,
             coalesce(sum(conversions) filter (where date between date '{as_of}' - 20 and date '{as_of}' - 14), 0) as w2,
             coalesce(sum(conversions) filter (where date between date '{as_of}' - 27 and date '{as_of}' - 21), 0) as w3,
             coalesce(sum(conversions) filter (where date between date '{as_of}' - 34 and date '{as_of}' - 28), 0) as w4,
             coalesce(sum(conversions) filter (where date between date '{as_of}' - 41 and date '{as_of}' - 35), 0) as w5
      from cur where date between date '{as_of}' - 41 and date '{as_of}' group by brand, channel)
"""

PAID_COST_RATIO_SQL = _CUR + """,
per as (select brand, channel, sum(spend) as s, coalesce(sum(conversions), 0) as c
        from cur where date between date '{as_of}' - 6 and date '{as_of}' and spend is not null group by all),
b as (select *, sum(s) over (partition by brand) as bs, sum(c) over (partition by brand) as bc from per),
r as (select brand, channel, case when c = 0 then null else cast(s as double) / c end as channel_cpc,
             case when bc = 0 then null else cast(bs as double) / bc end as brand_paid_cpc from b)
select *, case when brand_paid_cpc is null or brand_paid_cpc = 0 then null else channel_cpc / brand_paid_cpc end as ratio
from r
"""

FOCUS_SIGNAL_SQL = """
with base as ({baseline}),
fresh as (select brand, channel from ({freshness}) where status = 'fresh'),
e as (select b.* from base b semi join fresh f on f.brand = b.brand and f.channel = b.channel
      where deviation_pct is not null),
r as (select *, row_number() over (partition by brand order by abs(deviation_pct) desc, channel, metric) as rn from e)
select brand, channel, metric, current_value, baseline, deviation_pct,
       case when deviation_pct = 0 then 'flat'
            when (deviation_pct > 0) = (metric = 'conversions') then 'over' else 'under' end as direction
from r where rn = 1
"""

CHANNEL_HOME_VIEW_SQL = """
with f as ({freshness}), s as ({summary}), t as ({trend})
select f.brand, f.channel, f.status, f.last_synced_at, f.age_hours,
       case when f.status = 'fresh' then s.spend end as spend,
       case when f.status = 'fresh' then s.impressions end as impressions,
       case when f.status = 'fresh' then s.clicks end as clicks,
       case when f.status = 'fresh' then s.conversions end as conversions,
       case when f.status = 'fresh' then s.cost_per_conversion end as cost_per_conversion,
       case when f.status = 'fresh' then t.pct_change end as pct_change,
       case when f.status = 'fresh' then t.trend end as trend
from f left join s using (brand, channel) left join t using (brand, channel)
"""


def _strip_with(sql: str) -> str:
    return sql.strip()


FOCUS_SIGNAL_FULL_SQL = FOCUS_SIGNAL_SQL.replace("{baseline}", _strip_with(CHANNEL_BASELINE_SQL)).replace(
    "{freshness}", _strip_with(CHANNEL_FRESHNESS_SQL))

CHANNEL_HOME_VIEW_FULL_SQL = (CHANNEL_HOME_VIEW_SQL
                              .replace("{freshness}", _strip_with(CHANNEL_FRESHNESS_SQL))
                              .replace("{summary}", _strip_with(CHANNEL_SUMMARY_SQL).replace("{{as_of}}", "{as_of}"))
                              .replace("{trend}", _strip_with(CHANNEL_WOW_TREND_SQL)))
