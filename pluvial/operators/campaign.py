"""Weather effects on campaigns: current ad facts joined to current daily weather.

Facts are the current channel rows; weather is the latest stored version of
each city-day. Both sides are keyed by (city, date), so the join is a
single co-partitioned shuffle join (or a broadcast when the planner sees a
small side); the reports then aggregate per brand and channel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvial.functions.numeric import REPORT_DECIMAL, half_up_round
from pluvial.operators.channels import DERIVED, PAIR, cost_per_conversion

WEATHER_COLUMNS = ["temp_mean_c", "total_precipitation_mm", "feels_like_category", "is_rainy_day",
                   "weather_marketing_score"]
FACT_COLUMNS = ["brand", "channel", "city", "date", "spend", "impressions", "clicks", "conversions"]
MIN_FIT_POINTS = 3


def weather_campaign_join(current: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Each current fact with its city-day weather (NULL when there is none)."""
    w = weather.select("city", "date", *WEATHER_COLUMNS)
    return current.select(FACT_COLUMNS).join(w, ["city", "date"], how).select(*FACT_COLUMNS, *WEATHER_COLUMNS)


def rain_conversion_lift(current: DataFrame, weather: DataFrame) -> DataFrame:
    """Per pair: mean daily conversions on rainy against dry city-days."""
    rows = weather_campaign_join(current, weather, "inner").where(F.col("conversions").isNotNull())
    rainy = F.col("is_rainy_day")
    out = (rows.groupBy(*PAIR)
           .agg(F.count_if(rainy).alias("rainy_days"), F.count_if(~rainy).alias("dry_days"),
                F.avg(F.when(rainy, F.col("conversions"))).alias("rainy_mean"),
                F.avg(F.when(~rainy, F.col("conversions"))).alias("dry_mean")))
    lift = F.try_divide(F.col("rainy_mean") - F.col("dry_mean"), F.when(F.col("dry_mean") != 0, F.col("dry_mean")))
    return out.withColumn("lift_pct", lift * 100.0)


def explained_change(current: DataFrame, weather: DataFrame, as_of: dt.date, history_weeks: int = 4) -> DataFrame:
    """Per pair: this week's conversions beside what is usual, and what is usual in this week's weather.

    Both are expected from the ``history_weeks`` weeks before: the mean of all city-days, and the mean of those as rainy or
    dry as each of this week's, or of all where no such day is known. Their
    difference is the part of the change that the weather explains.
    """
    week = F.floor(F.datediff(F.lit(as_of), "date") / 7)
    days = (weather_campaign_join(current, weather, "inner")
            .where(F.col("conversions").isNotNull() & week.between(0, history_weeks)))
    now, conversions = week == 0, F.col("conversions")
    by_rain = days.groupBy(*PAIR, "is_rainy_day").agg(
        F.count_if(now).alias("days"), F.coalesce(F.sum(F.when(now, conversions)), F.lit(0)).alias("conversions"),
        F.count_if(~now).alias("past_days"), F.sum(F.when(~now, conversions)).alias("past"))
    # At most three rows a pair from here on: rainy, dry and unknown.
    pair = Window.partitionBy(*PAIR)
    usual = F.try_divide(F.sum("past").over(pair), F.sum("past_days").over(pair))
    alike = F.try_divide(F.col("past"), F.col("past_days"))
    return (by_rain.withColumn("_usual", usual).withColumn("_alike", F.coalesce(alike, "_usual"))
            .groupBy(*PAIR).agg(F.sum("days").alias("city_days"), F.sum("conversions").alias("conversions"),
                                (F.sum("days") * F.first("_usual")).alias("usual_conversions"),
                                F.sum(F.col("days") * F.col("_alike")).alias("weather_conversions"))
            .where((F.col("city_days") > 0) & F.col("usual_conversions").isNotNull()))


def category_conversion_mix(current: DataFrame, weather: DataFrame) -> DataFrame:
    """Per brand and feels-like category: fact rows, conversions, spend, cost per conversion."""
    rows = weather_campaign_join(current, weather, "inner")
    out = (rows.groupBy("brand", "feels_like_category")
           .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("conversions").alias("conversions"),
                F.sum("spend").alias("spend")))
    cpc = cost_per_conversion(F.col("spend"), F.col("conversions"))
    return out.select("*", cpc.alias("cost_per_conversion", metadata=DERIVED))


def weather_sensitivity_fit(current: DataFrame, weather: DataFrame, min_points: int = MIN_FIT_POINTS) -> DataFrame:
    """Per pair: least-squares line of daily conversions on the marketing score.

    Built from population moments (one pass of running sums per group):
    slope = cov(x, y) / var(x), intercept = mean(y) - slope * mean(x),
    r2 = cov^2 / (var(x) * var(y)). Divisions by a zero variance give NULL
    (``try_divide``) rather than failing the job, which matters because the
    aggregates are evaluated for every group before the point-count filter.
    Pairs need ``min_points`` points and more than one distinct score.
    """
    rows = (weather_campaign_join(current, weather, "inner").where(F.col("conversions").isNotNull())
            .select(*PAIR, F.col("weather_marketing_score").alias("x"), F.col("conversions").cast("double").alias("y")))
    out = (rows.groupBy(*PAIR)
           .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("_xmin"), F.max("x").alias("_xmax"),
                F.covar_pop("y", "x").alias("_cov"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
                F.avg("x").alias("_mx"), F.avg("y").alias("_my")))
    slope = F.try_divide(F.col("_cov"), F.col("_vx"))
    r2 = F.try_divide(F.col("_cov") * F.col("_cov"), F.col("_vx") * F.col("_vy"))
    return (out.where((F.col("n") >= min_points) & (F.col("_xmin") < F.col("_xmax")))
            .select(*PAIR, "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                    r2.alias("r2")))


def brand_market_weather(current: DataFrame, weather: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Per brand: last week's weather in the cities where it ran ads.

    Weather is aggregated per city first and joined to the (brand, city)
    markets, so no fact row is multiplied by weather rows.
    """
    start = F.date_sub(F.lit(as_of), days - 1)
    in_week = (F.col("date") >= start) & (F.col("date") <= F.lit(as_of))
    markets = current.where(in_week).select("brand", "city").distinct()
    score = F.col("weather_marketing_score").try_cast(REPORT_DECIMAL)
    per_city = (weather.where(in_week).groupBy("city")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_rainy_day")).alias("_rainy"),
                     F.sum(score).alias("_s")))
    out = (markets.join(per_city, "city", "left").groupBy("brand")
           .agg(F.count(F.lit(1)).alias("markets"), F.coalesce(F.sum("_n"), F.lit(0)).alias("city_days"),
                F.coalesce(F.sum("_rainy"), F.lit(0)).alias("rainy_city_days"), F.sum("_s").alias("_s")))
    avg = F.try_divide(F.col("_s"), F.when(F.col("city_days") > 0, F.col("city_days")).cast("decimal(20,0)"))
    return out.select("brand", F.col("markets").cast("bigint"), F.col("city_days").cast("bigint"),
                      F.col("rainy_city_days").cast("bigint"), half_up_round(avg, 2).alias("avg_score"))


def _joined_sql() -> str:
    from pluvial.operators.channels import CURRENT_FACTS_SQL
    from pluvial.operators.stored import DAILY_LATEST_VERSION_SQL
    return ("with cur as (" + CURRENT_FACTS_SQL.strip() + "),\nwx as (" + DAILY_LATEST_VERSION_SQL.strip() + "),\n"
            "j as (select c.brand, c.channel, c.city, c.date, c.spend, c.impressions, c.clicks, c.conversions,\n"
            "             w.temp_mean_c, w.total_precipitation_mm, w.feels_like_category, w.is_rainy_day,\n"
            "             w.weather_marketing_score, w.city is not null as has_weather\n"
            "      from cur c left join wx w on w.city = c.city and w.date = c.date)\n")


JOINED_SQL = _joined_sql()

WEATHER_CAMPAIGN_JOIN_SQL = JOINED_SQL + "select * exclude (has_weather) from j\n"

RAIN_CONVERSION_LIFT_SQL = JOINED_SQL + """
select *, case when rainy_mean is null or dry_mean is null or dry_mean = 0 then null
               else (rainy_mean - dry_mean) / dry_mean * 100e0 end as lift_pct
from (select brand, channel, count_if(is_rainy_day) as rainy_days, count_if(not is_rainy_day) as dry_days,
             avg(conversions) filter (where is_rainy_day) as rainy_mean,
             avg(conversions) filter (where not is_rainy_day) as dry_mean
      from j where has_weather and conversions is not null group by brand, channel)
"""

CATEGORY_CONVERSION_MIX_SQL = JOINED_SQL + """
select brand, feels_like_category, count(*) as fact_rows, sum(conversions) as conversions, sum(spend) as spend,
       case when sum(spend) is null or sum(conversions) is null or sum(conversions) = 0 then null else
         sign(cast(round(sum(spend) * 100) as hugeint)) * ((2 * abs(cast(round(sum(spend) * 100) as hugeint))
           + sum(conversions)) // (2 * sum(conversions))) / 100e0 end as cost_per_conversion
from j where has_weather group by brand, feels_like_category
"""

WEATHER_SENSITIVITY_FIT_SQL = JOINED_SQL + """
select brand, channel, count(*) as n, regr_slope(conversions, weather_marketing_score) as slope,
       regr_intercept(conversions, weather_marketing_score) as intercept,
       case when var_pop(conversions) = 0 then null
            else power(corr(conversions, weather_marketing_score), 2) end as r2
from j where has_weather and conversions is not null group by brand, channel
having count(*) >= 3 and min(weather_marketing_score) < max(weather_marketing_score)
"""

BRAND_MARKET_WEATHER_SQL = """
with cur as ({cur}), wx as ({wx}),
m as (select distinct brand, city from cur where date between date '{{as_of}}' - 6 and date '{{as_of}}'),
pc as (select city, count(*) as n, count_if(is_rainy_day) as rainy,
              sum(cast(round(weather_marketing_score * 100) as hugeint)) as s
       from wx where date between date '{{as_of}}' - 6 and date '{{as_of}}' group by city),
b as (select m.brand, count(*) as markets, coalesce(sum(pc.n), 0) as city_days, coalesce(sum(pc.rainy), 0) as rainy_city_days,
             sum(pc.s) as s from m left join pc using (city) group by m.brand)
select brand, markets, city_days, rainy_city_days,
       case when city_days = 0 then null else sign(s) * ((2 * abs(s) + city_days) // (2 * city_days)) / 100e0 end as avg_score
from b
"""


def _brand_market_sql() -> str:
    from pluvial.operators.channels import CURRENT_FACTS_SQL
    from pluvial.operators.stored import DAILY_LATEST_VERSION_SQL
    return BRAND_MARKET_WEATHER_SQL.format(cur=CURRENT_FACTS_SQL.strip(), wx=DAILY_LATEST_VERSION_SQL.strip())


BRAND_MARKET_WEATHER_FULL_SQL = _brand_market_sql()
