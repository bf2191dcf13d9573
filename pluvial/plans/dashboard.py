"""Nightly refresh of the channel dashboard views.

The current fact table is computed once and written, then every view is
built from that written table (not from the landed facts again) and
written beside it: summary, week-over-week trend, baseline, focus signal
with its context, freshness, the home view and the weather in each brand's markets. The result is a small manifest of what was
written, which a dashboard reads to show the refresh time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial import schemas
from pluvial.operators import campaign, channels

VIEWS = ("channel_summary", "channel_wow_trend", "channel_baseline", "focus_signal", "channel_freshness",
         "channel_home_view", "focus_context", "brand_market_weather")


def refresh_dashboard(spark: SparkSession, facts: DataFrame, syncs: DataFrame, weather: DataFrame, target: str,
                      as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Write every dashboard view under ``target``; returns (view, path, rows, refreshed_at).

    ``weather`` has one daily row per city and date.
    """
    target = target.rstrip("/")
    current_path = f"{target}/current_facts"
    (channels.current_facts(facts).hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(current_path))
    current = spark.read.schema(schemas.CHANNEL_DAILY).parquet(current_path).select(schemas.CHANNEL_DAILY_COLUMNS)
    summary = channels.channel_summary(channels.channel_scope(current, as_of))
    trend = channels.channel_wow_trend(current, as_of)
    baseline = channels.channel_baseline(current, as_of)
    freshness = channels.channel_freshness(syncs, current, now)
    views = {"channel_summary": summary, "channel_wow_trend": trend, "channel_baseline": baseline,
             "channel_freshness": freshness, "brand_market_weather": campaign.brand_market_weather(current, weather, as_of)}
    for name, view in views.items():
        view.write.mode("overwrite").parquet(f"{target}/{name}")
    written = {name: spark.read.parquet(f"{target}/{name}") for name in views}
    focus = channels.focus_signal(written["channel_baseline"], written["channel_freshness"])
    home = channels.channel_home_view(written["channel_freshness"], written["channel_summary"],
                                      written["channel_wow_trend"])
    focus.write.mode("overwrite").parquet(f"{target}/focus_signal")
    channels.focus_context(spark.read.parquet(f"{target}/focus_signal"), current, as_of).write.mode("overwrite").parquet(f"{target}/focus_context")
    home.write.mode("overwrite").parquet(f"{target}/channel_home_view")
    manifest = [(name, f"{target}/{name}", spark.read.parquet(f"{target}/{name}").count()) for name in VIEWS]
    return (spark.createDataFrame(manifest, "view string, path string, rows bigint")
            .withColumn("refreshed_at", F.current_timestamp()))
