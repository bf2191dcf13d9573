"""The daily classification and scoring rules, as Column expressions.

Thresholds (degrees Celsius, millimetres, km/h) of the marketing rules:
a mean below 15 is Cold, below 25 Mild, below 32 Warm, otherwise Hot; a day
is rainy when its rounded rain total is strictly above 2.0 mm. The score is
a temperature comfort that peaks at 23 C, less a rain penalty capped at 5 and
a wind penalty above 20 km/h, clamped to 0..10 and rounded with ``round2``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvial.functions.numeric import round2

COLD_BELOW = 15.0
MILD_BELOW = 25.0
WARM_BELOW = 32.0
RAINY_ABOVE_MM = 2.0
IDEAL_TEMP_C = 23.0
COMFORT_SLOPE = 0.5
RAIN_PENALTY_CAP = 5.0
WIND_FREE_KMH = 20.0
WIND_SLOPE = 0.05
SCORE_MAX = 10.0


def feels_like_category(temp_mean: Column) -> Column:
    """Cold, Mild, Warm or Hot from a (rounded) mean temperature; NULL stays NULL."""
    return (F.when(temp_mean.isNull(), F.lit(None).cast("string"))
            .when(temp_mean < COLD_BELOW, "Cold")
            .when(temp_mean < MILD_BELOW, "Mild")
            .when(temp_mean < WARM_BELOW, "Warm")
            .otherwise("Hot"))


def is_rainy(total_precipitation: Column) -> Column:
    """True when the rain total is strictly above 2.0 mm."""
    return total_precipitation > F.lit(RAINY_ABOVE_MM)


def marketing_score(temp_mean: Column, precipitation: Column, windspeed: Column) -> Column:
    """Score 0..10 of a day for outdoor marketing; NULL if any input is NULL.

    ``least`` and ``greatest`` skip NULLs, so a NULL input is guarded
    explicitly rather than silently scored as the full penalty.
    """
    comfort = F.greatest(F.lit(0.0), F.lit(SCORE_MAX) - F.abs(temp_mean - F.lit(IDEAL_TEMP_C)) * F.lit(COMFORT_SLOPE))
    rain = F.least(F.lit(RAIN_PENALTY_CAP), precipitation)
    wind = F.greatest(F.lit(0.0), (windspeed - F.lit(WIND_FREE_KMH)) * F.lit(WIND_SLOPE))
    raw = F.least(F.lit(SCORE_MAX), F.greatest(F.lit(0.0), comfort - rain - wind))
    any_null = temp_mean.isNull() | precipitation.isNull() | windspeed.isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(round2(raw))
