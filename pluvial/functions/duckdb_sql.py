"""SQL fragments for the DuckDB check queries kept beside each operator.

The check queries state what an operator returns in plain SQL so tests
can compare the Spark result with an independent engine over the same
tables. These helpers spell out the rounding rules in DuckDB:

- ``r2``: Python-style rounding of a double to 2 places (exact binary value,
  exact halves to even), via ``printf``.
- ``half_up_mean`` / ``half_up_cents``: exact decimal aggregation of 2-dp
  values with halves rounded away from zero, done in integer cents so that
  no double division is involved.
"""

from __future__ import annotations


def r2(expr: str) -> str:
    return f"cast(printf('%.2f', {expr}) as double)"


def cents(expr: str) -> str:
    """Integer cents of a stored 2-dp double."""
    return f"cast(round(({expr}) * 100) as hugeint)"


def _round_ratio(num: str, den: str, places: int) -> str:
    """num / den (integers, den > 0, num in cents) rounded half away from zero."""
    unit = 10 ** (2 - places)
    scale = 10 ** places
    d = f"(({den}) * {unit})"
    return (f"(sign({num}) * ((2 * abs({num}) + {d}) // (2 * {d})) / {scale}e0)")


def half_up_mean(expr: str, places: int) -> str:
    """Aggregate: mean of 2-dp values, exact, rounded half away from zero."""
    return (f"(case when count({expr}) = 0 then null else "
            f"{_round_ratio(f'sum({cents(expr)})', f'count({expr})', places)} end)")


def half_up_sum(expr: str, places: int) -> str:
    """Aggregate: sum of 2-dp values rounded half away from zero."""
    return (f"(case when count({expr}) = 0 then null else "
            f"{_round_ratio(f'sum({cents(expr)})', '1', places)} end)")


def half_up_max(expr: str, places: int) -> str:
    """Aggregate: max of 2-dp values rounded half away from zero."""
    return (f"(case when count({expr}) = 0 then null else "
            f"{_round_ratio(f'max({cents(expr)})', '1', places)} end)")


def exact_mean(expr: str) -> str:
    """Aggregate: r2(exact decimal sum as a double / count), NULL if no value."""
    return (f"(case when count({expr}) = 0 then null else "
            f"{r2(f'cast(sum(cast({expr} as decimal(18,6))) as double) / count({expr})')} end)")


def exact_sum0(expr: str) -> str:
    """Aggregate: r2(exact decimal sum), 0.0 if no value."""
    return f"coalesce({r2(f'cast(sum(cast({expr} as decimal(18,6))) as double)')}, 0e0)"


def category(t: str) -> str:
    return (f"(case when {t} is null then null when {t} < 15 then 'Cold' when {t} < 25 then 'Mild' "
            f"when {t} < 32 then 'Warm' else 'Hot' end)")


def score(t: str, p: str, w: str) -> str:
    comfort = f"greatest(0e0, 10e0 - abs({t} - 23e0) * 0.5e0)"
    rain = f"least(5e0, {p})"
    wind = f"greatest(0e0, ({w} - 20e0) * 0.05e0)"
    return r2(f"least(10e0, greatest(0e0, {comfort} - {rain} - {wind}))")


def daily_select(src: str, keys: str = "city") -> str:
    """Daily rollup of an hourly relation ``src`` with columns city, time, measures."""
    return f"""
        select {keys}, cast(substr(time, 1, 10) as date) as date,
               max(temperature_2m) as temp_max_c,
               min(temperature_2m) as temp_min_c,
               {exact_mean('temperature_2m')} as temp_mean_c,
               {exact_sum0('precipitation')} as total_precipitation_mm,
               max(windspeed_10m) as max_windspeed_kmh,
               {exact_mean('relativehumidity_2m')} as mean_humidity_pct
        from {src}
        group by all"""


def scored_select(rolled: str, run_date: str, extra: str = "") -> str:
    """Drop, fill, score and stamp a rolled-up daily relation (joined to locations)."""
    return f"""
        select d.city, d.date, l.lat, l.lon,
               coalesce(d.temp_max_c, 0e0) as temp_max_c,
               coalesce(d.temp_min_c, 0e0) as temp_min_c,
               d.temp_mean_c, d.total_precipitation_mm,
               coalesce(d.max_windspeed_kmh, 0e0) as max_windspeed_kmh,
               coalesce(d.mean_humidity_pct, 0e0) as mean_humidity_pct,
               {category('d.temp_mean_c')} as feels_like_category,
               d.total_precipitation_mm > 2e0 as is_rainy_day,
               {score('d.temp_mean_c', 'd.total_precipitation_mm', 'coalesce(d.max_windspeed_kmh, 0e0)')}
                   as weather_marketing_score,
               date '{run_date}' as pipeline_run_date{extra}
        from ({rolled}) d join locations l on l.city = d.city
        where d.temp_mean_c is not null"""
