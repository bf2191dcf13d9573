"""Decode landed weather-API payloads.

A payload body is JSON whose ``hourly`` object holds a ``time`` array of
local ``yyyy-MM-ddTHH:mm`` strings and up to four parallel measure arrays.
Landed bodies are dirty: HTML pages, truncated JSON, ``{}``, a null
``hourly``, empty ``time``, readings quoted as strings, arrays shorter or
longer than ``time``. Every payload is either accepted or rejected with the
first reason that applies, in this order:

=============  ===========================================================
no_response    status ``timeout`` or ``connection_error``
http_error     status ``http_error``
bad_json       body is not a JSON object
no_hourly      ``hourly`` absent or null, or ``hourly.time`` absent, null,
               empty or not all strings
bad_value      a measure that is neither absent, null nor an array of
               numbers and nulls (a quoted number, for example)
short_array    a measure array shorter than ``time``
=============  ===========================================================

Bodies are parsed once, as ``variant`` values that keep JSON types apart: a
quoted array, object or number is a string and doesn't pass. Text after the object
makes a body unusable. Repeated payloads are removed after decoding, so that bodies are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvial import schemas

HOURLY_VARIABLES = ",".join(schemas.MEASURES)
NO_RESPONSE_STATUSES = ("timeout", "connection_error")

PARSED_FLAGS = {
    "temperature_2m": "has_temperature",
    "precipitation": "has_precipitation",
    "windspeed_10m": "has_windspeed",
    "relativehumidity_2m": "has_humidity",
}


_NUMBERS = r"^ARRAY<(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\))>$"


def _decoded(payloads: DataFrame) -> DataFrame:
    """Every landed row decoded, repeats included; see ``decode_payloads``."""
    def part(path: str) -> Column:
        return F.try_variant_get("_v", path, "variant")

    # In an array of its own, a body followed by anything else is no single element.
    alone = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    decoded = payloads.withColumn("_v", F.when(F.col("body").rlike(r"\}\s*$"), F.try_parse_json(alone)))
    decoded = decoded.withColumns({
        "_is_obj": F.coalesce(F.schema_of_variant(part("$[0]")).startswith("OBJECT") & part("$[1]").isNull(),
                              F.lit(False)),
        "_time_kind": F.schema_of_variant(part("$[0].hourly.time")),
        "times": F.try_variant_get("_v", "$[0].hourly.time", "array<string>"),
        **{f"_{m}": F.schema_of_variant(part(f"$[0].hourly.{m}")) for m in schemas.MEASURES}})
    bad_value = F.lit(False)
    short = F.lit(False)
    for m in schemas.MEASURES:
        kind = F.col(f"_{m}")
        present = F.coalesce(kind != "VOID", F.lit(False))
        numbers = F.coalesce(kind.rlike(_NUMBERS), F.lit(False))
        decoded = decoded.withColumns({
            m: F.when(numbers, F.try_variant_get("_v", f"$[0].hourly.{m}", "array<double>")),
            PARSED_FLAGS[m]: present})
        bad_value = bad_value | (present & ~numbers)
        short = short | (F.col(m).isNotNull() & (F.size(F.col(m)) < F.size(F.col("times"))))
    status = F.col("status")
    times_ok = F.coalesce((F.col("_time_kind") == "ARRAY<STRING>") & (F.size("times") > 0)
                          & ~F.exists("times", lambda t: t.isNull()), F.lit(False))
    reason = (F.when(status.isin(*NO_RESPONSE_STATUSES), "no_response")
              .when(status == "http_error", "http_error")
              .when(status.isNull() | (status != "ok"), "bad_status")
              .when(~F.col("_is_obj"), "bad_json")
              .when(~times_ok, "no_hourly")
              .when(bad_value, "bad_value")
              .when(short, "short_array"))
    decoded = decoded.withColumn("reason", reason)
    return decoded.select([c for c in decoded.columns if not c.startswith("_") and c != "body"])


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Decode payloads and say why one is unusable; one row per ``payload_id``.

    Returns the payload's metadata plus ``reason`` (NULL when accepted),
    ``times`` and one ``array<double>`` per measure (NULL when absent or
    null), and a ``has_*`` flag per measure. Copies of a payload id are
    identical, so one is kept.
    """
    return _decoded(payloads).dropDuplicates(["payload_id"])


def _rows_where(decoded: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``decoded`` where ``cond`` holds, without a Filter node.

    A filter on a decoded column would be pushed below the decoding
    projection and inline its JSON parsing into the predicate (once per
    reference to it); a generator over a one-element array keeps a single parse
    per payload.
    """
    return decoded.select(F.inline(F.when(cond, F.array(F.struct(*decoded.columns)))))


def accepted_payloads(decoded: DataFrame) -> DataFrame:
    return _rows_where(decoded, F.col("reason").isNull())


def rejected_payloads(decoded: DataFrame) -> DataFrame:
    return _rows_where(decoded, F.col("reason").isNotNull())


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One row per accepted payload: hours received and which measures arrived."""
    columns = ["payload_id", "city", "fetched_at", "n_times", *PARSED_FLAGS.values()]
    slim = (_decoded(payloads).withColumn("n_times", F.size("times").cast("bigint"))
            .select(*columns, "reason").dropDuplicates(["payload_id"]))
    return accepted_payloads(slim).select(columns)


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine report: every unusable payload with the first reason it fails."""
    columns = ["payload_id", "city", "status", "http_status", "reason"]
    return rejected_payloads(_decoded(payloads).select(columns).dropDuplicates(["payload_id"]))


def explode_hourly(decoded: DataFrame, keep: tuple[str, ...] = ("payload_id", "city")) -> DataFrame:
    """One hourly reading row per accepted payload and position of ``time``.

    Measures are taken by position with ``get`` (NULL past the end or for an
    absent measure); elements beyond the length of ``time`` are ignored and
    repeated times are kept. ``transform`` + ``inline`` zip the arrays in one
    generator, without padding to the longest array as ``arrays_zip`` would.
    """
    def at(t: Column, i: Column) -> Column:
        return F.struct(t.alias("time"), *[F.get(F.col(m), i).alias(m) for m in schemas.MEASURES])

    hours = F.when(F.col("reason").isNull(), F.transform(F.col("times"), at))
    return decoded.select(*keep, F.inline(hours))


def _decode_sql() -> str:
    ms = list(enumerate(schemas.MEASURES, start=1))
    extract = ",\n        ".join(
        f"case when json_type(hj) = 'OBJECT' then json_extract(hj, '$.{m}') end as m{i}" for i, m in ms)
    has = ",\n        ".join(f"(m{i} is not null and json_type(m{i}) <> 'NULL') as has{i}" for i, _ in ms)
    numeric = "lambda x: json_type(x) in ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')"
    ok = ",\n        ".join(
        f"(not has{i} or (json_type(m{i}) = 'ARRAY' and coalesce(list_bool_and(list_transform("
        f"json_extract(m{i}, '$[*]'), {numeric})), true))) as ok{i}" for i, _ in ms)
    all_ok = " and ".join(f"ok{i}" for i, _ in ms)
    short = " or ".join(f"(has{i} and json_array_length(m{i}) < json_array_length(tj))" for i, _ in ms)
    return f"""
with p as (select * exclude (rn) from (select *, row_number() over (partition by payload_id) as rn
                                       from weather_payloads) where rn = 1),
d as (select *, coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' else false end, false) as is_obj from p),
h as (select *, case when is_obj then json_extract(body, '$.hourly') end as hj from d),
t as (select *, coalesce(json_type(hj) = 'OBJECT', false) as h_obj,
        case when json_type(hj) = 'OBJECT' then json_extract(hj, '$.time') end as tj,
        {extract} from h),
f as (select *, coalesce(json_type(tj) = 'ARRAY' and json_array_length(tj) > 0 and
                  list_bool_and(list_transform(json_extract(tj, '$[*]'), lambda x: json_type(x) = 'VARCHAR')),
                  false) as time_ok,
        {has} from t),
g as (select *, {ok} from f),
decoded as (
  select *, case when status in ('timeout', 'connection_error') then 'no_response'
                 when status = 'http_error' then 'http_error'
                 when status is null or status <> 'ok' then 'bad_status'
                 when not is_obj then 'bad_json'
                 when not h_obj or not time_ok then 'no_hourly'
                 when not ({all_ok}) then 'bad_value'
                 when {short} then 'short_array' end as reason
  from g)"""


PAYLOAD_DECODE_SQL = _decode_sql()

PARSE_PAYLOADS_SQL = PAYLOAD_DECODE_SQL + """
select payload_id, city, fetched_at, cast(json_array_length(tj) as bigint) as n_times,
       has1 as has_temperature, has2 as has_precipitation, has3 as has_windspeed, has4 as has_humidity
from decoded where reason is null
"""

PAYLOAD_REJECTS_SQL = PAYLOAD_DECODE_SQL + """
select payload_id, city, status, http_status, reason from decoded where reason is not null
"""

EXPLODED_SQL = PAYLOAD_DECODE_SQL + """,
exploded as (
  select payload_id, city, fetched_at, i,
         json_extract_string(tj, '$[' || i || ']') as time,
         cast(json_extract(m1, '$[' || i || ']') as double) as temperature_2m,
         cast(json_extract(m2, '$[' || i || ']') as double) as precipitation,
         cast(json_extract(m3, '$[' || i || ']') as double) as windspeed_10m,
         cast(json_extract(m4, '$[' || i || ']') as double) as relativehumidity_2m
  from (select *, unnest(range(cast(json_array_length(tj) as bigint))) as i from decoded where reason is null))"""

EXPLODE_HOURLY_SQL = EXPLODED_SQL + """
select payload_id, city, time, temperature_2m, precipitation, windspeed_10m, relativehumidity_2m from exploded
"""
