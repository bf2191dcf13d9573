"""Read the landed and stored tables with their declared schemas."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvial import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Columns come back in the declared order; Catalyst prunes the ones a
    query does not use and pushes its filters into the Parquet scan.
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select([f.name for f in schema.fields])


def published_parts(spark: SparkSession, path: str) -> tuple[int, list]:
    """The newest published version of a table and its parts, as (date, load); version 0 where there is none.

    A version also lists, without a date, the load that published it. There is
    one part for each date and load that stored rows on it.
    """
    try:
        log = spark.read.schema("date date, load string, version long").parquet(f"{path}/versions")
    except AnalysisException:
        return 0, []
    # Folder names tell the versions, so only the newest list is read however many there are.
    newest = max((int(v) for file in log.inputFiles() for v in re.findall(r"/version=(\d+)/", file)), default=0)
    return newest, log.where(F.col("version") == newest).select("date", "load").collect() if newest else []


def read_daily_table(spark: SparkSession, path: str, schema: T.StructType = schemas.WEATHER_DAILY) -> DataFrame:
    """Read a stored daily weather table: a published one as it stands now, or plain files.

    A published table is read as of this call: loads that finish later
    don't change the DataFrame.
    """
    names = schema.fieldNames()
    version, parts = published_parts(spark, path)
    if not version:
        return spark.read.schema(schema).parquet(path).select(names)
    parts = [(part.load, part.date) for part in parts if part.date]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())]))
            .option("basePath", f"{path}/rows").parquet(*sorted({f"{path}/rows/load={load}" for load, _ in parts})))
    # Both are partition columns, so replaced parts are never read.
    current = F.concat_ws("/", "load", F.col("date").cast("string")).isin([f"{load}/{date}" for load, date in parts])
    return rows.where(current).select(names)


def scan_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored daily row as stored, repeats included, 14 declared columns."""
    return read_table(spark, data_dir, "weather_daily")
