"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes its rows to its own folder ``<table>/batch_id=<n>``
with overwrite. When a query restarts from its checkpoint, Spark replays an
uncommitted batch under the same id, and the replay replaces that folder
instead of adding rows, so output is neither lost nor doubled. This suits rows that never
change; changing ones go to a table through ``pluvial.plans.tables.merge_changes``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def write_batch(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's rows to their folder; returns them as read from there alone."""
    path = f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_all(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every row written to ``table`` with its batch id (empty if nothing was written)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], full)

