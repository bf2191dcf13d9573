"""Helpers shared by the corpus operators: tables, saved steps, numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.session import fresh_path
from pluvial.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` (such as ``documents``) from ``data_dir`` as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from the written files, so a lost executor costs
    one re-read instead of the whole lineage.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``text`` of ``size`` documents, chosen by a hash of their id.

    Only ids are ranked; the chosen ones are few enough to go to every task, and
    no other text leaves its task.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str,
                slices: int | None = None) -> DataFrame:
    """Add ``out``: gapless numbers from 0 within each ``group``.

    Rows of a group are first spread over ``slices`` by a hash of ``order``
    and numbered slice by slice, so no group ever has to fit one task. The
    table of slice sizes has at most groups x slices rows. Rows equal in all
    ``order`` columns share a slice; their numbers are interchangeable.
    """
    slices = slices or max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*group, "_slice").agg(F.count("*").alias("_n"))
              .select(*group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*group, "_slice").orderBy(*order)
    return (sliced.join(starts, [*group, "_slice"])
            .withColumn(out, F.col("_start") + F.row_number().over(within) - 1)
            .drop("_slice", "_start"))
