"""Exact nearest vectors by inner product, with a vector-approximation file."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, saved

#: Vectors in one block of queries or candidates; a pair of blocks meets in one task.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
#: Cells into which a vector's range is cut in the approximation: one byte tells them apart.
CELLS = 256
#: Larger components after scaling are refused, as their scores may not fit 64 bits.
LARGEST = 1 << 26


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down, as ``v``.

    Leaves out vectors that are null or hold a null, NaN or infinite
    component. Fails on components beyond +-``LARGEST`` after scaling, with which scores of up to
    2,048 dimensions could leave the range of a long.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floor = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double") * scale) <= LARGEST, F.floor(x.cast("double") * scale))
                        .otherwise(F.raise_error(F.concat(F.lit("vector component too large for exact scores: "), x.cast("string")))))
    return vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", floor.alias("v"))


def approximation(vectors: DataFrame, k: int) -> DataFrame:
    """Distinct vectors with their cells: ``row``, ``v``, ``low``, ``step``, ``cells``, ``ids``, ``first_id`` and ``one_id``.

    Each vector's own range is cut into ``CELLS`` cells of ``step`` integers from ``low`` on, so a
    few large components somewhere don't make the others' cells coarse. Cells take a
    byte a dimension. ``ids`` are the smallest ids of equal vectors, enough for
    ``k`` hits besides any one query's own id, and ``one_id`` tells whether all are ``first_id``.
    """
    per_id = Window.partitionBy("v", "vec_id").orderBy("vec_id")
    per_vector = Window.partitionBy("v").orderBy("vec_id")
    kept = (vectors.withColumn("_r", F.row_number().over(per_id)).where(F.col("_r") <= k)
            .withColumn("_r", F.row_number().over(per_vector)).where(F.col("_r") <= 2 * k))
    low = F.coalesce(F.array_min("v"), F.lit(0))
    span = F.coalesce(F.array_max("v"), F.lit(0)) - low + 1
    return (kept.groupBy("v").agg(F.collect_list("vec_id").alias("ids"))
            .select(F.monotonically_increasing_id().alias("row"), "v", "ids", F.array_min("ids").alias("first_id"),
                    (F.array_min("ids") == F.array_max("ids")).alias("one_id"), low.alias("low"), F.ceil(span / CELLS).alias("step"))
            .withColumn("cells", F.transform("v", lambda x: (F.floor((x - F.col("low")) / F.col("step")) - CELLS // 2).cast("tinyint"))))


def matrix(rows: pd.Series, width: int, kind: type = np.float64) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=kind)
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


class CellBounds:
    """Bounds of inner products with candidates of which only the cells are known.

    Components past a vector's end are 0 on both sides.
    """

    def __init__(self, cells: pd.Series, low: np.ndarray, step: np.ndarray, width: int):
        inside = np.arange(width) < cells.map(len).to_numpy()[:, None]
        self.start = np.where(inside, low[:, None] + (matrix(cells, width) + CELLS // 2) * step[:, None], 0.0).T
        self.spare = np.where(inside, step[:, None] - 1, 0.0).T

    def of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that each product can be, with room for the rounding of doubles."""
        at_start = queries @ self.start
        slack = 1e-12 * (np.abs(queries) @ (np.abs(self.start) + self.spare))
        return (at_start + np.minimum(queries, 0) @ self.spare - slack,
                at_start + np.maximum(queries, 0) @ self.spare + slack)


def search(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both sides hold ``vec_id`` and integer vectors ``v``. Returns query_id, rank
    from 1, vec_id and score; ties go to the smaller id and fewer rows come
    back where there are fewer candidates. A row is no candidate for its own
    id, and an id that several queries share is asked once. Candidates repeated whole are hits of their own.
    Of vectors with unequal lengths the shorter one counts as padded with zeros.

    Each block of queries meets each block of candidates in one task, which sees the candidates' cells alone
    and drops those whose upper bound is below the ``k``-th best lower bound.
    Exact vectors are read only for what no block could rule out.
    """
    spark = queries.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    file = saved(approximation(candidates, k), "vector-cells")
    sizes = queries.agg(F.count("*")).first()[0], file.agg(F.count("*")).first()[0]
    query_blocks, blocks = -(-sizes[0] // QUERY_BLOCK) or 1, -(-sizes[1] // CANDIDATE_BLOCK) or 1
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("q")
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("c")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("c")
    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q")
    asked = queries.select("vec_id", "v", query_block, every_block)
    offered = file.select("row", "first_id", "one_id", "low", "step", "cells", every_query_block, block)

    def possible(asking: pd.DataFrame, offering: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(offering):
            width = max(1, asking["v"].map(len).max(), offering["cells"].map(len).max())
            rows, own = offering["row"].to_numpy(np.int64), asking["vec_id"].to_numpy(np.int64)
            first_id, one_id = offering["first_id"].to_numpy(np.int64), offering["one_id"].to_numpy(bool)
            bounds = CellBounds(offering["cells"], *(offering[c].to_numpy(np.float64) for c in ("low", "step")), width)
            for first in range(0, len(own), 256):
                ids = own[first:first + 256]
                least, most = bounds.of(matrix(asking["v"].iloc[first:first + 256], width))
                itself = one_id & (first_id == ids[:, None])
                least[itself] = most[itself] = -np.inf
                enough = np.partition(least, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(ids), -np.inf)
                query, at = np.nonzero((most >= enough[:, None]) & ~itself)
                found.append(pd.DataFrame({"query_id": ids[query], "row": rows[at], "least": least[query, at], "most": most[query, at]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "row": [], "least": [], "most": []})

    tasks = max(query_blocks * blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    left = (asked.repartition(tasks, "q", "c").groupBy("q", "c").cogroup(offered.repartition(tasks, "q", "c").groupBy("q", "c"))
            .applyInPandas(possible, "query_id long, row long, least double, most double"))
    # The k-th best lower bound over all blocks rules out more.
    by_least = Window.partitionBy("query_id").orderBy(F.desc("least"), "row")
    ranked = saved(left, "vector-candidates").withColumn("_r", F.row_number().over(by_least))
    enough = F.min(F.when(F.col("_r") == k, F.col("least"))).over(Window.partitionBy("query_id"))
    wanted = ranked.withColumn("_enough", enough).where(F.col("_enough").isNull() | (F.col("most") >= F.col("_enough")))

    product = F.aggregate(F.zip_with("v", "asked", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("long"), lambda a, b: a + b)
    scored = (wanted.select("query_id", "row").join(file.select("row", "v", "ids"), "row")
              .join(queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("asked")), "query_id")
              .select("query_id", product.alias("score"), F.explode("ids").alias("vec_id")).where("vec_id <> query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = integer_vectors(corpus_table(spark, data_dir, "embeddings").where("vec_id is not null"))
    return search(vectors.where(F.col("vec_id") % 50 == 0), vectors)
