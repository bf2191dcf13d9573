"""Rank documents for text queries, term by term, with accumulators only where a document can still win."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, saved

#: Bytes of query text answered in one pass over the documents; more queries take more passes.
QUERY_BYTES = 4_000_000
#: ASCII letters and digits and every other character from U+0080 on make up terms; only A to Z lose their case.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def count_terms(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """For each document its number of terms, and how often it holds each of the numbered ones."""
    for batch in batches:
        lengths, found, times, ends = [], [], [], [0]
        for text in batch.column(1):
            terms = terms_of(text.as_py())
            held = Counter(filter(numbers.__contains__, terms))
            lengths.append(len(terms))
            found += map(numbers.__getitem__, held)
            times += held.values()
            ends.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                 for values in (found, times)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                         ["doc_id", "n_terms", "terms", "times"])


class Postings:
    """The documents of one block that hold each term, with the share of the term's weight that each one scores."""

    def __init__(self, block: pa.RecordBatch, documents: int, all_terms: int):
        lengths = block.column(1).to_numpy()
        norm = 75 + 25 * lengths * documents // all_terms
        held = block.column(2)
        doc = np.repeat(np.arange(len(block)), pc.list_value_length(held).to_numpy())
        times = block.column(3).flatten().to_numpy().astype(np.int64)
        term = held.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self.doc = doc[order]
        self.share = (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))[order]
        known, starts = np.unique(term[order], return_index=True)
        ends = np.append(starts, len(term))[1:]
        self.places = dict(zip(known.tolist(), zip(starts.tolist(), ends.tolist(), strict=True), strict=True))
        self.most = dict(zip(known.tolist(), np.maximum.reduceat(self.share, starts).tolist(), strict=True)) \
            if len(term) else {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = self.places[term]
        return self.doc[start:end], self.share[start:end]


def best_of_block(query: list[tuple[int, int]], postings: Postings, size: int, k: int,
                  least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best documents of a block that score ``least`` or more.

    ``query`` lists terms and weights, rarest first. Once all terms left can't
    lift a new document to the kth partial score, no further documents are
    taken up; those already scored go on to their exact scores, unless
    they too can no longer reach it.
    """
    query = [(term, weight) for term, weight in query if term in postings.places]
    left = np.cumsum([0] + [weight * postings.most[term] for term, weight in reversed(query)])[::-1]
    score = np.zeros(size, dtype=np.int64)
    done = 0
    while done < len(query) and left[done] >= least:
        term, weight = query[done]
        doc, share = postings.of(term)
        score[doc] += weight * share
        if size >= k:
            least = max(least, int(np.partition(score, size - k)[size - k]))
        done += 1
    alive = np.flatnonzero(score)
    for (term, weight), rest in zip(query[done:], left[done:], strict=False):
        alive = alive[score[alive] + rest >= least]
        doc, share = postings.of(term)
        at = np.minimum(np.searchsorted(doc, alive), len(doc) - 1)
        holds = doc[at] == alive
        score[alive[holds]] += weight * share[at[holds]]
    alive = alive[score[alive] >= least]
    best = alive[np.lexsort((alive, -score[alive]))[:k]]
    return best, score[best]


def rank_blocks(blocks: Iterator[pa.RecordBatch], queries: dict[int, list[tuple[int, int]]], documents: int,
                all_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each block; a score that earlier blocks of the task hold ``k`` times is the least."""
    best = {item: np.zeros(0, dtype=np.int64) for item in queries}
    for block in blocks:
        if not queries or not len(block):
            continue
        # Positions then follow the ids, so that ties go to smaller ones.
        block = block.take(pc.sort_indices(block.column(0)))
        postings = Postings(block, documents, all_terms)
        items, places, scores = [], [], []
        for item, query in queries.items():
            least = int(best[item][0]) if len(best[item]) == k else 1
            place, score = best_of_block(query, postings, len(block), k, least)
            best[item] = np.sort(np.concatenate([best[item], score]))[-k:]
            items.append(np.full(len(place), item))
            places.append(place)
            scores.append(score)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(items), pa.int64()), block.column(0).take(pa.array(np.concatenate(places))),
             pa.array(np.concatenate(scores), pa.int64())], ["item_id", "doc_id", "score"])


def answer(docs: DataFrame, asked: dict[int, Counter], k: int) -> DataFrame:
    """Item, document and score of the best documents for one block of queries, from every task."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    index = saved(docs.mapInArrow(lambda rows: count_terms(rows, numbers),
                                  "doc_id long, n_terms long, terms array<int>, times array<int>"), "term-counts")
    documents, all_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
                   .itertuples(index=False, name=None))

    def weight(number: int) -> int:
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[number] + 1)))

    queries = {item: sorted(((numbers[t], n * weight(numbers[t])) for t, n in terms.items() if numbers[t] in holding),
                            key=lambda term: (holding[term[0]], term[0])) for item, terms in asked.items()}
    return index.where("n_terms > 0").mapInArrow(lambda rows: rank_blocks(rows, queries, documents, all_terms, k),
                                                 "item_id long, doc_id long, score long")


def search(queries: DataFrame, docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query, with ranks from 1 and exact integer scores.

    ``queries`` holds ``item_id`` and ``text``, ``docs`` holds ``doc_id`` and ``text``,
    ids being whole numbers; other columns are not read. A term weighs the more the fewer
    documents hold it, and counts for less in a long document. Each task
    ranks its own documents and returns ``k`` a query at most from each block of them.
    Documents that share no term with a query are not returned, so fewer
    than ``k`` may come back; equal scores are ranked by smaller ``doc_id``, null last.
    Null and empty texts have no terms. Repeated document rows each take a
    rank; of query rows that share an id, the smallest text is asked.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")).where(
        "item_id is not null and text is not null")
    passes = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = []
    for number in range(passes):
        some = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        found.append(answer(docs, {row["item_id"]: Counter(terms_of(row["text"])) for row in some}, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest in wording to each benchmark item, such as to find leaked test questions."""
    return search(corpus_table(spark, data_dir, "benchmark"), corpus_table(spark, data_dir, "documents"))
