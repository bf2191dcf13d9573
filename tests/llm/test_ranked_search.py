"""Ranked search against a plain scoring of every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pluvial.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_ranking(items, docs, k):
    held = {i: Counter(TERM.findall(lower(text))) for i, (_, text) in enumerate(docs)}
    lengths = {i: sum(c.values()) for i, c in held.items()}
    n, total = sum(v > 0 for v in lengths.values()), sum(lengths.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, (doc_id, _) in enumerate(docs):
            m = 100 - 25 + (25 * lengths[i] * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * held[i][t]) // (1000 * held[i][t] + 12 * m))
                        for t in TERM.findall(lower(text)) if held[i][t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("batch", [7, 10_000])
def test_same_as_scoring_every_document(spark, batch):
    draw = random.Random(3)
    words = ["Ab", "cd", "ÉA", "éa", "x1", "of", "the", "rare", "zz", "q"]
    texts = [" ".join(draw.choices(words, weights=[5, 5, 2, 2, 3, 30, 40, 1, 1, 1], k=draw.randint(0, 60))) for _ in range(300)]
    docs = list(enumerate(texts)) + [(300, None), (301, ""), (302, ".,;"), (303, "rare " * 20_000), (304, texts[5]), (None, texts[6])]
    items = [(1, "the rare ZZ zz"), (2, "of, the! the"), (3, "Éa"), (4, None), (5, "unknown"), (6, ""), (7, " ".join(words))]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Small batches make later blocks start from the scores of earlier ones.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = ranked_search.search(spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, doc_id string"),
                                     spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string"), 5)
        assert sorted(map(tuple, found.collect())) == plain_ranking(items, docs, 5)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_no_new_documents_once_they_cannot_win():
    """The common term would lift documents 2 to 99 to at most 10 points, below the two already found."""
    class Listed(ranked_search.Postings):
        def __init__(self):
            self.places, self.most = {0: (0, 2), 1: (2, 102)}, {0: 50, 1: 10}
            self.doc = np.concatenate([[0, 1], np.arange(100)])
            self.share = np.concatenate([[50, 40], np.full(100, 10)])

    place, score = ranked_search.best_of_block([(0, 1), (1, 1)], Listed(), 100, 2, 1)
    assert place.tolist() == [0, 1] and score.tolist() == [60, 50]


def test_empty_tables_and_many_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 4)
    docs = spark.createDataFrame([(1, "one two"), (2, "two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (2, "two"), (3, "two one")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_search.search(items, docs).orderBy("item_id", "rank").collect()] == [
        (1, 1, 1), (2, 1, 2), (2, 2, 1), (3, 1, 1), (3, 2, 2)]
    assert ranked_search.search(items.where("false"), docs).count() == 0
    assert ranked_search.search(items, docs.where("false")).count() == 0
