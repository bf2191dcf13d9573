"""Score documents for toxicity with a factorization machine over hashed terms."""

from __future__ import annotations

import dataclasses
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table

TERM = re.compile(r"\w+")
#: Terms fall into 2 ** 22 hash cells, so that few words of a language share one.
CELLS = 1 << 22


def term_cells(text: str | None) -> np.ndarray:
    """The hash cells of a text's distinct lower-case words, ascending."""
    words = set(TERM.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % CELLS for w in words),
                                 np.int64, len(words)))


@dataclasses.dataclass
class FactorizationMachine:
    """A bias, a weight per term, and factors whose products weigh pairs of terms.

    The score of a text with term set S is the logistic function of
    ``bias + sum(w_i) + sum over pairs of S (v_i . v_j)``, so an insult next to
    a group's name can count for more than the two words apart.
    """

    cells: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def terms(self, cells: np.ndarray) -> np.ndarray:
        """Positions in ``self.cells`` of those cells that the model knows."""
        at = np.searchsorted(self.cells, cells)
        at[at == len(self.cells)] = 0
        return at[self.cells[at] == cells] if len(self.cells) else at[:0]

    def score(self, text: str | None) -> float:
        """Between 0 and 1; a text without known terms has the score of the bias."""
        known = self.terms(term_cells(text))
        v = self.factors[known]
        pairs = 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[known].sum() + pairs, -30, 30))))


def fit(samples: list[np.ndarray], labels: np.ndarray, terms: int = 512, rank: int = 4,
        epochs: int = 30, rate: float = 0.5, decay: float = 0.005, seed: int = 7) -> FactorizationMachine:
    """Fit a machine on term cells and 0/1 labels.

    Keeps the ``terms`` cells whose presence says most about the label (by the
    normal score of the difference in frequency), which shuts out the many rare
    words of long texts. Training is AdaGrad on the log loss.
    """
    labels = np.asarray(labels, dtype=float)
    if not len(labels) or labels.min() == labels.max():
        share = labels.mean() if len(labels) else 0.0
        bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return FactorizationMachine(np.empty(0, np.int64), bias, np.empty(0), np.empty((0, rank)))
    row = np.repeat(np.arange(len(samples)), [len(s) for s in samples])
    cells, column = np.unique(np.concatenate(samples), return_inverse=True)
    seen = np.bincount(column, minlength=len(cells))
    hits = np.bincount(column, weights=labels[row], minlength=len(cells))
    share = labels.mean()
    surprise = np.abs(hits - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:terms])
    place = np.full(len(cells), -1)
    place[chosen] = np.arange(len(chosen))
    known = place[column] >= 0
    row, column = row[known], place[column[known]]
    starts = np.searchsorted(row, np.arange(len(samples) + 1))

    random = np.random.default_rng(seed)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(len(chosen))
    factors = random.normal(0, 0.01, (len(chosen), rank))
    bias_power, weight_power, factor_power = 1.0, np.ones(len(chosen)), np.ones((len(chosen), rank))
    for _ in range(epochs):
        order = random.permutation(len(samples))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            sizes = starts[batch + 1] - starts[batch]
            own = np.repeat(np.arange(len(batch)), sizes)
            items = column[np.arange(sizes.sum()) + np.repeat(starts[batch] - np.cumsum(sizes) + sizes, sizes)]
            v = factors[items]
            total = np.stack([np.bincount(own, v[:, k], len(batch)) for k in range(rank)], 1)
            squares = np.bincount(own, (v**2).sum(1), len(batch))
            margin = bias + np.bincount(own, weights[items], len(batch)) + 0.5 * ((total**2).sum(1) - squares)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]
            touched, at = np.unique(items, return_inverse=True)
            by_weight = np.bincount(at, error[own], len(touched)) + decay * weights[touched]
            pull = error[own, None] * (total[own] - v)
            by_factor = np.stack([np.bincount(at, pull[:, k], len(touched)) for k in range(rank)], 1)
            by_factor += decay * factors[touched]
            bias_power += error.sum() ** 2
            bias -= rate * error.sum() / bias_power**0.5
            weight_power[touched] += by_weight**2
            weights[touched] -= rate * by_weight / weight_power[touched] ** 0.5
            factor_power[touched] += by_factor**2
            factors[touched] -= 0.2 * rate * by_factor / factor_power[touched] ** 0.5
    return FactorizationMachine(cells[chosen], bias, weights, factors)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth, chosen by a hash of their id.

    Rows without an id or a label are passed over. Only hash cells reach the driver.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)

    @F.pandas_udf("array<int>")
    def cells(texts: pd.Series) -> pd.Series:
        return pd.Series([term_cells(t).astype(np.int32) for t in texts], dtype=object)

    # The sample's size is bounded above, so it can go to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", cells("text").alias("cells"))
            .toPandas().sort_values("doc_id", kind="stable"))
    return fit([np.asarray(c, dtype=np.int64) for c in rows["cells"]], rows["toxic"].to_numpy(dtype=float))


def toxic_score(text: Column, model: FactorizationMachine) -> Column:
    """How likely the whole ``text`` is toxic, from 0 to 1.

    Null and empty texts get the score of a text without known words.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)


def with_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from 0.5 on); columns of these names are replaced."""
    clean = docs.drop("score", "predicted").withColumn("score", toxic_score(F.col("text"), model))
    return clean.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, by a model of the labelled ones."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, corpus_table(spark, data_dir, "labels"))
    return with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the model doesn't call toxic, with all their columns. Null and empty texts are judged too."""
    model = train_toxicity(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return docs.where(toxic_score(F.col("text"), model) < 0.5)
