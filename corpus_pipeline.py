"""From raw documents to packed training sequences, in five stored stages.

Documents need ``doc_id`` and ``text``; other columns, whatever their names, are kept up
to the last stage. Null and empty texts pass all stages and are packed as a lone end token. Of
repeated rows only the first keeps its text in the second stage, unless they share an id too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm import line_dedup, near_dedup, packing, personal_data, toxicity
from pluvial.llm.common import corpus_table, saved
from pluvial.llm.units import read_text, tokenizer_path


def recounted(docs: DataFrame) -> DataFrame:
    """Set ``n_chars``, if there is one, to the length of the present text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones calls toxic."""
    return toxicity.reject_toxic(spark, docs, data_dir)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold, and documents that are little else.

    As in the next stage, a document that shares four fifths of its text counts as a copy.
    """
    whole = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    cut = line_dedup.remove_repeats(whole)
    left = F.length(line_dedup.trimmed(F.col("text")))
    cut = cut.where((F.col("removed_chunks") == 0) | (left * 5 > left + F.col("removed_chars")))
    return recounted(cut.select(*[F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dedup.keep_one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    detector = personal_data.train_detector(docs)
    return recounted(docs.withColumn("text", personal_data.redacted(F.col("text"), detector)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the remaining documents and place them in sequences of 2048 tokens."""
    return packing.pack_documents(docs, read_text(tokenizer_path("word_bpe_49k.json")))


#: Each stage takes what the one before returned, stored and read again.
STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed pieces."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
