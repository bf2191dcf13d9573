"""Mine phrases whose words stand together more often than their parts suggest.

Texts are cut into overlapping chunks wherever their own words trigger a cut, so
that copied passages give equal chunks whatever surrounds them. Phrases are counted
once in each distinct chunk and weighted by how often the chunk occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, saved
from pluvial.llm.near_dedup import mix

#: About one word in this many triggers a cut.
CHUNK_WORDS = 64
#: Size of the filter of frequent phrases that is sent to every task, whatever the corpus: 16 MB, in pieces.
FILTER_BITS = 1 << 27
PIECE_BITS = 1 << 19
#: Text and chunks that a task holds as words at a time, which take about ten times as much memory. Larger portions of
#: chunks hold more copies of a phrase, so fewer rows are counted afterwards.
TEXT_BYTES = 1 << 20
CHUNK_BYTES = 8 << 20
#: Stands for each character that ends a run of words.
STOP = b"."
WORD_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r",
                             b"abcdefghijklmnopqrstuvwxyz " + STOP * 9)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text and the stops between them, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).replace(STOP, b" . ").split()


def numbered(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """A number for each word, equal for equal words, then the 64-bit hash and the word of each number."""
    places = {word: i for i, word in enumerate(set(words))}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, places), np.uint64, len(places))
    return np.fromiter(map(places.__getitem__, words), np.int64, len(words)), hashes, list(places)


def run_hashes(hashes: np.ndarray, words: int, seed: np.ndarray | int = 0) -> np.ndarray:
    """A hash of each run of ``words`` words, by its first word."""
    runs = max(0, len(hashes) - words + 1)
    total = np.zeros(runs, dtype=np.uint64) + (np.asarray(seed, dtype=np.uint64)[:runs] if np.ndim(seed) else np.uint64(seed))
    for i in range(words):
        total = mix(total * np.uint64(31) + hashes[i:i + runs])
    return total


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of their second column; a longer value stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def cut_texts(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    """The chunks of each text. Neighbours share ``overlap`` words, and the last chunk ends in as many stops."""
    for batch in portions(batches, TEXT_BYTES):
        words: list[bytes] = []
        ends = []
        for text in batch.column(1):
            words += words_of(text.as_py())
            words += [STOP] * overlap
            ends.append(len(words))
        numbers, hashes, _ = numbered(words)
        cuts = np.flatnonzero(run_hashes(hashes[numbers], overlap) % np.uint64(CHUNK_WORDS) == 0)
        langs, chunks, start = [], [], 0
        for lang, end in zip(batch.column(0).to_pylist(), ends, strict=True):
            first, last = np.searchsorted(cuts, [start + 1, end - overlap])
            for cut in cuts[first:last].tolist():
                chunks.append(b" ".join(words[start:cut + overlap]))
                start = cut
            chunks.append(b" ".join(words[start:end]))
            langs += [lang] * (int(last - first) + 1)
            start = end
        yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "chunk": pa.array(chunks, pa.binary())})


def count_phrases(batches: Iterator[pa.RecordBatch], shortest: int, longest: int, overlap: int,
                  frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of ``shortest`` to ``longest`` words in distinct chunks, with the number of their occurrences.

    A phrase belongs to the chunk in which it starts before the last
    ``overlap`` words, which are the next chunk's too. With ``frequent``, those
    with a part that is surely rare are left out. With single words comes
    the number of all words, as the empty phrase.
    """
    for batch in portions(batches, CHUNK_BYTES):
        words, sizes = [], []
        for chunk in batch.column(1).to_pylist():
            own = chunk.split()
            words += own
            sizes.append(len(own))
        numbers, hashes, distinct = numbered(words)
        stop = np.fromiter((word == STOP for word in distinct), bool, len(distinct))[numbers]
        distinct = pa.array(distinct, pa.binary()).cast(pa.string())
        del words
        langs, lang_of = np.unique(batch.column(0).to_pylist(), return_inverse=True)
        lang, times = np.repeat(lang_of, sizes), np.repeat(batch.column(2).to_numpy(), sizes)

        def rows(lang_numbers: np.ndarray, phrases: pa.Array, found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"lang": pa.array(langs.tolist(), pa.string()).take(pa.array(lang_numbers)),
                                               "phrase": phrases, "times": pa.array(found.astype(np.int64))})

        at = np.flatnonzero(~stop & (np.arange(len(numbers)) < np.repeat(np.cumsum(sizes), sizes) - overlap))
        if shortest == 1:
            yield rows(np.arange(len(langs)), pa.array([""] * len(langs), pa.string()),
                       np.bincount(lang[at], weights=times[at], minlength=len(langs)))
        # Equal phrases so far have equal codes.
        code = lang[at]
        for size in range(1, longest + 1):
            going = ~stop[at + size - 1]
            at, code = at[going], code[going]
            if frequent is not None and size == longest:
                place = filter_places(run_hashes(hashes[numbers], size - 1, language_hashes(langs)[lang]))
                likely = holds(frequent, place[at]) & holds(frequent, place[at + 1])
                at, code = at[likely], code[likely]
            _, first, code = np.unique(code * len(hashes) + numbers[at + size - 1], return_index=True, return_inverse=True)
            if size >= shortest:
                first = at[first]
                parts = [distinct.take(pa.array(numbers[first + i])) for i in range(size)]
                yield rows(lang[first], pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0],
                           np.bincount(code, weights=times[at], minlength=len(first)))


def language_hashes(langs: np.ndarray) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(str(lang)) for lang in langs), np.uint64, len(langs))


def filter_places(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64)


def holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def phrase_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Piece of the filter and bit within it for each phrase, all of one length."""
    for batch in batches:
        if not len(batch):
            continue
        split = [phrase.encode().split() for phrase in batch.column(1).to_pylist()]
        numbers, hashes, _ = numbered([word for words in split for word in words])
        size = len(split[0])
        seeds = np.repeat(language_hashes(np.array(batch.column(0).to_pylist())), size)
        place = filter_places(run_hashes(hashes[numbers], size, seeds)[::size])
        yield pa.RecordBatch.from_pydict({"piece": pa.array(place // PIECE_BITS, pa.int32()),
                                          "bit": pa.array(place % PIECE_BITS, pa.int32())})


def filter_of(phrases: DataFrame) -> np.ndarray:
    """A bit map with the hashed places of all ``phrases`` set; its size never changes."""
    def piece(bits: pd.DataFrame) -> pd.DataFrame:
        out = np.zeros(PIECE_BITS, dtype=np.uint8)
        out[bits["bit"]] = 1
        return pd.DataFrame({"piece": bits["piece"].iloc[:1], "bits": [np.packbits(out, bitorder="little").tobytes()]})

    pieces = (phrases.select("lang", "phrase").mapInArrow(phrase_places, "piece int, bit int").distinct()
              .groupBy("piece").applyInPandas(piece, "piece int, bits binary").collect())
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in pieces:
        start = row["piece"] * (PIECE_BITS // 8)
        out[start:start + PIECE_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``times`` of all phrases up to ``longest`` words that occur ``least`` times or more.

    The empty phrase stands for all words of a language. A phrase is
    only as frequent as its rarest part, so from three words on just those made
    of frequent parts are counted.
    """
    overlap = max(1, longest - 1)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = saved(texts.mapInArrow(lambda rows: cut_texts(rows, overlap), "lang string, chunk binary")
                   .groupBy("lang", "chunk").agg(F.count("*").alias("times")), "text-chunks")

    def counted(shortest: int, most: int, frequent: np.ndarray | None = None) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(frequent)
        rows = chunks.mapInArrow(lambda batches: count_phrases(batches, shortest, most, overlap, sent.value),
                                 "lang string, phrase string, times long")
        return saved(rows.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least),
                     "phrase-counts")

    found = last = counted(1, min(2, longest))
    for size in range(3, longest + 1):
        last = counted(size, size, filter_of(last.where(n_words(F.col("phrase")) == size - 1)))
        found = found.union(last)
    return found


def n_words(phrase: Column) -> Column:
    return F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))


def part(words: str, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``best`` phrases of each language by how much they exceed what their parts suggest.

    Phrases have 2 to ``longest`` words within a run of words that no punctuation or line
    break interrupts, and occur ``least`` times or more. Cut in two, a phrase that occurs a times
    and whose parts occur l and r times scores a million times a * a / (l * r), rounded
    down; its worst cut counts. Left out are phrases that a longer one holds
    in ``absorbed`` % or more of their occurrences. Only A to Z lose their case. A null ``lang`` counts
    as ``und``; null and empty texts hold no phrase, repeated rows count each time and
    columns other than ``lang`` and ``text`` are not read. Exact up to 10 ** 15 occurrences.
    """
    frequent = frequent_phrases(docs, longest, least)
    candidates = frequent.where(n_words(F.col("phrase")) >= 2).withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    cuts = (candidates.select("lang", "phrase", F.col("times").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .withColumn("first", part("words", F.lit(1), F.col("cut")))
            .withColumn("last", part("words", F.col("cut") + 1, size - F.col("cut"))).drop("words"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    scored = (cuts.join(frequent.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
              .join(frequent.select("lang", F.col("phrase").alias("last"), F.col("times").alias("r")), ["lang", "last"])
              .withColumn("top", exact["a"] * exact["a"] * F.lit(1_000_000)).withColumn("bottom", exact["l"] * exact["r"])
              .withColumn("score", F.expr("top div bottom"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    longer = candidates.where(size > 2)
    inside = (longer.select("lang", "times", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("n"))
              .select("lang", "times", "words", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("at"))
              .groupBy("lang", part("words", F.col("at"), F.col("n")).alias("phrase")).agg(F.max("times").alias("held")))
    own = (scored.join(inside, ["lang", "phrase"], "left")
           .where(F.col("held").isNull() | (100 * F.col("held") < absorbed * F.col("a"))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase"))
    totals = frequent.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return (own.withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of all documents."""
    return mine_phrases(corpus_table(spark, data_dir, "documents"))
