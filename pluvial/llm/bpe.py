"""Exact byte-pair encoding by longest matches and backtracking, and its inverse."""

from __future__ import annotations

import functools
import json
import math

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table
from pluvial.llm.units import PartEncoder, batches, read_text, tokenizer_path

#: How byte-level vocabularies cut a text into words before merging.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file.

    Two tokens may stand side by side only if no merge across their border
    comes before the merges that built them. Taking the longest matching
    token at each place, and going back a step where none is compatible,
    finds the one sequence that merging pair by pair would give.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary: dict[str, int] = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.letters = byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        built = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in merges}
        self.built = built
        self.length = {i: len(token) for token, i in vocabulary.items()}
        self.matches = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in self.special:
                self.matches.add_word(token, i)
        self.matches.make_automaton()
        self.compatible = functools.lru_cache(maxsize=500_000)(self._compatible)
        byte_of = {letter: byte for byte, letter in enumerate(self.letters)}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        spelled |= {i: content.encode() for content, i in self.special.items()}
        sizes = np.zeros(max(spelled) + 2, dtype=np.int64)
        for i, raw in spelled.items():
            sizes[i + 1] = len(raw)
        self.offsets = np.cumsum(sizes)
        self.bytes = np.frombuffer(b"".join(spelled[i] for i in sorted(spelled)), dtype=np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that end (side 1) or begin (side 0) a token while it is built, each with the merge that ends it."""
        edge = [(token, math.inf)]
        while pair := self.built.get(edge[-1][0]):
            edge.append((pair[side], self.rank[pair]))
        return edge

    def _compatible(self, left: int, right: int) -> bool:
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                across = self.rank.get((a, b), math.inf)
                # Of equal merges the leftmost is done first.
                if across < a_until and across <= b_until and across < math.inf:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given in the letters of the vocabulary."""
        fitting: list[list[int]] = [[] for _ in range(len(word) + 1)]
        for end, token in self.matches.iter(word):
            fitting[end + 1 - self.length[token]].append(token)  # shortest first
        ids: list[int] = []
        untried = [len(fitting[0])]
        closed = bytearray(len(word) + 1)
        place = 0
        while place < len(word):
            if not untried[-1]:
                closed[place] = 1
                untried.pop()
                place -= self.length[ids.pop()]
                continue
            untried[-1] -= 1
            token = fitting[place][untried[-1]]
            end = place + self.length[token]
            if closed[end] or ids and not self.compatible(ids[-1], token):
                continue
            ids.append(token)
            untried.append(len(fitting[end]))
            place = end
        return ids

    def encode_part(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        ids: list[int] = []
        pieces = [text]
        if self.special and any(s in text for s in self.special):
            pieces = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        for piece in pieces:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            for word in WORD.findall(piece):
                ids += self.encode_word("".join([self.letters[b] for b in word.encode()]))
        return np.array(ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian 32-bit integers."""
        tokens = np.frombuffer(ids, dtype="<u4").astype(np.int64)
        starts = self.offsets[tokens]
        sizes = self.offsets[tokens + 1] - starts
        place = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.bytes[place].tobytes().decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=1)
def codec(definition: str) -> tuple[BytePairCodec, PartEncoder]:
    """The codec of a tokenizer file, kept as long as the worker lives."""
    made = BytePairCodec(definition)
    return made, PartEncoder(lambda parts: [made.encode_part(part) for part in parts])


def encoded(text: Column, definition: str) -> Column:
    """Token ids of ``text`` as little-endian 32-bit integers; null counts as empty."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encode_texts = codec(definition)[1]
        return pd.Series([ids for some in batches(texts) for ids in encode_texts(some)], dtype=object)

    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """The text of token ids."""
    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([codec(definition)[0].decode(v) for v in values], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """One row per document: ``doc_id``, its token ``ids`` and the text ``decoded`` from them.

    Empty and null texts have no ids. Columns other than ``doc_id`` and
    ``text`` are not read, so their names can't clash.
    """
    # One function for both ways: Spark would encode again for a second one over the ids.
    @F.pandas_udf("ids binary, decoded string")
    def both_ways(texts: pd.Series) -> pd.DataFrame:
        own, encode = codec(definition)
        ids = [ids for some in batches(texts) for ids in encode(some)]
        return pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]}, dtype=object)

    return docs.select("doc_id", both_ways("text").alias("both")).select("doc_id", "both.ids", "both.decoded")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; return token counts and digests of ids and text."""
    definition = read_text(tokenizer_path("byte_bpe_50k.json"))
    rows = encode_documents(corpus_table(spark, data_dir, "documents"), definition)
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
