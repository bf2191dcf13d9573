"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, number_rows, saved
from pluvial.llm.units import batches, library_encoder, read_text, tokenizer_path

#: Lengths in one sequence, and how many sequences look like that.
Pattern = tuple[tuple[int, ...], int]


def library_ids(text: Column, definition: str) -> Column:
    """Token ids of ``text`` as little-endian 32-bit integers; null counts as empty."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encode_texts = library_encoder(definition)
        return pd.Series([ids for some in batches(texts) for ids in encode_texts(some)], dtype=object)

    return encode(text)


def fix_dominant(left: dict[int, int], size: int) -> list[Pattern]:
    """Take out of ``left`` (pieces by length) every small set that dominates its alternatives.

    A set holding a piece dominates when any other feasible set with that
    piece could give up its other pieces for it at no loss. That is certain when
    nothing else fits with the piece, when a partner fills the sequence to
    the last token, when only one partner fits, or when the best partner is at
    least as long as any two that fit and no three fit. Fixing such sets never costs a
    sequence.
    """
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for length in sorted(left, reverse=True):
            while left.get(length):
                others = sorted(k for k, n in left.items() if n > (k == length))
                room = size - length
                at = bisect_right(others, room)
                partner = others[at - 1] if at else None
                if partner is None:
                    members, times = (length,), left[length]
                elif partner == room or only_partner(others, left, length, partner, room):
                    members = (length, partner)
                    times = left[length] // 2 if partner == length else min(left[length], left[partner])
                else:
                    break
                for member in set(members):
                    left[member] -= times * members.count(member)
                    if not left[member]:
                        del left[member]
                fixed.append((members, times))
                changed = True
    return fixed


def only_partner(others: list[int], left: dict[int, int], length: int, partner: int, room: int) -> bool:
    """Whether ``partner`` can stand in for every set of two or more pieces that fits in ``room``."""
    smallest: list[int] = []
    for k in others[:3]:
        smallest += [k] * min(3, left[k] - (k == length))
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return True
    if len(smallest) > 2 and sum(smallest[:3]) <= room:
        return False
    best = 0
    for i, k in enumerate(others):
        j = bisect_right(others, room - k) - 1
        if j == i and left[k] - (k == length) < 2:
            j -= 1
        if j < 0 or others[j] < k and best:
            break
        best = max(best, k + others[j])
    return best <= partner


def pack_lengths(counts: dict[int, int], size: int) -> list[Pattern]:
    """Sequences of at most ``size`` tokens for ``counts`` pieces of each length.

    Dominating sets are fixed first; the remaining pieces go, longest first,
    where they leave the least room. Equal sequences are kept as one pattern
    with a count, so the work depends on the number of different lengths,
    never on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    packed = fix_dominant(left, size)
    open_rooms: list[int] = []
    by_room: dict[int, list[Pattern]] = {}

    def put(room: int, pattern: Pattern) -> None:
        if room not in by_room:
            by_room[room] = []
            insort(open_rooms, room)
        by_room[room].append(pattern)

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                room, members, times = size, (), n
            else:
                room = open_rooms[at]
                members, times = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], open_rooms[at]
            each = min(room // length, n)
            used = min(times, n // each)
            if times > used and members:
                put(room, (members, times - used))
            put(room - each * length, (members + (length,) * each, used))
            n -= each * used
    return packed + [pattern for patterns in by_room.values() for pattern in patterns]


def places(patterns: list[Pattern]) -> pd.DataFrame:
    """Runs of pieces of one length: from which number on, in which sequence, at which offset."""
    rows = []
    seen: dict[int, int] = {}
    sequence = 0
    for members, times in patterns:
        offset = 0
        for length in members:
            number = seen.get(length, 0)
            rows.append((length, number, sequence, offset))
            seen[length] = number + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "number", "sequence", "offset"]).sort_values(["length", "number"])


def cut_pieces(docs: DataFrame, definition: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise documents, add ``end_id`` to each, and cut those longer than ``size``.

    Returns doc_id, piece, start, length and the piece's ``ids``.
    """
    end = F.lit(int(end_id).to_bytes(4, "little"))
    whole = docs.select("doc_id", F.concat(library_ids(F.col("text"), definition), end).alias("all_ids"))
    width = 4 * size
    pieces = F.sequence(F.lit(0), F.floor((F.octet_length("all_ids") - 1) / width).cast("int"))
    return (whole.select("doc_id", "all_ids", F.explode(pieces).alias("piece"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * size).alias("start"),
                    F.substring("all_ids", F.col("piece") * width + 1, F.lit(width)).alias("ids"))
            .withColumn("length", (F.octet_length("ids") / 4).cast("long")))


def assign_sequences(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    ``pieces`` is read twice and should be a stored table. Only the number of
    pieces of each length reaches the driver, at most ``size`` rows.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = places(pack_lengths(counts, size))
    span = 1 << 44  # more pieces than any one length has
    first = (runs["length"] * span + runs["number"]).to_numpy(np.int64)
    number, sequence, offset = (runs[c].to_numpy(np.int64) for c in ("number", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, length.to_numpy() * span + nth.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + nth.to_numpy() - number[run], "offset": offset[run]})

    numbered = number_rows(pieces, ["length"], ["doc_id", "piece"], "_nth")
    return (numbered.withColumn("_place", place("length", "_nth"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, definition: str, size: int = 2048) -> DataFrame:
    """One row per piece of a document: its ids' checksum and its place in a training sequence.

    Every document ends with id 0, so empty and null texts are pieces of one
    token. Repeated documents are packed each. Only documents longer than
    ``size`` are cut. Other columns of ``docs`` are not read.
    """
    pieces = cut_pieces(docs, definition, size).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return assign_sequences(saved(pieces, "pieces"), size)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    definition = read_text(tokenizer_path("word_bpe_49k.json"))
    return pack_documents(corpus_table(spark, data_dir, "documents"), definition)
