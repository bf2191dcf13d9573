"""Find documents with equal texts through an extendible-hash index on shared files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, saved

#: The white space that does not count when texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Distinct texts that a bucket holds before it splits, and the most bits a directory uses.
BUCKET_TEXTS = 2_000
DEEPEST = 20
#: Bytes of distinct texts that a task holds while it folds copies together.
HELD_BYTES = 32 << 20


def build_directory(counts: dict[int, int], bits: int, capacity: int) -> list[int]:
    """The bucket of each hash prefix, from the texts counted by ``bits``-bit prefix.

    Starts with one bucket. An overfull bucket splits on its next bit; when it
    already uses all bits of the directory, the directory doubles first.
    The directory ends with at most 2 ** ``bits`` entries.
    """
    total = np.zeros((1 << bits) + 1, dtype=np.int64)
    for prefix, n in counts.items():
        total[prefix + 1] = n
    total = np.cumsum(total)
    depth, buckets, waiting = 0, [], [(0, 0)]
    while waiting:
        prefix, own_depth = waiting.pop()
        first, last = prefix << (bits - own_depth), (prefix + 1) << (bits - own_depth)
        if total[last] - total[first] > capacity and own_depth < bits:
            depth = max(depth, own_depth + 1)
            waiting += [(2 * prefix + 1, own_depth + 1), (2 * prefix, own_depth + 1)]
        else:
            buckets.append((prefix, own_depth))
    directory: list[int] = []
    for number, (_, own_depth) in enumerate(buckets):
        directory += [number] * (1 << (depth - own_depth))
    return directory


def fold_copies(rows: Iterator[pa.RecordBatch], directory: list[int]) -> Iterator[pa.RecordBatch]:
    """Normalise texts and fold equal ones of this task into one entry each."""
    depth = len(directory).bit_length() - 1
    held: dict[bytes, list] = {}
    size = 0

    def entries() -> pa.RecordBatch:
        buckets = [directory[int.from_bytes(d[:8], "big") >> (64 - depth)] for d in
                   (e[0] for e in held.values())]
        digests, lengths, ids, counts = zip(*held.values(), strict=True)
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array(buckets, pa.int32()), "digest": pa.array(digests, pa.binary()),
            "text": pa.array(list(held), pa.binary()), "n_chars": pa.array(lengths, pa.int64()),
            "doc_id": pa.array(ids, pa.int64()), "copies": pa.array(counts, pa.int64())})

    for batch in rows:
        for doc_id, n_chars, raw in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_chars", "raw")),
                                        strict=True):
            text = raw.translate(None, WHITE_SPACE)
            entry = held.get(text)
            if entry is None:
                held[text] = [hashlib.sha256(text).digest(), n_chars, doc_id, 1]
                size += len(text)
            else:
                entry[3] += 1
                if better(n_chars, doc_id, entry[1], entry[2]):
                    entry[1:3] = n_chars, doc_id
            if size > HELD_BYTES:
                yield entries()
                held, size = {}, 0
    if held:
        yield entries()


def better(n_chars: int, doc_id: int | None, than_chars: int, than_id: int | None) -> bool:
    """Whether a document stays rather than another: more characters, then the smaller id; a null id is last."""
    return (-n_chars, doc_id is None, doc_id or 0) < (-than_chars, than_id is None, than_id or 0)


def own_buckets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn a task's sorted entries into index records, one per distinct text.

    Entries of one hash key form a chain; an entry joins the link whose text
    is equal byte by byte.
    """
    key: tuple | None = None
    chain: dict[bytes, list] = {}

    def records() -> list[tuple]:
        digests = {link[0] for link in chain.values()}
        if len(digests) < len(chain):
            raise ValueError("two different texts have the same SHA-256")
        return [tuple(link) for link in chain.values()]

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        buckets, digests, ids, counts = ([r[i] for r in done] for i in (4, 0, 2, 3))
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array(buckets, pa.int32()), "digest": pa.array(digests, pa.binary()),
            "keep_id": pa.array(ids, pa.int64()), "group_size": pa.array(counts, pa.int64())})

    for batch in rows:
        done: list[tuple] = []
        for bucket, digest, text, n_chars, doc_id, copies in zip(
                *(c.to_pylist() for c in batch.columns), strict=True):
            if key != (bucket, digest[:8]):
                done += records()
                key, chain = (bucket, digest[:8]), {}
            link = chain.setdefault(text, [digest, n_chars, doc_id, 0, bucket])
            link[3] += copies
            if better(n_chars, doc_id, link[1], link[2]):
                link[1:3] = n_chars, doc_id
        if done:
            yield batch_of(done)
    if chain:
        yield batch_of(records())


def mark_copies(docs: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """One row per document: the document that stays for its text, and the size of its group.

    Texts are equal when they are so without ASCII white space; a null text
    is empty. The longest original stays, then the one with the smallest id. Rows
    repeated whole are one group whose rows all carry the id that stays; only
    ``doc_id == keep_id`` tells them apart, so both count as kept.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.length(text).cast("long").alias("n_chars"), text.cast("binary").alias("raw"))
    stripped = F.translate(text, WHITE_SPACE.decode(), "")
    keys = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.unhex(F.sha2(stripped, 256)).alias("digest")), "text-keys")

    texts = keys.agg(F.approx_count_distinct("digest")).first()[0]
    bits = min(DEEPEST, max(4, int(texts / capacity).bit_length() + 4))
    prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    counted = (keys.select("digest").distinct()
               .groupBy(F.shiftright(prefix, 32 - bits).alias("prefix")).agg(F.count("*").alias("n")))
    directory = build_directory({r["prefix"]: r["n"] for r in counted.collect()}, bits, capacity)

    entries = source.mapInArrow(
        lambda rows: fold_copies(rows, directory),
        "bucket int, digest binary, text binary, n_chars long, doc_id long, copies long")
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A bucket is a range of hash keys, and one task owns all of it.
    owned = (entries.repartition(owners, "bucket")
             .sortWithinPartitions("bucket", "digest"))
    index = saved(owned.mapInArrow(own_buckets, "bucket int, digest binary, keep_id long, group_size long"),
                  "text-index")
    return keys.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return mark_copies(corpus_table(spark, data_dir, "documents"))
