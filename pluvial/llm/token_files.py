"""Store token ids in compressed files with access to single documents.

A file is a header, one zstandard frame per document, and an index of the
documents' ids, frame ends and token counts. All files of a table share one
dictionary, kept beside them and named by its SHA-256, which each header
repeats; short documents compress well with it and can be read alone.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, sampled, saved
from pluvial.llm.packing import library_ids
from pluvial.llm.units import batches, library_encoder, read_text, tokenizer_path
from pluvial.session import fresh_path

#: Mark, dictionary hash, bytes per id, documents, place of the index.
HEADER = "<8s32sBQQ"
HEADER_BYTES = struct.calcsize(HEADER)
MARK = b"PLVTOK01"
INDEX = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("end", "<u8"), ("tokens", "<u4")])
#: A file is closed when its frames reach this many bytes.
FILE_BYTES = 64 << 20


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def train_dictionary(docs: DataFrame, definition: str, sample: int = 1000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from the ids of at most ``sample`` documents, chosen by a hash of their id.

    Too few documents give an empty dictionary, which compresses without one.
    """
    rows = sampled(docs, sample).select(library_ids(F.col("text"), definition).alias("ids")).collect()
    width = id_type(definition)
    samples = [np.frombuffer(r["ids"], "<u4").astype(width).tobytes()[:16 << 10] for r in rows if r["ids"]]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) > 100 else b""
    except zstandard.ZstdError:
        return b""


def id_type(definition: str) -> str:
    """Two bytes per id where the vocabulary allows it."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"


def zdict(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def file_bytes(frames: list[bytes], index: list[tuple], width: str, digest: bytes) -> bytes:
    body = b"".join(frames)
    header = struct.pack(HEADER, MARK, digest, int(width[-1]), len(index), HEADER_BYTES + len(body))
    return header + body + np.array(index, dtype=INDEX).tobytes()


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write all documents' ids under ``folder`` in ascending ``doc_id`` order.

    Each document is closed with ``end_id``; null texts are empty and null
    ids come first. Returns the stored list of files: part, file, path,
    documents, tokens and the range of ids; (part, file) is the order. A file gets its name only when
    whole, and names belong to one attempt, so a task that runs twice leaves
    an unlisted file and no damage.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, definition)
    digest, width = hashlib.sha256(dictionary).digest(), id_type(definition)
    store, root = store_of(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{digest.hex()}.dict") as out:
        out.write(dictionary)
    closing = int(end_id).to_bytes(4, "little")
    listed = "part int, file int, path string, documents long, tokens long, first_id long, last_id long"

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        part, number = TaskContext.get().partitionId(), 0
        pack = zstandard.ZstdCompressor(level=3, dict_data=zdict(dictionary))
        encode = library_encoder(definition)
        frames: list[bytes] = []
        index: list[tuple] = []
        size = 0

        def close() -> pa.RecordBatch:
            path = f"{root}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.tok"
            with store.open_output_stream(path + ".tmp") as out:
                out.write(file_bytes(frames, index, width, digest))
            store.move(path + ".tmp", path)
            known = [entry[0] for entry in index if entry[1]]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "file": pa.array([number], pa.int32()), "path": [path],
                "documents": [len(index)], "tokens": [sum(entry[3] for entry in index)],
                "first_id": pa.array([min(known, default=None)], pa.int64()), "last_id": pa.array([max(known, default=None)], pa.int64())})

        for batch in rows:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for some in batches(batch.column("text").to_pylist()):
                for ids in encode(some):
                    ids += closing
                    doc_id = next(doc_ids)
                    frames.append(pack.compress(np.frombuffer(ids, "<u4").astype(width).tobytes()))
                    size += len(frames[-1])
                    index.append((doc_id or 0, doc_id is not None, HEADER_BYTES + size, len(ids) // 4))
                    if size >= FILE_BYTES:
                        yield close()
                        frames, index, size, number = [], [], 0, number + 1
        if index:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
               .sortWithinPartitions("doc_id"))
    return saved(ordered.mapInArrow(write, listed), "token-files")


def read_dictionary(store: fs.FileSystem, root: str, mark: bytes, digest: bytes, path: str) -> zstandard.ZstdCompressionDict | None:
    """The dictionary that a file's header names, checked."""
    with store.open_input_stream(f"{root}/{digest.hex()}.dict") as file:
        dictionary = file.read()
    if mark != MARK or hashlib.sha256(dictionary).digest() != digest:
        raise ValueError(f"{path} doesn't match its dictionary")
    return zdict(dictionary)


def read_documents(files: DataFrame, folder: str, doc_ids: Sequence[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the wanted documents alone; unknown ids give no row, repeated ones all their rows.

    Of the files whose range holds a wanted id, only the header, the index and the wanted frames are read.
    """
    wanted = sorted(set(doc_ids))
    if not wanted:
        return files.sparkSession.createDataFrame([], "doc_id long, ids binary")
    holds = F.exists(F.lit(wanted).cast("array<long>"), lambda i: i.between(F.col("first_id"), F.col("last_id")))

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        for path in (p for batch in rows for p in batch.column("path").to_pylist()):
            with store.open_input_file(path) as file:
                mark, digest, width, documents, end = struct.unpack(HEADER, file.read(HEADER_BYTES))
                unpack = zstandard.ZstdDecompressor(dict_data=read_dictionary(store, root, mark, digest, path))
                file.seek(end)
                index = np.frombuffer(file.read(documents * INDEX.itemsize), INDEX)
                for at in np.flatnonzero(np.isin(index["doc_id"], wanted) & (index["known"] == 1)).tolist():
                    start = int(index["end"][at - 1]) if at else HEADER_BYTES
                    file.seek(start)
                    ids = np.frombuffer(unpack.decompress(file.read(int(index["end"][at]) - start)), f"<u{width}")
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array([int(index["doc_id"][at])], pa.int64()),
                                                      "ids": pa.array([ids.astype("<u4").tobytes()], pa.binary())})

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.where(holds).select("path").repartition(tasks, "path").mapInArrow(read, "doc_id long, ids binary")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read documents back: doc_id, ``start`` (ids of all documents before it) and ``ids``.

    ``files`` is the list that ``write_token_files`` returns. A file whose
    dictionary is missing or changed is an error.
    """
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        for row in (r for batch in rows for r in batch.to_pylist()):
            with store.open_input_stream(row["path"]) as file:
                raw = file.read()
            mark, digest, width, documents, end = struct.unpack_from(HEADER, raw)
            dictionary = read_dictionary(store, root, mark, digest, row["path"])
            index = np.frombuffer(raw, INDEX, documents, end)
            ends = index["end"].astype(np.int64)
            starts = np.concatenate([[HEADER_BYTES], ends[:-1]])
            counts = index["tokens"].astype(np.int64)
            first = row["first"] + np.cumsum(counts) - counts
            unpack = zstandard.ZstdDecompressor(dict_data=dictionary)
            for a in range(0, documents, 1000):
                some = slice(a, a + 1000)
                ids = [np.frombuffer(unpack.decompress(raw[s:e]), f"<u{width}").astype("<u4").tobytes()
                       for s, e in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(index["doc_id"][some], mask=index["known"][some] == 0),
                    "start": pa.array(first[some]), "ids": pa.array(ids, pa.binary())})

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and read back their positions, counts and checksums."""
    definition = read_text(tokenizer_path("byte_bpe_50k.json"))
    folder = fresh_path(spark, "tokens")
    files = write_token_files(corpus_table(spark, data_dir, "documents"), definition, folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
