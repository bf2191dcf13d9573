"""Group near-duplicate documents by the similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, saved

#: Values in a signature, and the share of similar pairs that may meet in no band.
SIGNATURE = 144
MISSED = 2e-5
#: Documents of one bucket compared in one task; larger buckets are cut into blocks of about this size.
BLOCK = 512


def bands_for(similarity: float) -> tuple[int, int]:
    """Bands and values per band: the most selective ones that miss at most ``MISSED`` of pairs this similar."""
    for rows in range(SIGNATURE, 0, -1):
        bands = SIGNATURE // rows
        if (1 - similarity**rows) ** bands <= MISSED:
            return bands, rows
    return SIGNATURE, 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """64-bit hashes of the distinct runs of ``words`` words, ascending.

    Words are separated by ASCII white space and lose only the case of A to Z. A
    shorter text is one run; a text without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(hashed))
    if not width:
        return hashed
    total = np.zeros(len(hashed) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(31) + hashed[i:len(hashed) - width + 1 + i])
    return np.unique(total)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets, one row of ``SIGNATURE`` values each.

    In round j every element puts the value j plus a random fraction into the
    j-th slot of its own random permutation, and slots keep their minimum. Once
    all slots of a set are filled, later rounds can't lower them and the set
    is finished. The slots of an element are never drawn twice, which makes the
    estimate less variable than with independent hashes.
    """
    m = SIGNATURE
    low = np.full(len(sets) * m, np.uint64(m) << np.uint64(32))
    element = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None
    for j in range(m):
        drawn = mix(element + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        pick = j + (drawn % np.uint64(m - j)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            each = np.arange(len(element))
            slot = order[each, pick].astype(np.int64)
            order[each, pick] = order[:, j]
        np.minimum.at(low, owner * m + slot, (np.uint64(j) << np.uint64(32)) + (drawn >> np.uint64(32)))
        open_sets = low.reshape(-1, m).max(1) >= np.uint64(j + 1) << np.uint64(32)
        going = open_sets[owner]
        if not going.any():
            break
        element, owner = element[going], owner[going]
        if order is None:
            order = np.tile(np.arange(m, dtype=np.uint8), (len(element), 1))
            order[np.arange(len(element)), pick[going]] = 0
        else:
            order = order[going]
    return low.reshape(-1, m)


def band_keys(signature: np.ndarray, similarity: float) -> np.ndarray:
    """One 64-bit key per document and band; similar documents share some key."""
    bands, rows = bands_for(similarity)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signature), 1))
    for i in range(rows):
        keys = mix(keys * np.uint64(31) + signature[:, i:bands * rows:rows])
    return keys.view(np.int64)


def node_of(found: np.ndarray) -> bytes | None:
    """A 128-bit name for a set of shingles; equal sets share it."""
    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def marks(text: Column, words: int, similarity: float) -> Column:
    """Number of shingles, the set's name and its band keys for each text."""
    @F.pandas_udf("n_shingles long, node binary, bands array<long>")
    def mark(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, words) for t in texts]
        keys: list = [None] * len(sets)
        some: list[int] = []
        size = 0
        for i, found in enumerate(sets):
            if len(found):
                some.append(i)
                size += len(found)
            if some and (size > 100_000 or i == len(sets) - 1):
                for at, own in zip(some, band_keys(signatures([sets[k] for k in some]), similarity), strict=True):
                    keys[at] = own
                some, size = [], 0
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "node": [node_of(s) for s in sets], "bands": keys})

    return mark(text)


def links_within(nodes: list[bytes], sets: list[np.ndarray], percent: int) -> list[tuple[bytes, bytes]]:
    """Links that join all documents connected by similar pairs, one per document but the first of each group.

    Counts the common shingles of every pair on the full sets.
    """
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(value)) > 1
    place = np.cumsum(common) - 1
    inside = common[column]
    row, column = row[inside], place[column[inside]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(common.sum()), 8192):
        a, b = np.searchsorted(column, [first, first + 8192])
        present = np.zeros((len(sets), 8192), dtype=np.float32)
        present[row[a:b], column[a:b] - first] = 1
        both += present @ present.T
    sizes = np.array([len(s) for s in sets])
    both = both.astype(np.int64)
    similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    links, waiting = [], np.ones(len(sets), dtype=bool)
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start] = False
        group, at = [start], 0
        while at < len(group):
            near = np.flatnonzero(similar[group[at]] & waiting)
            waiting[near] = False
            group += near.tolist()
            at += 1
        root = min(nodes[i] for i in group)
        links += [(nodes[i], root) for i in group if nodes[i] != root]
    return links


def compare_buckets(rows: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links found in each bucket of a task, whose rows are sorted by bucket and blocks."""
    flat = (row for batch in rows for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    links: set[tuple[bytes, bytes]] = set()

    def batch_of(found: set[tuple[bytes, bytes]]) -> pa.RecordBatch:
        a, b = zip(*found, strict=True)
        return pa.RecordBatch.from_pydict({"node": pa.array(a, pa.binary()), "root": pa.array(b, pa.binary())})

    for _, bucket in groupby(flat, key=lambda row: row[:3]):
        sets = {row[3]: np.frombuffer(row[4], np.uint64) for row in bucket}
        if len(sets) > 1:
            links.update(links_within(list(sets), list(sets.values()), percent))
        if len(links) > 50_000:
            yield batch_of(links)
            links = set()
    if links:
        yield batch_of(links)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``root``.

    Each pass hangs the neighbours of every node below its smallest neighbour,
    first the larger ones, then the smaller ones, until nothing
    changes. A node with very many neighbours is reduced before it is
    shuffled, and its links are spread over tasks.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())

    links = saved(links.distinct(), "links")
    before = None
    while (now := state(links)) != before:
        before = now
        around = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = around.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (around.join(smallest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        below = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(below, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
                 .where("node != root").distinct())
        links = saved(small, "links")
    return links


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its shingles and the smallest id of its near-duplicate group.

    Two documents are linked when their sets of ``words``-word shingles have
    at least ``percent`` % in common, confirmed on the full sets, and groups
    follow links from document to document. Documents with equal sets are one node
    from the start. Texts that are null or have no words are linked with nothing.
    Repeated rows share a group; each row carrying the group's smallest id
    counts as kept. Columns other than ``doc_id`` and ``text`` are not read.
    """
    source = docs.select("doc_id", "text")
    marked = saved(source.select("doc_id", marks(F.col("text"), words, percent / 100).alias("m"))
                   .select("doc_id", "m.*"), "shingle-marks")
    classes = saved(marked.where("n_shingles > 0").groupBy("node")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "shingle-classes")

    members = classes.select("node", "doc_id", F.explode("bands").alias("bucket"))
    # Buckets with the same members are compared once.
    shared = (members.groupBy("bucket")
              .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("a"),
                   F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"))
              .where("n > 1").groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    meeting = saved(members.join(shared, "bucket"), "shingle-buckets")

    @F.pandas_udf("node binary, shingles binary")
    def full_set(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, words) for t in texts]
        return pd.DataFrame({"node": [node_of(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    # The wanted ids grow with the corpus: they are never broadcast, however few there are.
    wanted = meeting.select("doc_id").distinct().hint("merge")
    sets = source.join(wanted, "doc_id", "left_semi").select(full_set("text").alias("s")).select("s.*")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own")))
    pairs = (meeting.select("node", "bucket", blocks.alias("blocks")).withColumn("own", own)
             .select("node", "bucket", "own", F.explode(others).alias("other"))
             .select("node", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (pairs.join(sets, "node").select("bucket", "i", "j", "node", "shingles")
                .repartition(tasks, "bucket", "i", "j").sortWithinPartitions("bucket", "i", "j"))
    roots = connected(compared.mapInArrow(lambda rows: compare_buckets(rows, percent), "node binary, root binary"))

    rooted = classes.select("node", "doc_id").join(roots, "node", "left").select(
        "node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = rooted.join(least, "root").select("node", "component_id")
    grouped = (marked.where("n_shingles > 0").join(component, "node")
               .select("doc_id", "n_shingles", "component_id"))
    alone = marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.equal_null("doc_id", "component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 85 % in common."""
    return group_near_duplicates(corpus_table(spark, data_dir, "documents"), words=3, percent=85)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: 5-word shingles, 80 % in common."""
    kept = group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, F.equal_null(docs["doc_id"], kept["doc_id"]), "left_semi")
