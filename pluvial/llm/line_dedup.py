"""Remove passages that repeat across documents, wherever they stand and whatever surrounds them.

Chunks of a few lines begin where a rolling hash over line hashes is smallest among its neighbours.
That depends on the lines of a passage alone, so every copy of it is cut alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table, saved

#: A single line or sentence counts as a chunk from this length on.
LONG_LINE = 200
#: Shorter runs of lines are too common by chance to count as copied passages.
SHORTEST = 40
#: A chunk has two lines, or up to this many where they are very short.
MOST_LINES = 4
#: What ends a line or sentence, with the white space after it. It begins with one set of characters, as
#: trying alternatives at every character of a text takes much longer.
LINE_END = r"[.!?\n](?:(?<!\n)(?:[ \n]|\z)|(?<=\n))[ \t\r\n]*+"
#: Marks the ends while a text is cut. It is no character and stands in no proper text.
CUT = "\uffff"


def lines_of(text: Column) -> Column:
    """The lines and sentences of a text, which together are the text."""
    return F.split(F.regexp_replace(text, LINE_END, "$0" + CUT), CUT)


def trimmed(text: Column) -> Column:
    """``text`` without the white space around it."""
    return F.btrim(text, F.lit(" \t\r\n"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def chunks_of(text: Column) -> Column:
    """The chunks of a text, as structs of first line, number of lines and a hash; they may overlap.

    Of two neighbouring lines at least one begins a chunk, so copies of any three
    lines share one.
    """
    def mark(line: Column) -> Column:
        return F.struct(F.length(line).alias("size"), F.xxhash64(line).alias("hash"))

    def rolling(marks: Column) -> Callable[[Column, Column], Column]:
        def chunk(first: Column, i: Column) -> Column:
            following = [F.get(marks, i + more) for more in range(1, MOST_LINES)]
            size, reached = first["size"], []
            for mark in following:
                size = size + mark["size"] + 1
                reached.append(size >= SHORTEST)
            lines, hashed = F.when(first["size"] >= LONG_LINE, 1), F.when(first["size"] >= LONG_LINE, first["hash"])
            for more, enough in enumerate(reached, 1):
                enough = (first["size"] > 0) & enough
                lines = lines.when(enough, more + 1)
                hashed = hashed.when(enough, F.xxhash64(first["hash"], *[m["hash"] for m in following[:more]]))
            return F.struct(i.alias("at"), lines.alias("lines"), hashed.alias("hash"))
        return chunk

    def smallest(chunks: Column) -> Column:
        def begins(chunk: Column, i: Column) -> Column:
            least = [F.coalesce(F.get(chunks, i + side)["hash"] >= chunk["hash"], F.lit(True)) for side in (-1, 1)]
            return chunk["hash"].isNotNull() & (least[0] | least[1] | (chunk["lines"] == 1))
        return F.filter(chunks, begins)

    # What ends a line is left out here, as it differs between the copies of a last line.
    return bound(F.transform(F.split(text, LINE_END), mark), lambda marks: bound(F.transform(marks, rolling(marks)), smallest))


def with_neighbours(chunks: Column, lines: Column) -> Column:
    """``chunks`` (first line, number of lines), and those near an end of a stretch with one more line towards it.

    A passage may begin a line before its first chunk and end a line after its last.
    Whether its second or last but one line begins a chunk depends on the text around it, so
    the two chunks nearest to each end are widened.
    """
    def has_text(i: Column) -> Column:
        return (i >= 0) & F.coalesce(F.length(trimmed(F.get(lines, i))) > 0, F.lit(False))

    def widened(ordered: Column) -> Column:
        def around(chunk: Column, i: Column) -> Column:
            start, count = chunk["at"], chunk["lines"]
            before, after = F.get(ordered, i - 2), F.get(ordered, i + 2)
            wider = F.struct((start - 1).alias("at"), (count + 1).alias("lines")), F.struct(start.alias("at"), (count + 1).alias("lines"))
            free = (has_text(start - 1) & F.coalesce(before["at"] + before["lines"] + 2 < start, F.lit(True)),
                    has_text(start + count) & F.coalesce(after["at"] > start + count + 2, F.lit(True)))
            return F.array(chunk, *[F.when(is_free, c) for is_free, c in zip(free, wider, strict=True)])
        return F.array_compact(F.flatten(F.transform(ordered, around)))

    return bound(F.array_sort(chunks), widened)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove the lines of each passage that stands in an earlier place too.

    A passage is a run of at least two lines or sentences with ``SHORTEST``
    characters, or one with at least ``LONG_LINE``, compared byte by byte without its outer
    white space. From three lines on its copies are always found, of two most. Earlier means smaller ``doc_id``, then earlier in the text; of
    each removed line an earlier copy stays. Returns the columns of ``docs`` with the
    new ``text``, then ``removed_chunks`` (stretches of removed lines),
    ``removed_chars`` and ``first_doc_ids``, the documents where the removed passages
    stand first; columns of these names in ``docs`` are replaced. Null texts stay null and a text may become empty; no document is
    dropped. Rows equal in ``doc_id`` and ``text`` are treated alike.
    """
    columns = [c for c in docs.columns if c not in ("removed_chunks", "removed_chars", "first_doc_ids")]
    # In an array and read through ``kept_column``, the other columns look alike to both joins with ``known``, so that
    # Spark shuffles the texts once for both.
    others = F.array(F.struct("doc_id", *[c for c in columns if c not in ("doc_id", "text")])).alias("_doc")
    known = docs.select(others, "text", F.xxhash64("doc_id", "text").alias("_id"), F.hash("text").alias("_check"))

    def kept_column(name: str) -> Column:
        return F.get(F.transform("_doc", lambda doc: doc[name]), F.lit(0)).alias(name)

    hashed = saved(known.where(F.length("text") >= SHORTEST)
                   .select("_id", "_check", chunks_of(F.col("text")).alias("_passages")), "chunk-hashes")
    each = hashed.select("_id", "_check", F.inline("_passages"))
    # Most passages occur once; only the text of the others is compared.
    # Grouped by more than the join's key, so that the join can split a very common passage over tasks.
    often = each.groupBy("hash", "lines").agg(F.count("*").alias("_times")).where("_times > 1").select("hash")
    likely = (each.join(often, "hash").groupBy("_id", "_check")
              .agg(F.collect_set(F.struct("at", "lines")).alias("_likely")))
    bodies = bound(lines_of(F.col("text")), lambda lines: F.transform(with_neighbours(F.col("_likely"), lines), lambda p: F.struct(
        p["at"].alias("_at"), p["lines"].alias("_lines"),
        trimmed(F.array_join(F.slice(lines, p["at"] + 1, p["lines"]), "")).alias("_body"))))
    passages = (known.join(likely, ["_id", "_check"])
                .select(kept_column("doc_id"), "_id", "_check", F.inline(bodies))
                # Never null, which spares a filter that would compute it a second time.
                .withColumn("_digest", F.coalesce(F.unhex(F.md5(F.col("_body").cast("binary"))), F.lit(b""))))
    # Grouping by the text itself compares bytes; the digest stands for it afterwards.
    first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_id", "_check", "_at")
    repeated = (passages.groupBy("_digest", "_body").agg(F.count("*").alias("_times"), F.min(first).alias("_first"))
                .where("_times > 1").select("_digest", "_first"))
    removed = (passages.select("doc_id", "_id", "_check", "_at", "_lines", "_digest").join(repeated, "_digest")
               .where(~(F.equal_null("doc_id", "_first.doc_id") & (F.col("_id") == F.col("_first._id"))
                        & (F.col("_check") == F.col("_first._check")) & (F.col("_at") == F.col("_first._at"))))
               .groupBy("_id", "_check")
               .agg(F.collect_set(F.struct("_at", "_lines")).alias("_removed"),
                    F.array_sort(F.collect_set("_first.doc_id")).alias("first_doc_ids")))
    gone = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "_removed", lambda p: F.sequence(p["_at"], p["_at"] + p["_lines"] - 1)))))
    removed = removed.select("_id", "_check", "first_doc_ids", gone.alias("_gone"))
    # Only texts that lose something are cut again, after the join.
    joined = known.join(removed, ["_id", "_check"], "left")
    kept = bound(lines_of(F.col("text")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda i: F.get(lines, i)), ""))
    stretches = F.size(F.filter(F.transform("_gone", lambda at, i: F.equal_null(F.get("_gone", i - 1), at - 1)), lambda follows: ~follows))
    return (joined.withColumn("_new", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
            .select(*[F.col("_new").alias("text") if c == "text" else kept_column(c) for c in columns],
                    F.when(F.col("_gone").isNull(), 0).otherwise(stretches).alias("removed_chunks"),
                    F.coalesce(F.length("text") - F.length("_new"), F.lit(0)).alias("removed_chars"),
                    F.coalesce("first_doc_ids", F.array()).alias("first_doc_ids")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already holds."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs)
