"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pluvial.llm import (bpe, exact_dedup, line_dedup, near_dedup, packing, personal_data, sharding, token_files,
                         toxicity, units, vector_search)
from pluvial.llm.common import corpus_table
from pluvial.session import fresh_path

WORDS = units.tokenizer_path("word_bpe_49k.json")
BYTES = units.tokenizer_path("byte_bpe_50k.json")
#: Made-up texts with every oddity: null, empty, white space, ties, repeated rows, special tokens, a very long word.
ODD = [(1, "A b c"), (2, "Ab  c"), (3, None), (4, ""), (5, " \t\n"), (6, "A b c"), (6, "A b c"), (None, "lost id"),
       (8, "x" * 30_000), (9, "two\n\nlines <|endoftext|> ½ é 😀 it's"), (10, "word " * 3000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return (spark.createDataFrame(ODD, "doc_id long, text string")
            .withColumns({c: F.lit("clash") for c in ("score", "kept", "length", "node", "_id", "bucket")}))


def test_odd_rows_and_empty_tables(spark, odd_docs):
    """Every operator returns a row per document, whatever it holds, and nothing for an empty table."""
    words, letters = units.read_text(WORDS), units.read_text(BYTES)
    operators = {
        "copies": exact_dedup.mark_copies, "passages": line_dedup.remove_repeats, "shards": sharding.shard_documents,
        "groups": near_dedup.group_near_duplicates, "codes": lambda d: bpe.encode_documents(d, letters),
        "scores": lambda d: toxicity.with_toxicity(d, toxicity.fit([], np.empty(0))),
        "sequences": lambda d: packing.pack_documents(d, words).where("piece = 0"),
        "files": lambda d: token_files.read_token_files(
            token_files.write_token_files(d, letters, folder := fresh_path(spark, "t")), folder)}
    for name, operator in operators.items():
        assert operator(odd_docs).count() == len(ODD), name
        assert operator(odd_docs.where("false")).count() == 0, name


def test_exact_copies(spark, odd_docs):
    rows = {r.doc_id: r for r in exact_dedup.mark_copies(odd_docs, capacity=1).collect()}
    assert [rows[i].keep_id for i in (1, 2, 3, 4, 5, 6)] == [1, 1, 5, 5, 5, 1]
    assert rows[1].group_size == 4 and rows[3].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_directory_splits_overfull_buckets():
    directory = exact_dedup.build_directory({0: 5, 1: 5, 8: 1}, 4, 5)
    assert len(directory) == 16 and directory[0] != directory[1] and len(set(directory[8:])) == 1


def test_repeated_passages_go_and_the_rest_stays(spark):
    draw = random.Random(1)

    def sentence():
        return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(8)).capitalize() + "."

    passage = " ".join(sentence() for _ in range(9))
    own = [[sentence() for _ in range(4)] for _ in range(6)]
    docs = [(i, "\n".join([*some[:2], *([passage] if i != 5 else []), *some[2:]])) for i, some in enumerate(own)]
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[0].text == docs[0][1] and rows[5].text == docs[5][1]
    for i in range(1, 5):
        assert passage not in rows[i].text and all(s in rows[i].text for s in own[i])
        assert rows[i].first_doc_ids == [0]


def test_short_passages_go_whatever_surrounds_them(spark):
    draw = random.Random(4)

    def sentence(words):
        return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(words)).capitalize() + "."

    docs, passages = [], []
    for k in range(40):
        # Two to six sentences or short lines, between others each time; the last line is very short.
        passage = (" ", "\n")[k % 2].join([*(sentence(draw.randrange(3, 12)) for _ in range(1 + k % 5)), sentence(8), "End."])
        passages.append(passage)
        docs += [(2 * k + i, f"{sentence(9)} {sentence(9)}\n", passage, f"\n{sentence(9)} {sentence(9)}") for i in (0, 1)]
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(
        spark.createDataFrame([(i, a + b + c) for i, a, b, c in docs], "doc_id long, text string")).collect()}
    for i, before, passage, after in docs:
        assert rows[i].text == (before + after[1:] if i % 2 else before + passage + after)
        assert rows[i].removed_chunks == i % 2


def test_toxicity_is_learned(spark, data_dir):
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    scored = toxicity.with_toxicity(docs, toxicity.train_toxicity(docs, labels)).join(labels, "doc_id")
    held = scored.where(toxicity.held_out(F.col("doc_id"))).select("score", "toxic").collect()
    bad, good = ([r.score for r in held if r.toxic == k] for k in (1, 0))
    assert np.mean([b > g for b in bad for g in good]) > 0.9


def test_factors_learn_pairs():
    # Cells 1 and 2 are harmless apart and toxic together.
    draw = np.random.default_rng(0)
    sets = [np.flatnonzero(draw.random(8) < 0.5) for _ in range(3000)]
    labels = np.array([float(1 in s and 2 in s) for s in sets])
    model = toxicity.fit(sets[:2000], labels[:2000])

    def score(cells):
        v = model.factors[known := model.terms(cells)]
        return model.bias + model.weights[known].sum() + 0.5 * ((v.sum(0) ** 2 - (v**2).sum(0)).sum())

    assert np.mean([(score(s) > 0) == y for s, y in zip(sets[2000:], labels[2000:], strict=True)]) > 0.97


def test_shards_grow_by_one(spark):
    keys = spark.range(5000)
    shards = keys.select(*[sharding.jump_shard(F.col("id"), n).alias(str(n)) for n in (9, 10)]).collect()
    assert all(a == b or b == 9 for a, b in shards)
    assert 0.07 < np.mean([b == 9 for _, b in shards]) < 0.13 and min(np.bincount([a for a, _ in shards])) > 450


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(400, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = vector_search.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = [tuple(r) for r in vector_search.search(table.where("vec_id < 40"), table).collect()]
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for i in range(40):
        best = sorted((-int(whole[i] @ whole[j]), j) for j in range(400) if j != i)[:5]
        want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    assert sorted(got) == want


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    draw = random.Random(5)
    base = [str(draw.randrange(10**6)) for _ in range(120)]
    texts = [" ".join(base)]
    for _ in range(60):
        words = list(base)
        for at in draw.sample(range(120), draw.randrange(6)):
            words[at] = str(draw.randrange(10**6))
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_packing_reaches_the_optimum():
    packed = packing.pack_lengths({7: 5, 3: 9, 10: 2, 4: 4, 6: 1, 9: 3}, 10)
    left = {}
    for members, times in packed:
        assert sum(members) <= 10
        for length in members:
            left[length] = left.get(length, 0) + times
    assert left == {7: 5, 3: 9, 10: 2, 4: 4, 6: 1, 9: 3}
    assert sum(times for _, times in packed) == 14


def test_personal_data(spark, data_dir):
    text = "é bob.x@mail8.example.com +1 (262) 555-3752, 10.20.30.40 999.1.1.1; 4041894974608795"
    assert [(k, text[a:b]) for k, a, b in personal_data.strict_spans(text)] == [
        ("email", "bob.x@mail8.example.com"), ("ip", "10.20.30.40"), ("card", "4041894974608795"),
        ("phone", "+1 (262) 555-3752")]
    detector = personal_data.train_detector(corpus_table(spark, data_dir, "documents"))
    # Made-up contact details in a loose format, and numbers that are none.
    assert detector.added("call (262) 555-3752 now", []) == [("phone", 5, 19)]
    assert detector.added("on 2024-01-15 version 4.0 was licensed", []) == []
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    assert [r[0] for r in docs.orderBy("doc_id").select(personal_data.redacted(F.col("text"), detector)).collect()] == [
        "é [EMAIL] [PHONE], [IP] 999.1.1.1; [CARD]", None, ""]


def test_common_loose_formats_are_found():
    # Made-up phone numbers, most of them in a national format.
    draw = random.Random(5)

    def number():
        return f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"

    texts = [f"Ask for {number()} or {number()} on 2024-03-{10 + i % 20}, item {i}." for i in range(300)]
    detector = personal_data.fit_detector([*texts, *(f"Ask for +1 {number()} today." for _ in range(60))])
    for text in texts:
        found = [text[a:b] for _, a, b in detector.added(text, [])]
        assert len(found) == 2 and all("555-" in span for span in found)


def test_every_document_teaches_the_detector(spark):
    """Made-up texts: a few cards among thousands of phone numbers are learnt from, wherever they stand."""
    draw = random.Random(3)
    texts = [f"Ask for +1 (262) 555-{draw.randrange(1000, 9999)} today." for _ in range(4000)]
    texts[::100] = [f"Card 4041 8949 7460 8795 was charged {i} times." for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    detector = personal_data.train_detector(docs.repartition(5))
    assert detector == personal_data.fit_detector(texts)
    assert detector.added("Card 4041.8949.7460.8795 was charged.", []) == [("card", 5, 24)]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_ids_equal_the_library(path):
    draw = random.Random(2)
    parts = ["a", "B", "é", "ß", "İ", "Σ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "12", "½", "_", "!,", ".",
             ",", "<|endoftext|>", "<|", "|>", "<", "́", "한", "😀", "the", "'", "\r", "\x00", "aaaa", "ing"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(4000)]
    library = Tokenizer.from_file(path)
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    definition = units.read_text(path)
    assert units.library_encoder(definition)(texts) == want
    if path == BYTES:
        own, encode = bpe.codec(definition)
        assert encode(texts) == want
        assert [own.decode(ids) for ids in want] == texts


def test_a_full_memory_changes_no_ids(monkeypatch):
    """Made-up words, of which the encoder can remember only a few; long ones are never kept."""
    monkeypatch.setattr(units, "REMEMBERED", 40)
    draw, calls = random.Random(9), []

    def encode(parts):
        calls.append(len(parts))
        return [part.encode() for part in parts]

    encoder = units.PartEncoder(encode)
    texts = [" ".join(draw.choice(["ab", "cd.", "x" * 70, str(draw.randrange(99))]) for _ in range(20)) for _ in range(60)]
    assert [ids for text in texts for ids in encoder([text])] == [text.encode() for text in texts]
    assert len(encoder.memory) <= 40 and all(len(part) <= units.LONGEST for part in encoder.memory)
    assert encoder([texts[-1]]) == [texts[-1].encode()] and calls[-1] <= 1


def test_token_files_return_what_was_written(spark, odd_docs):
    definition = units.read_text(BYTES)
    folder = fresh_path(spark, "tokens")
    rows = token_files.read_token_files(token_files.write_token_files(odd_docs, definition, folder), folder).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 6, 8, 9, 10]
    encode = units.library_encoder(definition)
    texts = dict(ODD)
    assert all(bytes(r.ids) == encode([texts[r.doc_id] or ""])[0] + bytes(4) for r in rows)
    assert [r.start for r in rows] == np.cumsum([0, *[len(r.ids) // 4 for r in rows[:-1]]]).tolist()


def test_every_copied_run_of_lines_goes_but_its_first(spark):
    """Against a plain search on made-up texts: runs of three or more lines that an earlier place holds."""
    draw = random.Random(8)
    lines = ["".join(draw.choices("abcdefg", k=30)) + "." for _ in range(2000)]
    passages = [draw.sample(lines, draw.randrange(3, 9)) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [draw.sample(lines, 3) for _ in range(3)]
        parts.insert(1, draw.choice(passages))
        texts.append([line for part in parts for line in part])
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeats(spark.createDataFrame(
        [(i, "\n".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")).collect()}
    seen: set[tuple] = set()
    singles: set[str] = set()
    for i, text in enumerate(texts):
        runs = [tuple(text[at:at + 3]) for at in range(len(text) - 2)]
        copied = {line for run in runs if run in seen for line in run}
        seen.update(runs)
        assert not any(line in rows[i] for line in copied)
        assert all(line in rows[i] for line in text if line not in singles)
        singles.update(text)


def test_lines_end_at_breaks_and_after_sentences(spark):
    """Made-up texts of little but ends, against the rule written out."""
    draw = random.Random(12)
    texts = ["".join(draw.choices("ab.!? \n\t\r", k=draw.randrange(12))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", line_dedup.lines_of(F.col("text")).alias("lines"))
    ends = re.compile(r"(?:[.!?](?:[ \n]|\Z)|\n)[ \t\r\n]*")
    assert {r.i: r.lines for r in rows.collect()} == {i: ends.sub(lambda m: m[0] + "\0", t).split("\0") for i, t in enumerate(texts)}


def test_the_first_copy_stays_beside_blank_lines(spark):
    text = "\n\n" + "a first sentence of some length. " * 2 + "another sentence of some length.\n\n"
    rows = line_dedup.remove_repeats(spark.createDataFrame([(1, text.replace("first", "1st", 1)), (2, "x. \n" + text)], "doc_id long, text string"))
    kept = {r.doc_id: r.text for r in rows.collect()}
    assert kept[1] == text.replace("first", "1st", 1) and "another" not in kept[2] and "a first" in kept[2]


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [1.0, 1.0]), (1, [20_000.0, 0.5]), (2, [30_000.0, 0.25]), (3, [30_000.0, 0.5]), (4, [-200_000.0, 200_000.25])]
    table = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in vector_search.search(table, table).orderBy("query_id", "rank").collect()]
    whole = {i: [int(x * 256 // 1) for x in v] for i, v in rows}
    want = [(q, rank + 1, i, -score) for q in whole for rank, (score, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(whole[q], whole[i], strict=True)), i) for i in whole if i != q))]
    assert got == want
    with pytest.raises(Exception, match="too large for exact scores"):
        vector_search.integer_vectors(spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>")).collect()


def test_repeated_vectors_and_ids_match_brute_force(spark, monkeypatch):
    """One vector holds a third of all rows, some ids repeat, and lengths differ."""
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 20)
    draw = random.Random(8)
    rows = [(i % 90, [0.5, 0.25, -1.0] if i % 3 == 0 else [draw.uniform(-9, 900) for _ in range(draw.randrange(5))]) for i in range(120)]
    rows += [(7, [1000.0] * 4)] * 9
    table = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in vector_search.search(table.where("vec_id < 30"), table).collect()]
    whole = [(i, [math.floor(x * 256) for x in v]) for i, v in rows]
    want = []
    for query in range(30):
        asked = min(v for i, v in whole if i == query)
        best = sorted((-sum(a * b for a, b in zip(asked, v, strict=False)), i) for i, v in whole if i != query)[:5]
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(got) == want
    assert vector_search.search(table.limit(0), table).isEmpty() and vector_search.search(table, table.limit(0)).isEmpty()


def test_single_documents_are_read_through_the_index(spark, monkeypatch):
    """Made-up numbers as texts, enough of them to train a dictionary."""
    monkeypatch.setattr(token_files, "FILE_BYTES", 4000)
    draw = random.Random(4)
    texts = {i: " ".join(draw.choice(["alpha", "beta", "gamma", "delta", str(i)]) for _ in range(60)) for i in range(0, 900, 2)}
    docs = spark.createDataFrame([*texts.items(), (4, "again"), (None, "lost")], "doc_id long, text string")
    definition, folder = units.read_text(BYTES), fresh_path(spark, "tokens")
    assert token_files.train_dictionary(docs, definition)
    files = token_files.write_token_files(docs, definition, folder)
    got = token_files.read_documents(files, folder, [4, 5, 898, 10**6]).collect()
    library = Tokenizer.from_str(definition)
    want = [(i, library.encode(t, add_special_tokens=False).ids + [0]) for i, t in ((4, texts[4]), (4, "again"), (898, texts[898]))]
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(want)
    assert token_files.read_documents(files, folder, []).isEmpty()


def test_copies_match_brute_force(spark):
    """Made-up texts of few letters and much white space, so that many are equal without it."""
    draw = random.Random(6)
    texts = [(i, "".join(draw.choice("ab \t\n\r\x0b\u00a0") for _ in range(draw.randrange(7)))) for i in range(500)]
    got = {r.doc_id: r for r in exact_dedup.mark_copies(spark.createDataFrame(texts, "doc_id long, text string"), capacity=3).collect()}
    groups: dict[str, list] = {}
    for i, text in texts:
        groups.setdefault(text.translate(dict.fromkeys(b" \t\n\x0b\x0c\r")), []).append((-len(text), i))
    for text, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members)[1], len(members), i == min(members)[1])
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
