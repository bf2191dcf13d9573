"""Find and redact personal data: strict formats, and looser ones that boosted trees confirm."""

from __future__ import annotations

import dataclasses
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.common import corpus_table

KINDS = ("email", "ip", "card", "phone")
#: Kind, start and end in code points, end exclusive.
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
STRICT = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Generators of candidates: they miss little and propose much that isn't personal.
LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|[(\[]at[)\]]| at ) ?[\w-]{1,63}"
                        r"(?: ?(?:\.|[(\[]dot[)\]]| dot ) ?[\w-]{1,63}){1,4}", re.IGNORECASE | re.ASCII),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| ?\. ?)[0-9]{1,3}){3}(?![\w.])", re.ASCII),
    "card": re.compile(r"(?<![\w.+-])[0-9]{4}(?:[ ./_-]{0,2}[0-9]{2,6}){2,4}(?![\w-])", re.ASCII),
    "phone": re.compile(r"(?<![\w.+-])(?:\+|00)?\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,4}){2,4}(?![\w-])", re.ASCII),
}
AT_WORDS = re.compile(r"[(\[ ](?:dot|at)[)\] ]|@", re.IGNORECASE)
DATE = re.compile(r"(?:19|20)[0-9]{2}([ ./-])(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])"
                  r"|(?:0[1-9]|[12][0-9]|3[01])([ ./-])(?:0[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2}")
#: Words before a span that speak for each kind, in the languages of the corpus.
HINTS = re.compile(r"mail|correo|courriel|phone|tel|call|fax|mobil|card|karte|carte|tarjeta|visa|\bip\b|host|server",
                   re.IGNORECASE)


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each character is read a bounded number of times."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            yield "email", start, last
        at = text.find("@", max(at + 1, last))


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15


def strict_spans(text: str) -> list[Span]:
    """Spans in a strict format, by kind and then place. Spans of different kinds may overlap."""
    spans = list(emails(text))
    if DIGIT.search(text):
        for kind, pattern in STRICT.items():
            spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


def candidates(text: str) -> list[Span]:
    """Loosely formatted spans of all kinds; they may overlap each other and strict ones."""
    kinds = [*(["email"] if AT_WORDS.search(text) else []), *(KINDS[1:] if DIGIT.search(text) else [])]
    return [(kind, m.start(), m.end()) for kind in kinds for m in LOOSE[kind].finditer(text)]


def features(text: str, span: Span) -> list[int]:
    """What the trees see of a span: its kind, its format and the text around it.

    All are small and capped, so that a corpus of any size has few different examples.
    """
    kind, start, end = span
    found, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 2]
    groups = re.findall("[0-9]+", found)
    digits = "".join(groups)
    separators = re.findall(r"[^0-9A-Za-z]+", found)
    return [
        KINDS.index(kind), min(len(found) // 8, 5), min(len(digits), 20), min(len(groups), 6),
        min(len(groups[0]), 5) if groups else 0, min(len(groups[-1]), 5) if groups else 0,
        min(max(map(len, groups), default=0), 5), min(len(set(separators)), 3), int(bool(digits) and luhn(digits)),
        int(len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)),
        int("(" in found), int("@" in found), int(bool(re.search(r"[(\[ ]dot[)\] ]", found, re.IGNORECASE))),
        int(bool(re.search(r"[(\[]at[)\]]", found, re.IGNORECASE))), min(len(set(digits)), 4),
        int(bool(HINTS.search(before))), int(before[-1:].isspace() or not before),
        int(not after or not after[0].isalnum()), int(found.startswith(("+", "00"))),
        int(bool(re.match(r"(?:19|20)\d\d\D\d\d?\D\d\d?(?!\d)", found)))]


@dataclasses.dataclass
class BoostedTrees:
    """Trees of two levels whose outputs add up to log-odds."""

    bias: float
    #: For each tree the feature and threshold of the root and of both branches, then four outputs.
    trees: list[tuple[list[int], list[float], list[float]]]

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for split, edge, output in self.trees:
            right = x[:, split[0]] > edge[0]
            branch = np.where(right, x[:, split[2]] > edge[2], x[:, split[1]] > edge[1])
            total += np.array(output)[2 * right + branch]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """The feature and threshold that lower the loss most."""
    best, chosen = -1.0, (0, np.inf)
    for f in range(x.shape[1]):
        left = [np.cumsum(np.bincount(x[:, f], weights)) for weights in (slope, curve)]
        (low, high), (low_curve, high_curve) = [(sums[:-1], sums[-1] - sums[:-1]) for sums in left]
        gain = low**2 / (low_curve + 1) + high**2 / (high_curve + 1)
        if len(gain) and gain.max() > best:
            best, chosen = float(gain.max()), (f, float(gain.argmax()))
    return chosen


def boost(x: np.ndarray, y: np.ndarray, times: np.ndarray, rounds: int = 30, rate: float = 0.3) -> BoostedTrees:
    """Fit trees to 0/1 labels of examples that occur ``times`` times, each on what those before it leave over."""
    share = np.clip(np.average(y, weights=times), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    for _ in range(rounds):
        p = model.predict(x)
        slope, curve = times * (y - p), times * p * (1 - p)
        root = best_split(x, slope, curve)
        right = x[:, root[0]] > root[1]
        sides = [best_split(x[side], slope[side], curve[side]) if side.any() else (0, np.inf) for side in (~right, right)]
        output = []
        for side, (f, edge) in zip((~right, right), sides, strict=True):
            for leaf in (side & (x[:, f] <= edge), side & (x[:, f] > edge)):
                output.append(float(rate * slope[leaf].sum() / (curve[leaf].sum() + 1)))
        model.trees.append(([root[0], sides[0][0], sides[1][0]], [root[1], sides[0][1], sides[1][1]], output))
    return model


def loosened(kind: str, found: str, draw: random.Random) -> str:
    """The same datum as people write it to get around strict formats."""
    if kind == "email":
        at, dot = draw.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", " (dot) ")])
        name, _, domain = found.rpartition("@")
        return name + at + domain.replace(".", dot)
    if kind == "ip":
        return found.replace(".", draw.choice(["[.]", "(.)", " . "]))
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return draw.choice([".", "/", "_"]).join(re.findall(".{1,4}", digits))
    area, first, last = digits[-10:-7] or "555", digits[-7:-4], digits[-4:]
    return draw.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}"])


def look_alike(draw: random.Random) -> str:
    """Numbers and words in the shape of a candidate that are nobody's data."""
    n = draw.randrange
    return draw.choice([
        f"{n(1900, 2100)}-{n(1, 13):02}-{n(1, 29):02}", f"{n(1, 29):02}.{n(1, 13):02}.{n(1900, 2100)}",
        f"{n(10, 99)} {n(10, 99)} {n(10, 99)}", f"{n(1900, 2100)} {n(1900, 2100)} {n(1900, 2100)}",
        f"{n(1, 9)}.{n(20)}.{n(20)}.{n(256, 999)}", f"{n(1000, 9999)}.{n(10, 99)}.{n(10, 99)}",
        f"{n(100, 999)} {n(100, 999)} {n(100, 999)} {n(100, 999)}", "look at this.example",
        "stop at the dot", f"meet at {n(1, 12)}.{n(10, 59)}"])


def impersonal(kind: str, found: str) -> bool:
    """Whether the format alone rules out that a candidate is personal data of its kind."""
    groups = re.findall("[0-9]+", found)
    digits = "".join(groups)
    if kind == "email":
        # A sentence that ends after "at" and a word, or a number where the top-level domain would be.
        return bool(re.search(r"\w\. [A-Z]|[0-9]$", found))
    if kind == "ip":
        return any(int(g) > 255 for g in groups)
    if kind == "card":
        return not 12 <= len(digits) <= 19 or not luhn(digits)
    return not 7 <= len(digits) <= 15 or bool(DATE.fullmatch(found))


@dataclasses.dataclass
class Detector:
    """Boosted trees and the score from which a span of each kind is taken."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def added(self, text: str, strict: list[Span]) -> list[Span]:
        """Loose spans that the trees confirm, the likeliest of those that overlap; strict ones come first."""
        proposed = [c for c in candidates(text) if not any(c[1] < end and start < c[2] for _, start, end in strict)]
        if not proposed:
            return []
        scores = self.trees.predict(np.array([features(text, c) for c in proposed]))
        taken: list[Span] = []
        for score, span in sorted(zip(scores.tolist(), proposed, strict=True), key=lambda s: (-s[0], s[1])):
            if score >= self.thresholds[span[0]] and not any(span[1] < e and s < span[2] for _, s, e in taken):
                taken.append(span)
        return taken


def examples_of(text: str, seed: int = 11) -> Iterator[bytes]:
    """What a text teaches: for each example its label, whether it is held out, and its features, a byte each.

    Each span in a strict format is rewritten loosely in its place for a positive example,
    and replaced by a look-alike for a negative one. Of what the generators propose elsewhere, only
    what its format rules out is negative: the rest may be personal data and teaches nothing.
    A third of the examples is held out. Equal texts give equal examples.
    """
    strict, proposed = strict_spans(text), candidates(text)
    if not strict and not proposed:
        return
    draw = random.Random(zlib.crc32(text.encode("utf-8", "replace")) ^ seed)

    def example(label: bool, text: str, span: Span) -> bytes:
        return bytes([label, draw.random() < 1 / 3, *features(text, span)])

    for c in proposed:
        if impersonal(c[0], text[c[1]:c[2]]) and not any(c[1] < end and start < c[2] for _, start, end in strict):
            yield example(False, text, c)
    for kind, start, end in strict:
        for label, new in ((True, loosened(kind, text[start:end], draw)), (False, look_alike(draw))):
            changed = text[max(0, start - 40):start] + new + text[end:end + 40]
            at = min(start, 40)
            for c in candidates(changed):
                if c[1] < at + len(new) and at < c[2]:
                    yield example(label and c[0] == kind, changed, c)


def fit_examples(counts: Mapping[bytes, int], precision: float = 0.99) -> Detector:
    """Learn from different examples and how often each occurs.

    Those held out set, for each kind, the lowest score that reaches ``precision``. A kind without examples is never added.
    """
    rows = np.array([list(example) for example in sorted(counts)], dtype=np.int64).reshape(len(counts), -1)
    times = np.array([counts[example] for example in sorted(counts)], dtype=float)
    if not len(rows) or rows[:, 1].all():
        return Detector(BoostedTrees(0.0, []), dict.fromkeys(KINDS, 2.0))
    y, held, x = rows[:, 0], rows[:, 1] == 1, rows[:, 2:]
    trees = boost(x[~held], y[~held], times[~held])
    scores, thresholds = trees.predict(x), {}
    for kind in KINDS:
        own = held & (x[:, 0] == KINDS.index(kind))
        falling, at = np.unique(-scores[own], return_inverse=True)
        right = np.cumsum(np.bincount(at, times[own] * y[own])) / np.cumsum(np.bincount(at, times[own]))
        enough = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, -float(falling[enough[-1]])) if len(enough) else 2.0
    return Detector(trees, thresholds)


def fit_detector(texts: list[str], precision: float = 0.99, seed: int = 11) -> Detector:
    """Learn from texts that hold personal data in strict formats."""
    return fit_examples(Counter(example for text in texts for example in examples_of(text, seed)), precision)


def train_detector(docs: DataFrame) -> Detector:
    """Fit on the whole texts of all documents. Only the different examples and their counts reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(examples_of(text.as_py() or ""))
        yield pa.RecordBatch.from_pydict({"example": pa.array(counts.keys(), pa.binary()),
                                          "times": pa.array(counts.values(), pa.int64())})

    rows = docs.select("text").mapInArrow(count, "example binary, times long").groupBy("example").agg(F.sum("times").alias("times"))
    return fit_examples({bytes(row["example"]): row["times"] for row in rows.collect()})


def found_spans(text: Column, detector: Detector) -> Column:
    """The ``strict`` and ``all`` spans of a text as arrays of kind:start:end, by kind and place."""
    def written(spans: list[Span]) -> list[str]:
        return [f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))]

    @F.pandas_udf("strict array<string>, all array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        strict = [strict_spans(t or "") for t in texts]
        every = [own + detector.added(t or "", own) for t, own in zip(texts, strict, strict=True)]
        return pd.DataFrame({"strict": list(map(written, strict)), "all": list(map(written, every))})

    return find(text)


def redacted(text: Column, detector: Detector) -> Column:
    """``text`` with every span replaced by its kind, such as [EMAIL]; null stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            strict = strict_spans(text)
            out, last = [], 0
            for kind, start, end in sorted(strict + detector.added(text, strict), key=lambda s: s[1:]):
                if start >= last:
                    out += [text[last:start], f"[{kind.upper()}]"]
                last = max(last, end)
            return "".join([*out, text[last:]])

        return pd.Series([clean(t) for t in texts], dtype=object)

    return redact(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: strict spans counted by kind, and all spans.

    Null and empty texts have none.
    """
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = docs.select("doc_id", found_spans(F.col("text"), train_detector(docs)).alias("f")).select("doc_id", "f.*")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda span: span.startswith(kind + ":"))).cast("long").alias("n_" + kind)

    return rows.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("strict", ",").cast("binary"), 256).alias("base_sha256"),
                       F.array_join("all", ",").alias("spans"))
