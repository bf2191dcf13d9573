"""Tokenise texts word by word, encoding each distinct word once per worker.

A byte-level or word-level BPE tokenizer never merges across the point where
white space begins, so a text's ids are those of its parts, white space in
front, set side by side. Words repeat far more often than they are new, and a
dictionary lookup is several times cheaper than encoding.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain, islice

import numpy as np

#: White space and the text after it. A word in front of a comma or full stop
#: ends there, as it does for the tokenizers, unless it ends in U+0130, whose
#: lower case ends in a mark. Python counts the separators 1C to 1F as white
#: space, the tokenizers do not; here they belong to the text.
PART = re.compile(r"[^\S\x1c-\x1f]*+(?:[^\W_]++(?:(?<!\u0130)(?=[.,])|[\S\x1c-\x1f]*+)|[\S\x1c-\x1f]++)|[^\S\x1c-\x1f]++")
#: Words remembered per worker, about 160 bytes each.
REMEMBERED = 900_000
#: Longer parts are encoded each time, so the memory stays bounded.
LONGEST = 64
#: New parts encoded in one call; the library takes longer over each word of a long text.
TOGETHER = 50


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class PartEncoder:
    """Encode texts to little-endian 32-bit ids through a memory of parts.

    ``encode_parts`` turns a list of distinct parts into their ids' bytes.
    When the memory is full, the later half is forgotten: common words come early.
    """

    def __init__(self, encode_parts: Callable[[list[str]], Sequence[bytes]]):
        self.encode_parts = encode_parts
        self.memory: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [PART.findall(text) for text in texts]
        parts = list(chain.from_iterable(split))
        ids = list(map(self.memory.get, parts))
        missing = [i for i, known in enumerate(ids) if known is None]
        new = list({parts[i] for i in missing})
        found = dict(zip(new, self.encode_parts(new), strict=True))
        for i in missing:
            ids[i] = found[parts[i]]
        if len(self.memory) + len(new) > REMEMBERED:
            self.memory = dict(islice(self.memory.items(), REMEMBERED // 2))
        self.memory.update((part, own) for part, own in found.items() if len(part) <= LONGEST)
        rest = iter(ids)
        return [b"".join(islice(rest, len(own))) for own in split]


def batches(texts: Sequence[str | None], chars: int = 2_000_000) -> list[list[str]]:
    """Cut texts into lists of about ``chars`` characters; null counts as empty."""
    out: list[list[str]] = []
    size = chars
    for text in texts:
        if size >= chars:
            out.append([])
            size = 0
        out[-1].append(text or "")
        size += len(text or "")
    return out


def follows_on(part: str) -> bool:
    """Whether a part begins with white space and ends without, so that others may stand on both sides.

    Parts that could complete a special token with a neighbour don't count.
    """
    return (part[0].isspace() and not "\x1c" <= part[0] <= "\x1f" and not part[-1].isspace()
            and "<|" not in part and "|>" not in part and part[-1] != "<")


@functools.lru_cache(maxsize=2)
def library_encoder(definition: str) -> PartEncoder:
    """A part encoder over the tokenizer that a JSON ``definition`` describes.

    It lives as long as the worker, so later tasks find the words of earlier
    ones. Special tokens written out in a text count as such, as they do in
    the library by default.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_parts(parts: list[str]) -> list[bytes]:
        found: dict[str, bytes] = {}
        joined = [part for part in parts if follows_on(part)]
        for first in range(0, len(joined), TOGETHER):
            some = joined[first:first + TOGETHER]
            encoding = tokenizer.encode("".join(some), add_special_tokens=False)
            # A token belongs to the part in which it ends.
            ends = np.cumsum([len(part) for part in some])
            last = np.fromiter((end for _, end in encoding.offsets), np.int64, len(encoding))
            cuts = np.searchsorted(last, ends, side="right") * 4
            raw, start = np.array(encoding.ids, dtype="<u4").tobytes(), 0
            for part, end in zip(some, cuts.tolist(), strict=True):
                found[part] = raw[start:end]
                start = end
        return [found[part] if part in found else np.array(
            tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes() for part in parts]

    return PartEncoder(encode_parts)
