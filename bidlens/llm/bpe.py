"""Byte-level BPE encoding by dynamic programming over the prefixes of a piece.

The exact encoding of every prefix ends in one token only.  For each prefix an
Aho-Corasick automaton lists the vocabulary tokens that end there, longest
first, and the right one is the first whose left neighbour, the stored last
token of the shorter prefix, would not have merged with it or into it.
Back-pointers then give the ids of the whole piece.

Ids equal those of the ``tokenizers`` library for the same vocabulary file,
special tokens in the text included; truncation and padding are not applied.
Null text is encoded as empty text.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from bidlens.llm.rows import map_rows

#: Code points of white space in the split pattern.
_WHITE_POINTS = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_WHITE = "".join(map(chr, _WHITE_POINTS))
#: The published split pattern of byte-level BPE, with its white space spelt out.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_SPACED = regex.compile(rf"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_WHITE_BEFORE_SPACE = [c + " " for c in _WHITE]
_CACHED = 100_000


class _Recent:
    """A cache of bounded size that keeps what is used: entries move on from the older half when found there."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def recall(self, key):
        value = self.old.get(key)
        return value if value is None else self.store(key, value)

    def store(self, key, value):
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value
        return value


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes with the vocabulary and merges of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", ())}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        ids = {to_bytes(t): i for t, i in vocabulary.items() if t not in self.special}
        self._tokens = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = ids[left], ids[right]
            self._rank.setdefault(pair, rank)
            self._parts.setdefault(ids[left + right], (*pair, rank))
        self._ends = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self._parts:
                self._ends.add_word(token.decode("latin-1"), (i, len(token)))
        self._ends.make_automaton()
        self._compatible, self._words, self._stretches = _Recent(2 * _CACHED), _Recent(_CACHED), _Recent(_CACHED)
        self._edge = lru_cache(None)(self._edge)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge while ``token`` is built, each with the rank of the merge that ends it."""
        found, until = [(token, math.inf)], math.inf
        while token in self._parts:
            *parts, until = self._parts[token]
            token = parts[side]
            found.append((token, until))
        return found

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens while BPE builds them side by side.

        A merge across the border happens if its rank is lower than that of
        the merges that use up its two parts; among equal ranks the left one
        is applied first.
        """
        known = self._compatible.recall((left, right))
        if known is None:
            starts = self._edge(right, 0)
            known = self._compatible.store((left, right), not any(
                (rank := self._rank.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1) for b, b_until in starts))
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of the split pattern."""
        tokens, lengths = [0] * (len(piece) + 1), [0] * (len(piece) + 1)
        for end, (token, length) in self._ends.iter(piece.decode("latin-1")):
            end += 1
            if lengths[end]:
                continue
            start = end - length
            if start:
                left = tokens[start]
                fits = self._compatible.new.get((left, token))
                if not (self._may_follow(left, token) if fits is None else fits):
                    continue
            tokens[end], lengths[end] = token, length
        ids, end = [], len(piece)
        while end:
            ids.append(tokens[end])
            end -= lengths[end]
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        known = self._words.new.get(word) or self._words.recall(word)
        if known is None:
            known = array("I", self.encode_piece(word.encode())).tobytes()
            if len(word) < 64:
                self._words.store(word, known)
        return known

    def _packed(self, text: str) -> bytes:
        """Ids of a stretch that starts and ends at borders of the pattern, 4 bytes each."""
        known = self._stretches.new.get(text) or self._stretches.recall(text)
        if known is None:
            known = b"".join(map(self._word, SPLIT.findall(text)))
            if len(text) < 64:
                self._stretches.store(text, known)
        return known

    def _plain(self, text: str) -> bytes:
        # The pattern never joins a non-space to white space after it, so a text
        # can be cut before each space that follows a non-space.
        if any(white in text for white in _WHITE_BEFORE_SPACE):
            return b"".join(map(self._packed, _SPACED.findall(text)))
        first, *others = text.split(" ")
        return self._packed(first) + b"".join([self._packed(" " + p) for p in others])

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text."""
        parts = self._special_split.split(text or "") if self._special_split else [text or ""]
        return np.frombuffer(b"".join(
            np.uint32(self.special[p]).astype("<u4").tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; invalid UTF-8 becomes U+FFFD."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def read_definition(path: str) -> str:
    """The text of a vocabulary file, read once by the driver (about 2 MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_made: dict[int, BytePairEncoder] = {}


def encoder_factory(definition: str) -> Callable[[], BytePairEncoder]:
    """A function for tasks that builds the encoder once for each Python worker."""
    def make() -> BytePairEncoder:
        from bidlens.llm import bpe

        key = hash(definition)
        if key not in bpe._made:
            bpe._made.clear()
            bpe._made[key] = bpe.BytePairEncoder(definition)
        return bpe._made[key]
    return make


def add_tokens(docs: DataFrame, definition: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, ``token_ids`` and ``reversible``, whether the ids decode to the text."""
    factory = encoder_factory(definition)

    def make():
        encoder = factory()

        def encode(i, t):
            ids = encoder.encode(t)
            return [(i, ids.astype(np.int32), encoder.decode(ids) == (t or ""))]
        return encode

    return map_rows(docs.select(id, text), make,
                    f"{id} {docs.schema[id].dataType.simpleString()}, token_ids array<int>, reversible boolean")
