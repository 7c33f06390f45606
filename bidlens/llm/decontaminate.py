"""Find benchmark items inside documents.

Items and windows of documents with as many five-word shingles get SimHash
fingerprints of 64 bits.  Fingerprints are indexed by 8 blocks: two that
differ in at most ``radius`` bits differ in at most ``radius // 8`` bits of
some block, so the index misses none of them.  The candidates are then
compared exactly by weighted shingles, where a shingle weighs less the more
items of different text hold it.

A document shorter than an item is one window as a whole, so an item without
its first or last words is found there too.

A window without any shingle of an item has similarity 0 to all, so only
windows around shared shingles get fingerprints.  Words are compared in lower
case.  Items of fewer than five words are one shingle; items without words
and null texts match nothing.  Items are shipped to the tasks in blocks of
bounded size, each compared with all documents before the next one is read.
All blocks use the same weights; only those of shingles in several items are
shipped, as any other shingle weighs 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.rows import map_rows
from bidlens.llm.shingles import gram_hashes, shingle_set, word_hashes
from bidlens.session import checkpoint_table

WORDS = 5
ITEMS_PER_BLOCK = 20_000
_SEGMENT = 20_000
_FILTER_BITS = 22
_POPULATION = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _sums(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums over positions of each shingle's weight, signed by the bits of its hash."""
    bits = np.unpackbits(grams.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    signed = (bits.astype(np.float64) * 2 - 1) * weights[:, None]
    return np.vstack([np.zeros((1, 64)), np.cumsum(signed, axis=0)])


def _fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` shingles, as 8 bytes each."""
    return np.packbits(sums[size:] - sums[:-size] > 1e-6, axis=1)


class ItemIndex:
    """The items of one shingle length, by number of shingles and block of the fingerprint."""

    def __init__(self, items: list[tuple[object, np.ndarray]], words: int, radius: int,
                 common: np.ndarray, weights: np.ndarray):
        self.words, self.radius, self.common, self.weights = words, radius, common, weights
        grams = [(i, gram_hashes(w, words)) for i, w in items]
        self.known = np.unique(np.concatenate([own for _, own in grams]))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        by_size = defaultdict(list)
        for i, own in grams:
            by_size[len(own)].append((i, own, _fingerprints(_sums(own, self.weigh(own)), len(own))[0]))
        self.sizes = {}
        values = np.arange(256, dtype=np.uint8)
        for size, own in by_size.items():
            prints = np.array([p for _, _, p in own])
            near = [_POPULATION[values[:, None] ^ prints[None, :, b]] <= radius // 8 for b in range(8)]
            self.sizes[size] = [i for i, _, _ in own], [np.unique(g) for _, g, _ in own], prints, near

    def anchors(self, grams: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item holds."""
        maybe = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.known, grams[maybe]), len(self.known) - 1)
        return maybe[self.known[place] == grams[maybe]]

    def weigh(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.ones(len(grams))
        place = np.minimum(np.searchsorted(self.common, grams), len(self.common) - 1)
        return np.where(self.common[place] == grams, self.weights[place], 1.0)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weighted Jaccard similarity of two sets of shingles."""
        both = np.intersect1d(a, b, assume_unique=True)
        shared = self.weigh(both).sum()
        return float(shared / (self.weigh(a).sum() + self.weigh(b).sum() - shared))

    def matches(self, hashes: np.ndarray, threshold: float) -> dict[object, tuple[float, int, int]]:
        """For each item found: similarity, first word and number of words of the best window."""
        grams = gram_hashes(hashes, self.words)
        anchors = self.anchors(grams)
        found: dict[object, tuple[float, int, int]] = {}
        if not len(anchors):
            return found
        longest = max(self.sizes)
        cuts = np.flatnonzero(np.diff(anchors) > longest) + 1
        for run in np.split(anchors, cuts):
            low, high = max(0, run[0] - longest + 1), min(len(grams), run[-1] + longest)
            for start in range(low, high, _SEGMENT):
                part = grams[start:min(high, start + _SEGMENT + longest)]
                self._search(part, start, threshold, found)
        return found

    def _search(self, part: np.ndarray, offset: int, threshold: float, found: dict) -> None:
        sums = _sums(part, self.weigh(part))
        for size, (ids, sets, prints, near) in self.sizes.items():
            if size > len(part):
                if offset:      # the rest of a long document, whose windows are in the part before
                    continue
                size = len(part)
            windows = _fingerprints(sums, size)
            candidate = near[0][windows[:, 0]]
            for b in range(1, 8):
                candidate = candidate | near[b][windows[:, b]]
            at, item = np.nonzero(candidate)
            close = _POPULATION[windows[at] ^ prints[item]].sum(1) <= self.radius
            for w, k in zip(at[close].tolist(), item[close].tolist(), strict=True):
                value = self.similarity(np.unique(part[w:w + size]), sets[k])
                if value >= threshold and value > found.get(ids[k], (0.0,))[0]:
                    found[ids[k]] = value, offset + w, size + self.words - 1


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower())


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several different texts hold, sorted, and their weights: 1 / number of texts."""
    def shingles(t):
        words = _words(t)
        return [(gram_hashes(words, len(words)).view(np.int64)[0], shingle_set(words, WORDS).view(np.int64))] if len(words) else []

    held = map_rows(texts, lambda: shingles, "item long, shingles array<long>").select("item", F.explode("shingles").alias("shingle"))
    counts = held.distinct().groupBy("shingle").count().where("count > 1").toArrow()
    common = counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    return common[order], 1 / counts["count"].to_numpy()[order]


def _finders(items: DataFrame, item_id: str, item_text: str, threshold: float, radius: int) -> Iterator[Callable]:
    """For each block of items a function that builds its search: from a text to its matches by item."""
    items = checkpoint_table(items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")), items.sparkSession, "items")
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    common, weights = _common_shingles(items.select("text"))

    def finder(block: int):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]

        def make():
            by_words = defaultdict(list)
            for i, t in own:
                if len(hashes := _words(t)):
                    by_words[min(WORDS, len(hashes))].append((i, hashes))
            indexes = [ItemIndex(part, n, radius, common, weights) for n, part in by_words.items()]

            def find(text):
                hashes = _words(text)
                return {item: best for index in indexes for item, best in index.matches(hashes, threshold).items()}
            return find
        return make

    return map(finder, range(blocks))


def find_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", threshold: float = 0.8, radius: int = 20) -> DataFrame:
    """A row for each document and item it holds: ids, ``similarity``, ``first_word`` and ``n_words``."""
    schema = (f"{id} {docs.schema[id].dataType.simpleString()}, {item_id} {items.schema[item_id].dataType.simpleString()}, "
              "similarity double, first_word long, n_words long")

    def compare(finder):
        def make():
            find = finder()
            return lambda i, t: [(i, item, *best) for item, best in find(t).items()]
        return checkpoint_table(map_rows(docs.select(id, text), make, schema), docs.sparkSession, "found-items")

    return reduce(DataFrame.union, map(compare, _finders(items, item_id, item_text, threshold, radius)))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", threshold: float = 0.8, radius: int = 20) -> DataFrame:
    """``docs`` without those that hold an item."""
    def leaks(finder):
        def make():
            find = finder()
            return lambda t, digest: [(digest,)] if find(t) else []
        found = map_rows(docs.select(text, F.md5(text)), make, "leak string")
        return checkpoint_table(found, docs.sparkSession, "leaks")

    found = reduce(DataFrame.union, map(leaks, _finders(items, item_id, item_text, threshold, radius))).distinct()
    return docs.join(found, F.md5(docs[text]) == found["leak"], "left_anti")
