"""A language model of bytes: hashed-context bit predictors, mixed by logistic weights.

Each byte is a few binary decisions, those of a Huffman code that depends on the
byte before.  For every decision, one predictor for each of ``ORDERS`` looks up
how often the decision went either way after the same last bytes.  Their
log-odds are summed with weights, and a gate picks the weights: the number of
longer contexts that the training texts hold.

The mix is refined online.  After every ``BLOCK`` bytes of a text its weights take
a Newton step from all errors made in that text so far, so a text is judged
only by what stands before, and its result doesn't depend on other texts.

Everything is vectorised over the bytes of many texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np

from bidlens.llm.shingles import mix

ORDERS = (2, 3, 4, 6)
GATES = 4
BLOCK = 256
CHUNK = 1 << 16
END = 0xFF              # no byte of UTF-8
SCALE = 10.0            # log-odds are stored as bytes, in steps of 1 / SCALE
_BEFORE = 8             # bytes of context kept before each piece
_PRIOR = 100.0          # how strongly a text's own weights are held to the common ones


def _huffman(weights: np.ndarray) -> list[list[tuple[int, int]]]:
    """For every symbol its decisions: pairs of node and bit."""
    heap = [(w, s, (s,)) for s, w in enumerate(weights.tolist())]
    heapq.heapify(heap)
    codes: list[list[tuple[int, int]]] = [[] for _ in weights]
    for node in range(len(weights) - 1):
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, _, symbols) in enumerate((a, b)):
            for s in symbols:
                codes[s].append((node, bit))
        heapq.heappush(heap, (a[0] + b[0], len(weights) + node, a[2] + b[2]))
    return codes


class BitCode:
    """Binary decisions for each byte after each other byte; frequent ones take fewer."""

    def __init__(self, pairs: np.ndarray):
        """``pairs`` counts bytes by the byte before, 256 x 256."""
        rows = [code for before in pairs for code in _huffman(before + 1)]
        self.lengths = np.array([len(c) for c in rows], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        steps = np.array([(k >> 8 << 8 | node, bit) for k, code in enumerate(rows) for node, bit in code[::-1]], np.uint64)
        self.nodes, self.bits = (mix(steps[:, 0] + np.uint64(1)) >> np.uint64(33)).astype(np.int64), steps[:, 1].astype(np.uint8)


class Piece:
    """Bytes of one or more texts, each after ``_BEFORE`` bytes of context, as decisions and their contexts."""

    def __init__(self, code: BitCode, texts: list[bytes], slots: int):
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) - _BEFORE for t in texts])
        at = np.arange(sizes.sum()) + np.repeat(_BEFORE * np.arange(len(texts)), sizes)   # first byte of context
        history = np.ndarray(len(data) - _BEFORE + 1, "<u8", data.tobytes(), strides=(1,))[at]
        pair = data[at + _BEFORE - 1].astype(np.int64) << 8 | data[at + _BEFORE]
        self.lengths = code.lengths[pair]
        ends = np.cumsum(self.lengths)
        place = np.arange(ends[-1]) + np.repeat(code.starts[pair] - (ends - self.lengths), self.lengths)
        self.nodes, self.bits = code.nodes.take(place), code.bits.take(place)
        self.history, self.sizes, self.slots = history, sizes, slots

    def contexts(self) -> Iterator[np.ndarray]:
        """For each order the slot of every decision."""
        for order in ORDERS:
            key = (self.history >> np.uint64(64 - 8 * order)) * np.uint64(0x9E3779B97F4A7C15 + 2 * order) >> np.uint64(33)
            yield (np.repeat(key.astype(np.int64), self.lengths) ^ self.nodes) & (self.slots - 1)


def pieces(texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], bool]]:
    """The texts in order, each after its context: many short ones at once, or a part of a long one.

    The second value tells whether the part goes on with the text of the piece before.
    """
    waiting, size = [], 0
    for text in texts:
        if waiting and size + len(text) > CHUNK:
            yield waiting, False
            waiting, size = [], 0
        data = bytes([END]) * _BEFORE + text
        if len(text) > CHUNK:
            for start in range(0, len(text), CHUNK):
                yield [data[start:start + _BEFORE + CHUNK]], start > 0
        elif text:
            waiting.append(data)
            size += len(text)
    if waiting:
        yield waiting, False


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Stored log-odds of a 1 for counts of 0 and 1; only 0 where nothing was counted."""
    odds = np.rint(SCALE * np.log((counts[:, 1] + 0.4) / (counts[:, 0] + 0.4)))
    odds[odds == 0] = 1
    return np.where(counts.sum(1) > 0, odds.clip(-127, 127), 0).astype(np.int8)


def count_bits(code: BitCode, texts: Iterable[bytes], counts: np.ndarray) -> None:
    """Add the decisions of the texts to ``counts`` (orders x twice the slots)."""
    one = counts.dtype.type(1)
    for part, _ in pieces(texts):
        piece = Piece(code, part, counts.shape[1] // 2)
        for own, slot in zip(counts, piece.contexts(), strict=True):
            np.add.at(own, 2 * slot + piece.bits, one)


class BitMixer:
    """Scores texts with stored log-odds (orders x slots) and common weights (gates x orders)."""

    def __init__(self, code: BitCode, tables: np.ndarray, weights: np.ndarray):
        self.code, self.tables, self.weights = code, tables, weights.astype(np.float32)

    def _inputs(self, piece: Piece) -> tuple[list[np.ndarray], np.ndarray]:
        found = [table.take(slot) for table, slot in zip(self.tables, piece.contexts(), strict=True)]
        gate = sum((x != 0).view(np.uint8) for x in found[-(GATES - 1):])
        return [x.astype(np.float32) for x in found], gate

    def _mixed(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return sum(self.weights[:, k].take(gate) * x for k, x in enumerate(inputs))

    def step_sums(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and second derivatives of the loss by weight, for each gate."""
        slope, curve = np.zeros((GATES, len(ORDERS))), np.zeros((GATES, len(ORDERS), len(ORDERS)))
        for part, _ in pieces(texts):
            piece = Piece(self.code, part, self.tables.shape[1])
            inputs, gate = self._inputs(piece)
            p = 1 / (1 + np.exp(-self._mixed(inputs, gate)))
            for g in range(GATES):
                own = gate == g
                x = np.stack([v[own] for v in inputs], 1)
                slope[g] += x.T @ (p[own] - piece.bits[own])
                curve[g] += x.T @ (x * (p[own] * (1 - p[own]))[:, None])
        return slope, curve

    def costs(self, texts: Iterable[bytes]) -> np.ndarray:
        """The bits that each byte of the texts takes, all texts in a row."""
        found, errors = [np.zeros(0)], None
        for part, goes_on in pieces(texts):
            errors = errors if goes_on else np.zeros((2, len(ORDERS)))
            found.append(self._piece_costs(Piece(self.code, part, self.tables.shape[1]), errors))
        return np.concatenate(found)

    def _piece_costs(self, piece: Piece, carried: np.ndarray) -> np.ndarray:
        """Costs by byte; ``carried`` holds sums over the errors of the text so far and is updated."""
        inputs, gate = self._inputs(piece)
        mixed = self._mixed(inputs, gate)
        p = 1 / (1 + np.exp(-mixed))
        error, spread = p - piece.bits, p * (1 - p)

        # blocks of BLOCK bytes, counted anew in each text
        n_blocks = -(-piece.sizes // BLOCK)
        first = np.cumsum(n_blocks) - n_blocks
        text_start = np.cumsum(piece.sizes) - piece.sizes
        block_start = np.repeat(text_start, n_blocks) + BLOCK * (np.arange(n_blocks.sum()) - np.repeat(first, n_blocks))
        decisions = np.append(0, np.cumsum(piece.lengths))
        starts = decisions[block_start]
        per_block = np.diff(starts, append=decisions[-1])
        for k, x in enumerate(inputs):
            sums = np.stack([np.add.reduceat(error * x, starts), np.add.reduceat(spread * x * x, starts)]).astype(np.float64)
            so_far = np.cumsum(sums, 1) - sums
            so_far -= np.repeat(so_far[:, first], n_blocks, 1)      # only errors of the same text
            so_far += carried[:, k, None] if len(first) == 1 else 0
            carried[:, k] = so_far[:, -1] + sums[:, -1]
            step = -so_far[0] / (so_far[1] * len(inputs) + _PRIOR * SCALE * SCALE)
            mixed += np.repeat(step.astype(np.float32), per_block) * x
        # the loss of a bit: log2(1 + exp(-mixed)) where it is 1, log2(1 + exp(mixed)) where it is 0
        lost = np.log2(1 + np.exp(np.where(piece.bits, -mixed, mixed).clip(-60, 60)))
        return np.add.reduceat(lost, decisions[:-1])
