"""Words of UTF-8 text as arrays: bounds, 64-bit hashes and window hashes without Python loops.

A word is a run of ASCII letters or digits and any characters beyond ASCII, unless the caller
says which bytes belong to words; ASCII letters are read in lower case. Equal words have equal hashes. Different words may share one, so callers
that need certainty compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from lacuna.llm.corpus import utf8_buffer

#: Texts are worked on in blocks of about this many bytes, which bounds a task's arrays.
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[65:91] = IN_WORD[128:] = True

_rng = np.random.default_rng(7)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of a block of texts: ``data`` in lower case, bounds, and words per text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray,
                 in_word: Callable[[np.ndarray], np.ndarray] = IN_WORD.__getitem__):
        self.raw, self.data, self.offsets = data, LOWER[data], offsets
        inside = in_word(data)
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[filled] = False
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        steps = np.full(len(data) + 1, _STEP)
        steps[0] = 1
        terms = _BYTE_VALUES[self.data] * np.multiply.accumulate(steps)[:-1]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        steps[1:] = _STEP_INVERSE
        self._back = np.multiply.accumulate(steps)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of every word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        h = (self._sums[ends] - self._sums[self.starts]) * self._back[self.starts]
        h ^= h >> np.uint64(32)
        h *= _MIX
        return h ^ (h >> np.uint64(29))

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words at the given places, as strings."""
        data = self.data.tobytes()
        return pa.array([data[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist())],
                        pa.binary()).cast(pa.string())

    def characters(self, positions: np.ndarray, text: int) -> np.ndarray:
        """Byte positions in the block as character positions in their text."""
        begin = self.offsets[text]
        lead = np.cumsum((self.raw[begin:self.offsets[text + 1]] & 0xC0) != 0x80)
        return np.where(positions > begin, lead[np.maximum(positions - begin - 1, 0)], 0)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, by the run's first word."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + count]
    return total


class HashSet:
    """Sorted distinct hashes behind a bitmap that turns most other hashes away."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        bits = min(24, max(16, int(len(self.keys)).bit_length() + 4))
        self.shift = np.uint64(64 - bits)
        self.bitmap = np.zeros(1 << bits, bool)
        self.bitmap[self.keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are in the set, and their places in ``keys``."""
        at = np.flatnonzero(self.bitmap[hashes >> self.shift])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found = self.keys[place] == hashes[at]
        return at[found], place[found]


def word_blocks(texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray] = IN_WORD.__getitem__
                ) -> Iterator[tuple[int, int, Words]]:
    """The words of whole texts in blocks: first text, text after the last, words."""
    data, offsets = utf8_buffer(texts)
    at, count = 0, len(texts)
    while at < count:
        end = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1
        end = min(count, max(at + 1, end))
        yield at, end, Words(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], in_word)
        at = end
