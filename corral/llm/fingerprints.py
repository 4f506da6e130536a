"""Fingerprints of words and word sequences of whole texts, computed with numpy on Arrow batches.

Words are separated by ASCII white space. A fingerprint is a 64-bit polynomial of the bytes
(or of the word fingerprints of a sequence), so that of any stretch follows from two prefix
sums, whatever its length and place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]  # A-Z as a-z
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse, kept for the next call."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        both = []
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            both.append(np.multiply.accumulate(factors))
        _powers = (both[0], both[1])
    return _powers[0][:n], _powers[1][:n]


class Stretches:
    """Fingerprints of stretches [start, stop) of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _powers_to(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start] + (stop - start).astype(np.uint64))


class Words:
    """The words of some texts: fingerprints, byte positions, and where each text's words begin."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, ends = text_bytes(texts)
        inside = ~SPACE[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = ends[(ends > 0) & (ends < len(inside))]  # words end with their text
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.start, self.stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, ends)  # of each text, and the number of all words
        self.hashes = np.empty(len(self.start), np.uint64)
        table = _FOLDED if fold_case else _BYTES
        cuts = np.searchsorted(self.start, np.arange(0, len(self.data) + _BLOCK, _BLOCK))
        for i, j in zip(cuts[:-1], cuts[1:]):
            if i < j:
                begin, end = self.start[i], self.stop[j - 1]
                block = Stretches(table[self.data[begin:end]])
                self.hashes[i:j] = block.of(self.start[i:j] - begin, self.stop[i:j] - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; a NULL text is empty."""
    texts = texts.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text, one row at least."""
    _, ends = text_bytes(batch[text])
    begin = 0
    while begin < len(batch):
        stop = max(begin + 1, int(np.searchsorted(ends, ends[begin] + most, "right")) - 1)
        yield batch.slice(begin, stop - begin)
        begin = stop
