"""Words of many texts at once, as numpy arrays over an Arrow column.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z count as a-z. Everything works on
UTF-8 bytes: word characters and separators never share a byte, so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one go; a longer text is still handled whole.
CHUNK_BYTES = 2 << 20

_LOWER = np.zeros(256, np.uint8)
for _b in range(256):
    _c = chr(_b)
    if _b >= 128 or ("a" <= _c <= "z") or ("0" <= _c <= "9"):
        _LOWER[_b] = _b
    elif "A" <= _c <= "Z":
        _LOWER[_b] = _b + 32

_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[0] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size`` at least, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:  # the table has CHUNK_BYTES places unless one text is longer
        table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _running(values: np.ndarray) -> np.ndarray:
    """Sums up to each place of values weighted by their place: differences, shifted back, are hashes of what lies between."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(sums))[:-1], out=sums[1:])
    return sums


@dataclass
class Words:
    """The words of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # the UTF-8 bytes of all texts
    bounds: np.ndarray  # where each text begins in data, and the end
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, *prefixes: int) -> np.ndarray | list[np.ndarray]:
        """A 64-bit hash of each lower-cased word, the same in every text and process.

        With ``prefixes``, a list: the words' hashes, then those of their first so many bytes.
        """
        sums = _running(_VALUES[_LOWER[self.data]])
        shift = _power_table(_INVERSE, len(sums))[self.start]
        ends = [self.end, *(np.minimum(self.end, self.start + n) for n in prefixes)]
        found = [mix((sums[end] - sums[self.start]) * shift) for end in ends]
        return found if prefixes else found[0]

    def gaps(self) -> np.ndarray:
        """A hash of what stands between each word and the next one of its text, or the text's end."""
        sums = _running(_VALUES[self.data])
        until = np.append(self.start[1:], 0)
        last = self.first[1:][self.counts > 0] - 1
        until[last] = self.bounds[1:][self.counts > 0]
        return mix((sums[until] - sums[self.end]) * _power_table(_INVERSE, len(sums))[self.end])

    def fits(self, n: int) -> np.ndarray:
        """Whether the n words from each word on end within its text."""
        return np.arange(len(self.start)) + n <= np.repeat(self.first[1:], self.counts)

    def grams(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the n words from each word on; those that don't fit have no meaning."""
        total = len(hashes)
        out = np.zeros(total, np.uint64)
        for j in range(min(n, total)):
            out[: total - j] += hashes[j:] * np.uint64(pow(0xD6E8FEB86659FD93, j + 1, 2**64))
        return mix(out + np.uint64(n))

    def text(self, first: int, last: int) -> str:
        """The text from word ``first`` up to word ``last``, both included."""
        return self.data[self.start[first] : self.end[last]].tobytes().decode("utf-8", "replace")


def split_words(texts: pa.Array) -> Words:
    """The words of an Arrow string array; a null text has none."""
    data, bounds = text_bytes(texts)
    word = _LOWER[data] != 0
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    filled = bounds[1:] > bounds[:-1]
    head, tail = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[head], ends[tail] = word[head], word[tail]
    start = np.flatnonzero(begins)
    return Words(data, bounds, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and where each text begins in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1, texts.offset * (8 if wide else 4)).astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """An array of texts in parts of about CHUNK_BYTES."""
    return (x.column(0) for x in chunks(iter([pa.record_batch([texts], ["text"])])))
