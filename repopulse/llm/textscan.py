"""Vectorised word scanning over Arrow text columns.

A batch of texts is one byte buffer with document offsets. Word boundaries, word hashes and
hashes of word runs are computed for the whole buffer with numpy, so the cost is a few
nanoseconds a byte and no Python object is made for a word. Separators are ASCII, so working
on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are scanned in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
SPACED_WORD = np.ones(256, dtype=bool)
SPACED_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Words are runs of digits, lower-case Latin letters and everything beyond ASCII.
ALNUM_WORD = np.zeros(256, dtype=bool)
ALNUM_WORD[0x30:0x3A] = ALNUM_WORD[0x61:0x7B] = ALNUM_WORD[0x80:] = True

# Maps the bytes A-Z to a-z and leaves the others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2^64, kept between calls."""
    if "base" not in _powers or len(_powers["base"]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, factor in (("base", _BASE), ("inverse", _INVERSE)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["base"], _powers["inverse"]


def rolling_prefix(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash: the hash of any byte range follows from two entries."""
    base, _ = _power_tables(len(data))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * base[:len(data)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``."""
    _, inverse = _power_tables(len(prefix) - 1)
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Slice:
    """Some whole texts: their bytes, and where each begins (``offsets`` has one entry more)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in text order; ``bounds[d]:bounds[d + 1]`` are those of text ``d``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow string or binary column; a null has no bytes."""
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = chunk.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        begin = 0
        while begin < len(chunk):
            end = int(np.searchsorted(at, at[begin] + limit, side="right")) - 1
            end = min(max(end, begin + 1), len(chunk))
            yield Slice(first + begin, raw[at[begin]:at[end]], at[begin:end + 1] - at[begin])
            begin = end
        first += len(chunk)


def find_words(s: Slice, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run ends with its text."""
    inside = np.zeros(len(s.data) + 2, dtype=bool)
    inside[1:-1] = is_word[s.data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = s.offsets[(s.offsets > 0) & (s.offsets < len(s.data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, s.offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return range_hashes(rolling_prefix(data), words.starts, words.ends)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` neighbouring words, by first word; runs may cross texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * _BASE + hashes[k:k + n]
    return mix(out)


def full_runs(words: Words, width: int) -> np.ndarray:
    """First words of the runs of ``width`` words that lie within one text."""
    n = len(words.starts) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    owners = words.owners
    return np.flatnonzero(owners[:n] == owners[width - 1:width - 1 + n])
