"""Hash the words of whole Arrow text columns at once.

Texts are treated as one byte buffer, so a task spends a few machine
operations per byte and none per word in Python.  Chunks bound the memory: a
chunk holds about ``CHUNK`` bytes, or one longer text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(7)
#: One random odd 64-bit code per byte value.
BYTE_CODES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Odd factors for the places of a word within a shingle.
PLACES = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: White space that ends a word: space and the control characters tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: White space and ASCII punctuation.
SPACE_OR_MARK = SPACE.copy()
SPACE_OR_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK + 1024)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``codes``."""
    up, _ = _power_table(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span; equal contents give equal hashes wherever they stand."""
    _, down = _power_table(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_chunks(column: pa.Array, limit: int = CHUNK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string or binary column into (first row, end row, bytes, text offsets); a null is an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, raw, data = column.buffers()
    if not len(column):
        return
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(raw, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    buf = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, buf[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Word spans of a chunk; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(buf: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> Words:
    """Words of every text (runs of bytes that ``breaks`` does not mark), hashed with A-Z in lower case."""
    inside = ~breaks[buf]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[:1] = False
    heads = offsets[:-1][offsets[:-1] < len(buf)]
    before[heads] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[-1:] = False
    tails = offsets[1:][offsets[1:] > 0] - 1
    after[tails] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = running_sums(BYTE_CODES[LOWER[buf]])
    return Words(starts, ends, np.searchsorted(starts, offsets), span_hashes(sums, starts, ends), sums)


def shingles(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words, and the word each starts at.

    A text of one to ``k - 1`` words gives one shingle, its whole sequence; an
    empty text gives none.
    """
    n = len(hashes)
    sums = np.zeros(n, np.uint64)
    for j in range(min(k, n)):
        sums[:n - j] += hashes[j:] * PLACES[j]
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)  # words from here to the text's end
    whole = left >= k
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        a, b = first[i], first[i + 1]
        sums[a:a + 1] = (hashes[a:b] * PLACES[:b - a]).sum(dtype=np.uint64)
        sums[a:a + 1] += np.uint64(b - a)
        whole[a] = True
    at = np.flatnonzero(whole)
    return mix(sums[at]), at
