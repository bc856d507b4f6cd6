"""Word boundaries and rolling hashes over many texts at once, in numpy.

Texts lie one after another in a byte array; ``ends`` style offsets say where
each begins. Hashes are 64-bit polynomials whose prefix sums give the hash of
any stretch in constant time.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2**64)
#: Longest word, in bytes, that is hashed as a polynomial; some longer ones would collide whatever the base.
SHORT_WORD = 16
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.default_rng(20240630).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest array asked for is kept."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, 1 << 16), base, np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        _powers[base] = held
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Rolling:
    """Hashes of stretches ``[start, end)`` of a sequence of codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.n = len(codes)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(codes * powers(BASE, self.n), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * powers(UNBASE, self.n + 1)[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every stretch of ``width``, by start."""
        if self.n < width:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:-width]) * powers(UNBASE, self.n + 1)[: self.n - width + 1])


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after another, and the offset of each text (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each whitespace-separated word, and each text's first word (one more at the end)."""
    letter = ~SPACE[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    begins, ends = offsets[:-1], offsets[1:] - 1
    begins, ends = begins[begins < len(data)], ends[ends >= 0]
    first[begins] = letter[begins]
    last[ends] = letter[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, without arrays as long as the texts."""
    length = ends - starts
    names = length.astype(np.uint64)
    at = np.flatnonzero(length <= SHORT_WORD)
    for k in range(SHORT_WORD):
        at = at[length[at] > k]
        names[at] = names[at] * np.uint64(BASE) + BYTE_CODES[data[starts[at] + k]]
    for k in np.flatnonzero(length > SHORT_WORD).tolist():
        names[k] = int.from_bytes(blake2b(data[starts[k] : ends[k]], digest_size=8).digest(), "little")
    return mix(names)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a stretch of ``width`` that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + width, minlength=n + 1)[: n + 1]
    return np.cumsum(steps[:n]) > 0
