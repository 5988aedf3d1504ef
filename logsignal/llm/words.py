"""Words of Arrow text columns as NumPy arrays of hashes.

A word is a run of letters, digits and underscores; every other ASCII character
and general punctuation (dashes, curly quotes) separates words.  ASCII and
Latin-1 capitals count as their small letters.  Hashes have 64 bits and depend
on the word alone, so they agree across texts, tasks and runs.  The work is
done on whole buffers: no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts worked on at once, and bytes hashed at once; single texts may be longer.
CHUNK_BYTES = 1 << 22
HASH_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(32)], np.uint64)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), ord("_"), *range(128, 256)]] = True


@dataclass
class Words:
    """Words of several texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``, at bytes ``start`` to ``end`` of ``folded``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    folded: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; nulls are empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``limit`` bytes, or one longer text; one empty slice when there are none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts) or at == 0:
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield texts.slice(at, stop - at)
        at = stop


def split_words(texts: pa.Array) -> Words:
    """All words of a text column."""
    data, offsets = utf8(texts)
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    low = _FOLD[data]
    is_word = _IS_WORD[low]
    lead = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = lead[(data[lead] >= 0x80) & (data[lead] <= 0x9E) & (data[lead] != 0x97)]
    low[capital] += 0x20
    lead = np.flatnonzero(data[:-2] == 0xE2)
    lead = lead[(data[lead + 1] & 0xFE) == 0x80]
    for k in range(3):
        is_word[lead + k] = False
    inner = offsets[1:-1]
    begins, ends = is_word.copy(), is_word.copy()
    begins[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    at = inner[inner < size]
    begins[at] = is_word[at]
    at = inner[inner > 0] - 1
    ends[at] = is_word[at]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(_hashes(low, start, end), start, end, np.searchsorted(start, offsets), low)


def _hashes(low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each word as a polynomial, taken from running sums over blocks of whole words."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + HASH_BYTES, "right")))
        begin, over = int(start[at]), int(end[stop - 1])
        size = over - begin
        power, inverse = _powers(HASH_BYTES if size <= HASH_BYTES else 1 << size.bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(low[begin:over].astype(np.uint64) * power[:size], out=sums[1:])
        s, e = start[at:stop] - begin, end[at:stop] - begin
        out[at:stop] = mix((sums[e] - sums[s]) * inverse[s])
        at = stop
    return out


def prefixes(words: Words, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes (8 at most) of each word; shorter words are hashed whole."""
    padded = np.concatenate([words.folded, np.zeros(size, np.uint8)])
    out = np.full(len(words.start), size, np.uint64)
    for k in range(size):
        at = words.start + k
        out = out << np.uint64(8) | np.where(at < words.end, padded[at], 0).astype(np.uint64)
    return mix(out)


@dataclass
class Shingles:
    """Runs of words: text ``i`` has ``first[i]`` to ``first[i + 1]``; ``word`` is each run's first word."""

    hash: np.ndarray
    word: np.ndarray
    text: np.ndarray
    first: np.ndarray


def shingles(words: Words, size: int) -> Shingles:
    """Hashes of all runs of ``size`` words; a text with fewer words has one run of all of them."""
    n = len(words.hash)
    counts = np.diff(words.first)
    text = words.text
    left = words.first[1:][text] - np.arange(n)
    out = words.hash * _FACTORS[0]
    for k in range(1, min(size, n)):
        term = words.hash[k:] * _FACTORS[k]
        term[left[:n - k] <= k] = 0
        out[:n - k] += term
    keep = np.flatnonzero((left >= size) | (left == counts[text]))
    return Shingles(mix(out[keep]), keep, text[keep], np.searchsorted(keep, words.first))
