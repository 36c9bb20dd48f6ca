"""Word shingles as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

import numpy as np

# Bytes that belong to a word: ASCII letters and digits, and every byte of other characters.
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_BYTE_VALUE = np.where(_IN_WORD, np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64), np.uint64(0))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_chunk(data: np.ndarray) -> np.ndarray:
    inside = _IN_WORD[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    # The place of each byte after its word's start sets the factor of its value.
    gaps = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(gaps.max()), _BASE))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    return mix(np.add.reduceat(_BYTE_VALUE[data[starts[0]:]] * powers[place], starts - starts[0]))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``, in order; case and ASCII punctuation do not count."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    parts, start = [], 0
    while start < len(data):
        end = start + _CHUNK
        while end < len(data) and _IN_WORD[data[end]]:
            end += 1
        parts.append(_hash_chunk(data[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text with words is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * _BASE + words[i:len(words) - size + 1 + i]
    return mix(total)
