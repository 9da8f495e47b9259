"""Hashing the words of whole texts in bulk, for operators that compare texts by their words."""

from __future__ import annotations

import numpy as np
import xxhash

_MASK = (1 << 64) - 1
_WORDS_HELD = 400_000


class _WordHashes(dict):
    """Word bytes to 64-bit hash, emptied when it holds ``_WORDS_HELD`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_HELD:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def forget_words() -> None:
    """Let go of all hashes, as a process that goes on to other work should."""
    _HASHES.clear()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all of its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ascii_words(text: str | None) -> list[bytes]:
    """The words ``[^\\x20\\x09-\\x0D]+`` of ``text`` with A-Z in lower case, as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct hashed shingles of ``size`` consecutive words, sorted.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    hashes = word_hashes(ascii_words(text))
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    total = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        total = (total * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[i : n - width + 1 + i]
        total ^= total >> np.uint64(29)
    return np.unique(mix(total))


def signature_constants(size: int, seed: int = 1) -> np.ndarray:
    """``size`` odd multipliers, the same on every machine."""
    state, out = seed, []
    for _ in range(size):
        state = (state * 6364136223846793005 + 1442695040888963407) & _MASK
        out.append((xxhash.xxh3_64_intdigest(state.to_bytes(8, "little")) | 1) & _MASK)
    return np.array(out, np.uint64)


def min_hashes(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier, the least product (modulo 2**64) over ``values``, in bounded memory."""
    best = np.full(len(multipliers), _MASK, np.uint64)
    for at in range(0, len(values), 4096):
        part = values[at : at + 4096, None] * multipliers
        best = np.minimum(best, part.min(axis=0))
    return best
