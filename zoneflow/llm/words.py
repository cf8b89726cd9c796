"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of bytes other than ASCII white space, with ``A-Z`` in lower
case. Hashing works on whole byte blocks with numpy, so a text costs a few
nanoseconds per byte however long it is.
"""

from __future__ import annotations

import numpy as np

_SPACES = b" \t\n\x0b\x0c\r"
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

# A random 64-bit value for every byte; white space counts as zero, so the
# blanks after a word do not change its hash.
_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[list(_SPACES)] = 0

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _powers_up_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, _BLOCK)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base & _MASK, np.uint64)
            factors[0] = 1
            both.append(np.multiply.accumulate(factors))
        _powers, _inverses = both
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _blocks(data: bytes):
    """Pieces of about a quarter megabyte that never cut a word."""
    start = 0
    while len(data) - start > _BLOCK:
        end = start + _BLOCK
        while end < len(data) and data[end] not in _SPACES:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; an empty array for null or blank text."""
    found = []
    for block in _blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        codes = np.frombuffer(block, np.uint8)
        values = _VALUES[codes]
        filled = values != 0
        starts = np.flatnonzero(filled[1:] & ~filled[:-1]) + 1
        if len(filled) and filled[0]:
            starts = np.concatenate(([0], starts))
        if len(starts):
            powers, inverses = _powers_up_to(len(codes))
            values *= powers[: len(codes)]
            found.append(np.add.reduceat(values, starts) * inverses[starts])
    if not found:
        return np.empty(0, np.uint64)
    return mix(found[0] if len(found) == 1 else np.concatenate(found))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    combined = np.full(count, size, np.uint64)
    for offset in range(size):
        combined = (combined ^ words[offset : offset + count]) * np.uint64(_BASE)
        combined ^= combined >> np.uint64(31)
    return combined


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(word_hashes(text), size))
