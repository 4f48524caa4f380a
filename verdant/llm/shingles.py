"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from verdant.llm.texts import SPACES, text_buffer

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[np.frombuffer(SPACES.encode(), np.uint8)] = True
#: A random value for each byte; A-Z have those of a-z.
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (BASE, inverse))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers for buffers of at least ``size`` bytes, computed once for each power of two."""
    return _powers(1 << max(20, int(size).bit_length()))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A-Z as a-z, and the number of words of each text."""
    data, offsets = text_buffer(texts)
    word = np.r_[False, ~_IS_SPACE[data], False]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    up, down = powers(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)]
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, sorted; a shorter text is one shingle, an empty one has none."""
    words, counts = word_hashes(texts)
    factors = np.random.default_rng(size).integers(1, 2**63, size, np.uint64) | np.uint64(1)
    padded = np.r_[words, np.zeros(size, np.uint64)]
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total += padded[k : k + len(words)] * factors[k]
    total = mix(total)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            own = np.unique(total[at : at + n - size + 1])
        else:
            own = mix(np.array([(words[at : at + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)]))[: min(n, 1)]
        out.append(own)
        at += n
    return out
