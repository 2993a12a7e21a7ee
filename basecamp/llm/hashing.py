"""64-bit codes of words and word runs, for whole groups of documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_RUN = np.random.default_rng(20240229)
#: Odd multipliers, one row per independent hash and one column per place in a run.
MULTIPLIERS = _RUN.integers(0, 1 << 63, size=(2, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def numbered(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and for each word its number among them."""
    encoded = pa.array(words, pa.large_binary()).dictionary_encode()
    return encoded.dictionary.to_pylist(), np.asarray(encoded.indices)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word."""
    distinct, numbers = numbered(words)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[numbers]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def run_codes(codes: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Code of the run of ``length`` words that begins at each word (runs past the end are left out)."""
    size = max(0, len(codes) - length + 1)
    total = np.zeros(size, np.uint64)
    for k in range(length):
        total += codes[k : k + size] * MULTIPLIERS[which, k]
    return mix(total)
