"""Vectorised hash functions for NumPy uint64 arrays."""

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    values = (values ^ values >> np.uint64(30)) * _FIRST
    values = (values ^ values >> np.uint64(27)) * _SECOND
    return values ^ values >> np.uint64(31)


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes, with O(1) cost per window of any size."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), _BASE, dtype=np.uint64).cumprod()
        self._undo = np.full(len(values), _INVERSE_BASE, dtype=np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    @classmethod
    def of_words(cls, words: pa.Array) -> "RollingHash":
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return cls(hashes[encoded.indices.to_numpy()])

    def runs(self, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of ``window_size`` values."""
        sums = self._sums[window_size:] - self._sums[:-window_size]
        return mix_bits(sums * self._undo[: len(sums)])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each range ``[start, end)``. Ranges must be non-empty."""
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._undo[starts])
