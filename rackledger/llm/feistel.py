"""A pseudorandom permutation of 0..size-1 that any task can evaluate at any index, without a lookup table."""

from hashlib import sha512

import numpy as np


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def permute(indexes: np.ndarray, size: int, *key: int) -> np.ndarray:
    """Map each index in [0, `size`) through the permutation determined by `key`.

    An eight-round Feistel network permutes the integers of the smallest even bit width that covers `size`. Out-of-range
    results are permuted again until they are in range (cycle walking), which takes under four steps on average.
    """
    values = indexes.astype(np.uint64)
    if (values >= size).any():
        raise ValueError(f"an index lies outside the permutation of {size} items")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    low_mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(sha512(",".join(map(str, key)).encode()).digest(), "<u8")
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & low_mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64_hash(right + round_key) & low_mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
