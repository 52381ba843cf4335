"""Suffix array and longest common prefix (LCP) array of one shard. Runs in tasks, on a few hundred kilobytes at a time.

The suffix array is built with SA-IS (Nong, Zhang and Chan, 2009) and the LCP array in permuted order (Kärkkäinen,
Manzini and Puglisi, 2009). Both are vectorised with NumPy to process many suffixes per step.
"""

import numpy as np

_MIN_INDUCTION_BATCH = 256


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offset of every suffix of `data`, in lexicographic order."""
    symbols = np.append(
        np.frombuffer(data, np.uint8).astype(np.uint16) + 1, np.uint16(0)
    )
    return _sort_suffixes(symbols)[1:] if data else np.empty(0, np.intp)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a sequence terminated by a unique 0 sentinel."""
    is_s_type = _is_s_type(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    # S-type induction mirrors L-type induction. The sentinel has no successor, so it remains a seed.
    is_s_type[-1] = False
    is_seed = ~is_s_type
    l_sorter = _InducedSorter(symbols, np.append(is_seed[:-1], False))
    s_sorter = _InducedSorter(symbols.max() - symbols, is_s_type)

    def induce_all(seeds: np.ndarray) -> np.ndarray:
        l_order = l_sorter.sort(seeds)
        return s_sorter.sort(l_order.compress(is_seed.take(l_order))[::-1])[::-1]

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    initial_order = induce_all(
        lms_positions[symbols[lms_positions].argsort(kind="stable")]
    )
    sorted_lms = initial_order.compress(is_lms.take(initial_order))
    lms_index_by_position = np.empty(len(symbols), np.int32)
    lms_index_by_position[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_index_by_position.take(sorted_lms)
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lms_ranks = (
        np.cumsum(
            _differs_from_previous(symbols, sorted_lms, lengths.take(lms_indices))
        )
        - 1
    )
    if lms_ranks[-1] + 1 < len(lms_ranks):
        reduced = np.empty(len(lms_ranks), np.min_scalar_type(lms_ranks[-1]))
        reduced[lms_indices] = lms_ranks
        sorted_lms = lms_positions.take(_sort_suffixes(reduced))
    return induce_all(sorted_lms)


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Flag the suffixes that are smaller than the next one. A run of equal symbols takes the type of its last."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    ties = np.flatnonzero(symbols[:-1] == symbols[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _differs_from_previous(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each of the given substrings differs from the previous one."""
    itemsize = symbols.itemsize
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    limits = lengths.take(same_length) * itemsize
    lcp = _common_prefix_lengths(
        symbols.tobytes(),
        starts.take(same_length) * itemsize,
        starts.take(same_length + 1) * itemsize,
        limits,
    )
    differs = np.ones(len(starts), bool)
    differs[same_length + 1] = lcp < limits
    return differs


class _InducedSorter:
    """Induces the order of the `target_mask` suffixes from their successors. They precede the seeds in each bucket."""

    def __init__(self, symbols: np.ndarray, target_mask: np.ndarray):
        self.symbols = symbols
        self.induces = np.append(False, target_mask[:-1])
        self.counts = np.bincount(
            symbols.compress(target_mask), minlength=int(symbols.max()) + 1
        )

    def sort(self, seeds: np.ndarray) -> np.ndarray:
        """Return the target suffixes merged with the sorted `seeds`.

        The scan is batched. All entries before the first empty slot are final, so their predecessors are placed at once.
        """
        seed_counts = np.bincount(self.symbols.take(seeds), minlength=len(self.counts))
        cumulative_counts = self.counts.cumsum()
        heads = cumulative_counts - self.counts + seed_counts.cumsum() - seed_counts
        order = np.full(cumulative_counts[-1] + len(seeds), -1)
        order[cumulative_counts.repeat(seed_counts) + np.arange(len(seeds))] = seeds
        offset, batch_size = 0, _MIN_INDUCTION_BATCH
        while offset < len(order):
            batch = order[offset : offset + batch_size]
            if batch[first_empty := batch.argmin()] < 0:
                batch = batch[:first_empty]
            offset = offset + len(batch)
            batch_size = batch_size // 2 + len(batch) + _MIN_INDUCTION_BATCH
            predecessors = batch.compress(self.induces.take(batch)) - 1
            buckets = self.symbols.take(predecessors)
            bucket_order = buckets.argsort(kind="stable")
            # Compute slots by counting if the alphabet is smaller than the batch, otherwise by binary search.
            if len(heads) < len(buckets):
                bucket_counts = np.bincount(buckets, minlength=len(heads))
                heads += bucket_counts
                slots = (heads - bucket_counts.cumsum()).repeat(
                    bucket_counts
                ) + np.arange(len(buckets))
            else:
                buckets = buckets.take(bucket_order).astype(np.intp)
                slots = (
                    heads.take(buckets)
                    - buckets.searchsorted(buckets)
                    + np.arange(len(buckets))
                )
                heads[buckets] = slots + 1
            order[slots] = predecessors.take(bucket_order)
        return order


def compute_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position of `data`, the LCP length of its suffix and the preceding one in `suffix_array`.

    If both suffixes follow the same byte, the value is one less than at the previous position. Only the remaining
    (irreducible) pairs are compared.
    """
    preceding_bytes = np.append(np.int16(-1), np.frombuffer(data, np.uint8)).take(
        suffix_array
    )
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    starts = suffix_array.take(irreducible + 1)
    prev_starts = suffix_array.take(irreducible)
    ends = np.arange(len(data), dtype=np.int32)
    ends[starts] = starts + _common_prefix_lengths(
        data, starts, prev_starts, len(data) - np.maximum(starts, prev_starts)
    )
    return np.maximum.accumulate(ends) - np.arange(len(data), dtype=np.int32)


def _common_prefix_lengths(
    data: bytes, left_starts: np.ndarray, right_starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes of each pair of offsets, capped at its limit. The step doubles while pairs match."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lcp = _count_trailing_zero_bytes(words[left_starts] ^ words[right_starts]).astype(
        np.intp
    )
    active, step = np.flatnonzero((lcp == 8) & (limits > 8)), 32
    while len(active):
        offsets = lcp[active, None] + np.arange(0, step, 8)
        left, right = (
            words[np.minimum(starts[active, None] + offsets, len(data))]
            for starts in (left_starts, right_starts)
        )
        mismatches = left != right
        mismatches[:, -1] = True
        first_mismatch = np.arange(len(active)), mismatches.argmax(axis=1)
        matched_bytes = 8 * first_mismatch[1] + _count_trailing_zero_bytes(
            left[first_mismatch] ^ right[first_mismatch]
        )
        lcp[active] += matched_bytes
        active, step = (
            active[(matched_bytes == step) & (lcp[active] < limits[active])],
            2 * step,
        )
    return np.minimum(lcp, limits)


def _count_trailing_zero_bytes(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~words & (words - 1)) >> 3
