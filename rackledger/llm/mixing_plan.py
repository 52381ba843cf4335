"""Compute the per-source targets of a mixture and assign a block to each slot of its shards."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from rackledger.llm.feistel import permute

SLOTS_SCHEMA = "shard long, slot long, source_number long, epoch long, block long, block_words long"


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed by weight among the remaining sources.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    sources = [
        (Fraction(max_epochs) * sizes[i], Fraction(weight), i)
        for i, weight in enumerate(weights)
        if weight
    ]
    targets = [0.0] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(weight for _, weight, _ in sources)
    for cap, weight, i in sorted(sources, key=lambda source: source[0] / source[1]):
        target = min(cap, budget * weight / remaining_weight)
        targets[i], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - weight,
        )
    return targets


@dataclass(frozen=True)
class BlockSchedule:
    """Assigns blocks to shards until every source meets its quota. `sizes` and `quotas` are word counts per source.

    In each epoch, a source's full blocks are read in a new pseudorandom order, followed by its trailing partial block.
    The last block drawn is truncated to the quota. Each shard can be computed independently from the seed.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The number of blocks drawn from each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * -(-self.sizes // self.block_words) + -(
            -remainder // self.block_words
        )

    @property
    def shards(self) -> int:
        """The number of shards. All but the last are full."""
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards combined, and for this shard.

        Bisects the shard range down to a single shard, sampling the counts of the first half at each step.
        """
        offsets = np.zeros_like(self.sizes)
        counts = self.draws
        low = 0
        high = self.shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            first_half = _sample_capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                counts, high = first_half, middle
            else:
                offsets = offsets + first_half
                counts = counts - first_half
                low = middle
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the slot assignments for one shard as a batch matching `SLOTS_SCHEMA`."""
        offsets, counts = self.source_counts(shard)
        source_blocks = [
            self._blocks(int(i), offsets[i] + np.arange(counts[i]))
            for i in np.flatnonzero(counts)
        ]
        slots = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            counts.sum()
        )
        names = [field.split()[0] for field in SLOTS_SCHEMA.split(",")]
        return pa.record_batch(
            [np.full(len(slots), shard), slots, *np.hstack(source_blocks)], names
        )

    def _blocks(self, source: int, draws: np.ndarray) -> np.ndarray:
        """Return the source, epoch, block index and word count for the given draws from one source."""
        size = int(self.sizes[source])
        full_blocks = size // self.block_words
        epochs, blocks = np.divmod(draws, -(-size // self.block_words))
        remaining_words = (
            np.minimum(size, self.quotas[source] - epochs * size)
            - blocks * self.block_words
        )
        for epoch in range(epochs[0], epochs[-1] + 1):
            permute_mask = (epochs == epoch) & (blocks < full_blocks)
            blocks[permute_mask] = permute(
                blocks[permute_mask], full_blocks, self.seed, source, epoch
            )
        return np.array(
            [
                np.full(len(draws), source),
                epochs,
                blocks,
                np.minimum(remaining_words, self.block_words),
            ]
        )


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to and capped at `available`, resampling the excess from other sources."""
    counts = np.zeros_like(available)
    while shortfall := num_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts
