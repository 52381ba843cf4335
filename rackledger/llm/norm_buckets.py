"""The exact search of one block of queries in one shard, after LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

This runs inside tasks. A query's *floor* is the k-th best score known for it. The shard is cut into buckets of
vectors of similar length, longest first. In a bucket, a floor becomes a least cosine. Above 1 the bucket is skipped;
if it is high, the query's largest coordinates rule out most vectors; otherwise only their lengths can. The products
of what remains are computed exactly, and raise the floors for the next bucket.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NO_FLOOR = -(2**63)

_BUCKET_NORM_RATIO = 0.9
_MIN_BUCKET, _MAX_BUCKET = 64, 1024
_FOCUS_COORDINATES = 4
_COORDINATE_COSINE = 0.8
# Below this share of surviving pairs, multiplying them one by one beats multiplying the matrices.
_SPARSE_SHARE = 0.02
# Bounds are computed in floating point and widened by this much, so that rounding never prunes a result or a tie.
_MARGIN = 1e-6


class Vectors(NamedTuple):
    """Integer vectors, one per row of `values`."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        """Some of the vectors."""
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def directions(self) -> np.ndarray:
        """The vectors scaled to length 1; a zero vector stays zero."""
        return self.values / np.maximum(self.norms, 1)[:, None]


def search_shard(
    queries: Vectors, floors: np.ndarray, shard: Vectors, k: int
) -> np.ndarray:
    """Each query's k best matches that reach its floor, as three rows: query id, vector id and score."""
    floors = floors.copy()
    best = np.empty((3, 0), np.int64)
    for bucket in _iter_norm_buckets(shard):
        cosines = (
            floors / np.maximum(queries.norms * bucket.norms.max(), 0.5) / (1 + _MARGIN)
        )
        if (cosines > 1).all():
            break
        by_length = np.flatnonzero(cosines < _COORDINATE_COSINE)
        by_coordinates = np.flatnonzero(
            (cosines >= _COORDINATE_COSINE) & (cosines <= 1)
        )
        for rows, candidates in (
            (
                by_length,
                length_candidates(queries.take(by_length), floors[by_length], bucket),
            ),
            (
                by_coordinates,
                coordinate_candidates(
                    queries.take(by_coordinates), cosines[by_coordinates], bucket
                ),
            ),
        ):
            asker, ids, scores = _score_candidates(
                queries.take(rows), floors[rows], bucket, candidates, k
            )
            best = np.hstack([best, [rows[asker], ids, scores]])
        best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
        ranks = np.arange(best.shape[1]) - best[0].searchsorted(best[0])
        floors[best[0, ranks == k - 1]] = best[2, ranks == k - 1]
        best = best[:, ranks < k]
    return np.vstack([queries.ids[best[0]], best[1:]])


def _iter_norm_buckets(shard: Vectors) -> Iterator[Vectors]:
    """Groups of vectors of similar length, longest first, each in the order of its ids."""
    order = np.argsort(-shard.norms)
    negated, start = -shard.norms[order], 0
    while start < len(order):
        similar = (
            negated.searchsorted(negated[start] * _BUCKET_NORM_RATIO, "right") - start
        )
        members = order[start : start + np.clip(similar, _MIN_BUCKET, _MAX_BUCKET)]
        yield shard.take(members[shard.ids[members].argsort()])
        start += len(members)


def length_candidates(
    queries: Vectors, floors: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Which vectors are long enough to reach each query's floor."""
    return np.outer(queries.norms * (1 + _MARGIN), bucket.norms) >= floors[:, None]


def coordinate_candidates(
    queries: Vectors, cosines: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Which vectors may have the given cosine with each query: their angles to any axis differ by no more than that."""
    directions = queries.directions()
    coordinates = bucket.directions().T
    leeway = np.arccos(cosines) + _MARGIN
    candidates = np.ones((len(cosines), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
        angles = np.arccos(directions[np.arange(len(axes)), axes].clip(-1, 1))
        low, high = np.cos(np.clip([angles + leeway, angles - leeway], 0, np.pi))
        candidates &= (coordinates[axes] >= low[:, None] - _MARGIN) & (
            coordinates[axes] <= high[:, None] + _MARGIN
        )
    return candidates


def _score_candidates(
    queries: Vectors,
    floors: np.ndarray,
    bucket: Vectors,
    candidates: np.ndarray,
    k: int,
) -> tuple:
    """The query's position, the id and the score of the k best candidates of each query that reach its floor."""
    wanted = np.flatnonzero(candidates.any(axis=0))
    bucket = bucket.take(wanted)
    candidates = candidates[:, wanted] & (queries.ids[:, None] != bucket.ids)
    scores = _exact_products(queries, bucket, candidates)
    if len(wanted) > k:
        floors = np.maximum(floors, np.partition(scores, -k, axis=1)[:, -k])
    tied = candidates & (scores == floors[:, None])
    rows, columns = np.nonzero(
        (scores > floors[:, None]) | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= k))
    )
    return rows, bucket.ids[columns], scores[rows, columns]


def _exact_products(
    queries: Vectors, bucket: Vectors, candidates: np.ndarray
) -> np.ndarray:
    """The inner products of the candidate pairs, and `NO_FLOOR` for the others."""
    # Doubles add integers exactly as long as no partial sum reaches 2^53, and the norms bound every partial sum.
    fits_double = queries.norms.max(initial=0) * bucket.norms.max(initial=0) < 2**52
    left, right = (
        side.values.astype(np.float64 if fits_double else object)
        for side in (queries, bucket)
    )
    if fits_double and np.count_nonzero(candidates) > _SPARSE_SHARE * candidates.size:
        return np.where(candidates, (left @ right.T).astype(np.int64), NO_FLOOR)
    scores = np.full(candidates.shape, NO_FLOOR)
    for row in np.flatnonzero(candidates.any(axis=1)):
        scores[row, candidates[row]] = (right[candidates[row]] @ left[row]).clip(
            NO_FLOOR, ~NO_FLOOR
        )
    return scores
