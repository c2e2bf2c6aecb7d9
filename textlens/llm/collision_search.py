"""Approximate nearest neighbours by counting collisions in sorted projections.

Every vector is projected onto random directions, one sorted array each. A
query opens a window around its own projection in every array and counts in
how many windows each vector lies. Vectors with enough collisions are verified
by their exact inner product. The windows widen, which acts like hashing anew
with a larger radius, until they fit the distance of the k-th best found.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.vector_blocks import nearest_rows

# Share of a normal distribution within one standard deviation.
WITHIN_ONE = 0.683
SLACK = 0.75
FIRST_RADIUS = 0.6
WIDENED = 1.1


def directions(width: int, seed: int) -> np.ndarray:
    """Random orthonormal directions as columns."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 seed: int, verified: np.ndarray | None = None) -> list[tuple]:
    """The k largest inner products found for each query among fewer than 65,536 vectors.

    One more component gives all vectors the same length, so the largest
    inner product becomes the smallest distance. A vector at distance d lies
    within d / sqrt(width) of the query in about 68% of the arrays; the collision
    threshold is SLACK standard deviations of that count below. A window is a range of places in a sorted array, so the
    windows that hold a vector are counted from its places alone. ``verified``
    counts the vectors that each query was compared with.
    """
    squares = (vectors ** 2).sum(axis=1)
    longest = squares.max()
    level = np.column_stack([vectors, np.sqrt(np.maximum(longest - squares, 0))])
    width = level.shape[1]
    axes = directions(width, seed)
    projected = (level @ axes).T
    order = np.argsort(projected, axis=1)
    arrays = np.take_along_axis(projected, order, axis=1)
    places = np.empty(order.shape, np.uint16)
    np.put_along_axis(places, order, np.arange(len(ids), dtype=np.uint16)[None, :], axis=1)
    threshold = max(1, round(WITHIN_ONE * width - SLACK * np.sqrt(WITHIN_ONE * (1 - WITHIN_ONE) * width)))

    centres = (queries @ axes[:-1]).T
    square = longest + (queries ** 2).sum(axis=1)
    radius = np.sqrt(square) * FIRST_RADIUS
    unseen = ids[None, :] != query_ids[:, None]
    near = [np.empty(0, np.int64)] * len(queries)
    scores = [np.empty(0)] * len(queries)
    searching = np.arange(len(queries))
    while len(searching):
        half = radius[searching] / np.sqrt(width)
        first = np.array([a.searchsorted(c - half) for a, c in zip(arrays, centres[:, searching])]).T
        last = np.array([a.searchsorted(c + half, side="right") for a, c in zip(arrays, centres[:, searching])]).T
        going_on = []
        for q, start, size in zip(searching, first.astype(np.uint16), (last - first).astype(np.uint16)):
            # Places before the window wrap around to large numbers.
            count = np.add.reduce(places - start[:, None] < size[:, None], axis=0, dtype=np.uint8 if width < 256 else np.uint32)
            # Twice the largest distance from the centre exceeds every distance: then all that are left are compared.
            fresh = np.flatnonzero(((count >= threshold) | (radius[q] > 2 * np.sqrt(square[q]))) & unseen[q])
            unseen[q, fresh] = False
            near[q] = np.concatenate([near[q], fresh])
            scores[q] = np.concatenate([scores[q], vectors[fresh] @ queries[q]])
            if verified is not None:
                verified[q] += len(fresh)
            if len(near[q]) > k:
                best = np.lexsort((ids[near[q]], -scores[q]))[:k]
                near[q], scores[q] = near[q][best], scores[q][best]
            covered = len(near[q]) == k and square[q] - 2 * scores[q].min() <= radius[q] ** 2
            if not covered and unseen[q].any():
                going_on.append(q)
        searching = np.array(going_on, np.int64)
        radius[searching] *= WIDENED
    return [(query_id, i, s) for query_id, n, found in zip(query_ids, near, scores) for i, s in zip(ids[n], found)]


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, seed: int = 7) -> DataFrame:
    """For each query row its k nearest other rows: query_id, rank, vec_id, score (inner product).

    ``vectors`` has vec_id and embedding. Vectors that are NULL, empty or zero,
    or hold NULL or non-finite components, take no part. With fewer than k
    other rows all of them are returned. Ties go to the smaller vec_id.
    """
    return nearest_rows(vectors, is_query, partial(search_block, k=k, seed=seed), k, "double", F.desc("score"))
