"""Exact nearest binary codes by incremental multi-index hashing.

A code is cut into segments, and the codes are indexed by each of them. A
query looks up all segment values within a growing radius. Once radius r has
been searched in the first s + 1 of S segments, every code within distance
S * r + s has been seen, by the pigeonhole principle; the search ends when
this covers the k-th best distance found.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.vector_blocks import nearest_rows, ranges

SEGMENT_BITS = 16


@lru_cache(maxsize=1)
def _flips() -> list[np.ndarray]:
    """Segment values by their number of ones."""
    values = np.arange(1 << SEGMENT_BITS)
    ones = np.bitwise_count(values.astype(np.uint16))
    return [values[ones == r] for r in range(SEGMENT_BITS + 1)]


def segments(vectors: np.ndarray) -> np.ndarray:
    """The sign bits of each vector as a row of 16-bit numbers."""
    bits = np.packbits(vectors > 0, axis=1)
    bits = np.pad(bits, ((0, 0), (0, bits.shape[1] % 2)))
    return bits.view(np.uint16)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple]:
    """The k nearest codes of each query among the vectors, ties to smaller ids."""
    codes = segments(vectors)
    parts = codes.shape[1]
    order = np.argsort(codes, axis=0, kind="stable").T
    edges = np.arange((1 << SEGMENT_BITS) + 1)
    starts = [np.searchsorted(codes[order[s], s], edges) for s in range(parts)]

    found = []
    for query_id, code in zip(query_ids, segments(queries)):
        seen = ids == query_id
        near, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for step in range(parts * (SEGMENT_BITS + 1)):
            radius, s = divmod(step, parts)
            values = _flips()[radius] ^ int(code[s])
            first = starts[s][values]
            hits = order[s][ranges(first, starts[s][values + 1] - first)]
            hits = hits[~seen[hits]]
            seen[hits] = True
            near = np.concatenate([near, hits])
            distances = np.concatenate([distances, np.bitwise_count(codes[hits] ^ code).sum(axis=1, dtype=np.int64)])
            if len(near) > k:
                best = np.lexsort((ids[near], distances))[:k]
                near, distances = near[best], distances[best]
            if len(near) == k and distances.max() <= step:
                break
        found.extend((query_id, i, d) for i, d in zip(ids[near], distances))
    return found


def nearest_codes(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row the k other rows whose sign codes differ in the fewest bits.

    Returns query_id, rank, vec_id and distance; exact, ties to the smaller
    vec_id. Vectors that are NULL, empty or zero, or hold NULL or non-finite
    components, have no code and take no part. With fewer than k other rows
    all of them are returned.
    """
    return nearest_rows(vectors, is_query, partial(search_block, k=k), k, "long", F.asc("score")).select(
        "query_id", "rank", "vec_id", F.col("score").cast("int").alias("distance"))
