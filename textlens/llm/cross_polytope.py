"""Link vectors of nearly equal direction by cross-polytope hashing.

A vector is rotated at random by sign flips and fast Hadamard transforms; its
hash names the coordinate axis, with sign, that is then nearest. Several
rotations make one key. Each vector also enters the buckets of its next best
keys (multiprobe), so that few tables find nearly all close pairs. Vectors
that share a bucket are candidates, and their cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.components import connected_components
from textlens.llm.grams import mixed
from textlens.llm.groups import whole_groups
from textlens.llm.tables import written
from textlens.llm.vector_blocks import usable

PROBES = 2
# Share of the pairs exactly at the threshold that all tables together may miss.
MISSED = 0.001
# Random vectors per bucket that the key length aims at, at most.
CROWD = 8
BUCKET_ROWS = 2048
PAIRS_AT_ONCE = 1 << 16


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; their length is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def random_signs(tables: int, rotations: int, width: int, seed: int) -> np.ndarray:
    """Sign flips of every table and rotation, three rounds each."""
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, rotations, 3, width))


def bucket_keys(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """For each vector its own key and the PROBES next best ones of every table, as 64-bit numbers."""
    n, width = vectors.shape
    kept = min(PROBES + 1, width)
    every = np.arange(n)
    keys = []
    for table, rotations in enumerate(signs):
        axes, losses = [], []
        for flips in rotations:
            turned = vectors
            for flip in flips:
                turned = hadamard(turned * flip)
            best = np.argsort(-np.abs(turned), axis=1)[:, :kept]
            values = np.take_along_axis(turned, best, axis=1)
            axes.append(2 * best + (values < 0))
            losses.append(np.abs(values[:, :1]) - np.abs(values[:, 1:]))
        axes = np.stack(axes, axis=1)
        own = axes[:, :, 0]
        chosen = [own]
        # A probe replaces one axis, where this loses least.
        for place in np.argsort(np.concatenate(losses, axis=1), axis=1)[:, :PROBES].T:
            probe = own.copy()
            probe[every, place // (kept - 1)] = axes[every, place // (kept - 1), place % (kept - 1) + 1]
            chosen.append(probe)
        for codes in chosen:
            key = np.full(n, table, np.uint64)
            for axis in codes.T:
                key = mixed(key * np.uint64(2 * width) + axis.astype(np.uint64))
            keys.append(key)
    return np.stack(keys, axis=1).astype(np.int64)


def tables_needed(rotations: int, width: int, threshold: float, seed: int) -> int:
    """How many tables miss no more than MISSED of the pairs at the threshold, measured on random pairs."""
    rng = np.random.default_rng(seed)
    a, b = np.linalg.qr(rng.standard_normal((2000, width, 2)))[0].transpose(2, 0, 1)
    near = threshold * a + np.sqrt(1 - threshold ** 2) * b
    signs = random_signs(1, rotations, width, seed)
    met = (bucket_keys(a, signs)[:, :, None] == bucket_keys(near, signs)[:, None, :]).any(axis=(1, 2)).mean()
    return ceil(log(MISSED) / log(1 - min(met, 1 - MISSED)))


def _heads(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest one that the links (a, b) connect it with."""
    head = np.arange(n)
    while True:
        before = head.copy()
        np.minimum.at(head, a, head[b])
        np.minimum.at(head, b, head[a])
        head = head[head]
        if (head == before).all():
            return head


def bucket_links(bucket: int, is_low: np.ndarray, is_high: np.ndarray, vectors: np.ndarray, keys: np.ndarray,
                 copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Of each bucket member: linked vectors, copies included, and the first member it is connected with.

    Only members of the low part are compared with those of the high part. A
    pair that meets in several buckets counts in that of its smallest shared key.
    """
    low, high = np.flatnonzero(is_low), np.flatnonzero(is_high)
    a, b = np.nonzero(vectors[low] @ vectors[high].T >= threshold)
    a, b = low[a], high[b]
    once = (a < b) | ~(is_high[a] & is_low[b])
    once &= a != b
    a, b = a[once], b[once]
    links = np.zeros(len(vectors), np.int64)
    for at in range(0, len(a), PAIRS_AT_ONCE):
        i, j = a[at:at + PAIRS_AT_ONCE], b[at:at + PAIRS_AT_ONCE]
        shared = (keys[i][:, :, None] == keys[j][:, None, :]).any(axis=2)
        here = np.where(shared, keys[i], np.iinfo(np.int64).max).min(axis=1) == bucket
        np.add.at(links, i[here], copies[j[here]])
        np.add.at(links, j[here], copies[i[here]])
    return links, _heads(len(vectors), a, b)


def _dealt(hashed: DataFrame) -> DataFrame:
    """The members of all buckets that hold more than one, cut into parts of about BUCKET_ROWS.

    Every pair of parts is a job of its own, so a bucket of any size is spread
    over many tasks. Vectors without company in any bucket do not move.
    """
    entries = hashed.select("set_id", F.explode(F.array_distinct("keys")).alias("bucket"))
    crowds = entries.groupBy("bucket").count().filter("count > 1")
    parts = F.floor(F.col("count") / BUCKET_ROWS) + 1
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    return (entries.join(crowds, "bucket").withColumn("parts", parts).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("set_id", "bucket", "own", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high")))


def near_duplicate_vectors(vectors: DataFrame, within: str = "label", threshold: float = 0.98,
                           seed: int = 7) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row; links join rows of cosine >= ``threshold``.

    Rows are compared only where the column ``within`` is equal and not NULL.
    n_links counts the other rows linked directly, component_id is the smallest
    vec_id reachable by links, and kept marks the row that stands for its
    component. Vectors that are NULL, empty or zero, or hold NULL or non-finite
    components, link with nothing, nor do rows without an id or of different
    lengths. Equal vectors are handled once and counted as often as they occur.
    No link is wrong; about one in a thousand of those at the threshold is missed.
    """
    rows = vectors.select("vec_id", "embedding", F.col(within).alias("part"))
    rows = usable(rows, "part").filter("part is not null").withColumn("set_id", F.xxhash64("part", "embedding"))
    sets = written(rows.groupBy("set_id").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"),
        F.first(F.xxhash64("part", F.size("embedding"))).alias("part")), "vector-sets")
    count, longest = sets.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(2, 1 << ((longest or 1) - 1).bit_length())
    rotations = max(1, ceil(log(max(count, 1) / CROWD) / log(2 * width))) if count > CROWD else 1
    signs = random_signs(tables_needed(rotations, width, threshold, seed), rotations, width, seed)

    def unit(embeddings: pd.Series) -> np.ndarray:
        out = np.zeros((len(embeddings), width))
        for row, values in zip(out, embeddings):
            row[:len(values)] = values / np.abs(values).max()
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = mixed(bucket_keys(unit(batch["embedding"]), signs).astype(np.uint64)
                             ^ batch["part"].to_numpy().astype(np.uint64)[:, None]).astype(np.int64)
                yield batch[["set_id", "copies", "embedding"]].assign(keys=list(keys))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for jobs, starts in whole_groups(batches, ["bucket", "low", "high"]):
            found = []
            directions, keys = unit(jobs["embedding"]), np.stack(jobs["keys"])
            ids, own, copies, bucket, low, high = (
                jobs[c].to_numpy() for c in ("set_id", "own", "copies", "bucket", "low", "high"))
            for a, b in zip(starts, np.append(starts[1:], len(jobs))):
                links, heads = bucket_links(bucket[a], own[a:b] == low[a], own[a:b] == high[a], directions[a:b],
                                            keys[a:b], copies[a:b], threshold)
                met = (links > 0) | (heads != np.arange(b - a))
                found.append(pd.DataFrame({"set_id": ids[a:b][met], "links": links[met], "head": ids[a:b][heads[met]]}))
            yield pd.concat(found)

    table = written(sets.mapInPandas(hashed, "set_id long, copies long, embedding array<double>, keys array<long>"),
                    "hashed-vectors")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = written(_dealt(table).join(table, "set_id").repartition(tasks, "bucket", "low", "high")
                    .sortWithinPartitions("bucket", "low", "high")
                    .mapInPandas(linked, "set_id long, links long, head long"), "vector-links")
    components = connected_components(links.select(F.col("set_id").alias("a"), F.col("head").alias("b")))

    groups = (sets.select("set_id", "vec_id", "copies")
              .join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
              .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    smallest = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = (groups.join(smallest, "component")
             .select("set_id", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    # Rows that took no part have no set and keep to themselves.
    everyone = vectors.select("vec_id", F.when(F.col(within).isNotNull(), F.xxhash64(
        within, F.col("embedding").cast("array<double>"))).alias("set_id"))
    component = F.coalesce("component_id", "vec_id")
    return everyone.join(found, "set_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
