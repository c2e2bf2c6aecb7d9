"""Group the spelling variants of a vocabulary: words one edit apart.

The sorted words form a tree of shared prefixes. All words are compared with
it at once, level by level: a banded row of the edit matrix is computed once
for each shared prefix, for all words below it, and a range of words is left
out as soon as its prefix is more than one edit away.

Words are compared in groups that share all letters outside a short gap. Two
words one edit apart agree in the first or in the second half of any stretch
that holds the edit, so halving the gap of a crowded group loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.groups import whole_groups
from textlens.llm.tables import written
from textlens.llm.vector_blocks import ranges

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CROWDED = 2000
FIRST_HALVINGS = 2
FAR = 2


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """doc_id and word: the longest runs of Latin letters of at least ``min_length``, with A-Z in lower case."""
    pattern = LETTER_RUN.replace("+", f"{{{min_length},}}")
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(pattern), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def shared_prefixes(codes: np.ndarray, first: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Length of the prefix that each word shares with the one before it; -1 where a group starts."""
    shared = np.minimum(lengths, np.concatenate([[0], lengths[:-1]]))
    open_ = np.flatnonzero(shared > 0)
    depth = 0
    while len(open_):
        differ = codes[first[open_] + depth] != codes[first[open_ - 1] + depth]
        shared[open_[differ]] = depth
        depth += 1
        open_ = open_[~differ & (shared[open_] > depth)]
    shared[starts] = -1
    return shared


def near_pairs(words: list[str], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j), i < j, of words of the same group that are exactly one edit apart.

    ``words`` are sorted and distinct within each group; ``starts`` has the
    first word of each group. The band holds the distances between the first d
    letters of the listed word and the first d - 1, d and d + 1 of the other.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(lengths + 1) - lengths - 1
    codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
    shared = shared_prefixes(codes, first, lengths, starts)

    def letter(word: np.ndarray, place: int) -> np.ndarray:
        return codes[first[word] + np.minimum(place, lengths[word])] if place >= 0 else np.zeros(len(word), np.uint32)

    sizes = np.diff(starts, append=len(words))
    low, high = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    other = np.arange(len(words))
    left, middle, right = (np.full(len(words), d, np.int8) for d in (FAR, 0, 1))
    found = []
    depth = 0
    while len(other):
        # The word that ends at this depth comes first in its range.
        ends = np.flatnonzero(lengths[low] == depth)
        listed, word = low[ends], other[ends]
        more = lengths[word] - depth
        distance = np.where(more == 0, middle[ends], np.where(more == 1, right[ends], left[ends]))
        near = (np.abs(more) <= 1) & (distance == 1) & (word < listed)
        found.append(np.stack([word[near], listed[near]]))
        low = low.copy()
        low[ends] += 1

        # Split each range by the next letter; only later words are still wanted.
        heads = np.flatnonzero((shared <= depth) & (lengths > depth))
        begin = np.searchsorted(heads, low)
        counts = np.searchsorted(heads, high) - begin
        heads = np.append(heads, len(words))
        child = ranges(begin, counts)
        parent = np.repeat(np.arange(len(other)), counts)
        low, high, other = heads[child], np.minimum(heads[child + 1], high[parent]), other[parent]
        wanted = high > other + 1
        low, high, other, parent = low[wanted], high[wanted], other[wanted], parent[wanted]

        next_letter = codes[first[low] + depth]
        above_left, above, above_right = left[parent], middle[parent], right[parent]
        left = np.minimum(above_left + (letter(other, depth - 1) != next_letter), above + 1)
        middle = np.minimum(np.minimum(above + (letter(other, depth) != next_letter), above_right + 1), left + 1)
        right = np.minimum(above_right + (letter(other, depth + 1) != next_letter), middle + 1)
        alive = np.minimum(np.minimum(left, middle), right) < FAR
        low, high, other = low[alive], high[alive], other[alive]
        left, middle, right = (np.minimum(x[alive], FAR).astype(np.int8) for x in (left, middle, right))
        depth += 1
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, np.int64),) * 2


def _halved(entries: DataFrame) -> DataFrame:
    """Each entry twice: once with the first half of its gap fixed, once with the second."""
    gap = F.col("size") - F.col("head") - F.col("tail")
    half = F.floor(gap / 2).cast("int")
    sides = F.array(F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail")),
                    F.struct(F.col("head").alias("head"), (F.col("tail") + gap - half).alias("tail")))
    return entries.select("word", "n", "size", F.explode(sides).alias("side")).select("word", "n", "size", "side.*")


def _group() -> Column:
    """A hash of what the words of an entry's group share."""
    return F.xxhash64("size", "head", "tail", F.substring(F.col("word"), F.lit(1), F.col("head")),
                      F.substring(F.col("word"), F.length("word") - F.col("tail") + 1, F.col("tail")))


def _grouped(words: DataFrame) -> DataFrame:
    """word, n and group, such that any two words one edit apart share a group of bounded size.

    ``size`` is the length of the shorter word of a pair, so each word also
    takes part in the groups of the next smaller size. A gap of one letter
    bounds a group by the alphabet.
    """
    length = F.length("word")
    entries = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"),
                           F.lit(0).alias("head"), F.lit(0).alias("tail"))
    for _ in range(FIRST_HALVINGS):
        entries = _halved(entries)
    done = []
    while True:
        entries = written(entries.withColumn("group", _group()), "spelling-groups")
        crowded = (entries.filter("size - head - tail > 1").groupBy("group").count()
                   .filter(F.col("count") > CROWDED).select("group"))
        if crowded.isEmpty():
            break
        crowded = written(crowded, "crowded-spelling-groups")
        done.append(entries.join(crowded, "group", "left_anti"))
        entries = _halved(entries.join(crowded, "group", "left_semi"))
    for part in done:
        entries = entries.unionByName(part)
    return entries.select("group", "word", "n")


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """word, near and near_n of both directions of each pair one edit apart, for rows ordered by group and word."""
    for rows, starts in whole_groups(batches, ["group"]):
        words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        a, b = near_pairs(list(words), starts)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        yield pd.DataFrame({"word": words[a], "near": words[b], "near_n": n[b]})


def _roots(forms: DataFrame, most: int, ratio: float) -> DataFrame:
    """word and root: the last word reached by following forms.

    Each step multiplies the count by ``ratio`` at least, which bounds the
    steps; every round doubles how many of them are taken.
    """
    steps = log10(max(most, 1)) / log10(ratio) + 1
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(runs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10) -> DataFrame:
    """word, n, n_near, form, form_n and root of the words that occur ``min_count`` times in ``runs`` (word).

    n_near counts the words that differ by exactly one inserted, deleted or
    replaced letter. The commonest of them (ties: the first in code point
    order) is the word's form if it occurs ``ratio`` (more than 1) times as
    often, else form and form_n are NULL. The root is found by following forms
    to the last. NULL words and those shorter than ``min_length`` (at least 3)
    are left out. An empty table gives an empty result.
    """
    words = written(runs.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                    .filter(F.col("n") >= min_count), "vocabulary")
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (_grouped(words).repartition(tasks, "group").sortWithinPartitions("group", "word")
             .mapInPandas(_links, "word string, near string, near_n long"))
    # A pair can meet in two groups.
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = links.groupBy("word").agg(F.count_distinct("near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    table = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n")),
        "spelling-forms")
    roots = _roots(table.filter("form is not null"), table.agg(F.max("n")).first()[0] or 0, ratio)
    return table.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
