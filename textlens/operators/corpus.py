"""Corpus-level operators: typing, label filters, lookups, row numbering and holdouts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import valid_label

# Largest number of rows a lookup table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def typed_corpus(reviews: DataFrame) -> DataFrame:
    """Rename and type the review table: ``id, split, text, label``.

    The text is kept byte for byte; the label is the trimmed label text as an
    integer when it is exactly 0 or 1 and NULL otherwise, never an error.
    """
    return reviews.select(
        F.col("review_id").alias("id"),
        "split",
        F.col("review").alias("text"),
        valid_label("label").alias("label"),
    )


def filter_by_label(corpus: DataFrame, label: int) -> DataFrame:
    """Keep the rows of one class of a typed corpus."""
    if label not in (0, 1):
        raise ValueError(f"label must be 0 or 1, got {label!r}")
    return corpus.where(F.col("label") == label)


def lookup_rows(corpus: DataFrame, ids: Iterable[int] | DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is listed; missing keys are ignored and repeats give one row.

    A Python list becomes an ``IN`` filter pushed to the scan; a key table is
    applied as a left semi join, so it may be as large as the corpus.
    """
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias(key)).distinct()
        return corpus.join(keys, key, "left_semi")
    wanted = sorted({int(i) for i in ids})
    if not wanted:
        return corpus.limit(0)
    return corpus.where(F.col(key).isin(wanted))


def stop_word_list(stop_words: DataFrame, list_name: str = "default", limit: int = 100_000) -> list[str]:
    """The lower-cased words of one stop-word list, checked to be small."""
    rows = (
        stop_words.where(F.col("list_name") == list_name)
        .select(F.lower("word").alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(f"stop-word list {list_name!r} has more than {limit} words")
    return sorted(r.word for r in rows)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``limit`` rows."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def assign_row_index(
    df: DataFrame,
    order_col: str,
    partition_cols: Sequence[str] = (),
    out: str = "row_index",
    rows_per_bucket: int = 2_000_000,
) -> DataFrame:
    """Number rows densely from 0 in ``order_col`` order within each partition group.

    The rows are cut into range buckets of ``order_col`` (edges from an
    approximate quantile pass), each bucket is numbered by its own window
    task, and a small table of per-bucket counts gives each bucket its
    starting offset. No task ever holds more than about one bucket.
    """
    parts = list(partition_cols)
    n = df.count()
    buckets = max(2, math.ceil(n / rows_per_bucket))
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * buckets))))
    splits = [-math.inf] + [float(e) for e in edges or [0.0]] + [math.inf]
    bucket_col = "_range_bucket"
    bucketed = Bucketizer(
        splits=splits, inputCol="_order_value", outputCol=bucket_col
    ).transform(df.withColumn("_order_value", F.col(order_col).cast("double"))).drop("_order_value")
    counts = bucketed.groupBy(*parts, bucket_col).count()
    offsets = counts.select(
        *parts,
        bucket_col,
        (F.sum("count").over(Window.partitionBy(*parts).orderBy(bucket_col)) - F.col("count")).alias("_offset"),
    )
    numbered = bucketed.join(broadcast_if_small(offsets), [*parts, bucket_col])
    rn = F.row_number().over(Window.partitionBy(*parts, bucket_col).orderBy(order_col))
    return numbered.withColumn(out, F.col("_offset") + rn - 1).drop("_offset", bucket_col)


def _split_at(df: DataFrame, order_col: str, position: int, before: str, after: str) -> DataFrame:
    """Role by key: ``before`` for the first ``position`` rows in key order, ``after`` for the rest.

    Only keys are numbered, to find the one at the cut; the rows themselves stay where they are.
    """
    at_cut = assign_row_index(df.select(order_col), order_col, out="_pos").where(F.col("_pos") == position).first()
    if at_cut is None:
        return df.withColumn("role", F.lit(before))
    return df.withColumn("role", F.when(F.col(order_col) < at_cut[0], before).otherwise(after))


def attach_labels(docs: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """``id, text, label`` of the documents that have a row in the label table, whatever the label."""
    return docs.select(key, "text").join(labels.select(key, label), key).select(
        F.col(key).alias("id"), "text", F.col(label).alias("label"))


def holdout_head(train: DataFrame, order_col: str, n: int = 10_000) -> DataFrame:
    """Role ``validation`` for the first ``n`` rows in key order, ``train`` for the rest."""
    return _split_at(train, order_col, n, before="validation", after="train")


def holdout_tail(train: DataFrame, order_col: str, fraction: float = 0.4) -> DataFrame:
    """Role ``validation`` for the last ``fraction`` of rows in key order."""
    total = train.count()
    # Exact arithmetic, so that e.g. 10 rows at 0.4 cut at 6, not at a rounded 5.
    cut = math.floor(total * (1 - Fraction(repr(fraction))))
    return _split_at(train, order_col, cut, before="train", after="validation")
