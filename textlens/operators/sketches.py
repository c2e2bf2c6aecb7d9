"""Bounded-memory sketches for corpora too large to count exactly."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUMMARY = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("decrement", T.LongType()),
])


def _misra_gries(capacity: int, col: str):
    """Per-partition Misra-Gries summary of at most ``capacity`` counters.

    Each Arrow batch is counted exactly (vectorised) and merged into the
    running summary; whenever the summary grows past ``capacity`` counters the
    (capacity+1)-th largest count is subtracted from every counter and the
    non-positive ones are dropped. The total subtracted is emitted on a row
    with a NULL token, so the caller can bound the error of every estimate.
    """

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        decrement = 0
        for pdf in batches:
            vc = pdf[col].value_counts()
            counts = vc if counts.empty else counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > capacity:
                d = int(counts.nlargest(capacity + 1).iloc[-1])
                counts = counts - d
                counts = counts[counts > 0]
                decrement += d
        if not counts.empty:
            yield pd.DataFrame({"token": counts.index.astype(object), "count": counts.values.astype("int64"),
                                "decrement": 0})
        yield pd.DataFrame({"token": [None], "count": [0], "decrement": [decrement]})

    return summarize


def heavy_hitters(tokens: DataFrame, k: int = 25, epsilon: float = 0.001, col: str = "token") -> DataFrame:
    """The ``k`` most frequent tokens with over-estimates ``n_est`` in one pass.

    Partition summaries are merged by one small aggregation. With T token
    occurrences, every estimate satisfies n <= n_est <= n + epsilon T, and
    every token whose count beats the k-th largest by more than epsilon T is
    returned (mergeable Misra-Gries summaries, Agarwal et al. 2012).
    """
    capacity = max(k, math.ceil(1.0 / epsilon))
    summaries = tokens.select(col).mapInPandas(_misra_gries(capacity, col), _SUMMARY)
    merged = summaries.groupBy("token").agg(F.sum("count").alias("count"), F.sum("decrement").alias("decrement"))
    merged = merged.persist()
    row = merged.where(F.col("token").isNull()).select("decrement").first()
    total_decrement = int(row.decrement) if row is not None and row.decrement is not None else 0
    order = [F.desc("count"), F.col("token").asc()]
    top = merged.where(F.col("token").isNotNull()).orderBy(*order).limit(k)
    # At most k rows remain to be ranked.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "token",
        (F.col("count") + F.lit(total_decrement)).cast("long").alias("n_est"),
    )
