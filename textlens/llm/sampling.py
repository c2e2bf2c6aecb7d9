"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each class (all rows of smaller ones), chosen by a hash of the key.

    Only the number of rows of each class reaches the driver. Rows without a
    label are left out; equal keys are chosen alike, so reruns agree.
    """
    labelled = rows.filter(F.col(label).isNotNull())
    counts = labelled.groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    rate = F.lit(1.0)
    for value, count in counts:
        rate = F.when(F.col(label) == value, F.lit(size / count)).otherwise(rate)
    return labelled.filter(draw < rate)
