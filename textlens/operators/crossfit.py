"""Score every row with a model that was fitted on the other folds."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Folds fitted at the same time, as Spark's own cross-validation can do.
PARALLEL_FITS = 3


def with_fold(rows: DataFrame, key: str, folds: int) -> DataFrame:
    """Add ``fold``: the non-negative remainder of an integer key, so that a row's fold never changes."""
    return rows.withColumn("fold", F.pmod(F.col(key), F.lit(folds)).cast("int"))


def check_classes(rows: DataFrame, folds: int) -> None:
    """Raise unless the labelled rows outside each fold hold both classes."""
    held = {(r.fold, r.label) for r in rows.where("label is not null").select("fold", "label").distinct().collect()}
    for fold in range(folds):
        if {label for f, label in held if f != fold} != {0, 1}:
            raise ValueError(f"the labelled rows outside fold {fold} lack a class")


def cross_scores(estimator: Estimator, rows: DataFrame, folds: int) -> DataFrame:
    """All rows, each transformed by the model fitted on the labelled rows of the other folds.

    ``rows`` has ``fold`` and ``label`` and is read once per fold: persist it.
    """
    labelled = rows.where("label is not null")

    def fit(fold: int):
        return estimator.fit(labelled.where(F.col("fold") != fold))

    with ThreadPool(PARALLEL_FITS) as pool:
        models = pool.map(inheritable_thread_target(rows.sparkSession)(fit), range(folds))
    return reduce(DataFrame.union, [m.transform(rows.where(F.col("fold") == i)) for i, m in enumerate(models)])
