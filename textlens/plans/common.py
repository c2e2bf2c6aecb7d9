"""Inputs shared by the jobs: typed reviews, stop-word lists, token columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import tokenize, valid_label
from textlens.operators.corpus import stop_word_list
from textlens.sources.tables import read_table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def stop_words(spark: SparkSession, data_dir: str, list_name: str = "default") -> list[str]:
    return stop_word_list(read_table(spark, data_dir, "stop_words"), list_name)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``review_id, split, label, tokens`` for every review (raw tokens)."""
    return reviews(spark, data_dir).select(
        "review_id", "split", valid_label("label").alias("label"), tokenize("review").alias("tokens")
    )


def exploded_review_tokens(spark: SparkSession, data_dir: str, keep=("review_id", "split", "label")) -> DataFrame:
    """One row per raw token occurrence of every review."""
    df = reviews(spark, data_dir).select(
        "review_id", "split", valid_label("label").alias("label"), tokenize("review").alias("tokens")
    )
    return df.select(*keep, F.explode("tokens").alias("token"))
