"""Declared schemas and readers for the corpus tables.

Every table is read with a declared schema, never by inference, so a job
fails early when its input changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("label", T.StringType()),
])

ENCODED_REVIEWS = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("label", T.IntegerType()),
])

WORD_INDEX = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("rank", T.IntegerType()),
])

TRAIN_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

TERM_WEIGHTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "reviews": REVIEWS,
    "encoded_reviews": ENCODED_REVIEWS,
    "word_index": WORD_INDEX,
    "train_lines": TRAIN_LINES,
    "score_requests": SCORE_REQUESTS,
    "stop_words": STOP_WORDS,
    "term_weights": TERM_WEIGHTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows grow with the data; the others are small, fixed lookups.
GROWING = {"reviews", "encoded_reviews", "train_lines", "score_requests"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema.

    A growing table stored in fewer splits than the cluster has cores (a
    single large row group, say) is spread over the cores, since every job
    over it does heavy per-row text work. Well-split inputs are left alone.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name in GROWING:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
