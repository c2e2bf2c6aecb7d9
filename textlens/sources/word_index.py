"""JSON word -> rank dictionary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_word_index(spark: SparkSession, uri: str) -> DataFrame:
    """``word, rank`` from a file holding one JSON object of word -> rank.

    The object may span many lines and use ``\\u`` escapes; keys are decoded
    but otherwise kept as they are. A JSON object cannot be split, so each
    file is parsed by one task.
    """
    files = spark.read.text(uri, wholetext=True)
    parsed = files.select(F.from_json("value", "map<string,int>").alias("m"))
    return parsed.select(F.explode("m").alias("word", "rank"))


def write_word_index(index: DataFrame, uri: str) -> None:
    """Write ``word, rank`` as one JSON object file (the dictionary is a bounded table)."""
    obj = index.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("word", "rank")))).alias("value"))
    obj.coalesce(1).write.text(uri)
