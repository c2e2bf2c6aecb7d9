"""Headed corpus CSV files: key, text and label columns that round-trip exactly.

Quoting follows RFC 4180: fields holding a comma, a quote or a line break
are quoted and inner quotes doubled; white space is never trimmed; NULL is an
empty unquoted field and an empty string is ``""``. Multi-line records make
such files unsplittable, so writers produce many files and readers parse
each file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.functions.text import valid_label

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

# Stands for an unquoted empty field while reading (a lone U+0001 control character).
NULL_MARKER = "\u0001"

# The three columns of a corpus file; the key's header may be blank.
CORPUS_FILE = T.StructType([
    T.StructField("index", T.StringType()),
    T.StructField("reviews", T.StringType()),
    T.StructField("labels", T.StringType()),
])


def write_corpus_csv(df: DataFrame, uri: str, mode: str = "errorifexists") -> None:
    """Write ``index, reviews, labels`` (in that order) as headed CSV files in ``uri``."""
    out = df.select(F.col("index").cast("string"), F.col("reviews").cast("string"), F.col("labels").cast("string"))
    out.write.mode(mode).options(**CSV_OPTIONS).csv(uri)


def read_corpus_records(spark: SparkSession, uri: str) -> DataFrame:
    """The raw text fields of corpus CSV files, with a declared schema."""
    opts = dict(CSV_OPTIONS)
    opts.pop("lineSep")
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the reader reports unquoted empties as ``nullValue``, so a marker that no
    # real field holds keeps the two apart.
    opts["nullValue"] = NULL_MARKER
    opts["emptyValue"] = ""
    return (
        spark.read.schema(CORPUS_FILE)
        .options(**opts)
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(uri)
    )


def read_corpus_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Typed corpus ``id, text, label`` from headed corpus CSV files.

    The header is not used for names, so a blank key header is accepted.
    Malformed keys or labels become NULL instead of failing the job.
    """
    raw = read_corpus_records(spark, uri)
    return raw.select(
        F.expr("try_cast(index AS BIGINT)").alias("id"),
        F.col("reviews").alias("text"),
        valid_label("labels").alias("label"),
    )
