"""Prepare a corpus for training: drop toxic texts and near duplicates, mask personal data, mix and pack.

Each stage is a function (spark, docs, data_dir) that returns a DataFrame. All
but the last return the columns of the ``documents`` table; others are dropped.
``run`` applies them to the ``documents`` table of a data folder; every result
is written to the shared checkpoint folder and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import mixing, ngram_join, packing, personal_data, toxicity
from textlens.llm.queries import word_tokenizer
from textlens.llm.tables import read, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from the labels, does not reject."""
    lexicon = toxicity.fit_lexicon(docs, read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, lexicon).filter("predicted = 0").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares 80% of its 5-word shingles.

    An id goes only if all rows that carry it have a smaller one in their
    groups; rows without an id stay.
    """
    groups = ngram_join.near_duplicates(docs, words=5, percent=80)
    copies = (groups.filter("doc_id is not null").groupBy("doc_id")
              .agg(F.every(F.col("doc_id") != F.col("component_id")).alias("is_copy"))
              .filter("is_copy").select("doc_id"))
    return docs.join(written(copies, "near-duplicates"), "doc_id", "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it masked in the text."""
    masked = F.col("masked_text")
    return (personal_data.sanitise(docs.select(*COLUMNS))
            .withColumns({"text": masked, "n_chars": F.length(masked).cast("long")}).select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.repeated(mixing.mix_sources(docs.select(*COLUMNS), weights=[1, 2, 3]), COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4,096 tokens."""
    return packing.pack_documents(docs, word_tokenizer(), capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
