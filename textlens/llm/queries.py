"""The operators applied to the tables of a data folder, with production parameters.

Every function takes (spark, data_dir), reads whole tables and returns the
full result. Tokenizer files are found through the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import (collision_search, cross_polytope, hamming_search, language_id, mixing, ngram_join, packing,
                          personal_data, token_counts, toxicity, weak_quality)
from textlens.llm.tables import by_remainder, read


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 2,048 tokens."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), word_tokenizer(), limit=2048)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), word_tokenizer(), capacity=4096)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with sources weighing 1, 2, 3 in turn."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs, weights=[1, 2, 3]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; the rest are marked held out."""
    docs = read(spark, data_dir, "documents")
    held_out = by_remainder("doc_id", 3) == 1
    model = language_id.fit_centroids(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the rest are marked held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = by_remainder("doc_id", 5) == 0
    lexicon = toxicity.fit_lexicon(docs, read(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.9 of their 3-word shingles."""
    return ngram_join.near_duplicates(read(spark, data_dir, "documents"), words=3, percent=90)


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the places, and all spans to mask."""
    found = personal_data.sanitise(read(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed("base_spans"), 256).alias("base_sha256"),
                        personal_data.listed("spans").alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth one, among all others."""
    return collision_search.nearest_by_inner_product(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest binary codes of every hundredth embedding, among all others."""
    return hamming_search.nearest_codes(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from heuristics over all documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return weak_quality.score_quality(docs, weak_quality.fit_quality(docs))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels, linked by a cosine of at least 0.98."""
    return cross_polytope.near_duplicate_vectors(read(spark, data_dir, "embeddings"), within="label", threshold=0.98)
