"""Batch jobs over scoring requests: build and parse bodies, render responses."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import scoring
from textlens.plans.classify import _normalized_model
from textlens.plans.common import reviews, stop_words
from textlens.sources.tables import read_table
from textlens.streaming.scoring import exported_models


def parse_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request body as one row per instance (copies of a request count once)."""
    reqs = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    parsed = scoring.parse_requests(reqs)
    return parsed.select("request_id", "position", "endpoint", "text", "values", "ok")


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid instance scored by the exported model of its endpoint."""
    models = exported_models(read_table(spark, data_dir, "term_weights"))
    reqs = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    return scoring.score_instances(scoring.parse_requests(reqs, models.width), *models.weights)


def scoring_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON response per request with at least one scored instance."""
    return scoring.render_responses(scored_requests(spark, data_dir))


def build_scoring_requests(spark: SparkSession, data_dir: str, text_size: int = 2, vector_size: int = 3) -> DataFrame:
    """Requests that send all test reviews to both endpoints, prepared as the training rows were."""
    test = reviews(spark, data_dir).where(F.col("split") == "test")
    tokens = tx.remove_stop_words(tx.word_tokenize("review"), stop_words(spark, data_dir))
    texts = test.select("review_id", F.coalesce(F.array_join(tokens, " "), F.lit("")).alias("instance"))
    model, _ = _normalized_model(spark, data_dir)
    vectors = model.transform(test.select("review_id", "review")).select(
        "review_id", vector_to_array("normalized", "float32").alias("instance"))
    text = scoring.build_requests(texts, text_size, scoring.JSON_TYPE).withColumn("endpoint", F.lit("text-classifier"))
    vector = scoring.build_requests(vectors, vector_size, scoring.CSV_TYPE).withColumn(
        "endpoint", F.lit("linear-classifier"))
    return text.unionByName(vector).select("endpoint", "request_no", "content_type", F.col("keys").alias("review_ids"),
                                           "body")
