"""Linear and feed-forward classifiers on Spark ML, and exported term weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators.corpus import broadcast_if_small


def logistic_regression(features: str = "counts", label: str = "label", reg: float = 0.0,
                        elastic_net: float = 0.0, max_iter: int = 100, tol: float = 1e-6,
                        standardization: bool = True) -> LogisticRegression:
    """Binary logistic regression with intercept (unpenalised by default)."""
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=elastic_net,
                              maxIter=max_iter, tol=tol, standardization=standardization, family="binomial")


def perceptron(vocab_size: int, features: str = "tfidf", label: str = "label", max_iter: int = 100,
               block_size: int = 128, seed: int = 7) -> MultilayerPerceptronClassifier:
    """Feed-forward network with layers V, V // 4, 16, 2 (sigmoid hidden, softmax out)."""
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label,
                                          layers=[vocab_size, vocab_size // 4, 16, 2], maxIter=max_iter,
                                          blockSize=block_size, seed=seed)


def probability_of_one(col: str = "probability") -> F.Column:
    return F.element_at(vector_to_array(F.col(col)), 2)


def coefficient_table(lr_model, vocabulary: Sequence[str], spark) -> DataFrame:
    """``position, token, weight`` per vocabulary term plus the intercept at position -1."""
    coefs = lr_model.coefficients.toArray().tolist()
    rows = [(i, t, float(w)) for i, (t, w) in enumerate(zip(vocabulary, coefs))]
    rows.append((-1, None, float(lr_model.intercept)))
    return spark.createDataFrame(rows, "position int, token string, weight double")


def model_weights(term_weights: DataFrame, model: str) -> tuple[DataFrame, float]:
    """Term rows ``term, weight`` of one exported model, and its intercept.

    Repeated rows of a term are copies and count once.
    """
    rows = term_weights.where(F.col("model") == model)
    terms = rows.where(F.col("term").isNotNull()).groupBy("term").agg(F.first("weight").alias("weight"))
    intercept_row = rows.where(F.col("term").isNull()).agg(F.first("weight").alias("b")).first()
    intercept = float(intercept_row.b) if intercept_row is not None and intercept_row.b is not None else 0.0
    return terms, intercept


def linear_scores(docs: DataFrame, weights: DataFrame, intercept: float, key: str, tokens_col: str = "kept",
                  keep: Sequence[str] = ()) -> DataFrame:
    """``key, *keep, z, probability, prediction`` from a term -> weight table.

    Tokens are exploded (outer, so empty documents keep a row), matched to
    the weight table by a hash join (broadcast after a size check) and summed
    back per document. Because a document's rows are produced together, the
    partial aggregation leaves one small row per document for the shuffle.
    """
    exploded = docs.select(key, *keep, F.explode_outer(tokens_col).alias("term"))
    w = broadcast_if_small(weights.select("term", "weight"))
    joined = exploded.join(w, "term", "left")
    summed = joined.groupBy(key, *keep).agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("s"))
    z = F.lit(intercept) + F.col("s")
    prob = 1.0 / (1.0 + F.exp(-z))
    return summed.select(key, *keep, z.alias("z"), prob.alias("probability"),
                         F.when(prob > 0.5, 1).otherwise(0).alias("prediction"))


def extreme_weights(weights: DataFrame, k: int = 10, by: str = "model") -> DataFrame:
    """The ``k`` smallest (side negative) and largest (side positive) weights per group.

    Ties go to the term first in code-point order; ranks start at 1.
    """
    neg = Window.partitionBy(by).orderBy(F.col("weight").asc(), F.col("term").asc())
    pos = Window.partitionBy(by).orderBy(F.col("weight").desc(), F.col("term").asc())
    low = weights.withColumn("rank", F.row_number().over(neg)).where(F.col("rank") <= k).withColumn(
        "side", F.lit("negative"))
    high = weights.withColumn("rank", F.row_number().over(pos)).where(F.col("rank") <= k).withColumn(
        "side", F.lit("positive"))
    return low.unionByName(high).select(by, "side", F.col("rank").cast("int"), "term", "weight")


def zero_weight_count(weights: DataFrame, by: str = "model") -> DataFrame:
    """Per group: terms and terms whose weight is exactly zero (either sign)."""
    return weights.groupBy(by).agg(
        F.count(F.lit(1)).alias("terms"),
        F.count(F.when(F.col("weight") == 0.0, 1)).alias("zero_terms"),
    )
