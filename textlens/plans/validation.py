"""Jobs that check labels, penalties and scores of the review classifiers on rows the models have not seen."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import features as fx
from textlens.operators import linear, metrics
from textlens.operators.crossfit import check_classes, cross_scores, with_fold
from textlens.plans.classify import _normalized_model, fit_vocabulary, labelled_reviews, score_linear
from textlens.plans.common import reviews, stop_words
from textlens.workspace import run_dir


def suspect_labels(spark: SparkSession, data_dir: str, folds: int = 5, penalty: float = 0.0005) -> DataFrame:
    """Every review with the class that the other folds' reviews predict, and whether they contradict its label.

    A label is suspect when the other class is at least as probable as it is,
    on average, for the reviews that carry that other label. Reviews without a
    usable label get a prediction and a NULL flag.
    """
    model, _ = _normalized_model(spark, data_dir)
    typed = reviews(spark, data_dir).select("review_id", "split", "review", tx.valid_label("label").alias("label"))
    rows = with_fold(model.transform(typed).select(
        "review_id", "split", "label", array_to_vector(vector_to_array("normalized", "float32")).alias("features")),
        "review_id", folds).persist()
    try:
        check_classes(rows, folds)
        # Spark halves the sum of squared weights.
        lr = linear.logistic_regression("features", reg=2 * penalty, standardization=False, max_iter=500, tol=1e-9)
        scored = cross_scores(lr, rows, folds).select("review_id", "split", "label",
                                                      linear.probability_of_one().alias("probability"))
        path = f"{run_dir(spark, 'suspect-labels')}/scored"
        scored.write.parquet(path)
    finally:
        rows.unpersist()
    scored = spark.read.parquet(path)
    p = F.col("probability")
    usual = scored.agg(F.avg(F.when(F.col("label") == 1, p)).alias("one"),
                       F.avg(F.when(F.col("label") == 0, 1 - p)).alias("zero")).first()
    suspect = F.when(F.col("label") == 0, p >= usual.one).when(F.col("label") == 1, 1 - p >= usual.zero)
    return scored.select("*", (p > 0.5).cast("int").alias("prediction"), suspect.alias("suspect"))


def tune_penalty(spark: SparkSession, data_dir: str, penalties=(0.001, 0.01, 0.1), l1_shares=(0.0, 0.5),
                 folds: int = 3, out_dir: str | None = None) -> DataFrame:
    """Cross-validated loss and accuracy of the count-feature regression for each penalty and its L1 share.

    Uses training reviews only. The setting of the lowest loss is chosen (the
    larger penalty, then L1 share, on ties); its model, fitted on all training
    reviews, goes to ``model``, its accuracy and ROC area on test reviews to
    ``accuracy`` and ``area_under_roc``.
    """
    out = out_dir or run_dir(spark, "tune-penalty")
    vocab = fx.vocabulary_list(fit_vocabulary(spark, data_dir))
    stages = PipelineModel(stages=fx.count_feature_pipeline(stop_words(spark, data_dir), vocab))
    rows = with_fold(stages.transform(labelled_reviews(spark, data_dir)), "review_id", folds).select(
        "review_id", "split", "fold", "label", "counts")
    train = rows.where("split = 'train'").persist()
    found, models = [], {}
    try:
        check_classes(train, folds)
        for penalty in penalties:
            for share in l1_shares:
                lr = linear.logistic_regression("counts", reg=penalty, elastic_net=share, standardization=False,
                                                max_iter=500, tol=1e-8)
                scored = cross_scores(lr, train, folds).select(
                    "split", "label", linear.probability_of_one().alias("probability"))
                loss = metrics.evaluate_loss(scored).first()
                models[penalty, share] = lr.fit(train)
                zeros = len(vocab) - int(models[penalty, share].coefficients.numNonzeros())
                found.append((float(penalty), float(share), loss.bce, loss.accuracy, zeros))
    finally:
        train.unpersist()
    best = min(found, key=lambda r: (r[2], -r[0], -r[1]))
    chosen = models[best[0], best[1]]
    PipelineModel(stages=[*stages.stages, chosen]).write().save(f"{out}/model")
    prob = linear.probability_of_one()
    test = chosen.transform(rows.where("split = 'test'")).select(
        "split", "label", prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))
    metrics.accuracy(test).write.parquet(f"{out}/accuracy")
    metrics.area_under_roc(test).write.parquet(f"{out}/area_under_roc")
    return spark.createDataFrame([(*r, r is best) for r in found],
                                 "penalty double, l1_share double, log_loss double, accuracy double, "
                                 "zero_weights long, chosen boolean")


def calibrate_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of the exported count model, corrected to how often training reviews with such scores are positive.

    The correction is the never-falling curve of least squared error. Writes
    the fitted ``curve``, the test reviews by tenth of the score (``tenths``)
    and their squared error before and after (``squared_error``).
    """
    out = out_dir or run_dir(spark, "calibrated-scores")
    score_linear(spark, data_dir).select(
        "review_id", "split", "label", "probability", F.round("probability", 9).alias("score")
    ).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    # Equal scores are one point of the curve, weighted by their number.
    points = (scores.where("split = 'train' and label is not null").groupBy("score")
              .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")))
    if points.isEmpty():
        raise ValueError("no labelled training review to fit the curve on")
    curve = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight",
                               predictionCol="calibrated").fit(points)
    curve.write().save(f"{out}/curve")
    curve.transform(scores).select("review_id", "split", "label", "probability", "calibrated").write.parquet(
        f"{out}/calibrated")
    result = spark.read.parquet(f"{out}/calibrated")
    test = result.where("split = 'test' and label is not null")
    (test.groupBy(F.least(F.floor(F.col("probability") * 10), F.lit(9)).alias("tenth"))
     .agg(F.count("*").alias("rows"), F.avg("probability").alias("mean_before"),
          F.avg("calibrated").alias("mean_after"), F.avg("label").alias("positive_share"))
     .write.parquet(f"{out}/tenths"))
    (test.agg(*[F.avg((F.col(c) - F.col("label")) ** 2).alias(name)
                for c, name in (("probability", "before"), ("calibrated", "after"))])
     .write.parquet(f"{out}/squared_error"))
    return result
