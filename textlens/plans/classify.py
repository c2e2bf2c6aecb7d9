"""Feature, training, scoring and evaluation jobs over the review corpus.

Training always uses split ``train`` only; every fitted stage (vocabulary,
IDF, model) is applied unchanged to other rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import features as fx
from textlens.operators import linear, metrics
from textlens.plans.common import reviews, stop_words
from textlens.plans.profile import LABEL_SQL, TOKENS_SQL
from textlens.sources.tables import read_table

COUNT_MODEL = "review-counts-lr"
TFIDF_MODEL = "review-tfidf-linear"


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """``review_id, split, review, label`` of reviews with a usable label."""
    df = reviews(spark, data_dir).select("review_id", "split", "review", tx.valid_label("label").alias("label"))
    return df.where(F.col("label").isNotNull())


def _kept_docs(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    words = stop_words(spark, data_dir)
    stages = fx.count_feature_pipeline(words, ["_"], "review")[:2]
    return PipelineModel(stages=stages).transform(df)


# ---------------------------------------------------------------- count features

def fit_vocabulary(spark: SparkSession, data_dir: str, size: int = 1024, min_df: int = 5) -> DataFrame:
    """The count-feature vocabulary fitted on training reviews."""
    train = labelled_reviews(spark, data_dir).where(F.col("split") == "train")
    return fx.fit_vocabulary(_kept_docs(spark, data_dir, train), "kept", size, min_df)


STOP_LIST_SQL = "(SELECT list(lower(word)) AS stop_list FROM stop_words WHERE list_name = 'default')"

KEPT_LABELLED_SQL = f"""
SELECT review_id, split, label, list_filter({TOKENS_SQL}, lambda t: NOT list_contains(stop_list, lower(t))) AS kept
FROM (SELECT review_id, split, review, {LABEL_SQL} AS label FROM reviews), {STOP_LIST_SQL} sw WHERE label IS NOT NULL
"""

FIT_VOCABULARY_SQL = f"""
WITH d AS ({KEPT_LABELLED_SQL}),
t AS (SELECT review_id, unnest(coalesce(kept, [])) AS token FROM d WHERE split = 'train'),
s AS (SELECT token, count(*) AS n, count(DISTINCT review_id) AS df FROM t GROUP BY token HAVING count(DISTINCT review_id) >= 5)
SELECT token, CAST(row_number() OVER (ORDER BY n DESC, token) - 1 AS INTEGER) AS position, n, df
FROM s QUALIFY position < 1024
"""


def _count_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, list[str], DataFrame]:
    train = labelled_reviews(spark, data_dir).where(F.col("split") == "train")
    vocab = fx.vocabulary_list(fit_vocabulary(spark, data_dir))
    model = fx.fit_count_features(train, stop_words(spark, data_dir), vocab)
    return model, vocab, train


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse term counts of every labelled review over the training vocabulary."""
    vocab = fx.vocabulary_list(fit_vocabulary(spark, data_dir))
    model = PipelineModel(stages=fx.count_feature_pipeline(stop_words(spark, data_dir), vocab))
    out = model.transform(labelled_reviews(spark, data_dir))
    return fx.sparse_arrays(out, "review_id", "counts", len(vocab))


_VOCAB_POSITIONS_SQL = f"SELECT token, position FROM ({FIT_VOCABULARY_SQL})"

COUNT_VECTORS_SQL = f"""
WITH d AS ({KEPT_LABELLED_SQL}), v AS ({_VOCAB_POSITIONS_SQL}),
t AS (SELECT review_id, unnest(coalesce(kept, [])) AS token FROM d),
c AS (SELECT t.review_id, v.position, count(*)::DOUBLE AS cnt FROM t JOIN v ON t.token = v.token GROUP BY 1, 2)
SELECT d.review_id, (SELECT count(*) FROM v)::INTEGER AS size,
       coalesce((SELECT list(position ORDER BY position) FROM c WHERE c.review_id = d.review_id), []) AS indices,
       coalesce((SELECT list(cnt ORDER BY position) FROM c WHERE c.review_id = d.review_id), []) AS counts
FROM d
"""


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency ln((N + 1) / (df + 1)) of each vocabulary token."""
    model, vocab, _ = _count_model(spark, data_dir)
    return fx.idf_table(model.stages[-1], vocab, spark)


FIT_IDF_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
n AS (SELECT count(*) AS n FROM ({KEPT_LABELLED_SQL}) WHERE split = 'train')
SELECT token, position, df, ln((n.n + 1.0) / (df + 1.0)) AS idf FROM v, n
"""


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts times the training IDF, without row scaling, for every labelled review."""
    model, vocab, _ = _count_model(spark, data_dir)
    out = model.transform(labelled_reviews(spark, data_dir))
    return fx.sparse_arrays(out, "review_id", "tfidf", len(vocab), values_name="values")


TFIDF_VECTORS_SQL = f"""
WITH d AS ({KEPT_LABELLED_SQL}), v AS ({FIT_IDF_SQL}),
t AS (SELECT review_id, unnest(coalesce(kept, [])) AS token FROM d),
c AS (SELECT t.review_id, v.position, count(*) * any_value(v.idf) AS val FROM t JOIN v ON t.token = v.token GROUP BY 1, 2)
SELECT d.review_id, (SELECT count(*) FROM v)::INTEGER AS size,
       coalesce((SELECT list(position ORDER BY position) FROM c WHERE c.review_id = d.review_id), []) AS indices,
       coalesce((SELECT list(val ORDER BY position) FROM c WHERE c.review_id = d.review_id), []) AS "values"
FROM d
"""


def densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors as dense 32-bit float arrays, as written to feature files."""
    model, _, _ = _count_model(spark, data_dir)
    out = model.transform(labelled_reviews(spark, data_dir))
    return out.select("review_id", vector_to_array("tfidf", "float32").alias("features"))


# ---------------------------------------------------------------- normalized tf-idf

def _normalized_model(spark: SparkSession, data_dir: str):
    train = labelled_reviews(spark, data_dir).where(F.col("split") == "train")
    return fx.fit_normalized_tfidf(train, stop_words(spark, data_dir, "tfidf"))


def normalized_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 alphabetical terms, IDF + 1, unit-length rows as 32-bit floats."""
    model, _ = _normalized_model(spark, data_dir)
    out = model.transform(labelled_reviews(spark, data_dir))
    return out.select("review_id", "split", "label", vector_to_array("normalized", "float32").alias("features"))


def normalized_tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side table of the second TF-IDF: term, position, counts and idf."""
    return _normalized_model(spark, data_dir)[1]


# ---------------------------------------------------------------- models

def _logistic_fit(spark: SparkSession, data_dir: str, features: str = "counts"):
    model, vocab, train = _count_model(spark, data_dir)
    train_features = model.transform(train).select(features, "label").persist()
    try:
        lr = linear.logistic_regression(features=features).fit(train_features)
    finally:
        train_features.unpersist()
    return model, vocab, lr


def train_logistic(spark: SparkSession, data_dir: str, features: str = "counts") -> DataFrame:
    """Unpenalised logistic regression on training count vectors: weights and intercept."""
    _, vocab, lr = _logistic_fit(spark, data_dir, features)
    return linear.coefficient_table(lr, vocab, spark)


def fitted_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vocabulary term with its count and fitted coefficient."""
    coefs = train_logistic(spark, data_dir).where(F.col("position") >= 0)
    vocab = fit_vocabulary(spark, data_dir)
    return vocab.join(coefs.select("position", "weight"), "position").select("token", "position", "n", "weight")


def _test_predictions(scored: DataFrame) -> DataFrame:
    prob = linear.probability_of_one()
    return scored.select("review_id", "label", prob.alias("probability"),
                         F.when(prob > 0.5, 1).otherwise(0).alias("prediction"))


def count_logistic_pipeline(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Raw review text -> probability: tokens, stop words, counts, IDF and the regression."""
    feature_model, _, train = _count_model(spark, data_dir)
    lr = linear.logistic_regression(features="counts")
    return Pipeline(stages=list(feature_model.stages) + [lr]).fit(train)


def train_perceptron(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Feed-forward network on training TF-IDF vectors; predictions for test reviews."""
    feature_model, vocab, train = _count_model(spark, data_dir)
    mlp = linear.perceptron(len(vocab), features="tfidf", max_iter=max_iter)
    model = Pipeline(stages=list(feature_model.stages) + [mlp]).fit(train)
    test = labelled_reviews(spark, data_dir).where(F.col("split") == "test")
    return _test_predictions(model.transform(test))


def _validated_linear(train_features: DataFrame, regs=(0.0, 1e-3, 1e-2), validation_fraction: float = 0.2):
    """Fit one L2-penalised regression per penalty on part of the training rows.

    A hash of the key chooses about ``validation_fraction`` of the rows to
    validate; the penalty with the lowest validation log loss wins (smaller on ties).
    """
    drawn = F.pmod(F.xxhash64("review_id"), F.lit(1000)) < 1000 * validation_fraction
    split = train_features.withColumn("held_out", drawn).persist()
    fit_rows, val_rows = split.where(~F.col("held_out")), split.where("held_out")
    best = None
    try:
        for reg in sorted(regs):
            lr = linear.logistic_regression(features="features", reg=reg, standardization=False).fit(fit_rows)
            scored = lr.transform(val_rows).select("label", linear.probability_of_one().alias("probability"),
                                                   F.lit("validation").alias("split"))
            loss = metrics.evaluate_loss(scored).first().bce
            if best is None or loss < best[0]:
                best = (loss, reg, lr)
    finally:
        split.unpersist()
    return best[1], best[2]


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear classifier on the 500 normalized TF-IDF features, penalty chosen on held-out rows."""
    model, _ = _normalized_model(spark, data_dir)
    feats = model.transform(labelled_reviews(spark, data_dir)).select(
        "review_id", "split", "label", array_to_vector(vector_to_array("normalized", "float32")).alias("features"))
    train = feats.where(F.col("split") == "train")
    reg, lr = _validated_linear(train)
    test = feats.where(F.col("split") == "test")
    return _test_predictions(lr.transform(test)).withColumn("penalty", F.lit(float(reg)))


# ---------------------------------------------------------------- exported weights

def _kept_all(spark: SparkSession, data_dir: str) -> DataFrame:
    words = stop_words(spark, data_dir)
    df = reviews(spark, data_dir).select("review_id", "split", tx.valid_label("label").alias("label"),
                                         tx.remove_stop_words(tx.tokenize("review"), words).alias("kept"))
    return df


def score_linear(spark: SparkSession, data_dir: str, model: str = COUNT_MODEL) -> DataFrame:
    """Every review scored with an exported model's term weights (empty reviews get the intercept)."""
    weights, intercept = linear.model_weights(read_table(spark, data_dir, "term_weights"), model)
    scored = linear.linear_scores(_kept_all(spark, data_dir), weights, intercept, "review_id",
                                  keep=("split", "label"))
    return scored.select("review_id", "split", "label", "probability", "prediction")


SCORE_LINEAR_SQL = f"""
WITH w AS (SELECT term, any_value(weight) AS weight FROM term_weights WHERE model = 'review-counts-lr' AND term IS NOT NULL GROUP BY term),
b AS (SELECT coalesce(any_value(weight), 0) AS b FROM term_weights WHERE model = 'review-counts-lr' AND term IS NULL),
r AS (SELECT review_id, split, {LABEL_SQL} AS label, list_filter(coalesce({TOKENS_SQL}, []), lambda t: NOT list_contains(stop_list, lower(t))) AS kept FROM reviews, {STOP_LIST_SQL} sw),
t AS (SELECT review_id, unnest(kept) AS term FROM r),
s AS (SELECT t.review_id, sum(w.weight) AS s FROM t JOIN w ON t.term = w.term GROUP BY 1),
z AS (SELECT r.review_id, r.split, r.label, (SELECT b FROM b) + coalesce(s.s, 0) AS z FROM r LEFT JOIN s ON r.review_id = s.review_id)
SELECT review_id, split, label, 1 / (1 + exp(-z)) AS probability, CASE WHEN 1 / (1 + exp(-z)) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM z
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the exported count model per split."""
    return metrics.accuracy(score_linear(spark, data_dir))


ACCURACY_SQL = f"""
SELECT split, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({SCORE_LINEAR_SQL}) WHERE label IS NOT NULL GROUP BY split
"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the exported count model per split, from hard labels and from probabilities."""
    return metrics.area_under_roc(score_linear(spark, data_dir))


AREA_UNDER_ROC_SQL = f"""
WITH s AS (SELECT * FROM ({SCORE_LINEAR_SQL}) WHERE label IS NOT NULL),
p AS (SELECT a.split,
             avg(CASE WHEN a.prediction > b.prediction THEN 1.0 WHEN a.prediction = b.prediction THEN 0.5 ELSE 0.0 END) AS auc_hard,
             avg(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS auc_prob
      FROM s a JOIN s b ON a.split = b.split AND a.label = 1 AND b.label = 0 GROUP BY a.split)
SELECT d.split, p.auc_hard, p.auc_prob FROM (SELECT DISTINCT split FROM s) d LEFT JOIN p ON d.split = p.split
"""


def evaluate_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy, squared error and accuracy of the exported count model per split."""
    return metrics.evaluate_loss(score_linear(spark, data_dir))


EVALUATE_LOSS_SQL = f"""
SELECT split,
       avg(-(label * ln(least(greatest(probability, 1e-7), 1 - 1e-7)) + (1 - label) * ln(1 - least(greatest(probability, 1e-7), 1 - 1e-7)))) AS bce,
       avg(pow(probability - label, 2)) AS mse,
       avg(CASE WHEN (probability > 0.5)::INTEGER = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({SCORE_LINEAR_SQL}) WHERE label IS NOT NULL GROUP BY split
"""


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the exported count model beside each review's text and label."""
    scored = score_linear(spark, data_dir).where(F.col("split") == "test").drop("split")
    texts = reviews(spark, data_dir).where(F.col("split") == "test").select("review_id", F.col("review").alias("text"))
    return metrics.compare_predictions(scored, texts, "review_id").select(
        "review_id", "text", "label", "prediction", "probability", "match")


COMPARE_PREDICTIONS_SQL = f"""
SELECT s.review_id, r.review AS text, s.label, s.prediction, s.probability,
       CASE WHEN s.label IS NOT NULL THEN s.label = s.prediction END AS match
FROM ({SCORE_LINEAR_SQL}) s JOIN reviews r ON r.review_id = s.review_id WHERE s.split = 'test'
"""


def _exported_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    tw = read_table(spark, data_dir, "term_weights").where(F.col("term").isNotNull())
    return tw.dropDuplicates(["model", "term"])


def zero_weight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported model: its terms and those with a weight of exactly zero."""
    return linear.zero_weight_count(_exported_terms(spark, data_dir))


ZERO_WEIGHT_COUNT_SQL = """
SELECT model, count(*) AS terms, count(*) FILTER (WHERE weight = 0) AS zero_terms
FROM (SELECT DISTINCT model, term, weight FROM term_weights WHERE term IS NOT NULL) GROUP BY model
"""


def extreme_weights(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most negative and ten most positive terms of each exported model."""
    return linear.extreme_weights(_exported_terms(spark, data_dir), k)


EXTREME_WEIGHTS_SQL = """
WITH t AS (SELECT DISTINCT model, term, weight FROM term_weights WHERE term IS NOT NULL)
SELECT model, 'negative' AS side, CAST(row_number() OVER (PARTITION BY model ORDER BY weight, term) AS INTEGER) AS rank, term, weight
FROM t QUALIFY rank <= 10
UNION ALL
SELECT model, 'positive', CAST(row_number() OVER (PARTITION BY model ORDER BY weight DESC, term) AS INTEGER), term, weight
FROM t QUALIFY row_number() OVER (PARTITION BY model ORDER BY weight DESC, term) <= 10
"""
