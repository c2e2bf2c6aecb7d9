"""Reports on the review corpus and on its scores: what sets classes apart, where a model errs, how titles fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import linear
from textlens.operators.corpus import broadcast_if_small
from textlens.plans.classify import COUNT_MODEL, FIT_VOCABULARY_SQL, SCORE_LINEAR_SQL, fit_vocabulary, score_linear
from textlens.plans.common import reviews, stop_words
from textlens.plans.profile import CLASS_TERM_COUNTS_SQL, KEPT_TOKENS_SQL, kept_token_rows
from textlens.sources.tables import read_table
from textlens.workspace import run_dir


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- vocabulary

def distinctive_class_terms(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` terms that speak most for each class, by smoothed log odds over their standard error.

    Plain top lists of both classes share most words; here a word counts only
    as far as its share differs between the classes.
    """
    labelled = kept_token_rows(spark, data_dir, keep=("label",)).where(F.col("label").isNotNull())
    counts = _saved(labelled.groupBy("token").agg(F.count_if(F.col("label") == 1).alias("n1"),
                                                  F.count_if(F.col("label") == 0).alias("n0")),
                    run_dir(spark, "class-term-counts"))
    total = counts.agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"), F.count("*").alias("terms")).first()
    n1, n0 = F.col("n1") + 1, F.col("n0") + 1
    log_odds = (F.log(n1 / F.lit((total.n1 or 0) + total.terms)) - F.log(n0 / F.lit((total.n0 or 0) + total.terms)))
    scored = counts.withColumn("score", log_odds / F.sqrt(1 / n1 + 1 / n0))

    def side(label: int, order: list) -> DataFrame:
        # At most k rows remain to be ranked.
        return scored.orderBy(*order).limit(k).select(
            F.lit(label).alias("label"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
            "token", "n1", "n0", "score")

    return side(1, [F.desc("score"), F.asc("token")]).unionByName(side(0, [F.asc("score"), F.asc("token")]))


DISTINCTIVE_CLASS_TERMS_SQL = f"""
WITH c AS (SELECT token, coalesce(sum(n) FILTER (WHERE label = 1), 0)::BIGINT AS n1,
                  coalesce(sum(n) FILTER (WHERE label = 0), 0)::BIGINT AS n0 FROM ({CLASS_TERM_COUNTS_SQL}) GROUP BY token),
t AS (SELECT sum(n1) + count(*) AS t1, sum(n0) + count(*) AS t0 FROM c),
s AS (SELECT token, n1, n0, (ln((n1 + 1) / t1) - ln((n0 + 1) / t0)) / sqrt(1 / (n1 + 1) + 1 / (n0 + 1)) AS score FROM c, t)
SELECT 1 AS label, row_number() OVER (ORDER BY score DESC, token) AS rank, token, n1, n0, score FROM s QUALIFY rank <= 25
UNION ALL
SELECT 0, row_number() OVER (ORDER BY score, token) AS rank, token, n1, n0, score FROM s QUALIFY rank <= 25
"""


def vocabulary_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each term's share of the training and the test reviews, to see whether the fitted vocabulary transfers.

    Writes ``largest_drift`` (25 terms) and ``coverage`` (share of each
    split's tokens that the vocabulary holds) beside the full table.
    """
    out = out_dir or run_dir(spark, "vocabulary-drift")
    labelled = kept_token_rows(spark, data_dir, keep=("split", "label")).where(F.col("label").isNotNull())
    counts = _saved(labelled.groupBy("token").agg(F.count_if(F.col("split") == "train").alias("train_n"),
                                                  F.count_if(F.col("split") == "test").alias("test_n")),
                    f"{out}/counts")
    total = counts.agg(F.sum("train_n").alias("train"), F.sum("test_n").alias("test")).first()
    vocabulary = fit_vocabulary(spark, data_dir).select("token", "position")
    shares = {f"{split}_share": F.try_divide(F.col(f"{split}_n"), F.lit(total[split] or 0)) for split in ("train", "test")}
    drift = _saved(counts.join(F.broadcast(vocabulary), "token", "left").withColumns(shares)
                   .withColumn("drift", F.col("test_share") - F.col("train_share"))
                   .select("token", "train_n", "test_n", "train_share", "test_share", "drift", "position"), f"{out}/terms")
    drift.orderBy(F.desc(F.abs("drift")), "token").limit(25).write.parquet(f"{out}/largest_drift")
    drift.where(F.col("position").isNotNull()).agg(
        F.sum("train_share").alias("train"), F.sum("test_share").alias("test")).write.parquet(f"{out}/coverage")
    return drift


VOCABULARY_DRIFT_SQL = f"""
WITH c AS (SELECT token, count(*) FILTER (WHERE split = 'train') AS train_n, count(*) FILTER (WHERE split = 'test') AS test_n
           FROM ({KEPT_TOKENS_SQL}) WHERE label IS NOT NULL GROUP BY token),
s AS (SELECT token, train_n, test_n, train_n / nullif(sum(train_n) OVER (), 0) AS train_share,
             test_n / nullif(sum(test_n) OVER (), 0) AS test_share FROM c)
SELECT s.*, test_share - train_share AS drift, v.position FROM s LEFT JOIN ({FIT_VOCABULARY_SQL}) v ON s.token = v.token
"""


# ---------------------------------------------------------------- scores

def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the scored reviews at the thresholds 0% to 99%.

    Each review adds to one cell, the number of thresholds it passes; the
    report is summed from these at most 101 cells a split.
    """
    percents = F.sequence(F.lit(0), F.lit(99))
    passed = F.size(F.filter(percents, lambda t: F.col("probability") > t / 100))
    cells = (score_linear(spark, data_dir).where(F.col("label").isNotNull())
             .groupBy("split", passed.alias("passed")).agg(F.count_if(F.col("label") == 1).alias("ones"),
                                                           F.count_if(F.col("label") == 0).alias("zeros")))
    called = F.col("passed") > F.col("threshold_pct")

    def total(of: str, where) -> F.Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    return (cells.withColumn("threshold_pct", F.explode(percents)).groupBy("split", "threshold_pct")
            .agg(total("ones", called).alias("tp"), total("zeros", called).alias("fp"),
                 total("zeros", ~called).alias("tn"), total("ones", ~called).alias("fn"))
            .withColumns({"precision": F.try_divide("tp", F.col("tp") + F.col("fp")),
                          "recall": F.try_divide("tp", F.col("tp") + F.col("fn"))}))


THRESHOLD_REPORT_SQL = f"""
WITH s AS MATERIALIZED (SELECT * FROM ({SCORE_LINEAR_SQL}) WHERE label IS NOT NULL),
c AS (SELECT split, range::INTEGER AS threshold_pct,
             count(*) FILTER (WHERE probability > range / 100 AND label = 1) AS tp,
             count(*) FILTER (WHERE probability > range / 100 AND label = 0) AS fp,
             count(*) FILTER (WHERE NOT probability > range / 100 AND label = 0) AS tn,
             count(*) FILTER (WHERE NOT probability > range / 100 AND label = 1) AS fn
      FROM s, range(100) GROUP BY split, range)
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c
"""


def misclassified_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each wrongly predicted test review, the ``k`` terms that pushed hardest towards the wrong class."""
    wrong = score_linear(spark, data_dir).where((F.col("split") == "test") & (F.col("label") != F.col("prediction")))
    kept = tx.remove_stop_words(tx.tokenize("review"), stop_words(spark, data_dir))
    tokens = (reviews(spark, data_dir).where(F.col("split") == "test").select("review_id", "review")
              .join(wrong.drop("split"), "review_id")
              .select("review_id", "label", "prediction", "probability", F.explode(kept).alias("term")))
    weights, _ = linear.model_weights(read_table(spark, data_dir, "term_weights"), COUNT_MODEL)
    push = F.col("weight") * F.col("n")
    strongest = Window.partitionBy("review_id").orderBy(F.desc(F.abs("push")), F.asc("term"))
    return (tokens.join(broadcast_if_small(weights), "term")
            .groupBy("review_id", "label", "prediction", "probability", "term", "weight").agg(F.count("*").alias("n"))
            .withColumn("push", push)
            .where(F.when(F.col("prediction") == 1, F.col("push") > 0).otherwise(F.col("push") < 0))
            .withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= k)
            .select("review_id", "rank", "label", "prediction", "probability", "term", "n", "push"))


MODEL_TERMS_SQL = """
SELECT term, any_value(weight) AS weight FROM term_weights WHERE model = 'review-counts-lr' AND term IS NOT NULL GROUP BY term
"""

MISCLASSIFIED_TERMS_SQL = f"""
WITH p AS (SELECT s.review_id, s.label, s.prediction, s.probability, w.term, count(*) AS n, any_value(w.weight) * count(*) AS push
           FROM ({SCORE_LINEAR_SQL}) s JOIN ({KEPT_TOKENS_SQL}) t ON s.review_id = t.review_id
           JOIN ({MODEL_TERMS_SQL}) w ON w.term = t.token
           WHERE s.split = 'test' AND s.label <> s.prediction GROUP BY ALL)
SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY abs(push) DESC, term) AS rank,
       label, prediction, probability, term, n, push
FROM p WHERE CASE WHEN prediction = 1 THEN push > 0 ELSE push < 0 END QUALIFY rank <= 10
"""


def title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: predicted and labelled share of positive reviews, and the terms most for and against it."""
    docs = reviews(spark, data_dir).select(
        "review_id", "movie_id", tx.valid_label("label").alias("label"),
        tx.remove_stop_words(tx.tokenize("review"), stop_words(spark, data_dir)).alias("kept"))
    weights, intercept = linear.model_weights(read_table(spark, data_dir, "term_weights"), COUNT_MODEL)
    scored = linear.linear_scores(docs, weights, intercept, "review_id", keep=("movie_id", "label"))
    titles = scored.groupBy("movie_id").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
        F.avg("probability").alias("mean_probability"), F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("labelled_positive"),
        F.count_if(F.col("label") == F.col("prediction")).alias("matches"))
    pushes = (docs.select("movie_id", F.explode("kept").alias("term")).join(broadcast_if_small(weights), "term")
              .groupBy("movie_id", "term", "weight").agg(F.count("*").alias("n"))
              .withColumn("push", F.col("weight") * F.col("n")))
    terms = pushes.groupBy("movie_id").agg(
        F.min(F.when(F.col("push") > 0, F.struct(-F.col("push"), "term")))["term"].alias("praise_term"),
        F.min(F.when(F.col("push") < 0, F.struct("push", "term")))["term"].alias("complaint_term"))
    return titles.join(terms, "movie_id", "left")


TITLE_SENTIMENT_SQL = f"""
WITH s AS (SELECT r.movie_id, s.* FROM ({SCORE_LINEAR_SQL}) s JOIN reviews r ON s.review_id = r.review_id),
t AS (SELECT movie_id, count(*) AS reviews, count(*) FILTER (WHERE prediction = 1) AS predicted_positive,
             avg(probability) AS mean_probability, count(label) AS labelled,
             count(*) FILTER (WHERE label = 1) AS labelled_positive, count(*) FILTER (WHERE label = prediction) AS matches
      FROM s GROUP BY movie_id),
p AS (SELECT r.movie_id, w.term, any_value(w.weight) * count(*) AS push FROM ({KEPT_TOKENS_SQL}) k
      JOIN reviews r ON k.review_id = r.review_id JOIN ({MODEL_TERMS_SQL}) w ON w.term = k.token GROUP BY 1, 2)
SELECT t.*, (SELECT term FROM p WHERE p.movie_id = t.movie_id AND push > 0 ORDER BY push DESC, term LIMIT 1) AS praise_term,
       (SELECT term FROM p WHERE p.movie_id = t.movie_id AND push < 0 ORDER BY push, term LIMIT 1) AS complaint_term
FROM t
"""
