"""What the reviews talk about: topics over the count-feature vocabulary."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.operators import features as fx
from textlens.plans.classify import fit_vocabulary, labelled_reviews
from textlens.plans.common import stop_words
from textlens.workspace import run_dir


def review_topics(spark: SparkSession, data_dir: str, k: int = 5, passes: int = 10, seed: int = 7,
                  out_dir: str | None = None) -> DataFrame:
    """``topic, token, share``: ``k`` distributions over the vocabulary, learned from training reviews.

    Each step of the variational fit takes a twentieth of the reviews, so
    ``passes`` times 20 steps read them about ``passes`` times. Writes the
    fitted ``model``, each labelled review's ``mix`` of topics (zeros without
    vocabulary tokens) and the ten ``likeliest`` tokens of each topic.
    """
    out = out_dir or run_dir(spark, "review-topics")
    vocab = fx.vocabulary_list(fit_vocabulary(spark, data_dir))
    counting = PipelineModel(stages=fx.count_feature_pipeline(stop_words(spark, data_dir), vocab))
    counts = counting.transform(labelled_reviews(spark, data_dir)).select("review_id", "split", "counts").persist()
    try:
        lda = LDA(k=k, featuresCol="counts", optimizer="online", maxIter=20 * passes, subsamplingRate=0.05,
                  learningOffset=10.0, learningDecay=0.6, seed=seed)
        model = lda.fit(counts.where("split = 'train'"))
        model.write().save(f"{out}/model")
        model.transform(counts).select("review_id", "split", vector_to_array("topicDistribution").alias("mix")
                                       ).write.parquet(f"{out}/mix")
    finally:
        counts.unpersist()
    # A row per vocabulary token and a column per topic.
    weights = model.topicsMatrix().toArray()
    shares = weights / weights.sum(axis=0)
    topics = spark.createDataFrame([(t, token, float(shares[i, t])) for t in range(k) for i, token in enumerate(vocab)],
                                   "topic int, token string, share double")
    order = Window.partitionBy("topic").orderBy(F.desc("share"), "token")
    topics.withColumn("rank", F.row_number().over(order)).where("rank <= 10").write.parquet(f"{out}/likeliest")
    return topics
