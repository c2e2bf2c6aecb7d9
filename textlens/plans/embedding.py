"""Jobs of the three embedding classifiers over the encoded corpus.

Inputs are the padded training sets: ids capped at the embedding size, cut
or padded to a fixed length, with a train / validation / test role. Training
runs in synchronous mini-batches; scoring broadcasts the weights to the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import sequences as sq
from textlens.functions import text as tx
from textlens.operators import metrics, networks, trainer
from textlens.plans.sequences import encode_review_tokens, padded_sets
from textlens.sources.tables import read_table
from textlens.workspace import run_dir

# Settings of each network: padded variant, epochs, batch size, loss.
SETTINGS = {
    "pooled": {"variant": "tail256", "epochs": 40, "batch": 512},
    "batchnorm": {"variant": "tail256", "epochs": 40, "batch": 512},
    "conv": {"variant": "head250", "epochs": 10, "batch": 256},
}
# How each padded variant brings a sequence to its fixed length.
PADDING = {"tail256": sq.pad_keep_tail, "head250": sq.pad_keep_head}

# Rows that validate the convolutional network: by default, and in corpora of some thousand sequences.
HEAD_HOLDOUT = 10_000
SMALL_HEAD_HOLDOUT = 50


def padded_inputs(spark: SparkSession, data_dir: str, variant: str, head_holdout: int = HEAD_HOLDOUT) -> DataFrame:
    """The padded rows of one variant; fails when the head holdout leaves no row to train on."""
    encoded = read_table(spark, data_dir, "encoded_reviews")
    if variant == "head250" and encoded.where(F.col("split") == "train").count() <= head_holdout:
        raise ValueError(f"a holdout of {head_holdout} rows leaves no row to train on")
    sets = padded_sets(encoded, head_holdout=head_holdout)
    return sets.where(F.col("variant") == variant).select("seq_id", "role", "ids", "label")


def fit_network(spark: SparkSession, data_dir: str, name: str, seed: int = 7, epochs: int | None = None,
                shards: int = 4, head_holdout: int = HEAD_HOLDOUT, batch: int | None = None):
    """Train one network; returns (learner, weights, history DataFrame, padded inputs)."""
    cfg = SETTINGS[name]
    rows = trainer.packed(padded_inputs(spark, data_dir, cfg["variant"], head_holdout)).persist()
    learner = trainer.MiniBatchLearner(networks.NETWORKS[name](), batch_size=batch or cfg["batch"])
    fit_rows = rows.where(F.col("role") == "train")
    eval_rows = rows.where(F.col("role").isin("train", "validation"))
    w, history, _ = trainer.train(learner, fit_rows, eval_rows, epochs=epochs or cfg["epochs"], seed=seed,
                                  shards=shards)
    hist = spark.createDataFrame([(h["epoch"], h.get("loss"), h.get("acc"), h.get("val_loss"), h.get("val_acc"))
                                  for h in history],
                                 "epoch int, loss double, acc double, val_loss double, val_acc double")
    return learner, w, hist, rows


def _test_scores(learner, w, rows: DataFrame) -> DataFrame:
    test = rows.where(F.col("role") == "test")
    scored = trainer.predict(learner, w, test.select("seq_id", "ids"))
    return test.select("seq_id", "label").join(scored, "seq_id")


def _train_and_score(spark: SparkSession, data_dir: str, name: str, **settings) -> DataFrame:
    learner, w, _, rows = fit_network(spark, data_dir, name, **settings)
    out = run_dir(spark, f"{name}-embedding")
    _test_scores(learner, w, rows).write.parquet(out)
    rows.unpersist()
    return spark.read.parquet(out).select("seq_id", "label", "probability", "prediction")


def train_pooled_embedding(spark: SparkSession, data_dir: str, epochs: int = 40, batch: int = 512) -> DataFrame:
    """Pooled-embedding network, cross-entropy, on tail-truncated sequences; test predictions."""
    return _train_and_score(spark, data_dir, "pooled", epochs=epochs, batch=batch)


def train_batchnorm_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled embedding with batch normalisation and squared error; test predictions."""
    return _train_and_score(spark, data_dir, "batchnorm")


def train_conv_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convolutional embedding network on head-truncated sequences; test predictions."""
    return _train_and_score(spark, data_dir, "conv", head_holdout=SMALL_HEAD_HOLDOUT)


def training_history(spark: SparkSession, data_dir: str, name: str = "pooled") -> DataFrame:
    """Loss and accuracy per epoch on training and validation rows of one network."""
    _, _, hist, rows = fit_network(spark, data_dir, name)
    out = run_dir(spark, f"{name}-history")
    hist.write.parquet(out)
    rows.unpersist()
    return spark.read.parquet(out)


def save_network(spark: SparkSession, w: dict, name: str, model_dir: str) -> None:
    """Write a network's weights with the settings that scoring needs."""
    trainer.save_weights(spark, w, model_dir, {"network": name, **SETTINGS[name]})


def score_with_saved_network(spark: SparkSession, model_dir: str, seqs: DataFrame, key: str = "seq_id") -> DataFrame:
    """``key, probability, prediction`` of encoded sequences (``ids``), padded as the saved network was trained."""
    w, meta = trainer.load_weights(spark, model_dir)
    learner = trainer.MiniBatchLearner(networks.NETWORKS[meta["network"]](), batch_size=meta["batch"])
    padded = seqs.select(key, PADDING[meta["variant"]](sq.cap_vocabulary("ids")).alias("ids"))
    return trainer.predict(learner, w, padded, key=key)


def score_reviews_by_embedding(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               epochs: int | None = None, batch: int | None = None) -> DataFrame:
    """Train the pooled network on the encoded corpus, save it, read it back and score raw reviews.

    Reviews are encoded with the word index; none of them is used for training.
    """
    out = out_dir or run_dir(spark, "reviews-by-embedding")
    _, w, _, rows = fit_network(spark, data_dir, "pooled", epochs=epochs, batch=batch)
    rows.unpersist()
    save_network(spark, w, "pooled", f"{out}/model")
    scored = score_with_saved_network(spark, f"{out}/model", encode_review_tokens(spark, data_dir), key="review_id")
    labels = read_table(spark, data_dir, "reviews").select("review_id", "split", tx.valid_label("label").alias("label"))
    labels.join(scored, "review_id").write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions").select("review_id", "split", "label", "probability", "prediction")


def _job(spark: SparkSession, data_dir: str, names, out_dir: str | None, label: str, shards: int = 4,
         head_holdout: int = HEAD_HOLDOUT, epochs: int | None = None, batch: int | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, label)
    for name in names:
        learner, w, hist, rows = fit_network(spark, data_dir, name, epochs=epochs, shards=shards,
                                             head_holdout=head_holdout, batch=batch)
        hist.write.parquet(f"{out}/{name}/history")
        save_network(spark, w, name, f"{out}/{name}/model")
        scored = _test_scores(learner, w, rows).withColumn("model", F.lit(name))
        scored.write.parquet(f"{out}/{name}/predictions")
        preds = spark.read.parquet(f"{out}/{name}/predictions").withColumn("split", F.lit("test"))
        loss = metrics.evaluate_loss(preds).select(
            F.lit(name).alias("model"), F.col("bce" if learner.network.loss == "bce" else "mse").alias("loss"),
            "accuracy")
        loss.write.parquet(f"{out}/{name}/test_metrics")
        rows.unpersist()
    parts = [spark.read.parquet(f"{out}/{n}/predictions") for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def conv_embedding_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       head_holdout: int = HEAD_HOLDOUT, epochs: int | None = None,
                       batch: int | None = None) -> DataFrame:
    """Train and save the convolutional network with a head holdout; score test sequences."""
    return _job(spark, data_dir, ["conv"], out_dir, "conv-embedding-job", head_holdout=head_holdout, epochs=epochs,
                batch=batch).select("seq_id", "label", "probability", "prediction")


def small_conv_embedding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same job for corpora of some thousand sequences, which cannot spare 10,000 for validation."""
    return conv_embedding_job(spark, data_dir, head_holdout=SMALL_HEAD_HOLDOUT)


def pooled_embedding_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int | None = None,
                         batch: int | None = None) -> DataFrame:
    """Train and save both pooled networks with a tail holdout; score test sequences with each."""
    return _job(spark, data_dir, ["pooled", "batchnorm"], out_dir, "pooled-embedding-job", epochs=epochs,
                batch=batch).select("model", "seq_id", "label", "probability", "prediction")
