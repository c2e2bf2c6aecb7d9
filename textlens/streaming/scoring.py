"""Streaming scoring jobs with exactly-once, restartable sinks.

Each micro-batch is processed by ``foreachBatch`` and written to its own
``batch_id=N`` folder exactly once, so a batch replayed after a failure
neither adds a second copy nor loses rows. The stream's checkpoint records
which input files each batch took.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import linear, scoring
from textlens.operators.corpus import stop_word_list
from textlens.sources.tables import REVIEWS, SCORE_REQUESTS, read_table, table_path
from textlens.streaming.sources import parquet_stream, write_batch
from textlens.workspace import run_dir

COUNT_MODEL = "review-counts-lr"
TFIDF_MODEL = "review-tfidf-linear"


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read_sink(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(root).drop("batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def score_review_stream(spark: SparkSession, source: str, stop_words: list[str], weights: DataFrame,
                        intercept: float, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score reviews as their files arrive with a term-weight model; append to ``out_dir/results``.

    Rows are independent, so any batching gives the batch result. Rerunning
    with the same ``out_dir`` resumes from the checkpoint.
    """
    results = f"{out_dir}/results"
    stream = parquet_stream(spark, source, REVIEWS, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("review_id", "split", tx.valid_label("label").alias("label"),
                            tx.remove_stop_words(tx.tokenize("review"), stop_words).alias("kept"))
        scored = linear.linear_scores(docs, weights, intercept, "review_id", keep=("split", "label"))
        write_batch(scored.select("review_id", "split", "label", "probability", "prediction"),
                    batch_dir(results, batch_id))

    run_stream(stream, handle, f"{out_dir}/checkpoint")
    return _read_sink(spark, results, "review_id bigint, split string, label int, probability double, "
                                      "prediction int")


def score_review_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the review table through the exported count model."""
    out = out_dir or run_dir(spark, "review-stream")
    weights, intercept = linear.model_weights(read_table(spark, data_dir, "term_weights"), COUNT_MODEL)
    words = stop_word_list(read_table(spark, data_dir, "stop_words"))
    return score_review_stream(spark, table_path(data_dir, "reviews"), words, weights, intercept, out)


@dataclass
class ExportedModels:
    """The two exported models as ``score_instances`` takes them, and the number of values of a vector instance."""

    weights: tuple[DataFrame, float, list[float], float]
    width: int


def exported_models(term_weights: DataFrame) -> ExportedModels:
    text, text_intercept = linear.model_weights(term_weights, COUNT_MODEL)
    terms, intercept = linear.model_weights(term_weights, TFIDF_MODEL)
    # A linear model over dense features has one weight per feature: a bounded list.
    values = [float(r.weight) for r in terms.orderBy("term").select("weight").collect()]
    return ExportedModels((text, text_intercept, values, intercept), len(values))


def score_request_stream(spark: SparkSession, source: str, term_weights: DataFrame, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Score logged requests as a stream; answer each, quarantine bad ones, resume on restart.

    Per micro-batch: copies of a request (same ``request_id``) within the
    batch or seen by an earlier batch are dropped, using a ``seen`` table
    partitioned by receive date, so only the dates in the batch are read.
    Bad bodies, null instances and bad lines go to ``quarantine`` with a
    reason; scored instances to ``results``; one JSON answer per request to
    ``responses``.
    """
    models = exported_models(term_weights)
    roots = {name: f"{out_dir}/{name}" for name in ("results", "responses", "quarantine", "seen")}
    stream = parquet_stream(spark, source, SCORE_REQUESTS, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["request_id"]).withColumn("received_date", F.to_date("received_at"))
        fresh = fresh.persist()
        dates = [r.received_date for r in fresh.select("received_date").distinct().collect()]
        try:
            earlier = batch.sparkSession.read.parquet(roots["seen"]).where(
                (F.col("batch_id") < batch_id) & F.col("received_date").isin(dates)).select("request_id")
            fresh_new = fresh.join(earlier, "request_id", "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            fresh_new = fresh
        fresh_new = fresh_new.persist()
        parsed = scoring.parse_requests(fresh_new, models.width).persist()
        scored = scoring.score_instances(parsed, *models.weights)
        write_batch(scored, batch_dir(roots["results"], batch_id))
        done = batch.sparkSession.read.parquet(batch_dir(roots["results"], batch_id))
        write_batch(scoring.render_responses(done), batch_dir(roots["responses"], batch_id))
        write_batch(parsed.where(~F.col("ok")).select("request_id", "position", "endpoint", "received_at", "reason"),
                    batch_dir(roots["quarantine"], batch_id))
        write_batch(fresh_new.select("request_id", "received_date"), batch_dir(roots["seen"], batch_id),
                    partition_by=("received_date",))
        parsed.unpersist()
        fresh_new.unpersist()
        fresh.unpersist()

    run_stream(stream, handle, f"{out_dir}/checkpoint")
    return _read_sink(spark, roots["results"], "request_id bigint, position int, endpoint string, "
                                               "received_at timestamp, label int, probability double")


def score_request_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the logged requests through both exported linear models."""
    out = out_dir or run_dir(spark, "request-stream")
    return score_request_stream(spark, table_path(data_dir, "score_requests"),
                                read_table(spark, data_dir, "term_weights"), out).select(
        "request_id", "position", "endpoint", "received_at", "label", "probability")
