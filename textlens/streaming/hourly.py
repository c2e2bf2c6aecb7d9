"""Hourly figures of the scoring endpoints, kept current while requests arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import scoring
from textlens.sources.tables import SCORE_REQUESTS, read_table, table_path
from textlens.streaming.scoring import batch_dir, exported_models, run_stream
from textlens.streaming.sources import parquet_stream, write_batch
from textlens.workspace import run_dir

KEYS = ["endpoint", "hour_start"]
SUMS = ["requests", "answered", "instances", "positive", "probability"]


def utc_hour(moment: Column | str) -> Column:
    """The full UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)


def hourly_parts(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """What distinct requests and their scored instances add to the sums of each endpoint and hour."""
    received = requests.select("endpoint", "received_at", F.lit(1).alias("request"), F.lit(None).cast("long").alias("request_id"),
                               F.lit(None).cast("int").alias("label"), F.lit(None).cast("double").alias("probability"))
    answers = scored.select("endpoint", "received_at", F.lit(0).alias("request"), "request_id", "label", "probability")
    return (received.unionByName(answers).groupBy("endpoint", utc_hour("received_at").alias("hour_start"))
            .agg(F.sum("request").alias("requests"), F.count_distinct("request_id").alias("answered"),
                 F.count("label").alias("instances"), F.coalesce(F.sum("label"), F.lit(0)).alias("positive"),
                 F.coalesce(F.sum("probability"), F.lit(0.0)).alias("probability")))


def stream_hourly_scoring(spark: SparkSession, source: str, term_weights: DataFrame, out_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Score logged requests as a stream and sum them up by endpoint and hour of receipt.

    The stream's state remembers every request id, so copies count once however
    far apart they arrive, and late requests change their own hour. Each
    micro-batch writes what it adds to ``parts`` and the new totals of the hours
    it touched to ``hours``; the latest totals of each hour are returned.
    Rerunning with the same ``out_dir`` resumes from the checkpoint.
    """
    models = exported_models(term_weights)
    parts, hours = f"{out_dir}/parts", f"{out_dir}/hours"
    stream = parquet_stream(spark, source, SCORE_REQUESTS, files_per_batch).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        scored = scoring.score_instances(scoring.parse_requests(fresh, models.width), *models.weights)
        added = hourly_parts(fresh, scored).withColumn("day", F.to_date("hour_start"))
        write_batch(added, batch_dir(parts, batch_id), partition_by=("day",))
        fresh.unpersist()
        # Empty batches write no day folders.
        schema = f"{added.drop('day').schema.simpleString()[7:-1]},day:date,batch_id:long"
        written = batch.sparkSession.read.schema(schema.replace(":", " ")).parquet(parts).where(F.col("batch_id") <= batch_id)
        touched = written.where(F.col("batch_id") == batch_id).select("day", *KEYS)
        days = [r.day for r in touched.select("day").distinct().collect()]
        totals = (written.where(F.col("day").isin(days)).join(touched.drop("day"), KEYS, "left_semi")
                  .groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]))
        write_batch(totals, batch_dir(hours, batch_id))

    run_stream(stream, handle, f"{out_dir}/checkpoint")
    schema = "endpoint string, hour_start timestamp, requests long, answered long, instances long, positive long, " \
             "probability double, batch_id long"
    latest = (spark.read.schema(schema).parquet(hours).groupBy(*KEYS)
              .agg(F.max_by(F.struct(*SUMS), "batch_id").alias("s")).select(*KEYS, "s.*"))
    return latest.withColumn("mean_probability", F.when(F.col("instances") > 0, F.col("probability") / F.col("instances"))
                             ).drop("probability")


def hourly_scoring_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests, answers and predicted classes of each endpoint and hour, from the logged requests."""
    out = out_dir or run_dir(spark, "hourly-scoring")
    return stream_hourly_scoring(spark, table_path(data_dir, "score_requests"),
                                 read_table(spark, data_dir, "term_weights"), out)
