"""Running filtered term counts over a stream of reviews (stateful aggregation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators.corpus import stop_word_list
from textlens.sources.tables import REVIEWS, read_table, table_path
from textlens.streaming.sources import parquet_stream, write_batch
from textlens.workspace import run_dir


def stream_term_counts(spark: SparkSession, source: str, stop_words: list[str], out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Keep kept-token counts current as review files arrive.

    The counts live in the streaming state store (checkpointed, so they
    survive a stop and restart). Each micro-batch writes the tokens whose
    count changed, tagged with its batch id, to ``out_dir/updates``; the
    current table is the latest update of every token.
    """
    updates = f"{out_dir}/updates"
    stream = parquet_stream(spark, source, REVIEWS, files_per_batch)
    tokens = stream.select(F.explode(tx.tokenize("review")).alias("token"))
    if stop_words:
        tokens = tokens.where(~F.lower("token").isin(stop_words))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), f"{updates}/batch_id={batch_id}")

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_counts(spark, updates)


def current_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The latest count of every token from the update log."""
    log = spark.read.parquet(updates)
    return log.groupBy("token").agg(F.max_by("n", "batch_id").alias("n"))


def stream_term_counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the review table into running filtered term counts."""
    out = out_dir or run_dir(spark, "term-count-stream")
    words = stop_word_list(read_table(spark, data_dir, "stop_words"))
    return stream_term_counts(spark, table_path(data_dir, "reviews"), words, out)
