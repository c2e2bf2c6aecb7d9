"""Read the input tables and cut long lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.workspace import run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a fresh folder of the shared checkpoint folder and read them back.

    Later steps then neither repeat the work nor depend on the disks of
    single executors.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_remainder(key: str, divisor: int) -> F.Column:
    """CRC-32 of the key as text, modulo a divisor: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor
