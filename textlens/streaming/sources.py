"""Stream sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, path: str):
    """A path as Hadoop sees it, and the file system that holds it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    located, files = _file_system(spark, path)
    if files.exists(located) and files.getFileStatus(located).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def parquet_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, at most ``files_per_batch`` files per micro-batch if given."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def _committed(spark: SparkSession, path: str) -> bool:
    located, files = _file_system(spark, f"{path}/_SUCCESS")
    return bool(files.exists(located))


def write_batch(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's output folder exactly once.

    A folder already committed (by an earlier attempt of the same batch) is
    kept as it is; an uncommitted one, left by an attempt that failed while
    writing, is replaced by this attempt's output.
    """
    if _committed(df.sparkSession, path):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
