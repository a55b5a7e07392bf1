"""Streaming reads of the store's exports and the sinks the jobs write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.store import read_schema, table_path


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None, with_position: bool = False) -> DataFrame:
    """A table read as a stream of files (one export file, or a folder of arriving files).

    ``with_position`` adds ``_order``: (file time, file path, row index), the
    stored order of rows across and within files.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(read_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob matches both a single export file and a folder of files.
    df = reader.parquet(path[:-1] + "[" + path[-1] + "]")
    if with_position:
        df = df.withColumn("_order", F.struct(
            F.col("_metadata.file_modification_time").alias("t"),
            F.col("_metadata.file_path").alias("f"),
            F.col("_metadata.row_index").alias("i")))
    return df


def changelog_writer(location: str):
    """foreachBatch writer: each micro-batch's updated rows go to their own folder.

    The folder of batch N is replaced whole when N is retried, so a restart
    never writes a row twice; the current state of a key is its row in the
    latest batch (see :func:`latest_rows`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{location.rstrip('/')}/_batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, location: str, keys: list[str]) -> DataFrame:
    """Current value of every key of a changelog: its row from the latest batch."""
    log = spark.read.parquet(location).drop("_batch_id")
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("_batch", *values)).alias("v"))
    return latest.select(*keys, *[F.col("v." + c).alias(c) for c in values])


def read_batches(spark: SparkSession, location: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location).drop("_batch_id")
