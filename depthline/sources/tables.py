"""Readers for the input tables. Schemas are always explicit, never inferred."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from depthline.sources import kafka
from depthline.sources.files import HadoopPath
from depthline.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in `data_dir`: a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def _infer_file_format(source: str) -> str:
    return "json" if source.rstrip("/").endswith((".json", ".jsonl")) else "parquet"


def read_batch(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the file or directory `source` with the schema of `table`.

    The format is JSON Lines if the path ends in `.json` or `.jsonl`, and Parquet otherwise.
    """
    return spark.read.schema(TABLE_SCHEMAS[table]).load(
        source, _infer_file_format(source)
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from `data_dir`."""
    return read_batch(spark, table_path(data_dir, table), table)


def read_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `source` as a stream with the schema of `table`.

    `source` is a file or landing directory in a format supported by `read_batch` or, for the level topic, a
    URI of the form `kafka://host:port/topic`.
    """
    if kafka.is_kafka_uri(source):
        if table != "topic_records":
            raise ValueError(f"{table} is read from files, not from Kafka")
        return kafka.read_topic(spark, source)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).format(
        _infer_file_format(source)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, source).is_file():
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, file_name = posixpath.split(source)
        source = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.load(source)
