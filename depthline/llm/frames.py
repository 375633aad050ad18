"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from depthline.llm.arrays import SLICE_BYTES, slice_batches
from depthline.session import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], Sequence[pa.Array]]
Model = TypeVar("Model")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_text_columns(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` (null as empty) and `extra_cols`, to avoid collisions with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even when their ids are null or duplicated."""
    # Cast to the type the key has once materialized. A cast in a later join would shuffle the texts again.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the first row per key. Spark drops each task's other rows before the shuffle, so hot keys are safe."""
    row_number_col = temp_column_name("place")
    ranked = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked.where(F.col(row_number_col) == 1).drop(row_number_col)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, so it is computed once and survives executor loss."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size `model` along with its code, and return a function that loads a task-local copy."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow` to batches that each hold a few megabytes of the string or binary `column`.

    Spark's default batches of documents are tens of megabytes, with several copies held off-heap on the executor.
    This also sets the session's Arrow batch size limit to `SLICE_BYTES`, unless a limit is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)

    def run_on_slices(batches: Batches) -> Batches:
        yield from func(slice_batches(batches, column))
        # Release unused memory because the Python worker is reused by other tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_on_slices, schema)


def map_column(
    df: DataFrame,
    source_col: str,
    output_ddl: str,
    make_kernel: Callable[[], Kernel],
    keep_source: bool = False,
) -> DataFrame:
    """Compute the columns declared in `output_ddl` from the string or binary column `source_col`.

    Each task creates one kernel and passes it a few megabytes at a time. New columns replace any of the same name.
    """
    new_fields = StructType.fromDDL(output_ddl)
    input_df = df.withColumn(temp_column_name(source_col), F.col(source_col)).drop(
        *new_fields.names, *([] if keep_source else [source_col])
    )
    output_fields = [*input_df.schema.fields[:-1], *new_fields]
    # Temporarily rename columns by position, because `mapInArrow` does not support all column names.
    renamed_df = input_df.toDF(
        *[f"_{index}" for index in range(len(input_df.columns) - 1)], "source"
    )
    schema = StructType(
        [
            StructField(f"_{index}", field.dataType)
            for index, field in enumerate(output_fields)
        ]
    )

    def apply_kernel(batches: Batches) -> Batches:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            yield pa.record_batch(
                [*batch.columns[:-1], *kernel(batch["source"])], names=schema.names
            )

    return map_slices(renamed_df, "source", apply_kernel, schema).toDF(
        *[field.name for field in output_fields]
    )
