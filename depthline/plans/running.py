"""Helpers for running a streaming job once over the available input in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from depthline.session import new_scratch_path
from depthline.sources.store import Store
from depthline.sources.tables import table_path
from depthline.streaming.runner import drain

Job = Callable[..., StreamingQuery]


def run_to_folder(
    start: Job, spark: SparkSession, data_dir: str, *tables: str, **settings: object
) -> str:
    """Run a streaming job over all available input in `tables` and return its new output directory."""
    target = new_scratch_path(spark, start.__name__.removeprefix("start_"))
    drain(
        start(
            spark,
            *[table_path(data_dir, table) for table in tables],
            target,
            **settings,
        )
    )
    return target


def run_to_store(
    start: Job, spark: SparkSession, data_dir: str, *tables: str, **settings: object
) -> Store:
    """Run a streaming job with `run_to_folder` and return a `Store` for its published tables."""
    return Store(spark, run_to_folder(start, spark, data_dir, *tables, **settings))
