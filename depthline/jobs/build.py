"""Build the source, book, best quotes and quote mart tables from the topic, then run the data tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.book.levels import filter_live_levels
from depthline.book.quotes import get_best_levels, nbbo
from depthline.ingest import topic
from depthline.jobs.checks import BOOK_TESTS, record_check
from depthline.sources.files import HadoopPath
from depthline.sources.schemas import with_column_comments
from depthline.sources.store import Store
from depthline.sources.tables import read_batch

_TABLE_DESCRIPTIONS = {
    "sources/source": "The latest raw value of every topic key.",
    "models/book": "The live order book: one row per market, side and price.",
    "models/best_quotes": "The highest bid level and the lowest ask level of each market.",
    "models/nbbo": "Best bid, best offer, midpoint and spread: one row per market.",
    **{
        f"tests/{name}": "The failures of a data test of the book; empty if it passed."
        for name in BOOK_TESTS
    },
}


def build_models(
    spark: SparkSession, source: str, target: str, namespace: str = "depthline"
) -> DataFrame:
    """Build the tables in dependency order, run the book's data tests, and return row counts and test results.

    All tables are published in one commit at the end. Until then readers see the previous build, and an
    interrupted build changes nothing. Failed tests do not block publishing. The tables are exposed as SQL
    views in the databases `<namespace>_sources`, `<namespace>_models` and `<namespace>_tests`.
    """
    target = HadoopPath(spark, target).absolute()
    store = Store(spark, target)
    records = read_batch(spark, source, "topic_records")
    latest_records = store.replace(
        "sources/source", with_column_comments(topic.get_current_records(records))
    )
    book = store.replace(
        "models/book",
        with_column_comments(
            filter_live_levels(
                topic.get_staged_levels(topic.stage_latest_records(latest_records))
            )
        ),
    )
    best_quotes = store.replace(
        "models/best_quotes", with_column_comments(get_best_levels(book, "record_key"))
    )
    store.replace("models/nbbo", with_column_comments(nbbo(best_quotes)))
    for name, find_failures in BOOK_TESTS.items():
        record_check(store, name, find_failures(book))
    store.commit()

    for table in _TABLE_DESCRIPTIONS:
        _register_view(store, table, target, namespace)
    return reduce(
        DataFrame.unionByName,
        [_summarize_table(store, table) for table in _TABLE_DESCRIPTIONS],
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _register_view(store: Store, table: str, target: str, namespace: str) -> None:
    layer, name = table.split("/")
    database = _quote_identifier(f"{namespace}_{layer}")
    (table_path,) = store.folders(table)
    store.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
        args={"folder": f"{target}/{layer}"},
    )
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{_quote_identifier(name)} COMMENT '{_TABLE_DESCRIPTIONS[table]}'"
        f" AS SELECT * FROM parquet.{_quote_identifier(table_path)}"
    )


def _summarize_table(store: Store, table: str) -> DataFrame:
    layer, name = table.split("/")
    passed = F.count("*") == 0 if layer == "tests" else F.lit(None).cast("boolean")
    return store.read(table).agg(
        F.lit(name).alias("relation"),
        F.count("*").alias("row_count"),
        passed.alias("passed"),
    )
