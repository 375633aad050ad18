"""Queries over `level_topic`, the keyed topic with one record per level change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthline.book import current, depth, quality, quotes
from depthline.book.levels import PRICE_LEVEL_KEY
from depthline.ingest import topic
from depthline.jobs.build import build_models
from depthline.jobs.checks import BOOK_TESTS, run_check
from depthline.jobs.compaction import compact_topic
from depthline.jobs.gate import gated_build
from depthline.plans.running import run_to_folder, run_to_store
from depthline.session import new_scratch_path
from depthline.sources.schemas import LEVEL_FIELDS, TABLE_SCHEMAS
from depthline.sources.store import publish
from depthline.sources.tables import load, table_path
from depthline.streaming import topic as streams
from depthline.streaming.dashboard import read_page, start_dashboard
from depthline.streaming.runner import Pace

_TOPIC_TABLE = "level_topic"
_EVERY_SECOND = Pace(refresh_seconds=1)


def _load_live_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.build_book_from_topic(load(spark, data_dir, _TOPIC_TABLE))


def _run_book_check(
    spark: SparkSession, data_dir: str, target: str | None, name: str
) -> DataFrame:
    failures = BOOK_TESTS[name](_load_live_book(spark, data_dir))
    return run_check(
        failures, target or new_scratch_path(spark, "checks"), name
    ).failures


def topic_upsert_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of the latest raw value per key."""
    return (
        run_to_store(streams.start_upsert_source, spark, data_dir, _TOPIC_TABLE)
        .read("source")
        .drop(topic.ORDER_COLUMN)
    )


def live_book_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the typed live order book."""
    book = run_to_store(streams.start_live_book, spark, data_dir, _TOPIC_TABLE).read(
        "book"
    )
    return book.select("record_offset", *current.BOOK_COLUMNS)


def best_quotes_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into each market's best bid row and best ask row."""
    return (
        run_to_store(streams.start_best_quotes, spark, data_dir, _TOPIC_TABLE)
        .read("best_quotes")
        .drop("record_key")
    )


def nbbo_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into one row per market with best bid, best offer, midpoint and spread."""
    return run_to_store(streams.start_nbbo, spark, data_dir, _TOPIC_TABLE).read("nbbo")


def dashboard_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into every market's quote and depth chart at 100 basis points, refreshed each second."""
    chart = read_page(
        spark,
        run_to_folder(
            start_dashboard, spark, data_dir, _TOPIC_TABLE, pace=_EVERY_SECOND
        ),
    ).depth
    return chart.select(
        "record_offset",
        *PRICE_LEVEL_KEY,
        "size",
        "cumulative_size",
        "nbb_price",
        "nbo_price",
    )


def dashboard_live_page(
    spark: SparkSession, data_dir: str, bps: int = 100, product_id: str | None = None
) -> DataFrame:
    """Run the dashboard job over the topic and read the quote tiles and bid and ask ladders from its tables."""
    settings = {
        "pace": _EVERY_SECOND,
        "bps": bps,
        "markets": table_path(data_dir, "markets"),
    }
    return read_page(
        spark,
        run_to_folder(start_dashboard, spark, data_dir, _TOPIC_TABLE, **settings),
        bps,
        product_id,
    ).panels


def topic_append_only_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an append-only history of all level versions."""
    history = streams.read_level_history(
        spark, run_to_folder(streams.start_level_history, spark, data_dir, _TOPIC_TABLE)
    )
    return history.select("record_offset", *LEVEL_FIELDS)


def stream_conflated_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflate the topic to the latest record per key in each 15-second window."""
    conflated = run_to_store(
        streams.start_conflation, spark, data_dir, _TOPIC_TABLE
    ).read("conflated")
    return conflated.select(
        "record_offset", "record_key", "period_start", "record_value", "records"
    )


def upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest raw value per key from the topic in a single batch pass."""
    return topic.get_current_records(load(spark, data_dir, _TOPIC_TABLE))


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven level fields from each parseable record as raw strings."""
    return topic.extract_level_fields(load(spark, data_dir, _TOPIC_TABLE)).select(
        "record_offset", *LEVEL_FIELDS
    )


def stage_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed live order book from the topic in a single batch pass."""
    return _load_live_book(spark, data_dir).select(
        "record_offset", *current.BOOK_COLUMNS
    )


def nbbo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's best bid, best offer, midpoint and spread from the topic in a single batch pass."""
    return quotes.nbbo(
        quotes.get_best_levels(_load_live_book(spark, data_dir), "record_key")
    )


def cumulative_size_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cumulative live size per integer price bin, starting from the best price."""
    bins = depth.cumulative_size(_load_live_book(spark, data_dir))
    return publish(
        bins, target or new_scratch_path(spark, "analyses"), "cumulative_size"
    )


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source, book and quote tables, run data quality checks on the book, and report row counts."""
    return build_models(
        spark, table_path(data_dir, _TOPIC_TABLE), new_scratch_path(spark, "build")
    )


def scheduled_build_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build with its data quality checks and report which markets fail them."""
    return gated_build(
        spark,
        table_path(data_dir, _TOPIC_TABLE),
        new_scratch_path(spark, "build"),
        "depthline_gate",
    )


def check_accepted_message_types(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that every live level came from a snapshot or an update, and store the failures."""
    return _run_book_check(spark, data_dir, target, "test_accepted_values")


def check_unique_message_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that `message_key` is unique across live levels, and store the failures."""
    return _run_book_check(spark, data_dir, target, "test_unique")


def check_key_consistency(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that every record's key matches its payload, and store the failures."""
    failures = quality.find_inconsistent_keys(load(spark, data_dir, _TOPIC_TABLE))
    return run_check(
        failures, target or new_scratch_path(spark, "checks"), "test_key_consistency"
    ).failures


def topic_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid records that exclude a level from the live book, each with a failure reason."""
    invalid_records = topic.find_invalid_records(load(spark, data_dir, _TOPIC_TABLE))
    return publish(
        invalid_records,
        target or new_scratch_path(spark, "quarantine"),
        "topic_quarantine",
    )


def topic_compaction(
    spark: SparkSession, data_dir: str, before: str = "2024-03-05 00:00:00"
) -> DataFrame:
    """Write a compacted copy of the topic, dropping superseded records and deleted keys older than `before`."""
    compacted = compact_topic(
        spark,
        table_path(data_dir, _TOPIC_TABLE),
        new_scratch_path(spark, "compacted"),
        before,
    )
    return compacted.select(*TABLE_SCHEMAS[_TOPIC_TABLE].names)
