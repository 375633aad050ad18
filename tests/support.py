"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from depthline.sources.schemas import TABLE_SCHEMAS
from depthline.sources.tables import table_path

BASE_TIME = datetime(2024, 3, 5)

_METRIC_NAMES = (
    "inputRecords",
    "outputRecords",
    "shuffleWriteBytes",
    "shuffleWriteRecords",
)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`, the midnight the test data is centered on."""
    return BASE_TIME + timedelta(seconds=seconds)


def create_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create an isolated session with the given settings in the same Spark application."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def work_of(spark: SparkSession) -> Iterator[Counter]:
    """Collect input, output and shuffle metrics for the stages run in the block. The counter is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = filter(
        None,
        map(
            tracker.getJobInfo,
            range(first_job_id, context.dagScheduler().numTotalJobs()),
        ),
    )
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update({name: getattr(stage, name)() for name in _METRIC_NAMES})


def make_arrow_table(table: str, rows: Iterable[Sequence[object]]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_table(data_dir: Path, table: str, rows: Iterable[Sequence[object]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    path = table_path(str(data_dir), table)
    pq.write_table(make_arrow_table(table, rows), path)
    return path


def make_level(
    side: str, price: float, size: float, market: str = "ORE-USD", second: int = 0
) -> tuple:
    """Build a `book_levels` row."""
    return (
        f"{market}-{side}-{price}",
        "l2update",
        market,
        side,
        float(price),
        float(size),
        timestamp_at(second),
    )


def make_level_changes(levels: Iterable[tuple]) -> list[tuple]:
    """Build `level_changes` rows by assigning consecutive sequence numbers to `levels`."""
    return [(seq, *row) for seq, row in enumerate(levels)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.sql(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def get_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return sorted rows, using floating-point columns as the last sort keys so rounding does not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*table.to_pydict().values()))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(expected)
        )
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    return found == expected


def assert_results_equal(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding differences."""
    found, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (found, expected)
    )
    assert (
        found.column_names == expected.column_names
    ), f"{found.column_names} != {expected.column_names}"
    assert (
        found.schema.types == expected.schema.types
    ), f"{found.schema.types} != {expected.schema.types}"
    for row, expected_row in zip(get_sorted_rows(found), get_sorted_rows(expected)):
        assert row == expected_row or _values_match(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"found {found.num_rows} rows, expected {expected.num_rows}"
