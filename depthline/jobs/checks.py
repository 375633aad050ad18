"""Run data tests and store their failing rows as tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from depthline.book.quality import find_duplicate_values, find_unaccepted_values
from depthline.sources.schemas import MESSAGE_TYPES
from depthline.sources.store import Store

log = logging.getLogger(__name__)

BOOK_TESTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "test_accepted_values": lambda book: find_unaccepted_values(
        book, "message_type", MESSAGE_TYPES
    ),
    "test_unique": lambda book: find_duplicate_values(book, "message_key"),
}


@dataclass(frozen=True)
class CheckResult:
    name: str
    failures: DataFrame
    failure_count: int

    @property
    def passed(self) -> bool:
        return self.failure_count == 0


def record_check(store: Store, name: str, failures: DataFrame) -> CheckResult:
    """Write a test's failing rows to the table `tests/<name>` and log the result. The caller must commit."""
    stored_failures = store.replace(f"tests/{name}", failures)
    result = CheckResult(name, stored_failures, stored_failures.count())
    if result.passed:
        log.info("%s passed", name)
    else:
        log.warning("%s failed with %d rows", name, result.failure_count)
    return result


def run_check(failures: DataFrame, target: str, name: str) -> CheckResult:
    """Publish a test's failing rows under `target`, replacing those from the previous run."""
    store = Store(failures.sparkSession, target)
    result = record_check(store, name, failures)
    store.commit()
    return result
