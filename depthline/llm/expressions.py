"""Column expressions that process a row's text or arrays in near-linear time, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`. Each pass doubles the stride, so n elements take log n passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), _log2(F.size(array))), array, scan_step
        ),
    )


def _log2(size: Column) -> Column:
    return F.log2(size + 1).cast("int")


def find_regex_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return `(start, end, found)` for the leftmost non-overlapping matches, optionally filtered by `predicate`.

    Offsets are zero-based and measured in code points. Spark does not report match offsets, so they are computed as
    a cumulative sum of the lengths of the matches and the gaps between them.
    """
    predicate = predicate or (lambda match: F.lit(True))

    def locate_matches(matches: Column) -> Column:
        def make_span(match: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("found"),
            )

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        spans = F.filter(
            F.zip_with(matches, ends, make_span), lambda span: predicate(span["found"])
        )
        return F.when(F.exists(matches, predicate), spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
