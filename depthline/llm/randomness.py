"""Randomness tests, as column expressions, that distinguish generated keys from words and identifiers.

Each token is interpreted in the smallest encoding that contains its characters, then checked with chi-squared
uniformity tests (over symbols, and over digits, uppercase and lowercase letters), a runs test and a serial
correlation test. The squared deviations sum to about five for a random token of any length, but grow with length for
structured text. The p-value for the null hypothesis "this is structured text" therefore depends on length, and a
short token is never strong evidence. The Benjamini-Hochberg procedure then controls the false discovery rate.
"""

from __future__ import annotations

import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthline.llm.expressions import let, total

# The alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "lower base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
_DEGREES_OF_FREEDOM = 5
# Minimum contribution of each identifier character to the statistic, from the character class distribution alone.
_DEPARTURE_PER_CHARACTER = 0.7


def may_be_encoded(token: Column) -> Column:
    """Return false for numbers and for words that use a single case after the first letter."""
    return ~token.rlike("^([0-9+/_=-]*|[A-Za-z]?[a-z+/_=-]*|[A-Z+/_=-]*)$")


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet in `ENCODINGS` that contains all the token's characters, or null if none does."""
    return F.coalesce(
        *[
            F.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), alphabet)
            for alphabet in ENCODINGS.values()
        ]
    )


def symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Compute Pearson's chi-squared over the alphabet's symbols, as a z-score (Wilson and Hilferty, 1931)."""
    n, k = F.length(token), F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(n - F.length(F.replace(token, symbol)), 2),
    )
    variance = 2 / (9 * (k - 1))
    return (
        F.cbrt((total(squared_counts) * k / n - n) / (k - 1)) - 1 + variance
    ) / F.sqrt(variance)


def class_uniformity(token: Column, alphabet: Column) -> Column:
    """Compute Pearson's chi-squared over character classes, which retains power when symbol counts are sparse."""

    def chi_squared_term(pattern: str) -> Column:
        expected = (
            F.regexp_count(alphabet, F.lit(pattern))
            / F.length(alphabet)
            * F.length(token)
        )
        return F.zeroifnull(
            F.try_divide(
                F.pow(F.regexp_count(token, F.lit(pattern)) - expected, 2), expected
            )
        )

    return reduce(lambda a, b: a + b, map(chi_squared_term, _CHARACTER_CLASSES))


def _adjacent_products(values: Column) -> Column:
    num_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )


def runs_test_z_score(values: Column) -> Column:
    """Compute the z-score of the number of runs above and below zero in the centred `values`."""
    num_pairs = F.size(values) - 1
    return (
        2 * F.size(F.filter(_adjacent_products(values), lambda product: product < 0))
        - num_pairs
    ) / F.sqrt(num_pairs)


def serial_correlation_z_score(values: Column) -> Column:
    """Compute the z-score of the lag-1 autocorrelation of the standardized `values`."""
    return total(_adjacent_products(values)) / F.sqrt(F.size(values) - 1)


def chi_squared_statistic(token: Column) -> Column:
    """Return the sum of the squared deviations from all tests, or null if no encoding matches."""

    def compute_statistic(alphabet: Column) -> Column:
        k = F.length(alphabet)
        standardized = F.transform(
            F.split(token, ""),
            lambda symbol: (F.instr(alphabet, symbol) - (k + 1) / 2)
            / F.sqrt((k * k - 1) / 12),
        )
        serial_terms = let(
            standardized,
            lambda values: F.pow(runs_test_z_score(values), 2)
            + F.pow(serial_correlation_z_score(values), 2),
        )
        return (
            F.pow(symbol_uniformity(token, alphabet), 2)
            + class_uniformity(token, alphabet)
            + serial_terms
        )

    return let(infer_alphabet(token), compute_statistic)


def p_value(token: Column) -> Column:
    """Return the probability that structured text of this length looks as random as `token`; 1 if no encoding matches.

    The square root of a noncentral chi-squared variable is roughly normal, and a logistic curve approximates its CDF.
    """
    z_score = F.sqrt(chi_squared_statistic(token)) - F.sqrt(
        _DEPARTURE_PER_CHARACTER * F.length(token) + _DEGREES_OF_FREEDOM - 1
    )
    return F.coalesce(
        let(z_score, lambda z: 1 / (1 + F.exp(-1.5976 * z - 0.070566 * F.pow(z, 3)))),
        F.lit(1.0),
    )


def benjamini_hochberg(test_results: Column, false_discovery_rate: float) -> Column:
    """Filter an array of structs with a p-value field `p` to those significant under Benjamini-Hochberg."""

    def filter_significant(results: Column) -> Column:
        passing = F.filter(
            F.array_sort(results["p"]),
            lambda p, index: p <= false_discovery_rate * (index + 1) / F.size(results),
        )
        return let(
            F.array_max(passing),
            lambda cutoff: F.filter(results, lambda result: result["p"] <= cutoff),
        )

    return let(test_results, filter_significant)
