"""Detect and redact secrets using native column expressions, with no shuffle and no Python on the executors.

Three patterns match known formats: `assign`, a value of 6 or more characters assigned to a name such as `password`;
`access`, a cloud access key; and `hex`, 24 or more hexadecimal digits. Keys in unknown formats are reported as
`random`: tokens of 20 or more characters that the tests in `randomness` find too random to be structured text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm import randomness
from depthline.llm.expressions import let, find_regex_matches, running
from depthline.llm.frames import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"


def _make_span(kind: str, match: Column, value_start: Column) -> Column:
    fields = match["start"], F.lit(KINDS.index(kind)), match["end"], value_start
    return F.struct(
        *[
            field.alias(name)
            for field, name in zip(fields, ("start", "kind", "end", "value_start"))
        ]
    )


def _full_match_spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda match: _make_span(kind, match, match["start"]))


def _find_assignment_spans(text: Column) -> Column:
    def value_length(assignment: Column) -> Column:
        return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))

    matches = find_regex_matches(
        text,
        _ASSIGNMENT_PATTERN,
        lambda assignment: value_length(assignment) >= _MIN_VALUE_LENGTH,
    )
    return F.transform(
        matches,
        lambda match: _make_span(
            "assign", match, match["end"] - value_length(match["found"])
        ),
    )


def _find_random_token_spans(text: Column, false_discovery_rate: float) -> Column:
    def is_candidate(token: Column) -> Column:
        return randomness.may_be_encoded(token) & ~token.rlike(
            f"^({_ACCESS_KEY_PATTERN}|{_HEX_PATTERN})$"
        )

    candidates = find_regex_matches(text, _TOKEN_PATTERN, is_candidate)
    test_results = F.transform(
        candidates,
        lambda match: match.withField("p", randomness.p_value(match["found"])),
    )
    return _full_match_spans(
        "random", randomness.benjamini_hochberg(test_results, false_discovery_rate)
    )


def find_secret_spans(text: Column, false_discovery_rate: float = 0.05) -> Column:
    """Return the secrets in `text` as `(kind, start, end, value_start)`, sorted by start and then by `KINDS` order.

    Offsets are zero-based code point positions, with an exclusive end. An assignment span starts at the name, and
    its secret starts at `value_start`. Spans of the same kind never overlap, but spans of different kinds may. The
    false discovery rate is controlled per text, so results never depend on the rest of the corpus.
    """
    spans = F.concat(
        _find_assignment_spans(text),
        _full_match_spans("access", find_regex_matches(text, _ACCESS_KEY_PATTERN)),
        _full_match_spans("hex", find_regex_matches(text, _HEX_PATTERN)),
        _find_random_token_spans(text, false_discovery_rate),
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: span.withField("kind", F.lit(list(KINDS))[span["kind"]]),
    )


def scan(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add or replace the `secrets` column with the result of `find_secret_spans` on each row's full text.

    Null or empty text yields no spans. All rows and other columns are preserved.
    """
    return docs.withColumn(
        "secrets", find_secret_spans(text_or_empty(), false_discovery_rate)
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each range of `text` covered by the secret values in `spans` with a single `placeholder`."""

    def get_unredacted_parts(ranges: Column, characters: Column) -> Column:
        gap_starts = F.concat(F.array(F.lit(0)), running(ranges["end"], F.greatest))
        gap_ends = F.concat(ranges["start"], F.array(F.length(text)))
        return F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(
                start <= end,
                F.array_join(F.slice(characters, start + 1, end - start), ""),
            ),
        )

    value_ranges = F.transform(
        spans,
        lambda span: F.struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    # Split into characters once, because each `substring` call would rescan the text from the start.
    parts = let(
        F.sort_array(value_ranges),
        lambda ranges: let(
            F.split(text, ""), lambda chars: get_unredacted_parts(ranges, chars)
        ),
    )
    return F.array_join(parts, placeholder)


def redact(
    docs: DataFrame, placeholder: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each secret value in `text` with `placeholder`, keeping assignment names and merging overlaps.

    Null texts and texts without secrets are unchanged. All rows and other columns are preserved.
    """
    text = F.col("text").cast("string")
    spans = find_secret_spans(text_or_empty(), false_discovery_rate)
    return docs.withColumn(
        "text",
        let(
            spans,
            lambda secrets: F.when(
                F.size(secrets) > 0, _redact_spans(text, secrets, placeholder)
            ).otherwise(text),
        ),
    )
