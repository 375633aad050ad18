"""Test secret scanning against Python's `re` module. All keys and passwords here are fake test data."""

import hashlib
import re
from base64 import b64encode
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from depthline.llm import queries, randomness, secret_scan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    collect_rows,
    read_sample_rows,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX, ACCESS = "0f3a" * 6, "AKIA" + "MADEUP00" * 2

STRUCTURED_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "getUserAccountByIdentifier2024",
    "Donaudampfschifffahrtsgesellschaft",
    "test_every_block_decodes_on_its_own_v2",
    "usr/local/lib/python3/site-packages",
    "2024-03-05T00-00-00_Backup_Final",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1",
    "314159265358979323846",
    "XMLHttpRequestEventTarget",
]


def reference_pattern_spans(text):
    matches = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [
        (secret_scan.KINDS[kind], start, end) for start, kind, end in sorted(matches)
    ]


def spans_by_text(spark, rows, *kinds):
    scanned_rows = collect_rows(
        secret_scan.scan(create_documents_df(spark, rows)), "text", "secrets"
    )
    assert len(scanned_rows) == len(rows)
    return {
        text: [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in kinds]
        for text, spans in scanned_rows
    }


def test_pattern_spans_match_python_regex(spark):
    rng = Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "Passwd",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "abc",
        "é😀",
        "\n",
        HEX,
        HEX[:9],
        ACCESS,
    ]
    random_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts = [
        "token=token = abcdefgh",
        ACCESS[:-1],
        f"😀 secret={HEX} " * 20_000,
        "ab12" * 100_000,
        *random_texts,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    expected = {text: reference_pattern_spans(text or "") for _, text in rows}
    assert spans_by_text(spark, rows, *secret_scan.PATTERN_KINDS) == expected


def test_detects_random_keys_across_encodings_with_higher_recall_for_longer_keys(spark):
    rng, lengths = Random(0), (20, 32, 64)
    alphabets = [
        alphabet for alphabet in randomness.ENCODINGS.values() for _ in range(40)
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in alphabets
    ]
    spans = spans_by_text(spark, [(0, f"é {key}.") for key in keys], "random", "hex")
    detected_by_length = Counter(
        len(key)
        for key in keys
        if (2, 2 + len(key)) in [span[1:] for span in spans[f"é {key}."]]
    )
    detection_rates = [
        detected_by_length[length] / len(alphabets) for length in lengths
    ]
    assert (
        detection_rates[0] > 0.65
        and detection_rates[1] > 0.9
        and detection_rates[2] > 0.99
    )


def test_structured_tokens_are_not_flagged_as_random(spark):
    spans = spans_by_text(
        spark, [*EDGE_CASE_ROWS, *enumerate(STRUCTURED_TOKENS)], "random"
    )
    assert [text for text, matches in spans.items() if matches] == []


@pytest.mark.parametrize(
    ("p_values", "accepted"),
    [
        ([0.04], [0.04]),
        ([0.04, 0.9], []),
        ([0.03, 0.9, 0.001, 0.035], [0.03, 0.001, 0.035]),
        ([], []),
    ],
)
def test_benjamini_hochberg_corrects_for_multiple_comparisons(
    spark, p_values, accepted
):
    candidates_df = spark.createDataFrame(
        [([(p,) for p in p_values],)], "tested array<struct<p: double>>"
    )
    assert (
        candidates_df.select(
            randomness.benjamini_hochberg(F.col("tested"), 0.05)["p"]
        ).first()[0]
        == accepted
    )


def test_redact_replaces_only_secret_values(spark):
    redacted_by_text = {
        f'😀 token = "{HEX}" end': '😀 token = "[SECRET]" end',
        f"{ACCESS} and {HEX}": "[SECRET] and [SECRET]",
        f"password: x.{HEX}.{HEX}.y z": "password: [SECRET] z",
        f"use {b64encode(Random(0).randbytes(30)).decode()} now": "use [SECRET] now",
        f"{HEX} " * 20_000: "[SECRET] " * 20_000,
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(redacted_by_text)]
    expected = Counter(
        (
            doc_id,
            redacted_by_text.get(text, text),
            None,
            *["own"] * len(CONFLICTING_COLUMNS),
        )
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(secret_scan.redact(create_documents_df(spark, rows)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(secret_scan.scan(create_documents_df(spark, []))) == []


def test_sample_findings_match_reference_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    findings_df = queries.secret_findings(spark, sample_dir)
    expected = set()
    for doc_id, text in read_sample_rows(sample_dir, "doc_id", "text"):
        spans = reference_pattern_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.add(
            (
                doc_id,
                *map([kind for kind, *_ in spans].count, secret_scan.PATTERN_KINDS),
                digest,
            )
        )
    findings_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert (
        set(
            collect_rows(
                findings_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
            )
        )
        == expected
    )
