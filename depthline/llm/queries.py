"""Predefined corpus queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Each query applies one operator to a full table and reports on its output. Token ids and texts are given as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.llm import (
    bpe,
    exact_dedup,
    language,
    line_templates,
    packing,
    quality,
    secret_scan,
    simhash,
)
from depthline.llm.arrays import TOKEN_ID_DTYPE
from depthline.llm.frames import select_text_columns
from depthline.llm.kneser_ney import KneserNey
from depthline.llm.neighbours import find_nearest_neighbours
from depthline.llm.token_files import read_token_files, write_token_files
from depthline.llm.tokens import tokenizer_path
from depthline.operators.skew import Lookup
from depthline.session import new_scratch_path
from depthline.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def _token_count() -> Column:
    return (
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
    )


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces that fit in a sequence and add a checksum of each piece's token ids."""
    pieces = packing.split_into_pieces(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into a near-minimal number of 1024-token sequences and return each piece's position."""
    return packing.pack_pieces(
        build_checksummed_pieces(load(spark, data_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with backtracking BPE, decode it, and return digests of the ids and decoded text."""
    decoded = bpe.round_trip(
        load(spark, data_dir), tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", _token_count(), *digests)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write all documents as Simple-8b token files, read them back, and return each document's offset."""
    target = target or new_scratch_path(spark, "token-files")
    write_token_files(
        load(spark, data_dir),
        target,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, target).select(
        "doc_id", "start", _token_count(), F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document. `base_sha256` covers only the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = {
        kind: F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.KINDS
    }
    return secret_scan.scan(select_text_columns(load(spark, data_dir))).select(
        "doc_id",
        *[counts[kind] for kind in secret_scan.PATTERN_KINDS],
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        counts["random"],
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ in at most three bits."""
    groups = simhash.near_duplicates(
        load(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, count: int = 10
) -> DataFrame:
    """Find the `count` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_every == 0), count
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by perplexity under a model trained on documents labelled good and not toxic."""
    docs = select_text_columns(load(spark, data_dir), "lang")
    is_good = F.col("quality").eqNullSafe(1) & ~F.col("toxic").eqNullSafe(1)
    doc_labels = (
        load(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.bool_and(is_good).alias("trusted"))
    )
    trusted_docs = Lookup.of(doc_labels.where("trusted").select("doc_id")).attach_to(
        docs, ["doc_id"]
    )
    return quality.classify_quality(docs, KneserNey.fit(trusted_docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents `held_out` from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = select_text_columns(
        load(spark, data_dir), "lang", held_out.alias("held_out")
    )
    model = language.LanguageModel.fit(docs.where(~F.col("held_out")))
    return language.identify_language(docs.drop("lang"), model).drop("text")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template appears in three or more documents."""
    cleaned = line_templates.drop_recurring_lines(
        load(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", F.size("dropped_lines").cast("long").alias("n_dropped")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and mark the document to keep in each group."""
    return exact_dedup.mark_duplicates(load(spark, data_dir))
