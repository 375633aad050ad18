"""Pipeline from raw documents to packed training sequences: `spark-submit corpus_pipeline.py DATA_DIR TARGET`.

Each stage in `STAGES` takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve the input columns. Documents are checkpointed to Parquet under `spark.checkpoint.dir` between stages,
so losing an executor only requires recomputing tasks from the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.llm import exact_dedup, language, packing, secret_scan, simhash
from depthline.llm.frames import materialize, temp_column_name
from depthline.llm.queries import SEQUENCE_TOKENS, build_checksummed_pieces, load
from depthline.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop documents it cannot confidently classify."""
    return language.filter_by_language_score(docs, language.LanguageModel.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust `n_chars`, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact(docs)
    original_length_col = temp_column_name("length")
    redacted = secret_scan.redact(
        docs.withColumn(original_length_col, F.length("text"))
    )
    length_delta = F.zeroifnull(F.length("text") - F.col(original_length_col))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece, with its token `ids`, to a position in a 1024-token sequence."""
    packed = packing.pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory `sf_dir`."""
    docs = load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, tokenize and pack a table of documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "target", help="a new folder for the Parquet table of sequences"
    )
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
