"""Test that operators that assign row numbers return complete results when tasks fail and are retried."""

from pyspark import TaskContext

from depthline.llm import exact_dedup, packing, queries
from depthline.llm.token_files import read_token_files, write_token_files
from depthline.llm.tokens import tokenizer_path
from tests.llm.corpus import collect_row_counts, collect_rows, generate_text


def create_stable_and_flaky_dfs(spark):
    """Return two DataFrames of the same documents. In the second, each task fails once and reverses its rows on retry."""

    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise OSError("lost on purpose")
        yield from (batch[::-1] for batch in batches)

    docs_df = spark.createDataFrame(
        [(n, generate_text(n % 30, 20)) for n in range(80)], "doc_id long, text string"
    ).coalesce(2)
    return docs_df, docs_df.mapInArrow(fail_once, docs_df.schema)


def test_exact_dedup_tolerates_task_retries(spark):
    stable_counts, flaky_counts = (
        collect_row_counts(exact_dedup.mark_duplicates(docs_df))
        for docs_df in create_stable_and_flaky_dfs(spark)
    )
    assert flaky_counts == stable_counts


def test_packing_tolerates_task_retries(spark):
    stable_df, flaky_df = (
        packing.pack_pieces(queries.build_checksummed_pieces(docs_df), 1024)
        for docs_df in create_stable_and_flaky_dfs(spark)
    )
    for columns in (("doc_id", "ids"), ("sequence_id", "offset", "length")):
        assert collect_row_counts(flaky_df, *columns) == collect_row_counts(
            stable_df, *columns
        )


def test_write_token_files_tolerates_task_retries(spark, tmp_path):
    results = []
    for docs_df in create_stable_and_flaky_dfs(spark):
        output_dir = str(tmp_path / str(len(results)))
        write_token_files(
            docs_df, output_dir, tokenizer_path(queries.BYTE_TOKENIZER), queries.END_ID
        )
        results.append(sorted(collect_rows(read_token_files(spark, output_dir))))
    assert results[0] == results[1]
