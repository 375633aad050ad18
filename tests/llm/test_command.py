"""Tests for the corpus query CLI."""

from pathlib import Path

from depthline import cli, llm
from depthline.llm.__main__ import COMMANDS, build_parser
from depthline.sources.store import Store


def test_query_accepts_options_and_writes_result(spark, sample_dir, tmp_path):
    args = [
        "embedding_neighbours",
        sample_dir,
        "--count",
        "2",
        "--target",
        str(tmp_path),
    ]
    assert cli.run(spark, build_parser().parse_args(args)) == 0
    assert {
        row.rank
        for row in Store(spark, tmp_path).read("embedding_neighbours").collect()
    } == {1, 2}


def test_readme_lists_every_query():
    readme = Path(llm.__file__).with_name("README.md").read_text("utf-8")
    assert [query for query in COMMANDS if f"`{query.__name__}`" not in readme] == []
