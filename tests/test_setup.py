"""Tests for the shared checkpoint directory and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from depthline import cli
from depthline.plans import book_sql, feed_sql, topic_sql
from depthline.session import get_shared_folder
from depthline.sources.store import Store
from depthline.sources.tables import load, table_path
from tests.support import assert_results_equal, run_sql, write_table


def make_mock_cluster_session(conf):
    return SimpleNamespace(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf=conf
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_cluster_session({}))


def test_configured_checkpoint_dir_is_used():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_docs_list_every_job_and_query():
    root = Path(__file__).parents[1]
    docs = (root / "README.md").read_text("utf-8") + (
        root / "docs/queries.md"
    ).read_text("utf-8")
    assert [
        name
        for name in (*cli.STREAMS, *cli.JOBS, *cli.QUERIES)
        if f"`{name}`" not in docs
    ] == []


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_query_accepts_options_and_publishes_result(spark, odd_dir, tmp_path):
    run(
        spark,
        "query",
        "dashboard_depth_chart",
        odd_dir,
        "--bps",
        1000,
        "--target",
        tmp_path,
    )
    published_df = Store(spark, tmp_path).read("dashboard_depth_chart")
    assert_results_equal(
        published_df.drop("cumulative_size"), run_sql(book_sql.WIDEST_BAND, odd_dir)
    )


def test_stream_processes_backlog_and_show_prints_table(
    spark, odd_dir, tmp_path, capsys
):
    run(spark, "stream", "nbbo", table_path(odd_dir, "level_topic"), tmp_path)
    run(spark, "show", tmp_path, "nbbo")
    assert "TIN-USD" in capsys.readouterr().out
    assert_results_equal(
        Store(spark, tmp_path).read("nbbo"), run_sql(topic_sql.NBBO, odd_dir)
    )


def test_check_failures_are_queryable_with_sql(spark, odd_dir, tmp_path, capsys):
    run(
        spark,
        "query",
        "check_unique_message_keys",
        odd_dir,
        "--target",
        tmp_path,
        "--show",
        0,
    )
    run(spark, "sql", tmp_path, "SELECT upper(message_key) FROM test_unique")
    assert "SHARED" in capsys.readouterr().out


def test_stream_accepts_json_lines_input(spark, odd_dir, tmp_path):
    load(spark, odd_dir, "feed_messages").write.json(str(tmp_path / "capture.jsonl"))
    run(spark, "stream", "feed-quotes", tmp_path / "capture.jsonl", tmp_path / "live")
    assert_results_equal(
        Store(spark, tmp_path / "live").read("nbbo"), run_sql(feed_sql.NBBO, odd_dir)
    )


def test_job_prints_report(spark, odd_dir, tmp_path, capsys):
    run(spark, "job", "backfill", table_path(odd_dir, "feed_messages"), tmp_path)
    assert "removal_rows" in capsys.readouterr().out


def test_failed_data_test_exits_nonzero_after_writing_in_gate_or_strict_mode(
    spark, odd_dir, tmp_path
):
    invalid_source = table_path(odd_dir, "level_topic")
    empty_source = write_table(tmp_path, "level_topic", [])
    assert run(spark, "job", "gate", invalid_source, tmp_path / "models") == 1
    assert_results_equal(
        Store(spark, tmp_path / "models").read("models/nbbo"),
        run_sql(topic_sql.NBBO, odd_dir),
    )
    assert run(spark, "job", "gate", empty_source, tmp_path / "models") == 0
    assert (
        run(spark, "job", "build", invalid_source, tmp_path / "models", "--strict") == 1
    )
    assert [
        run(spark, "query", "check_unique_message_keys", odd_dir, *flags)
        for flags in ([], ["--strict"])
    ] == [0, 1]
