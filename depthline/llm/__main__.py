"""Command-line interface for the corpus queries: `python -m depthline.llm NAME DATA_DIR`."""

import argparse

from depthline import cli
from depthline.llm import queries

COMMANDS = (
    queries.document_languages,
    queries.document_quality,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.documents_without_boilerplate,
    queries.secret_findings,
    queries.bpe_round_trip,
    queries.token_file_index,
    queries.packed_pieces,
    queries.embedding_neighbours,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m depthline.llm", description="Prepare text for model training."
    )
    cli.add_commands(parser, {query.__name__: query for query in COMMANDS})
    return parser


if __name__ == "__main__":
    cli.main(parser=build_parser())
