"""Run a corpus query on a directory of tables. See `python -m snapmart.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from snapmart.llm import queries
from snapmart.session import get_session

QUERIES = (
    queries.document_licences,
    queries.quality_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.source_mixture,
    queries.packed_pieces,
    queries.formatted_conversations,
    queries.training_shard_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="snapmart.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        command.add_argument("tables", help="a folder with a <table>.parquet per table")
        command.add_argument("output", help="a new folder for the result, as Parquet")
        if query is queries.training_shard_index:
            command.add_argument(
                "--target", required=True, help="a new folder for the shards"
            )
        command.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query, tables_dir, output_dir = (
        options.pop(name) for name in ("query", "tables", "output")
    )
    query(get_session(), tables_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
