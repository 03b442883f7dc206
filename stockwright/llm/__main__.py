"""Run a corpus query on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stockwright.llm import queries
from stockwright.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.nearest_vectors,
    queries.source_mix,
    queries.packed_pieces,
    queries.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog=f"python -m {__package__}", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
