"""Run a corpus operator on the tables in a data directory: python -m cabrank.llm QUERY DATA [--output DIR]."""

import argparse
from collections.abc import Sequence

from cabrank.cli.results import deliver
from cabrank.llm import queries
from cabrank.session import get_session

QUERIES = (
    queries.quality_selection,
    queries.near_duplicate_documents,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.packed_pieces,
    queries.page_texts,
    queries.license_findings,
    queries.near_duplicate_embeddings,
    queries.toxicity_scores,
    queries.document_languages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cabrank.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data", help="the folder of the corpus tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    deliver(options.query(get_session(options.master), options.data), options.output)


if __name__ == "__main__":
    main()
