"""Run one corpus query over a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hireloom.llm.queries import QUERIES
from hireloom.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="hireloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
