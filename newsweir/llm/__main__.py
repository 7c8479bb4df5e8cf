"""Run one operator on a corpus directory and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from newsweir.llm.queries import QUERIES
from newsweir.scratch import tidy
from newsweir.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line and clean up its temporary tables."""
    parser = ArgumentParser(prog="python -m newsweir.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument("--output", required=True, help="new folder to write")
    args = parser.parse_args(argv)
    with tidy():
        QUERIES[args.query](get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
