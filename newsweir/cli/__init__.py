"""Load a news-metadata feed into an article store, and query it."""

import argparse
import sys
from collections.abc import Sequence

from newsweir.cli import loading, research
from newsweir.scratch import tidy
from newsweir.sources.store import StoreError

EXIT_OK = 0
EXIT_NEEDS_ATTENTION = 1
EXIT_REFUSED = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code tells a scheduler whether a batch failed (1) or the job refused to run (2)."""
    parser = argparse.ArgumentParser(prog="newsweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    loading.add_commands(subparsers.add_parser)
    research.add_commands(subparsers.add_parser)
    args = parser.parse_args(argv)
    try:
        with tidy():
            return EXIT_NEEDS_ATTENTION if args.run(args) else EXIT_OK
    except StoreError as error:
        print(error, file=sys.stderr)
        return EXIT_REFUSED
