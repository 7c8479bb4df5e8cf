"""Options and helpers shared by the CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from newsweir.session import get_session
from newsweir.sources.store import ArticleStore

AddParser = Callable[..., ArgumentParser]
# A command returns True if something needs an operator's attention.
Command = Callable[[Namespace], bool | None]

DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def add_command(
    add_parser: AddParser,
    handler: Command,
    *shared_options: Callable[[ArgumentParser], None]
) -> ArgumentParser:
    """Register ``handler`` as a subcommand with ``shared_options``, using its name and its docstring as help text."""
    parser = add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    for add_options in shared_options:
        add_options(parser)
    return parser


def store_option(parser: ArgumentParser) -> None:
    """Add the ``--store`` option used by :func:`open_store`."""
    parser.add_argument("--store", required=True, help="root folder of the store")


def today_option(parser: ArgumentParser) -> None:
    """Add the ``--today`` option, which overrides the run date so past runs can be reproduced."""
    parser.add_argument(
        "--today", **DAY, default=date.today(), help="the day taken as today"
    )


def open_store(args: Namespace) -> ArticleStore:
    """Open the article store specified by ``--store``."""
    return ArticleStore(get_session(), args.store)
