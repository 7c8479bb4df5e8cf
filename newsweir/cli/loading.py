"""CLI commands for loading and maintaining an article store."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from newsweir.cli.options import (
    DAY,
    AddParser,
    add_command,
    open_store,
    store_option,
    today_option,
)
from newsweir.functions.periods import FIRST_MONTH, Grain
from newsweir.functions.relevance import HOME, Relevance
from newsweir.plans.loads import jobs, rescoping
from newsweir.plans.loads.batches import ROWS_PER_PASS
from newsweir.plans.loads.inserting import BadRowPolicy, BatchOutcome
from newsweir.plans.loads.monitoring import verify_loads
from newsweir.plans.loads.repair import repair_themeless
from newsweir.session import get_session
from newsweir.sources import schemas
from newsweir.sources.archive import FeedArchive
from newsweir.sources.feed import connect_feed, read_feed
from newsweir.sources.snapshot import Snapshot
from newsweir.streaming.feed import start_ingest
from newsweir.streaming.runtime import read_parquet_stream


def add_commands(add_parser: AddParser) -> None:
    """Register this module's subcommands and their options."""
    feed_load_options = (store_option, _feed_options, _connector_options)

    parser = add_command(add_parser, setup, store_option)
    parser.add_argument("--snapshot", help="folder of existing tables to move in")

    parser = add_command(
        add_parser,
        backfill,
        *feed_load_options,
        today_option,
        _quarantine_option,
        _pass_option,
    )
    parser.add_argument(
        "--first-month", **DAY, default=FIRST_MONTH, help="where history begins"
    )
    parser.add_argument(
        "--closed-months-only",
        action="store_true",
        help="leave the running month to the daily update",
    )
    parser.add_argument(
        "--months-per-pass", type=int, help="record progress after this many months"
    )

    add_command(
        add_parser,
        daily,
        *feed_load_options,
        today_option,
        _quarantine_option,
        _pass_option,
    )
    add_command(add_parser, catch_up, *feed_load_options, today_option, _pass_option)
    add_command(add_parser, rebuild, *feed_load_options)

    parser = add_command(add_parser, load_range, *feed_load_options)
    parser.add_argument("--start", **DAY, required=True, help="first day")
    parser.add_argument("--end", **DAY, required=True, help="day after the last")
    parser.add_argument(
        "--inclusive-end", action="store_true", help="take the end day too"
    )

    parser = add_command(add_parser, stream, store_option, _feed_options)
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '15 minutes'",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="work a backlog off in batches of about this size",
    )

    parser = add_command(add_parser, archive, _connector_options)
    parser.add_argument("--feed", required=True, help="the delivered rows")
    parser.add_argument(
        "--to",
        required=True,
        help="folder of the archive, which the loads take as their --feed",
    )
    parser.add_argument(
        "--delivery", type=int, required=True, help="number of this delivery"
    )

    parser = add_command(add_parser, rescope, *feed_load_options)
    parser.add_argument(
        "--old-outlet-mark",
        default=HOME.outlet_mark,
        help="the mark that the store was loaded with",
    )
    parser.add_argument(
        "--old-strict-outlets",
        action="store_true",
        help="the old mark had to be a whole label",
    )

    add_command(add_parser, load_staged, store_option)
    add_command(add_parser, repair, *feed_load_options)
    add_command(add_parser, compact, store_option)
    add_command(add_parser, verify, store_option, today_option)


def setup(given: Namespace) -> None:
    """Create the store's tables, optionally seeding them from a snapshot."""
    store = open_store(given)
    seed_tables = (
        Snapshot(store.spark, given.snapshot).store_tables() if given.snapshot else {}
    )
    for name in jobs.initialize_store(store, seed_tables):
        print(f"{name} has rows already and is left as it is")


def backfill(given: Namespace) -> bool:
    """Backfill all months that have not been loaded successfully."""
    outcomes = jobs.backfill(
        open_store(given),
        _read_feed(given),
        given.today,
        first_month=given.first_month,
        closed_months_only=given.closed_months_only,
        rows_per_pass=given.rows_per_pass,
        months_per_pass=given.months_per_pass,
        bad_rows=given.bad_rows,
        relevance=_build_relevance(given),
    )
    return _print_outcomes(outcomes)


def daily(given: Namespace) -> bool:
    """Incrementally load the days after the latest stored article, through yesterday."""
    options = {
        "rows_per_pass": given.rows_per_pass,
        "bad_rows": given.bad_rows,
        "relevance": _build_relevance(given),
    }
    return _print_outcomes(
        jobs.update_daily(open_store(given), _read_feed(given), given.today, **options)
    )


def catch_up(given: Namespace) -> bool:
    """Load every day that failed or was missed."""
    options = {
        "rows_per_pass": given.rows_per_pass,
        "relevance": _build_relevance(given),
    }
    return _print_outcomes(
        jobs.catch_up(open_store(given), _read_feed(given), given.today, **options)
    )


def rebuild(given: Namespace) -> bool:
    """Run a full load of the feed into a new store."""
    return _print_outcomes(
        jobs.rebuild_store(
            open_store(given), _read_feed(given), relevance=_build_relevance(given)
        )
    )


def load_range(given: Namespace) -> bool:
    """Load a date range as a single batch."""
    options = {
        "relevance": _build_relevance(given),
        "inclusive_end": given.inclusive_end,
    }
    return _print_outcomes(
        [
            jobs.load_days(
                open_store(given), _read_feed(given), given.start, given.end, **options
            )
        ]
    )


def stream(given: Namespace) -> None:
    """Stream the feed's Parquet files into the store as they arrive."""
    feed = read_parquet_stream(
        get_session(), given.feed, schemas.FEED, given.batch_bytes
    )
    start_ingest(
        feed, given.checkpoint, given.store, _build_relevance(given), given.every
    ).awaitTermination()


def load_staged(given: Namespace) -> bool:
    """Transform and insert the staged batch."""
    return _print_outcomes([jobs.load_staged(open_store(given))])


def repair(given: Namespace) -> None:
    """Replace stored articles that lack themes with feed versions that have them."""
    print(
        f"{repair_themeless(open_store(given), _read_feed(given), relevance=_build_relevance(given))} articles repaired"
    )


def archive(given: Namespace) -> None:
    """Archive a feed delivery partitioned by day, overwriting existing data for those days."""
    FeedArchive(get_session(), given.to).deliver(_read_feed(given), given.delivery)


def rescope(given: Namespace) -> None:
    """Apply a revised local-outlet filter: withdraw articles that no longer match and load newly matching ones."""
    old_relevance = Relevance(
        given.country, given.old_outlet_mark, given.old_strict_outlets
    )
    n_withdrawn, n_added = rescoping.rescope(
        open_store(given), _read_feed(given), old_relevance, _build_relevance(given)
    )
    print(f"{n_withdrawn} articles withdrawn, {n_added} added")


def compact(given: Namespace) -> None:
    """Compact the small files left by repeated loads, and list superseded table versions that can be deleted."""
    store = open_store(given)
    jobs.compact(store)
    for table in store.tables.values():
        for folder in table.superseded_folders():
            print(f"superseded: {folder}")


def verify(given: Namespace) -> bool:
    """Show the months that failed, have failed days or have no articles."""
    store = open_store(given)
    control_dfs = [store.control[grain].read() for grain in (Grain.MONTH, Grain.DAY)]
    months = sorted(
        verify_loads(store.articles.read(), *control_dfs, given.today).collect()
    )
    flagged_months = [month for month in months if month.needs_attention]
    for month in flagged_months:
        print(
            f"{month.month_start} {month.status}: {month.error_days} failed days, {month.n_articles} articles"
        )
    if months:
        print(
            f"{months[0].total_articles} articles, the latest of {months[0].last_published_day}"
        )
    return bool(flagged_months)


def _feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        required=True,
        help="the raw feed, best as Parquet in one folder per ingest_date",
    )
    parser.add_argument(
        "--country", default=HOME.country_code, help="location code of the country"
    )
    parser.add_argument(
        "--outlet-mark",
        default=HOME.outlet_mark,
        help="text that marks the country's outlets",
    )
    parser.add_argument(
        "--strict-outlets",
        action="store_true",
        help="the mark must be a whole label of the host",
    )


def _connector_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "reading the feed through another Spark data source"
    )
    group.add_argument("--feed-format", help="name of the data source")
    group.add_argument(
        "--feed-option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    group.add_argument(
        "--ingest-column",
        default="ingest_date",
        help="column with the day that a row was filed under",
    )


def _pass_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows-per-pass",
        type=int,
        default=ROWS_PER_PASS,
        help="record progress after this many rows",
    )


def _quarantine_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine",
        dest="bad_rows",
        action="store_const",
        const=BadRowPolicy.QUARANTINE,
        default=BadRowPolicy.FAIL_BATCH,
        help="set bad rows aside instead of failing their batch",
    )


def _read_feed(given: Namespace) -> DataFrame:
    if not given.feed_format:
        return read_feed(get_session(), given.feed)
    return connect_feed(
        get_session(),
        given.feed,
        given.feed_format,
        given.ingest_column,
        **dict(given.feed_option),
    )


def _build_relevance(given: Namespace) -> Relevance:
    return Relevance(given.country, given.outlet_mark, given.strict_outlets)


def _print_outcomes(outcomes: Sequence[BatchOutcome]) -> bool:
    """Print a summary line per batch and return whether any batch failed."""
    for batch in outcomes:
        counts = f"{batch.rows_loaded} extracted, {batch.rows_rejected} rejected, {batch.rows_inserted} inserted"
        print(f"{batch.batch_start} {batch.status}: {batch.failure or counts}")
    if not outcomes:
        print("Nothing to load.")
    return any(batch.failure for batch in outcomes)
