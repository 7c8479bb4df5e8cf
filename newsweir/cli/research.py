"""CLI commands for querying an article store."""

import inspect
from argparse import ArgumentParser, Namespace
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.cli.options import (
    DAY,
    AddParser,
    add_command,
    open_store,
    store_option,
    today_option,
)
from newsweir.functions.periods import timestamp_ntz_literal
from newsweir.operators.categories import Categories, Demand
from newsweir.plans.categories.views import ThematicViews
from newsweir.plans.search import containment
from newsweir.reports import all_reports
from newsweir.session import get_session
from newsweir.sources import json_export, schemas


def add_commands(add_parser: AddParser) -> None:
    """Register this module's subcommands and their options."""
    parser = add_command(add_parser, search, store_option, _output_option)
    parser.add_argument(
        "--themes", nargs="+", default=[], help="all of these theme codes"
    )
    parser.add_argument("--organizations", nargs="+", help="any of these organizations")
    parser.add_argument("--persons", nargs="+", help="any of these persons")
    parser.add_argument("--country", help="a place in the country with this code")
    parser.add_argument("--outlet", help="published by this host")
    parser.add_argument("--quote", help="this phrase in the quotations")
    parser.add_argument("--start", **DAY, help="first day of publication")
    parser.add_argument("--end", **DAY, help="day after the last")

    parser = add_command(add_parser, sql, store_option, _output_option)
    parser.add_argument(
        "query", help="Spark SQL over articles and the store's other tables"
    )
    parser.add_argument(
        "--views", help="published thematic views, to query as the table thematic_views"
    )

    parser = add_command(add_parser, views, store_option)
    parser.add_argument(
        "--rules", required=True, help="Parquet table of category, kind and value"
    )
    parser.add_argument("--to", required=True, help="folder of the views")
    parser.add_argument(
        "--loaded-since",
        **DAY,
        help="only follow withdrawals, and what was loaded from this day on",
    )
    parser.add_argument(
        "--demand",
        nargs=3,
        action="append",
        default=[],
        metavar=("CATEGORY", "THEMES", "ORGANIZATIONS"),
        help="one way into a category: so many of its themes and organizations together; by default, any one rule",
    )

    parser = add_command(add_parser, export, store_option)
    parser.add_argument("--to", required=True, help="new folder to write")
    parser.add_argument("--format", choices=json_export.FORMATS, default="parquet")

    add_command(add_parser, reports)
    parser = add_command(add_parser, report, today_option, _output_option)
    parser.add_argument(
        "name",
        choices=list(all_reports()),
        metavar="name",
        help="one that 'reports' lists",
    )
    parser.add_argument(
        "--data",
        required=True,
        help="root folder of a store, or a folder of snapshot tables",
    )


def search(given: Namespace) -> None:
    """Find articles that match all the given filters."""
    matches = containment.find_by_themes(
        open_store(given).articles.read(given.start, given.end), all_of=given.themes
    )
    if given.organizations:
        matches = containment.find_by_names(matches, organizations=given.organizations)
    if given.persons:
        matches = containment.find_by_names(matches, persons=given.persons)
    if given.country:
        matches = containment.find_by_location(matches, country_code=given.country)
    if given.outlet:
        matches = containment.find_by_outlet(matches, given.outlet)
    if given.quote:
        matches = containment.find_in_quotes(matches, given.quote)
    _write_or_show(
        given,
        matches.select(
            *(schemas.ARTICLES.names if given.output else containment.RESULT_COLUMNS)
        ),
    )


def sql(given: Namespace) -> None:
    """Run a Spark SQL query on the store's tables."""
    store = open_store(given)
    store.open_to_sql()
    if given.views:
        ThematicViews(store.spark, given.views).read().createOrReplaceTempView(
            "thematic_views"
        )
    _write_or_show(given, store.spark.sql(given.query))


def views(given: Namespace) -> None:
    """Publish the thematic views, or refresh them incrementally for added, replaced and withdrawn articles."""
    store = open_store(given)
    definitions = defaultdict(list)
    for category, *counts in given.demand:
        definitions[category].append(Demand(*map(int, counts)))
    categories = Categories(
        store.spark.read.schema(schemas.RULES).parquet(given.rules), definitions
    )
    thematic_views = ThematicViews(store.spark, given.to)
    articles = store.articles.read()
    if given.loaded_since:
        changed_articles = articles.filter(
            F.col("loaded_at") >= timestamp_ntz_literal(given.loaded_since)
        )
        thematic_views.follow(changed_articles, categories, store.withdrawn.read())
    else:
        thematic_views.publish(articles, categories)


def export(given: Namespace) -> None:
    """Export the articles with nested columns serialized as JSON strings."""
    json_export.write_export(open_store(given).articles.read(), given.to, given.format)


def reports(given: Namespace) -> None:
    """List the available reports."""
    for name, report_fn in all_reports().items():
        print(f"{name}: {inspect.getdoc(report_fn).splitlines()[0]}")


def report(given: Namespace) -> None:
    """Run a report by name."""
    report_fn = all_reports()[given.name]
    date_kwargs = (
        {"today": given.today}
        if "today" in inspect.signature(report_fn).parameters
        else {}
    )
    _write_or_show(given, report_fn(get_session(), given.data, **date_kwargs))


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new Parquet folder for the whole result; else its first rows are shown",
    )


def _write_or_show(given: Namespace, result: DataFrame) -> None:
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=60)
