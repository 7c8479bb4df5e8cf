"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq

from newsweir.cli import EXIT_NEEDS_ATTENTION, EXIT_OK, EXIT_REFUSED, main
from newsweir.sources.feed import write_feed_by_day
from tests.building import (
    article,
    make_articles_df,
    make_feed_df,
    make_feed_row,
    write_snapshot,
)


def test_setup_load_verify_and_query_workflow(spark, tmp_path, capsys):
    rows = [
        make_feed_row("a", "2020-01-31", v2themes="ORE,1"),
        make_feed_row("b", "2020-02-01"),
        make_feed_row(None, "2020-02-01"),
    ]
    write_snapshot(
        tmp_path, news_feed=rows, category_rules=[("mining", "theme", "ORE")]
    )
    store_args = ["--store", f"{tmp_path}/store"]
    load_args = [
        *store_args,
        "--feed",
        f"{tmp_path}/news_feed.parquet",
        "--today",
        "2020-02-02",
    ]

    assert main(["setup", *store_args]) == EXIT_OK
    assert main(["daily", *load_args]) == EXIT_REFUSED
    assert (
        main(
            [
                "backfill",
                *load_args,
                "--first-month",
                "2020-01-01",
                "--closed-months-only",
            ]
        )
        == EXIT_OK
    )
    assert main(["daily", *load_args]) == EXIT_NEEDS_ATTENTION
    assert "2020-02-01 error: null_id" in capsys.readouterr().out
    assert (
        main(["verify", *store_args, "--today", "2020-02-02"]) == EXIT_NEEDS_ATTENTION
    )
    assert "2020-02-01 missing: 1 failed days" in capsys.readouterr().out
    assert main(["catch-up", *load_args]) == EXIT_OK
    assert (
        "2020-02-01 done: 2 extracted, 1 rejected, 1 inserted"
        in capsys.readouterr().out
    )

    output_cases = {
        "sql": (
            [
                "sql",
                "SELECT * FROM articles WHERE array_contains(theme_codes, 'ORE')",
                *store_args,
                "--output",
            ],
            1,
        ),
        "report": (
            ["report", "theme_frequency", "--data", store_args[1], "--output"],
            1,
        ),
        "export": (["export", *store_args, "--to"], 2),
        "views": (
            [
                "views",
                *store_args,
                "--rules",
                f"{tmp_path}/category_rules.parquet",
                "--to",
            ],
            1,
        ),
    }
    for name, (command, n_rows) in output_cases.items():
        assert main([*command, f"{tmp_path}/{name}"]) == EXIT_OK
        assert pq.read_table(tmp_path / name).num_rows == n_rows
    assert (
        main(
            [
                "sql",
                "SELECT category FROM thematic_views",
                *store_args,
                "--views",
                f"{tmp_path}/views",
            ]
        )
        == EXIT_OK
    )
    assert "mining" in capsys.readouterr().out


def test_load_range_repair_and_compact_with_csv_feed(spark, tmp_path, store, capsys):
    feed_df = make_feed_df(
        spark,
        make_feed_row("a", "2020-01-01"),
        make_feed_row("a", "2020-01-02", v2themes="ORE,1"),
    )
    feed_df.write.csv(f"{tmp_path}/feed", header=True, sep="\t")
    load_args = [
        "--store",
        store.root,
        "--feed",
        f"{tmp_path}/feed",
        "--feed-format",
        "csv",
    ]
    load_args += ["--feed-option", "header", "true", "--feed-option", "sep", "\t"]
    steps = {
        "1 extracted, 0 rejected, 1 inserted": [
            "load-range",
            *load_args,
            "--start",
            "2020-01-01",
            "--end",
            "2020-01-02",
        ],
        "1 extracted, 0 rejected, 0 inserted": ["load-staged", "--store", store.root],
        "1 articles repaired": ["repair", *load_args],
        f"superseded: {store.root}/articles/2": ["compact", "--store", store.root],
    }
    for expected_output, command in steps.items():
        assert main(command) == EXIT_OK
        assert expected_output in capsys.readouterr().out
    assert [row.theme_codes for row in store.articles.read().collect()] == [["ORE"]]


def test_load_and_rescope_archived_feed(spark, tmp_path, store, capsys):
    hosts = {"accident": "diario.club.example", "missed": "diario.CL.example"}
    write_snapshot(
        tmp_path,
        news_feed=[
            make_feed_row(key, sourcecommonname=host) for key, host in hosts.items()
        ],
    )
    load_args = ["--store", store.root, "--feed", f"{tmp_path}/archive"]
    assert (
        main(
            [
                "archive",
                "--feed",
                f"{tmp_path}/news_feed.parquet",
                "--to",
                load_args[3],
                "--delivery",
                "1",
            ]
        )
        == EXIT_OK
    )
    assert (
        main(["load-range", *load_args, "--start", "2020-01-01", "--end", "2020-02-01"])
        == EXIT_OK
    )
    assert main(["rescope", *load_args, "--strict-outlets"]) == EXIT_OK
    assert "1 articles withdrawn, 1 added" in capsys.readouterr().out


def test_streams_feed_partitioned_by_day(spark, tmp_path, store):
    command = [
        "stream",
        "--store",
        store.root,
        "--feed",
        f"{tmp_path}/feed",
        "--checkpoint",
        f"{tmp_path}/progress",
    ]
    for key, day in (("a", "2020-01-01"), ("b", "2020-01-02")):
        write_feed_by_day(
            make_feed_df(spark, make_feed_row(key, day), make_feed_row("both", day)),
            f"{tmp_path}/feed",
        )
        assert main(command) == EXIT_OK
    actual = (
        store.articles.read().select("gkg_record_id", "extraction_batch_id").collect()
    )
    assert sorted(actual) == [
        ("a", "stream-0"),
        ("b", "stream-1"),
        ("both", "stream-0"),
    ]


def test_search_requires_all_filters_to_match(spark, tmp_path, store):
    match_fields = {
        "theme_codes": ["A", "B"],
        "organization_names": ["Norte"],
        "person_names": ["Ana"],
        "media_outlet": "x",
    }
    match_fields |= {
        "location_mentions": [{"country_code": "QB"}],
        "mentioned_quotes": "no comment",
    }
    non_matching_rows = [
        article(name, **match_fields | {name: article("").get(name)})
        for name in match_fields
    ]
    non_matching_rows.append(article("undated", **match_fields, published_at=None))
    store.articles.replace(
        make_articles_df(spark, article("hit", **match_fields), *non_matching_rows)
    )
    filter_args = "--themes A B --organizations Sur Norte --persons Ana --country QB --outlet x --quote comment"
    command = [
        "search",
        "--store",
        store.root,
        *filter_args.split(),
        "--end",
        "2021-01-01",
    ]
    assert main([*command, "--output", f"{tmp_path}/found"]) == EXIT_OK
    assert pq.read_table(tmp_path / "found")["gkg_record_id"].to_pylist() == ["hit"]


def test_rerunning_setup_does_not_overwrite_rows(spark, tmp_path, store):
    for record_id in ("first", "second"):
        (tmp_path / record_id).mkdir()
        snapshot = write_snapshot(
            tmp_path / record_id, stored_articles=[article(record_id)]
        )
        assert main(["setup", "--store", store.root, "--snapshot", snapshot]) == EXIT_OK
    assert [row.gkg_record_id for row in store.articles.read().collect()] == ["first"]


def test_lists_reports_with_descriptions(capsys):
    assert main(["reports"]) == EXIT_OK
    assert (
        "coverage_gaps: The holes in the store's timeline." in capsys.readouterr().out
    )
