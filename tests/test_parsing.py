"""Tests for parsing raw text into typed values. The malformed inputs are synthetic."""

import random
import re
from datetime import datetime
from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Decimal, localcontext
from functools import partial

import pytest
from pyspark.sql import functions as F

from newsweir.functions import parsing
from newsweir.functions.casts import (
    register_sql_casts,
    safe_decimal,
    safe_int,
    safe_timestamp,
)
from newsweir.functions.lists import string_array
from newsweir.plans.parsing.quotations import quotation_fields, split_quotations
from tests.building import article, make_articles_df, make_df, read_rows


def apply_parser(spark, parser, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", parser(F.col("text"))).collect())


def assert_parses_to(spark, parser, expected, expected_nulls=()):
    expected = expected | dict.fromkeys(expected_nulls)
    assert apply_parser(spark, parser, expected) == expected


@pytest.fixture(params=["columns", "sql"])
def casts(request, spark):
    if request.param == "columns":
        return {"int": safe_int, "decimal": safe_decimal}
    register_sql_casts(spark)
    return {
        "int": partial(F.call_function, "safe_int"),
        "decimal": partial(F.call_function, "safe_numeric"),
    }


def test_parses_integers(spark, casts):
    numbers = {"5": 5, " -5 ": -5, "+007": 7, "2147483647": 2147483647}
    assert_parses_to(
        spark,
        casts["int"],
        numbers,
        ["", "GG", "5.0", "1e3", "2147483648", "5\n", "\t5", "٥", None],
    )


def test_parses_decimals(spark, casts):
    numbers = {
        "-1.94805194805195": "-1.94805194805195",
        " .5 ": "0.5",
        "1.": "1",
        "+1E2": "100",
        "9" * 20: "9" * 20,
    }
    numbers |= {"0e99": "0", "1e-999999999": "0", "0.0000000000000000015": "2e-18"}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1.5f",
        "4.500.000",
        "1e20",
        "1e99999999999",
        "1\n",
        "٥",
        None,
    ]
    assert_parses_to(
        spark,
        casts["decimal"],
        {text: Decimal(value) for text, value in numbers.items()},
        invalid,
    )


def test_parses_timestamps(spark):
    dst_gap_times = {"20171015003000": datetime(2017, 10, 15, 0, 30)}
    times = {
        "20150219001500": datetime(2015, 2, 19, 0, 15),
        "00010102000000": datetime(1, 1, 2),
    }
    times |= {
        "20200229235959": datetime(2020, 2, 29, 23, 59, 59),
        "15821010000000": datetime(1582, 10, 10),
    }
    invalid = [
        "",
        "garbage",
        "20150219",
        "20190229000000",
        "20200101240000",
        "20200101235960",
        "00000101000000",
    ]
    assert_parses_to(
        spark,
        safe_timestamp,
        times | dst_gap_times,
        [*invalid, "20150219001500\n", None],
    )


def test_parses_average_tone_from_first_field(spark):
    assert_parses_to(
        spark,
        parsing.average_tone,
        {"-1.5,2.5": Decimal("-1.5"), "3": Decimal(3)},
        ["", "bad,1", ",1", None],
    )


def test_parses_name_lists(spark):
    expected = {
        "ECON_MINING,10;ECON_MINING,55;ENV_X,9;": ["ECON_MINING", "ENV_X"],
        "norte,3;NORTE,8; norte,9": ["norte", "NORTE", " norte"],
        ",12": [""],
        "A,1,2": ["A,1"],
        "X,12\n": ["X,12\n"],
        "X,-1;Y": ["X,-1", "Y"],
    }
    assert_parses_to(spark, parsing.name_list, expected | {None: [], "": [], ";": []})


def test_parses_location_mentions(spark):
    mentions = {
        "1#Land#CI#CI##-30#-71#CI#10": [
            (1, "Land", "CI", "CI", None, -30, -71, "CI", 10)
        ],
        "3#One too many#QE#QE##17#.25#6#QE#88": [
            (3, "One too many", "QE", "QE", None, 17, Decimal("0.25"), "6", None)
        ],
        ";1#X;;1#X": [(1, "X", "", None, None, None, None, "", None)] * 2,
    }
    assert_parses_to(spark, parsing.location_mentions, mentions, [None, "", ";"])


def test_parses_amount_mentions(spark):
    mentions = {
        "1000,tons of copper, fine,55": [(1000, "tons of copper, fine", 55)],
        "-5,bad,1;5,x,1\n;5,1": [(None, None, None)] * 3,
        "1.2.3,x,9": [(None, "x", 9)],
        "5,,2147483648;5,a\nb,1": [(5, "", None), (5, "a\nb", 1)],
    }
    assert_parses_to(spark, parsing.amount_mentions, mentions, [None, "", ";"])


def test_parses_name_mentions(spark):
    mentions = {
        "Norte, S.A.,4;nooffset;,7;x, 7": [
            ("Norte, S.A.", 4),
            (None, None),
            ("", 7),
            (None, None),
        ]
    }
    assert_parses_to(spark, parsing.name_mentions, mentions, [None, "", ";"])


def test_list_parsing_matches_python_split_on_random_input(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("a,,;;12.\n ", k=rng.randint(0, 14))) for _ in range(3000)
    }
    expected = {
        text: [re.sub(r",[0-9]+\Z", "", token) for token in text.split(";") if token]
        for text in texts
    }
    assert apply_parser(spark, parsing.list_values, texts) == expected
    for parser in (
        parsing.location_mentions,
        parsing.amount_mentions,
        parsing.name_mentions,
    ):
        assert all(
            len(actual or []) == len(expected[text])
            for text, actual in apply_parser(spark, parser, texts).items()
        )


def reference_parse_decimal(text):
    with localcontext(prec=60, Emax=MAX_EMAX, Emin=MIN_EMIN, traps=[]):
        number = Decimal(text.strip(" ")).quantize(Decimal("1e-18"), ROUND_HALF_UP)
        return number if abs(number) < 10**20 else None


def reference_parse_int(text):
    try:
        return int(text) if -(2**31) <= int(text) < 2**31 else None
    except ValueError:
        return None


def test_numeric_casts_match_python_conversion_on_random_input(spark):
    rng = random.Random(5)
    tokens = [*"0019..eE+- ", "2147483648", "0" * 19, "9" * 10]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)}
    # Python's Decimal cannot represent an exponent of more than 18 digits.
    texts = {text for text in texts if not re.search("[eE][+-]?0*[1-9][0-9]{17}", text)}
    assert apply_parser(spark, safe_decimal, texts) == {
        text: reference_parse_decimal(text) for text in texts
    }
    assert apply_parser(spark, safe_int, texts) == {
        text: reference_parse_int(text) for text in texts
    }


def test_very_long_value_is_parsed_without_truncation(spark):
    value = "x,1" * 200_000
    assert apply_parser(spark, parsing.name_list, [f"{value},5"]) == {
        f"{value},5": [value]
    }


def test_string_literals_need_no_escaping(spark):
    texts = ["it's", "back\\slash", '"', "${x}", "ñ𝟚", "", None]
    assert spark.range(1).select(string_array(texts), string_array([])).first() == (
        texts,
        [],
    )


def test_quotes_preserve_embedded_delimiters(spark):
    text = "intro#5|8|said|lot #4|b#20|3||yes#30|9||cut##"
    rows = split_quotations(
        make_articles_df(spark, article("a", mentioned_quotes=text), article("b"))
    ).collect()
    assert [row[1:] for row in rows] == [
        (1, None, None, None, "intro", False),
        (2, 5, 8, "said", "lot #4|b", True),
        (3, 20, 3, None, "yes", True),
        (4, 30, 9, None, "cut##", False),
    ]


def test_quotation_fields_round_trip_to_raw_text(spark, sample_dir):
    blocks_by_id = {}
    for row in sorted(quotation_fields(spark, sample_dir).collect()):
        header = (
            ""
            if row.stated_length is None
            else f"{row.char_offset}|{row.stated_length}|{row.verb or ''}|"
        )
        blocks_by_id.setdefault(row.gkg_record_id, []).append(header + row.quote)
    raw_quotes = {
        row["gkg_record_id"]: row["mentioned_quotes"]
        for row in read_rows(sample_dir, "stored_articles")
    }
    reconstructed = {
        key: "#".join(blocks).strip("#") for key, blocks in blocks_by_id.items()
    }
    assert reconstructed == {
        key: text.strip("#") for key, text in raw_quotes.items() if text
    }
