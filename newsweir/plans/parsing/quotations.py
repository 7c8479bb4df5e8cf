"""Profile and parse the quotations field, which is stored raw because its format is undocumented.

It appears to be ``offset|length|verb|quote`` blocks joined by ``#``, with neither delimiter escaped inside a quote.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.logic import is_true
from newsweir.functions.parsing import blocks, null_if_empty
from newsweir.operators.mentions import is_first_occurrence, explode_sorted_entries
from newsweir.sources.snapshot import Snapshot

_NUMERIC_HEADER_PATTERN = r"^[0-9]+\|[0-9]+(?:\||\z)"
_HEADER_PATTERN = r"[0-9]+\|[0-9]+\|[^|#]*\|"


def profile_quotations(articles: DataFrame) -> DataFrame:
    """Split naively on every ``#`` and count the blocks that match the inferred format, grouped by field count."""

    def profile_block(block: Column) -> Column:
        fields = F.split(block, r"\|", 4)
        has_header = block.rlike(_NUMERIC_HEADER_PATTERN)
        return F.struct(
            (F.length(block) - F.length(F.replace(block, F.lit("|"))) + 1).alias(
                "n_fields"
            ),
            has_header.alias("numeric_head"),
            (
                has_header
                & (F.get(fields, 1).try_cast("long") == F.length(F.get(fields, 3)))
            ).alias("length_fits"),
        )

    with_quotes = articles.filter(F.isnotnull("mentioned_quotes"))
    entries = explode_sorted_entries(
        with_quotes, F.transform(blocks(F.col("mentioned_quotes"), "#"), profile_block)
    )
    return entries.groupBy("entry.n_fields").agg(
        F.count("*").alias("n_blocks"),
        F.count_if(is_first_occurrence("n_fields")).alias("n_articles"),
        F.count_if("entry.numeric_head").alias("n_numeric_head"),
        F.count_if("entry.length_fits").alias("n_length_fits"),
    )


def quotation_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the stored quotations match the inferred format."""
    return profile_quotations(Snapshot(spark, data_dir).articles())


def split_quotations(articles: DataFrame) -> DataFrame:
    """Return one row per quotation with its offset, stated length, verb and text.

    A ``#`` is a delimiter only when followed by an ``offset|length|verb|`` header, so ``#`` and ``|`` inside quotes
    are preserved. ``length_fits`` validates each split against the stated length. To avoid data loss, text without a
    header is returned unchanged as the quote, with null header fields.
    """
    quote_blocks = blocks(F.col("mentioned_quotes"), f"#(?={_HEADER_PATTERN})")
    rows = articles.select(
        "gkg_record_id", F.posexplode(quote_blocks).alias("position", "block")
    )
    rows = rows.withColumn(
        "fields",
        F.when(F.col("block").rlike(f"^{_HEADER_PATTERN}"), F.split("block", r"\|", 4)),
    )
    stated_length = F.get("fields", 1).try_cast("int")
    text = F.coalesce(F.get("fields", 3), "block")
    only_delimiters_remain = F.substr(text, F.try_add(stated_length, F.lit(1))).rlike(
        r"^#+\z"
    )
    quote = F.when(only_delimiters_remain, F.left(text, stated_length)).otherwise(text)
    parsed = rows.select(
        "gkg_record_id",
        (F.col("position") + 1).alias("quote_index"),
        F.get("fields", 0).try_cast("int").alias("char_offset"),
        stated_length.alias("stated_length"),
        null_if_empty(F.get("fields", 2)).alias("verb"),
        quote.alias("quote"),
    )
    return parsed.withColumn(
        "length_fits", is_true(F.length("quote") == F.col("stated_length"))
    )


def quotation_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored quotation into its fields."""
    return split_quotations(Snapshot(spark, data_dir).articles())
