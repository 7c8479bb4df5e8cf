"""Transform raw records into articles that are ready to load."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.functions import parsing
from newsweir.functions.building import built_once
from newsweir.functions.casts import safe_timestamp
from newsweir.functions.periods import timestamp_ntz_literal
from newsweir.functions.records import is_valid_record
from newsweir.operators.copies import deduplicate_records
from newsweir.operators.keys import anti_join_keys
from newsweir.operators.sizes import Size

# The batch label that historical loads have always used.
HISTORICAL = "historico"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class LoadMetadata:
    """Audit column values for one run. ``{batch}`` in the label is replaced with the batch start date."""

    label: str = HISTORICAL
    loaded_at: datetime = field(default_factory=_utc_now)

    def batch_id(self) -> Column:
        """Build the ``extraction_batch_id`` column. Requires ``batch_start`` if the label contains ``{batch}``."""
        if "{batch}" not in self.label:
            return F.lit(self.label)
        batch_date = F.replace(F.col("batch_start").cast("string"), F.lit("-"))
        return F.replace(F.lit(self.label), F.lit("{batch}"), batch_date)

    def wrote(self) -> Column:
        """Return a predicate matching the stored articles written by this run."""
        return F.col("loaded_at") == timestamp_ntz_literal(self.loaded_at)


@built_once
def _parsed_columns() -> tuple[Column, ...]:
    return (
        F.col("gkgrecordid").alias("gkg_record_id"),
        safe_timestamp(F.col("date")).alias("published_at"),
        F.col("sourcecollectionidentifier").alias("media_type"),
        F.col("sourcecommonname").alias("media_outlet"),
        F.col("documentidentifier").alias("url"),
        F.lit(None).cast("string").alias("title"),
        parsing.average_tone(F.col("v2tone")).alias("tone_avg"),
        F.col("v2tone").alias("tone_raw"),
        parsing.name_list(F.col("v2themes")).alias("theme_codes"),
        parsing.name_list(F.col("v2organizations")).alias("organization_names"),
        parsing.name_list(F.col("v2persons")).alias("person_names"),
        parsing.location_mentions(F.col("v2locations")).alias("location_mentions"),
        parsing.amount_mentions(F.col("amounts")).alias("mentioned_amounts"),
        parsing.null_if_empty(F.col("quotations")).alias("mentioned_quotes"),
        parsing.name_mentions(F.col("allnames")).alias("additional_names"),
    )


def parse_articles(
    raw_df: DataFrame, metadata: LoadMetadata, *passthrough_cols: str
) -> DataFrame:
    """Parse raw rows into the 17 typed article columns plus ``passthrough_cols``, in one projection with no shuffle."""
    audit = timestamp_ntz_literal(metadata.loaded_at).alias(
        "loaded_at"
    ), metadata.batch_id().alias("extraction_batch_id")
    return raw_df.select(*_parsed_columns(), *audit, *passthrough_cols)


def select_new_records(
    raw_df: DataFrame, stored_df: DataFrame, ids_size: Size, earliest: str | None = None
) -> DataFrame:
    """Return the best valid record for each id in ``raw_df`` that is not already in ``stored_df``.

    Stored articles take precedence even over better incoming records. ``ids_size`` is the measured size of the id
    column of ``raw_df``. See :func:`deduplicate_records` for ``earliest``.
    """
    valid_df = raw_df.filter(is_valid_record())
    deduplicated_df = deduplicate_records(valid_df, earliest=earliest).drop("n_copies")
    existing_df = stored_df.withColumnRenamed("gkg_record_id", "gkgrecordid")
    return anti_join_keys(
        deduplicated_df, existing_df, valid_df.select("gkgrecordid"), ids_size
    )
