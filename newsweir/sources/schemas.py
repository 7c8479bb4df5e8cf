"""Explicit schemas for all tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
NUMBER = DecimalType(38, 18)
DAY = DateType()
TIME = TimestampNTZType()


def _build_struct(**field_types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in field_types.items()])


def _build_commented_struct(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


# String columns of a raw record, in source order.
RAW_COLUMNS = (
    "gkgrecordid",
    "date",
    "sourcecollectionidentifier",
    "sourcecommonname",
    "documentidentifier",
    "v2tone",
    "v2themes",
    "v2organizations",
    "v2persons",
    "v2locations",
    "amounts",
    "quotations",
    "allnames",
)
_RAW = dict.fromkeys(RAW_COLUMNS, TEXT)

STAGING = _build_struct(**_RAW)
FEED = _build_struct(**_RAW, ingest_date=DAY)
QUARANTINE = _build_struct(
    **_RAW, ingest_date=DAY, extraction_batch_id=TEXT, reason=TEXT
)

LOCATION = _build_struct(
    location_type=INT,
    name=TEXT,
    country_code=TEXT,
    adm1_code=TEXT,
    adm2_code=TEXT,
    lat=NUMBER,
    long=NUMBER,
    feature_id=TEXT,
    char_offset=INT,
)
AMOUNT = _build_struct(amount=NUMBER, object=TEXT, char_offset=INT)
NAME = _build_struct(name=TEXT, char_offset=INT)

ARTICLES = _build_commented_struct(
    ("gkg_record_id", TEXT, "Key: the id that the source gave the record."),
    ("published_at", TIME, "When the article was published, without time zone."),
    ("media_type", TEXT, "The source's code for the kind of medium."),
    ("media_outlet", TEXT, "Host name of the outlet."),
    ("url", TEXT, "Where the article was found; it may no longer answer."),
    ("title", TEXT, "Reserved: the feed carries no titles, so loads leave it null."),
    ("tone_avg", NUMBER, "Average tone from -100 to 100; null if unreadable."),
    ("tone_raw", TEXT, "The tone text as delivered, from which tone_avg was read."),
    ("theme_codes", TEXTS, "Distinct theme codes, in no set order; empty if none."),
    (
        "organization_names",
        TEXTS,
        "Distinct organization spellings as delivered; empty if none.",
    ),
    ("person_names", TEXTS, "Distinct person spellings as delivered; empty if none."),
    (
        "location_mentions",
        ArrayType(LOCATION),
        "Every mention of a place, repeats included; null if none.",
    ),
    (
        "mentioned_amounts",
        ArrayType(AMOUNT),
        "Every quantity with the thing counted; null if none.",
    ),
    ("mentioned_quotes", TEXT, "Quotations as delivered, unparsed; null if none."),
    (
        "additional_names",
        ArrayType(NAME),
        "Every proper name with its position; null if none.",
    ),
    ("loaded_at", TIME, "When the load that inserted the row began, in UTC."),
    ("extraction_batch_id", TEXT, "Label of the load that inserted the row."),
)

REVIEWS = _build_struct(review_id=LONG, gkg_record_id=TEXT, category=TEXT)
RULES = _build_struct(category=TEXT, kind=TEXT, value=TEXT)
ATTEMPTS = _build_struct(
    attempt_id=LONG,
    granularity=TEXT,
    batch_start=DAY,
    status=TEXT,
    rows_loaded=INT,
    processed_at=TIME,
)
OUTCOMES = _build_struct(
    batch_start=DAY,
    status=TEXT,
    rows_loaded=LONG,
    rows_rejected=LONG,
    rows_inserted=LONG,
    failure=TEXT,
)
HISTORY = StructType(
    [
        *_build_struct(processed_at=TIME, granularity=TEXT),
        *OUTCOMES,
        *_build_struct(batch_end=DAY),
    ]
)
SEARCHES = _build_struct(
    search_id=LONG,
    all_themes=TEXTS,
    any_organizations=TEXTS,
    any_persons=TEXTS,
    country_code=TEXT,
    media_outlet=TEXT,
    from_day=DAY,
    to_day=DAY,
)


def control(key: str, count_type: DataType = LONG) -> StructType:
    """Return a control table schema keyed by ``key``. Counts default to 64 bits, as a month can exceed 2B rows."""
    return _build_struct(
        **{key: DAY}, status=TEXT, rows_loaded=count_type, processed_at=TIME
    )
