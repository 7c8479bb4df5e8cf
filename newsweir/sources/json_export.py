"""Export articles with nested columns serialized as JSON strings, for tools that cannot read Spark's complex types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsweir.sources import schemas

QUOTES_COLUMN = "mentioned_quotes"
JSON_COLUMNS = (
    "location_mentions",
    "mentioned_amounts",
    "additional_names",
    QUOTES_COLUMN,
)
FORMATS = ("parquet", "json")

EXPORT_SCHEMA = StructType(
    [
        (
            StructField(field.name, schemas.TEXT, metadata=field.metadata)
            if field.name in JSON_COLUMNS
            else field
        )
        for field in schemas.ARTICLES
    ]
)

# The JSON writer would otherwise truncate timestamps to milliseconds.
_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def encode_json_column(column: str) -> Column:
    """Serialize one of the ``JSON_COLUMNS`` to a JSON string. Null fields are included; a null value stays null."""
    if column != QUOTES_COLUMN:
        return F.to_json(column, {"ignoreNullFields": "false"})
    return F.to_json(F.col(column).cast("variant"))


def decode_json_column(column: str) -> Column:
    """Deserialize a column produced by :func:`encode_json_column` back to its stored type."""
    if column != QUOTES_COLUMN:
        return F.from_json(column, schemas.ARTICLES[column].dataType)
    return F.get(
        F.from_json(F.concat(F.lit("["), column, F.lit("]")), schemas.TEXTS), 0
    )


def write_export(articles: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write all article columns to a new directory as Parquet or JSON Lines."""
    df = articles.select(schemas.ARTICLES.names).withColumns(
        {name: encode_json_column(name) for name in JSON_COLUMNS}
    )
    df.write.save(path, file_format, **_OPTIONS)


def read_export(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an export without deserializing its JSON columns."""
    return spark.read.load(path, file_format, EXPORT_SCHEMA, **_OPTIONS)


def restore_articles(export_df: DataFrame) -> DataFrame:
    """Restore typed articles by deserializing the JSON columns of, for example, an export or a database dump."""
    return export_df.withColumns(
        {name: decode_json_column(name) for name in JSON_COLUMNS}
    )
