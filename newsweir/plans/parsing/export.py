"""JSON export of the store for downstream research tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.scratch import new_folder
from newsweir.sources.json_export import decode_json_column, read_export, write_export
from newsweir.sources.snapshot import Snapshot


def articles_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store, read the export back, and return each article's JSON strings with their decoded sizes."""
    export_dir = new_folder(spark, "export")
    write_export(Snapshot(spark, data_dir).articles(), export_dir)
    return read_export(spark, export_dir).select(
        "gkg_record_id",
        F.col("location_mentions").alias("locations_json"),
        F.col("mentioned_amounts").alias("amounts_json"),
        F.col("additional_names").alias("names_json"),
        F.col("mentioned_quotes").alias("quotes_json"),
        F.json_array_length("location_mentions").alias("n_locations"),
        F.json_array_length("mentioned_amounts").alias("n_amounts"),
        F.json_array_length("additional_names").alias("n_names"),
        F.length(decode_json_column("mentioned_quotes")).alias("n_quote_chars"),
    )
