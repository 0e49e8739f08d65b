"""Schemas and a reader for the corpus's Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
