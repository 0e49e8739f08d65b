"""Output writers. Each overwrites its target and returns a DataFrame read back from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.render import escape_line_breaks
from shoptrail.sources.files import SharedPath
from shoptrail.sources.log import position_in_file


def validate_target(spark: SparkSession, target: str, source: str) -> None:
    """Reject a target that would overwrite the input or be read as input by the next run."""
    target_path = SharedPath(spark, target)
    source_path = SharedPath(spark, source)
    if target_path.holds(source_path):
        raise ValueError(f"Writing {target} would replace the input {source}")
    if source_path.holds(target_path):
        raise ValueError(f"{target} lies inside the input {source}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by the given columns.

    Rows are first rebalanced by those columns, so a small partition becomes one file and a large
    one is split across tasks according to its size.
    """
    writer = df.write
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write the ``line`` column as UTF-8 text, one line per row.

    Sorted input is range-partitioned, so reading the files in name order preserves the sort order.
    """
    df.select(escape_line_breaks("line")).write.mode("overwrite").text(path)
    return read_report(df.sparkSession, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text report."""
    return spark.read.text(path).toDF("line")


def read_numbered_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text report, each with its 1-based ``position``.

    Lines are numbered within each writer task's files and then offset. Only the per-task line
    counts go through a single-partition window.
    """
    lines = spark.read.text(path).select(
        F.regexp_extract("_metadata.file_name", r"\d+", 0).cast("int").alias("task"),
        F.col("_metadata.file_name").alias("file_name"),
        position_in_file().alias("place"),
        F.col("value").alias("line"),
    )
    task_offset = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    offsets = lines.groupBy("task").count().select("task", task_offset.alias("earlier"))
    row_in_task = F.row_number().over(
        Window.partitionBy("task").orderBy("file_name", "place")
    )
    position = F.col("earlier") + row_in_task
    return lines.join(offsets, "task").select(position.alias("position"), "line")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write finished. Spark adds ``_SUCCESS`` only after the last file."""
    return (SharedPath(spark, path) / "_SUCCESS").exists()
