"""Read the raw JSON Lines log as ``(line_id, file_name, line)`` rows."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "line_id bigint, file_name string, line string"
LOG_FORMATS = ("text", "parquet")

# A line id packs the file number above this many low bits for the position within the file.
_LINE_POSITION_BITS = 40

_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

# One task reading and decompressing lines can feed about this many parsing tasks.
_PARSERS_PER_READER = 16

# Larger file listings use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_FILES = 1_000_000


def validate_log_format(log_format: str) -> None:
    """Raise ``ValueError`` unless the format is ``text`` or ``parquet``."""
    if log_format not in LOG_FORMATS:
        raise ValueError(
            f"Unknown log format {log_format!r}; use one of {', '.join(LOG_FORMATS)}"
        )


def read_log(spark: SparkSession, path: str, log_format: str = "text") -> DataFrame:
    """Read a log from a file, directory or glob pattern.

    ``log_format`` is ``text`` for JSON Lines files, plain or compressed, or ``parquet`` for lines
    that were archived as a table. ``line_id`` increases monotonically by file path, then by line,
    but is not consecutive.
    """
    validate_log_format(log_format)
    if log_format == "parquet":
        return repartition_for_decoding(
            spark.read.schema(LINES_SCHEMA).parquet(path), "line_id"
        )

    # Line ids depend on the input splits, which vary with the available cores unless this is set.
    if spark.conf.get(_SPLITS_SETTING, None) is None:
        spark.conf.set(_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    raw_df = spark.read.text(path)
    lines = raw_df.select(
        _normalize_uri("_metadata.file_path").alias("file_uri"),
        position_in_file().alias("place"),
        source_file_name().alias("file_name"),
        F.col("value").alias("line"),
    )
    numbered_lines = lines.join(_build_file_index(raw_df), "file_uri").select(
        line_id("file_number", "place").alias("line_id"), "file_name", "line"
    )
    return repartition_for_decoding(numbered_lines, "line_id", scan=raw_df)


def repartition_for_decoding(
    lines: DataFrame, *cols: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition the lines if their ``scan`` has so few splits that most cores would be idle.

    Parsing a line costs several times more than shuffling it, so this helps with a small number of
    non-splittable compressed files. A log with enough splits is never shuffled. Passing a unique
    key as ``cols`` avoids the sort that Spark otherwise needs to make the shuffle deterministic.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_splits = (lines if scan is None else scan).rdd.getNumPartitions()
    if not 0 < num_splits < num_cores / 3:
        return lines
    return lines.repartition(min(num_cores, num_splits * _PARSERS_PER_READER), *cols)


def line_id(file_number_col: str, position_col: str) -> Column:
    """Build a line id from a file number and a position, or an existing line id to renumber."""
    position = F.col(position_col).bitwiseAND((1 << _LINE_POSITION_BITS) - 1)
    return F.col(file_number_col) * (1 << _LINE_POSITION_BITS) + position


def extract_file_number(line_id_col: str) -> Column:
    """Extract the file number from a line id."""
    return F.shiftright(line_id_col, _LINE_POSITION_BITS)


def source_file_name() -> Column:
    """Return the URL-decoded name of a row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def position_in_file(split_start_col: str = "_metadata.file_block_start") -> Column:
    """Return a monotonically increasing position within a file, computed in a single pass.

    Adds the row's index within its task to the byte offset of its split. A split has far fewer
    lines than bytes, so its positions stay below those of the next split.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return F.col(split_start_col) + row_in_task


def _build_file_index(scan: DataFrame) -> DataFrame:
    uris = sorted(scan.inputFiles())
    file_listing = pa.table(
        {
            "file_number": pa.array(range(len(uris)), pa.int64()),
            "file_uri": pa.array(uris, pa.string()),
        }
    )
    file_index = scan.sparkSession.createDataFrame(file_listing)
    file_index = file_index.withColumn("file_uri", _normalize_uri("file_uri"))
    return F.broadcast(file_index) if len(uris) <= _MAX_BROADCAST_FILES else file_index


def _normalize_uri(uri_col: str) -> Column:
    """Normalize a URI for joining: file listings use ``file:///a`` but scans use ``file:/a``."""
    return F.replace(F.col(uri_col), F.lit(":///"), F.lit(":/"))
