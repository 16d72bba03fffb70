"""Line-based I/O for log files and raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators.frames import project, summarize
from erario.sources.folders import OutputFolder
from erario.sources.scratch import materialize

# Spark URL-encodes file names but leaves plus signs unescaped, so escape them before decoding.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def write_log_lines(lines: DataFrame, folder: str) -> None:
    """Overwrite the folder with the ``line`` column as text files, partitioned by ``log_name``."""
    writer = lines.select("log_name", "line").write.partitionBy("log_name")
    OutputFolder(lines.sparkSession, folder).replace(writer.text)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read logs as ``log_name`` and ``line``. Each log is a file or a partition written by ``write_log_lines``."""
    raw_lines = spark.read.text(path)
    return project(
        raw_lines,
        log_name="log_name" if "log_name" in raw_lines.columns else FILE_NAME_EXPR,
        line="value",
    )


def read_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's CSV files as ``file_name``, 1-based ``line_no`` and ``line``.

    Large files are still read in splits. Lines are numbered within each split, then offset by the
    cumulative line counts of the splits to get their position in the file.
    """
    split_key = ["file_name", "split_start"]
    raw_lines = project(
        spark.read.text(folder, pathGlobFilter="*.csv"),
        file_name=FILE_NAME_EXPR,
        split_start="_metadata.file_block_start",
        serial="monotonically_increasing_id()",
        line="value",
    )
    lines = materialize(raw_lines, "csv-lines")
    split_sizes = summarize(
        lines, split_key, n_lines="count(*)", last_serial="max(serial)"
    )
    last_line_no = "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start)"
    offsets = project(split_sizes, *split_key, shift=f"{last_line_no} - last_serial")
    return lines.join(offsets, split_key).selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )
