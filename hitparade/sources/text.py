"""Read and write plain-text log files as DataFrames with a ``line`` column."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitparade.functions.lines import decode_utf8
from hitparade.sources.folders import Folder


def _as_lines(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("file_name"),
        decode_utf8(col("value")).alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(file_name, line)``, splitting on CR, LF or CRLF."""
    return _as_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream ``(file_name, line)`` from each file that appears anywhere under ``input_dir``."""
    # By default Spark skips files a week older than the newest, and copied logs keep their mtime.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return _as_lines(reader.text(input_dir, recursiveFileLookup=True))


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column to a new directory of UTF-8 files with LF line endings."""
    lines.select("line").write.text(output_dir)


def replace_lines(lines: DataFrame, output_dir: str) -> str | None:
    """Overwrite ``output_dir`` with ``lines``, keeping a backup of any existing contents.

    Once the new files are complete, the old contents are moved to a hidden sibling directory,
    whose path is returned. This prevents data loss from a failed write or a mistyped path.
    """
    parent, name = Folder(lines.sparkSession, output_dir).split()
    if not parent.exists(name):
        write_lines(lines, output_dir)
        return None
    staging_dir, backup_dir = (
        f"_{name}-{state}-{uuid4().hex}" for state in ("draft", "replaced")
    )
    write_lines(lines, f"{parent.path}/{staging_dir}")
    parent.move(name, backup_dir)
    parent.move(staging_dir, name)
    return f"{parent.path}/{backup_dir}"
