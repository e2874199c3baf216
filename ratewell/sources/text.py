"""Read text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewell.sources.scratch import checkpoint


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder as rows of ``file_id`` (the file path), 1-based ``line_no`` and ``line``."""
    return add_line_numbers(with_file_metadata(spark.read.text(folder)))


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Add the source file path and input split offset to each line of a batch or streaming text scan."""
    return lines.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the unshuffled output of :func:`with_file_metadata`, keeping extra columns.

    A large file is read in multiple splits. Lines are numbered within each split, then offset by the line counts
    of the preceding splits. The checkpoint ensures that both steps see the same read order.
    """
    indexed = checkpoint(lines.withColumn("serial", F.monotonically_increasing_id()))
    split_stats = indexed.groupBy("file_id", "split_start").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = split_stats.select(
        "file_id", "split_start", (last_line_no - F.col("last_serial")).alias("shift")
    )
    # The optimizer eliminates this outer join when the line numbers are unused.
    return indexed.join(offsets, ["file_id", "split_start"], "left").selectExpr(
        "file_id",
        "serial + shift AS line_no",
        "* EXCEPT (file_id, split_start, serial, shift)",
    )
