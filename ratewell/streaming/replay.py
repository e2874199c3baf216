"""Replay historical rows through a streaming job to backfill its tables."""

import math

from pyspark.sql import DataFrame

from ratewell.sources.files import Folder


def replay_as_stream(df: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Write ``df`` to a new ``folder`` and stream it back unchanged in roughly ``num_batches`` micro-batches."""
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        folder
    )
    num_files = sum(name.endswith(".parquet") for name in Folder(spark, folder).names())
    files_per_batch = max(1, math.ceil(num_files / num_batches))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
