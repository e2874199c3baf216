"""Checkpoints and scratch folders on shared storage, so that intermediate results survive executor loss."""

import tempfile
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratewell.sources.files import Folder

MAX_BROADCAST_ROWS = 1_000_000


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if its row count is at most ``MAX_BROADCAST_ROWS``.

    Spark does not know a checkpoint's size, so without the hint it would shuffle the other side of the join.
    """
    return df.hint("broadcast") if df.count() <= MAX_BROADCAST_ROWS else df


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the shared checkpoint directory; it is deleted when the application exits."""
    return Folder(spark, _get_checkpoint_dir(spark)).make_temporary(prefix)


def temporary_scratch_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[str]:
    """Like :func:`create_scratch_folder`, but delete the folder as soon as the ``with`` block exits."""
    return Folder(spark, _get_checkpoint_dir(spark)).temporary(prefix)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(
        Folder(spark, Path(tempfile.gettempdir()).as_uri()).make_temporary("ratewell")
    )
    return sc.getCheckpointDir()
