"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from keelwatch.sources.files import Folder

Keep = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/keelwatch/{label}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    return Folder(spark, f"{_get_checkpoint_dir(spark)}/keelwatch").make_temporary(
        label
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Raises if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The result survives executor loss.

    A Parquet table is used rather than ``checkpoint()`` because it gives the planner accurate size
    statistics, so later joins broadcast it if and only if it is small.
    """
    return write_table(df, f"{temporary_folder(df.sparkSession, label)}/rows")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Keep]:
    """Yield a function that materializes intermediate results until the ``with`` block exits.

    Inside the block, Spark cleans up each step's shuffle files as soon as its table is written, so
    shuffle disk usage is bounded by the largest step rather than the sum of all steps. Use
    :func:`materialize` for results that must outlive the block.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with Folder(spark, f"{_get_checkpoint_dir(spark)}/keelwatch").borrow(
            label
        ) as temp_path:
            yield lambda df: write_table(df, f"{temp_path}/{uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
