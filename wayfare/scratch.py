"""Scratch space on shared cluster storage, so intermediate data survives executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where the setting is absent, a session on one machine gets a temporary folder. A cluster has
    to name one that all of its executors can reach.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wayfare-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return posixpath.join(
        get_checkpoint_dir(spark), "wayfare", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage as Parquet and reading it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics for join planning.
    """
    return _parquet_round_trip(df, new_scratch_path(df.sparkSession, "step"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each action completes.

    Otherwise the files remain until garbage collection and accumulate across steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class Steps:
    """Context manager that stores intermediate results in a scratch directory deleted on exit.

    Any result needed after the ``with`` block must be passed to :func:`materialize` inside it.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark, "steps")
        self._files = HadoopFileSystem(spark, self._folder)

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        self._files.remove(self._folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the files are deleted when the ``with`` block exits."""
        return _parquet_round_trip(df, posixpath.join(self._folder, uuid.uuid4().hex))


def _parquet_round_trip(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
