"""Base class for starting and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayfare.operators.tasks import SHUFFLE_PARTITIONS_CONF, get_num_partitions
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs

# RocksDB keeps state on executor disks instead of the JVM heap, and changelog checkpointing
# uploads only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for a streaming query and its output tables.

    The checkpoint is stored alongside the tables, so restarting with the same outputs resumes the
    job. Spark may replay the last micro-batch on restart, so :meth:`update` must be idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(self, inputs: Inputs, outputs: Outputs):
        self.inputs = inputs
        self.outputs = outputs

    @abstractmethod
    def source(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch from :meth:`source` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``trigger_interval``; if unset, process available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.outputs.path(f"progress/{self.name}"))
            .foreachBatch(self.update)
            .trigger(**trigger)
        )
        spark = self.inputs.spark
        with _with_default_settings(
            spark,
            _STATE_SETTINGS | {SHUFFLE_PARTITIONS_CONF: str(get_num_partitions(spark))},
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process the files that have landed since the last run, and return :meth:`result`."""
        self.start().awaitTermination()
        return self.result()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
