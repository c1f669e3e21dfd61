import json
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import get_sample_data_dir, write_tables
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs

# The tests run thousands of tiny stages. These settings reduce per-stage startup overhead.
FAST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
}
# Tests get per-task read metrics from the event log. Exclude these events to keep it small.
UNUSED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(map=FAST_SPARK_CONF)
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        # Use a zone far from UTC to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(UNUSED_EVENTS))
        .config("spark.eventLog.includeTaskMetricsAccumulators", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large(spark) -> SparkSession:
    """Return a session configured to simulate large-scale execution on small test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    """Write a small edge-case version of every input table and return the directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return odd_data if request.param == "odd" else get_sample_data_dir("sf0.01")


@pytest.fixture
def inputs(spark, odd_data) -> Inputs:
    return Inputs(spark, odd_data)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def rows_per_task(spark):
    """Return a function that reports shuffle records read per task since the test started."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size

    def get_shuffle_read_counts() -> list[int]:
        listener_bus.waitUntilEmpty()
        with log_path.open("rb") as log:
            log.seek(start_offset)
            task_end_events = [
                json.loads(line)
                for line in log
                if b'"Event":"SparkListenerTaskEnd"' in line
            ]
        return [
            event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for event in task_end_events
        ]

    return get_shuffle_read_counts
