"""Jobs that clean and summarize the search log into tables partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wayfare.plans import demand, searches
from wayfare.sources.files import HadoopFileSystem
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs

CLEAN_LOG = "clean_log"
REJECTED_LOG = "rejected_log"
AUDIENCE_SKETCHES = "audience_sketches"


def validate_log(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Write valid log rows by day, quarantine invalid rows, and return a validation report.

    The log is scanned once. In both tables, only partitions for days in the log are overwritten.
    """
    inputs.check("search_log")
    validated = searches.with_validation_result(inputs.read("search_log"))
    target = when(col("verdict") == "ok", CLEAN_LOG).otherwise(REJECTED_LOG)
    written = outputs.write_apart(
        validated.withColumn("target", target), "target", ["dt"]
    )
    fs = HadoopFileSystem(outputs.spark, outputs.folder)
    days = {name for output in written.values() for name in fs.names(output.folder)}
    clean, rejected = (
        outputs.table(name).replace_partitions(
            written.get(name, validated.limit(0)), "dt", days
        )
        for name in (CLEAN_LOG, REJECTED_LOG)
    )
    return searches.build_validation_report(_fill_null_dt(clean.unionByName(rejected)))


def sketch_audiences(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Write daily distinct-user sketches per route and return the sketches for all stored days.

    :func:`wayfare.plans.demand.estimate_distinct_users` uses them to query any date range without
    reading the log.
    """
    inputs.check("search_log")
    table = outputs.table(AUDIENCE_SKETCHES)
    sketches = demand.audience_sketches(inputs.read("search_log"))
    table.replace_partitions(sketches.hint("rebalance", "dt"), "dt")
    return _fill_null_dt(table.read())


def _fill_null_dt(df: DataFrame) -> DataFrame:
    """Restore empty partition values, which read back as null. The log's ``dt`` is never null."""
    return df.fillna({"dt": ""})
