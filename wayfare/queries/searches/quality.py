"""Data quality checks for the search log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.clock import date_range
from wayfare.jobs.searches import validate_log
from wayfare.plans.searches import find_count_mismatches
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def search_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the search log for scoring and count its rows by day and validation result.

    Each row is classified by the first matching rule. Valid rows are published by day and invalid
    rows are quarantined. A ``row_count`` above ``searches`` indicates duplicate deliveries.
    """
    return validate_log(Inputs(spark, data_dir), Outputs.scratch(spark))


def live_log_reconciliation(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Reconcile search counts between the log and the online table for the last three days.

    Returns one row per user and day with mismatched counts, indicating lost or duplicate writes.
    """
    inputs = Inputs(spark, data_dir)
    days = date_range(day - timedelta(2), day)
    return find_count_mismatches(
        inputs.read("search_log"), inputs.read("live_searches"), days
    )
