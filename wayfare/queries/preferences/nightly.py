"""Queries for nightly route scoring and its downstream tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wayfare.jobs import preferences as jobs
from wayfare.operators.cell_stats import count_writes
from wayfare.plans.preferences import (
    ScoringConfig,
    compute_route_churn,
    parse_stored_scores,
)
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def offline_preferences_job(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Publish each user's nightly top six routes, scored over 15 days with time decay.

    A member's search for an upcoming departure has weight ``0.7 ** age_in_days``. Follow-up
    requests count only on a cache hit. A route's ``rate`` is the sum of these weights, ``depdate``
    is the upper median of the requested dates, and ``cabin`` comes from its latest search.
    """
    return jobs.nightly(Inputs(spark, data_dir), Outputs.scratch(spark), day)


def best_route_table(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Rebuild the summary table of each user's top route.

    The table serves reports that need only one route per user. It is fully overwritten, so users
    with no recent searches are dropped.
    """
    ranked_routes = jobs.rank_routes(
        Inputs(spark, data_dir), day, ScoringConfig(stored_routes=1)
    )
    return jobs.publish_best_routes(ranked_routes, Outputs.scratch(spark))


def preference_cells_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Bulk-load and return the seven serving cells for each user.

    Five cells hold the top route's fields. The ``data`` cell holds the full serialized list for
    downstream jobs, and ``offline`` holds it in the site's display format.
    """
    ranked_routes = jobs.rank_routes(Inputs(spark, data_dir), day)
    table = jobs.load_serving_cells(ranked_routes, Outputs.scratch(spark), day)
    return table.versions().select("rowkey", "qualifier", "value")


def route_puts_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Write all top routes to each user's row and return the final cell values and write counts.

    Routes are written to the same five cells in reverse rank order, so reading the row returns the
    top route.
    """
    ranked_routes = jobs.rank_routes(Inputs(spark, data_dir), day)
    table = jobs.put_routes(ranked_routes, Outputs.scratch(spark), day)
    return count_writes(table.writes()).drop("family")


def preference_store_refresh(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Upsert the serialized nightly route lists into the serving table and return its rows.

    Users with scored searches get a new list stamped with the run date. All other users keep their
    existing row, so they can still be served after two weeks of inactivity.
    """
    return jobs.refresh_store(Inputs(spark, data_dir), Outputs.scratch(spark), day)


def preference_churn(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Measure churn between the stored and new route lists to detect bad log data early."""
    inputs = Inputs(spark, data_dir)
    return compute_route_churn(
        parse_stored_scores(inputs.read("pref_store")), jobs.rank_routes(inputs, day)
    )


def preferences_backfill(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Backfill the nightly top six routes for the seven run dates ending on ``day``.

    Use this to repair history after an outage or a scoring change. Each run date uses only the
    searches and departure dates that its original nightly run would have used.
    """
    return jobs.backfill(
        Inputs(spark, data_dir), Outputs.scratch(spark), day - timedelta(6), day
    )
