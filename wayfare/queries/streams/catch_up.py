"""Queries that run each streaming job over all available files and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfare.jobs.fares import export_files
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs
from wayfare.streaming.cells import CellMutations
from wayfare.streaming.fares import FareDropAlerts, FareFiles, FareLoad
from wayfare.streaming.preferences import ComposedPreferences, RouteScores
from wayfare.streaming.searches import SearchIngest, SearchSessions, TrendingRoutes
from wayfare.streaming.tickets import PaidTickets


def stream_search_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each logged search into the online search table exactly once.

    The row key consists of the user, the search timestamp and the search ID. Rows missing a user or
    timestamp are quarantined.
    """
    return SearchIngest(Inputs(spark, data_dir), Outputs.scratch(spark)).catch_up()


def stream_trending_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most searched routes in each one-hour sliding window.

    Windows start on the hour and half hour. Late-arriving searches update their windows' rankings.
    """
    return TrendingRoutes(Inputs(spark, data_dir), Outputs.scratch(spark)).catch_up()


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each member's searches.

    An inactivity gap of more than 30 minutes ends a session, and a late-arriving search may merge
    two sessions. A session's route comes from its last search.
    """
    return SearchSessions(Inputs(spark, data_dir), Outputs.scratch(spark)).catch_up()


def stream_route_scores(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Compute each user's time-decayed route scores incrementally.

    The scores match the nightly job's rates, but each micro-batch adds to them instead of
    rescanning 15 days of data.
    """
    return RouteScores(Inputs(spark, data_dir), Outputs.scratch(spark), day).catch_up()


def stream_composed_preferences(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Return the five served routes for each user who has searched today.

    ``rate`` is the stored rate plus today's ``searches``. Each micro-batch replaces only the lists
    of the users it contains.
    """
    return ComposedPreferences(
        Inputs(spark, data_dir), Outputs.scratch(spark), day
    ).catch_up()


def stream_fare_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each fare key.

    Snapshots are ordered by crawl hour, so a late-arriving file never overwrites newer data.
    """
    return FareLoad(Inputs(spark, data_dir), Outputs.scratch(spark)).catch_up()


def stream_fare_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored fare lines as hourly files and return the ingestion audit log.

    Each row reports whether a file's fare type was ``accepted``, its total, written and quarantined
    line counts, its cell counts in this year's and next year's tables, and their value bytes.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs.scratch(spark)
    export_files(inputs, outputs.path("landing"))
    return FareFiles(inputs, outputs, outputs.path("landing")).catch_up().drop("file")


def stream_fare_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for direct fares that dropped by at least 10%.

    Each quote is compared with the flight's previous quote, across day boundaries. Late-arriving
    lines are inserted in event-time order and may add or retract alerts.
    """
    return FareDropAlerts(Inputs(spark, data_dir), Outputs.scratch(spark)).catch_up()


def stream_cell_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply puts and deletes to an empty table and return the current value of each column.

    A delete removes puts with a lower sequence number, regardless of arrival order. Deleting the
    latest version makes the previous version visible.
    """
    return CellMutations(Inputs(spark, data_dir), Outputs.scratch(spark)).catch_up()


def stream_paid_tickets(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Join the order status and order detail streams and return the recently paid tickets.

    Each passenger joins every paid status record of the order, with no limit on arrival delay.
    """
    return PaidTickets(Inputs(spark, data_dir), Outputs.scratch(spark), day).catch_up()
