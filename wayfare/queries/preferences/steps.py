"""Intermediate steps of the preference jobs, for tracing how a user's route list was computed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfare.functions.route_text import ROUTE_FIELDS
from wayfare.jobs import preferences as jobs
from wayfare.plans import evaluation, preferences, searches, tickets
from wayfare.plans.preferences import ScoringConfig
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs


def _format_scores(scores: DataFrame) -> DataFrame:
    return scores.select("userid", *ROUTE_FIELDS).withColumn(
        "rate", col("rate").cast("double")
    )


def load_search_log(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Load the search log rows that the nightly job scores."""
    search_log = Inputs(spark, data_dir).read("search_log")
    return searches.filter_scorable_searches(
        search_log, [day], ScoringConfig().window_days
    )


def load_current_day(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Load today's searches from the online table, taking the user from the row key."""
    return searches.get_online_searches(
        Inputs(spark, data_dir).read("live_searches"), day
    )


def load_offline_prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored preferences used for serving: the last valid entry per user and route."""
    return _format_scores(
        preferences.parse_stored_scores(Inputs(spark, data_dir).read("pref_store"))
    )


def load_paid_tickets(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Load the tickets used for evaluation: those paid since yesterday for upcoming flights."""
    inputs = Inputs(spark, data_dir)
    return tickets.get_paid_tickets(
        inputs.read("air_orders"), inputs.read("air_order_details"), day
    )


def route_scores(spark: SparkSession, data_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Compute the time-decayed score per user and route, before the top six are selected."""
    return _format_scores(
        preferences.score_routes(Inputs(spark, data_dir).read("search_log"), day)
    )


def compose_scores(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Merge stored and current-day scores for every route, before the top five are selected."""
    inputs = Inputs(spark, data_dir)
    stored_scores = preferences.parse_stored_scores(inputs.read("pref_store"))
    current_day_scores = preferences.score_current_day(
        inputs.read("live_searches"), day
    )
    return _format_scores(preferences.compose(stored_scores, current_day_scores))


def route_membership(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Return each purchased route's ticket count and its rank in the buyer's served list, if any."""
    inputs = Inputs(spark, data_dir)
    return evaluation.with_predicted_rank(
        jobs.count_recent_tickets(inputs, day), jobs.served_routes(inputs, day)
    )
