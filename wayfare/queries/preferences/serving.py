"""Serving queries that merge stored preferences with the current day's searches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfare.jobs import preferences as jobs
from wayfare.plans import preferences
from wayfare.plans.preferences import ScoringConfig
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def stored_preferences_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the serving table's serialized lists into rows and flag malformed entries.

    Returns one row per non-empty entry, with its position in ``pos``. An entry is ``ok`` if it has
    five fields and ends in a plain number; otherwise its fields are null.
    """
    entries = preferences.stored_entries(Inputs(spark, data_dir).read("pref_store"))
    return entries.withColumn("rate", col("rate").cast("double")).drop("entry")


def current_day_top_routes(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Return each user's five most searched routes today.

    The user and search date come from the row key, and all guests are treated as one user.
    ``rate`` is the search count.
    """
    scores = preferences.score_current_day(
        Inputs(spark, data_dir).read("live_searches"), day
    )
    return preferences.format_rankings(
        preferences.top_routes(scores, ScoringConfig().served_routes)
    )


def composed_preferences_job(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Merge today's searches with the stored scores and return each user's top five routes.

    Each of today's searches adds 1 to its route's stored rate. For routes in both sources, the
    later departure date and today's cabin are used.
    """
    return jobs.compose(Inputs(spark, data_dir), Outputs.scratch(spark), day)


def serving_responses_job(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Precompute each user's response so that serving requires only a single key lookup.

    The response lists today's top routes and the merged top routes, each in reverse rank order. An
    empty list is rendered as null.
    """
    return jobs.respond(Inputs(spark, data_dir), Outputs.scratch(spark), day)


def nightly_table_serving(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Load the nightly route lists into the cell table and serve each user's top five from it.

    The table is seeded with the stored lists, so users without recent searches keep their old list.
    Serving reads only the latest ``data`` cells and today's searches, never the search log.
    """
    return jobs.load_and_serve(Inputs(spark, data_dir), Outputs.scratch(spark), day)
