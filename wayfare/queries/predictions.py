"""Queries that train a model and return its predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wayfare.models import propensity, segments
from wayfare.models.fare_forecast import forecast_fares
from wayfare.models.recommender import recommend_routes
from wayfare.plans.fare_prices import get_priced_lines
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs


def route_recommender(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Recommend five new routes per member, holding out the week ending on ``day`` from training.

    Candidates are routes searched by others but not by this member, ranked by descending ``score``.
    """
    return recommend_routes(
        Inputs(spark, data_dir).read("search_log"), day - timedelta(6)
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Predict the probability that a searched route is purchased in the two days ending on ``day``.

    Returns one row per member and route searched in the preceding week. No data from the two-day
    prediction window is used.
    """
    inputs = Inputs(spark, data_dir)
    search_log, orders, order_details = map(
        inputs.read, ("search_log", "air_orders", "air_order_details")
    )
    return propensity.predict_purchase_propensity(
        search_log, orders, order_details, day - timedelta(1)
    )


def fare_forecast(spark: SparkSession, data_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Return forecast and actual prices for direct fares crawled in the two days ending on ``day``.

    The model is trained on earlier crawls only and forecasts only routes seen in training.
    """
    lines = Inputs(spark, data_dir).read("fare_lines")
    return forecast_fares(get_priced_lines(lines), day - timedelta(1))


def traveller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each member's search profile and assign it to one of five segments.

    Members are clustered on their search count, route count, active days and share of premium
    cabins. Segment IDs are arbitrary labels.
    """
    return segments.segment(
        segments.search_profiles(Inputs(spark, data_dir).read("search_log"))
    )
