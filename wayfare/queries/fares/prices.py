"""Price analysis queries over the fare snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans import fare_lines, fare_prices, network
from wayfare.plans.preferences import parse_stored_scores
from wayfare.plans.searches import get_online_searches
from wayfare.queries import RUN_DAY
from wayfare.sources.inputs import Inputs


def _read_fare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("fare_lines")


def _read_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_prices.get_priced_lines(_read_fare_lines(spark, data_dir))


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_prices.quotes(_read_priced_lines(spark, data_dir))


def _read_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_prices.get_latest_prices(_read_priced_lines(spark, data_dir))


def parse_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested snapshots into one typed row per offer.

    Three index columns give the offer's position within its line. An unparseable price, seat count
    or discount becomes null, and the offer is kept.
    """
    return fare_lines.offers(_read_fare_lines(spark, data_dir))


def fare_calendar(spark: SparkSession, data_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Build the low-fare calendar: current and lowest direct price per route and upcoming date.

    ``price`` comes from the latest crawl hour, regardless of load order. ``cheapest_day`` flags
    the dates with the route's lowest current price.
    """
    return fare_prices.build_fare_calendar(_quotes(spark, data_dir), day)


def fare_intraday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes in each flight's direct price within each crawl day.

    ``rises`` and ``drops`` compare each quote with the previous one on the same day. Hours without
    a quote are skipped.
    """
    return fare_prices.compute_intraday_changes(_quotes(spark, data_dir))


def fare_lead_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's direct price by lead time (days until departure).

    A ``price_index`` above 1 means that booking at that lead time costs more than the route's
    mean. Quotes crawled after departure are excluded.
    """
    return fare_prices.compute_lead_time_curve(_quotes(spark, data_dir))


def direct_vs_connecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a connection's savings over the cheapest direct flight per route and departure date.

    Uses only the latest line of each fare type. An itinerary's price is the sum of its legs' lowest
    offers. Itineraries with an unpriced leg are excluded.
    """
    return fare_prices.direct_vs_connecting(_read_fare_lines(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles of direct offers per route and cabin.

    The 10th, 50th and 90th percentiles are observed prices, with a relative rank error of at most
    0.001.
    """
    return fare_prices.compute_price_quantiles(_read_fare_lines(spark, data_dir))


def preferences_with_fares(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Enrich stored preferences with the current direct fare and the cheapest upcoming date.

    ``price`` is for the user's preferred date. ``best_price`` and ``best_da`` give the cheapest
    alternative on the same route. Each is null if no fare was crawled.
    """
    stored_scores = parse_stored_scores(Inputs(spark, data_dir).read("pref_store"))
    return fare_prices.with_current_fares(
        stored_scores, _read_latest_prices(spark, data_dir), day
    )


def fare_drop_offers(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Find users to notify because a preferred flight is now at least 10% below its peak price."""
    stored_scores = parse_stored_scores(Inputs(spark, data_dir).read("pref_store"))
    return fare_prices.find_price_drop_offers(
        stored_scores, _quotes(spark, data_dir), day, percent=10
    )


def unpriced_demand(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Find flights searched today that have no direct price from today and need to be crawled."""
    searches = get_online_searches(Inputs(spark, data_dir).read("live_searches"), day)
    return fare_prices.unpriced_demand(
        searches, _read_priced_lines(spark, data_dir), day
    )


def ticket_fare_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booked flight's direct fare as of order time and its lowest subsequent fare.

    A ``later_low`` below ``price`` means that booking later would have been cheaper. Orders are
    included regardless of status.
    """
    order_details = Inputs(spark, data_dir).read("air_order_details")
    return fare_prices.get_fares_at_booking(order_details, _quotes(spark, data_dir))


def cheapest_connections(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Find the lowest total fare between each pair of airports using one day's direct flights.

    Uses current prices and ignores departure and arrival times, so the result is a lower bound for
    a self-transfer itinerary. ``direct_price`` is included for comparison.
    """
    return network.find_cheapest_connections(_read_latest_prices(spark, data_dir), day)
