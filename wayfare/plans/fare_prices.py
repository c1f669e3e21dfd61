"""Analyze fare prices over time.

A line's price is its lowest parseable offer. A *quote* is the price of a flight (route and
departure day) in one crawl hour, taken from the last line loaded. Each flight therefore has at most
one quote per hour regardless of crawl frequency, which bounds every window partition in this module.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    percentile_approx,
    struct,
    to_date,
    try_divide,
    when,
)

from wayfare.functions.airports import normalize_route
from wayfare.functions.clock import time_bucket
from wayfare.functions.fare_json import min_itinerary_price, lowest_price
from wayfare.functions.fare_keys import lead_days
from wayfare.functions.parsing import json_string, real_date, unsigned_int
from wayfare.operators.joins import skew_join
from wayfare.operators.ranking import summarize_with_median
from wayfare.operators.running import as_of_join
from wayfare.plans.fare_cells import FLIGHT_KEY
from wayfare.plans.fare_lines import (
    CONNECTING,
    DIRECT,
    LEG_CABINS_SCHEMA,
    LEG_PRICES_SCHEMA,
    parse_direct_lines,
    parse_valid_lines,
)
from wayfare.scratch import materialize

CRAWL_TIME_COLUMNS = ("search_day", "search_hour")
_PREFERENCE_FLIGHT_KEY = ("dep", "arr", "depdate")
_QUANTILE_ACCURACY = 1000


def _to_preference_flight_key() -> list[Column]:
    """Rename and cast the flight key columns to match the search and preference schemas."""
    return [
        col(source).cast("string").alias(target)
        for source, target in zip(FLIGHT_KEY, _PREFERENCE_FLIGHT_KEY)
    ]


def _is_cheaper_by_percent(baseline_col: str, percent: int) -> Column:
    return expr(
        f"price < {baseline_col} AND price * 100L <= {baseline_col} * {100 - percent}L"
    )


def get_priced_lines(lines: DataFrame) -> DataFrame:
    """Return the direct-flight lines that have a ``price``."""
    # Exploding the compacted array drops null prices without evaluating the expression twice.
    price = explode(array_compact(array(lowest_price(col("dl")))))
    return parse_direct_lines(lines, LEG_PRICES_SCHEMA).select(
        "line_id", *FLIGHT_KEY, *CRAWL_TIME_COLUMNS, price.alias("price")
    )


def quotes(priced_lines: DataFrame) -> DataFrame:
    """Deduplicate priced lines by flight and crawl hour, keeping the last one loaded."""
    return priced_lines.groupBy(*FLIGHT_KEY, *CRAWL_TIME_COLUMNS).agg(
        max_by("price", "line_id").alias("price"), F.max("line_id").alias("line_id")
    )


def get_latest_prices(priced_lines: DataFrame) -> DataFrame:
    """Return the latest quoted ``price`` for each flight."""
    price = max_by("price", struct(*CRAWL_TIME_COLUMNS, "line_id"))
    return priced_lines.groupBy(*FLIGHT_KEY).agg(price.alias("price"))


def build_fare_calendar(quotes: DataFrame, first_departure: date) -> DataFrame:
    """Return upcoming flights' latest and lowest prices, flagging each route's current cheapest days."""
    flights = (
        quotes.filter(col("da") >= first_departure)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max(struct(*CRAWL_TIME_COLUMNS, "price")).alias("latest"),
            F.min("price").alias("lowest_price"),
            count("*").alias("quotes"),
        )
    )
    price = col("latest.price")
    return flights.select(
        *FLIGHT_KEY,
        price,
        "latest.search_day",
        "latest.search_hour",
        "lowest_price",
        "quotes",
        (price == F.min(price).over(Window.partitionBy("dc", "ac"))).alias(
            "cheapest_day"
        ),
    )


def compute_intraday_changes(quotes: DataFrame) -> DataFrame:
    """Compute first, last, low and high prices and count price changes per flight and crawl day."""
    flight_day_key = [*FLIGHT_KEY, "search_day"]
    previous_price = lag("price").over(
        Window.partitionBy(*flight_day_key).orderBy("search_hour")
    )
    return (
        quotes.withColumn("move", col("price") - previous_price)
        .groupBy(*flight_day_key)
        .agg(
            count("*").cast("int").alias("versions"),
            min_by("price", "search_hour").alias("first_price"),
            max_by("price", "search_hour").alias("last_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            min_by("search_hour", struct("price", "search_hour")).alias("low_hour"),
            count_if(col("move") > 0).cast("int").alias("rises"),
            count_if(col("move") < 0).cast("int").alias("drops"),
        )
    )


def compute_lead_time_curve(quotes: DataFrame) -> DataFrame:
    """Compute price statistics per route and lead time, with the mean indexed to the route mean."""
    lead_time = lead_days(col("da"), col("search_day"))
    price_counts = (
        quotes.filter(lead_time >= 0)
        .groupBy("dc", "ac", lead_time.alias("lead_days"), "price")
        .count()
    )
    price_stats = summarize_with_median(
        price_counts,
        ["dc", "ac", "lead_days"],
        "price",
        "count",
        F.sum("count").alias("quotes"),
        F.min("price").alias("min_price"),
        F.sum(col("price") * col("count")).alias("total"),
    )
    route_window = Window.partitionBy("dc", "ac")
    mean = col("total") / col("quotes")
    route_mean = F.sum("total").over(route_window) / F.sum("quotes").over(route_window)
    return price_stats.select(
        "dc",
        "ac",
        "lead_days",
        "quotes",
        "min_price",
        col("price").alias("median_price"),
        mean.alias("mean_price"),
        try_divide(mean, route_mean).alias("price_index"),
    )


def drops(quotes: DataFrame, percent: int) -> DataFrame:
    """Return the quotes that fell by at least ``percent`` from the flight's ``previous_price``."""
    previous_price = lag("price").over(
        Window.partitionBy(*FLIGHT_KEY).orderBy(*CRAWL_TIME_COLUMNS)
    )
    price_changes = quotes.select(
        *FLIGHT_KEY,
        *CRAWL_TIME_COLUMNS,
        "price",
        previous_price.alias("previous_price"),
    )
    return price_changes.filter(_is_cheaper_by_percent("previous_price", percent))


def direct_vs_connecting(lines: DataFrame) -> DataFrame:
    """Compare the lowest itinerary prices in each flight's latest direct and connecting lines."""

    def latest_price(kind: str) -> Column:
        return max_by(
            "price", when(col("kind") == kind, struct(*CRAWL_TIME_COLUMNS, "line_id"))
        )

    return (
        parse_valid_lines(lines, LEG_PRICES_SCHEMA)
        .withColumn("price", min_itinerary_price(col("dl")))
        .groupBy(*FLIGHT_KEY)
        .agg(
            latest_price(DIRECT).alias("direct_price"),
            latest_price(CONNECTING).alias("connecting_price"),
        )
        .withColumn("saving", col("direct_price") - col("connecting_price"))
    )


def compute_price_quantiles(lines: DataFrame) -> DataFrame:
    """Count direct-flight offers and compute approximate p10/p50/p90 prices per route and cabin."""
    offers = (
        parse_direct_lines(lines, LEG_CABINS_SCHEMA)
        .select("dc", "ac", inline(flatten(array_compact("dl"))))
        .select("dc", "ac", inline("cs"))
        .withColumns({"fp": unsigned_int(col("fp")), "cw": json_string(col("cw"))})
    )
    quantiles = percentile_approx("fp", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        offers.groupBy("dc", "ac", "cw")
        .agg(count("fp").alias("offers"), quantiles.alias("spread"))
        .filter("cw IS NOT NULL AND offers > 0")
        .selectExpr(
            "* EXCEPT (spread)",
            "spread[0] AS p10",
            "spread[1] AS p50",
            "spread[2] AS p90",
        )
    )


def with_current_fares(
    scores: DataFrame, prices: DataFrame, first_departure: date
) -> DataFrame:
    """Join preferences to the preferred day's current price and the route's cheapest upcoming day."""
    prices = materialize(prices.select(*_to_preference_flight_key(), "da", "price"))
    cheapest_by_route = (
        prices.filter(col("da") >= first_departure)
        .groupBy("dep", "arr")
        .agg(
            F.min("price").alias("best_price"),
            min_by("da", struct("price", "da")).alias("best_da"),
        )
    )
    preferences = scores.select("userid", *_PREFERENCE_FLIGHT_KEY)
    priced_preferences = skew_join(
        preferences, prices.drop("da"), _PREFERENCE_FLIGHT_KEY, "left"
    )
    return skew_join(priced_preferences, cheapest_by_route, ["dep", "arr"], "left")


def find_price_drop_offers(
    scores: DataFrame, quotes: DataFrame, first_departure: date, percent: int
) -> DataFrame:
    """Find preferences whose upcoming flight is now at least ``percent`` below its highest quote."""
    discounted_flights = (
        quotes.filter(col("da") >= first_departure)
        .groupBy(*_to_preference_flight_key())
        .agg(
            max_by("price", struct(*CRAWL_TIME_COLUMNS)).alias("price"),
            F.max("price").alias("highest_price"),
        )
        .filter(_is_cheaper_by_percent("highest_price", percent))
    )
    return skew_join(
        scores.select("userid", *_PREFERENCE_FLIGHT_KEY),
        discounted_flights,
        _PREFERENCE_FLIGHT_KEY,
    )


def unpriced_demand(
    searches: DataFrame, priced_lines: DataFrame, day: date
) -> DataFrame:
    """Find upcoming flights in a day's ``searches`` that have no direct price on that day.

    Returns their ``searches`` and ``users`` counts and ``last_priced`` day (null if never priced).
    """
    demand = (
        searches.filter(real_date(col("depdate")) >= day)
        .dropna(subset=["dep", "arr"])
        .groupBy(*_PREFERENCE_FLIGHT_KEY)
        .agg(count("*").alias("searches"), count_distinct("userid").alias("users"))
    )
    priced_flights = priced_lines.groupBy(*_to_preference_flight_key()).agg(
        F.max("search_day").alias("last_priced")
    )
    is_stale = isnull("last_priced") | (col("last_priced") < day)
    return demand.join(priced_flights, list(_PREFERENCE_FLIGHT_KEY), "left").filter(
        is_stale
    )


def get_fares_at_booking(order_details: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each booked flight's ``price`` as of the order and lowest later quote ``later_low``."""
    join_keys = ["dep", "arr", "da"]
    bookings = (
        order_details.dropna(subset=["dep_code", "arr_code", "dep_time", "create_time"])
        .groupBy(
            "order_id",
            *normalize_route("dep_code", "arr_code"),
            to_date("dep_time").alias("da"),
        )
        .agg(F.min("create_time").alias("moment"))
    )
    quoted_at = expr(
        "CAST(search_day AS timestamp_ntz) + make_dt_interval(0, search_hour)"
    )
    timestamped_quotes = quotes.select(*FLIGHT_KEY, quoted_at, "price").toDF(
        *join_keys, "moment", "price"
    )
    latest_first_window = Window.partitionBy(*join_keys).orderBy(desc("moment"))
    # Each flight's first quote also emits a null-timestamp fallback row for orders that precede it.
    history = (
        timestamped_quotes.withColumns(
            {
                "low": F.min("price").over(
                    latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "first": lead("moment").over(latest_first_window).isNull(),
            }
        )
        .selectExpr(
            *join_keys,
            "first",
            "stack(2, moment, price, low, NULL, NULL, least(price, low)) AS (at, fare, later_low)",
        )
        .filter("first OR at IS NOT NULL")
        .selectExpr(
            *join_keys, "at AS moment", "struct(fare AS price, later_low) AS fares"
        )
    )
    hour_bucket = time_bucket(col("moment"), timedelta(hours=1))
    bookings_with_fares = as_of_join(
        bookings, materialize(history), join_keys, "moment", hour_bucket
    )
    return bookings_with_fares.select("order_id", *join_keys, "fares.*")
