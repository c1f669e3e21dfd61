"""Forecast a flight's lowest direct fare.

Log price is modelled as the sum of a route baseline, a lead-time and weekday curve shared by all
routes, and corrections for the departure date and the individual flight.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    zeroifnull,
)

from wayfare.operators.joins import skew_join
from wayfare.plans.fare_cells import FLIGHT_KEY
from wayfare.scratch import materialize

_ROUTE_KEY = ("dc", "ac")
_CURVE_TERMS = (
    *(f"exp(-greatest(datediff(da, search_day), 0) / {days})" for days in (5, 15, 45)),
    *(f"double(weekday(da) = {weekday})" for weekday in range(1, 7)),
)
# Each correction's grouping keys and shrinkage (the days of data at which it gets half weight).
_CORRECTIONS = {
    "route_level": (_ROUTE_KEY, 0.0),
    "day_shift": (("da",), 10.0),
    "flight_shift": (FLIGHT_KEY, 1.0),
}


def forecast_fares(fares: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``forecast`` for each fare on or after ``cutoff`` whose route has earlier prices.

    The model trains on one mean price per flight and crawl day, so frequently crawled routes are
    not overrepresented.
    """
    fares = materialize(fares)
    daily_prices = materialize(
        fares.filter(col("search_day") < cutoff)
        .groupBy(*FLIGHT_KEY, "search_day")
        .agg(avg(log(greatest("price", lit(1)))).alias("log_price"))
    )
    curve = _fit_curve(daily_prices)
    flights = materialize(_fit_corrections(daily_prices, curve))
    to_score = fares.filter(col("search_day") >= cutoff)
    for name, (keys, _) in _CORRECTIONS.items():
        to_score = skew_join(
            to_score, flights.groupBy(*keys).agg(F.max(name).alias(name)), keys, "left"
        )
    forecast = exp(curve + sum(map(zeroifnull, _CORRECTIONS))).alias("forecast")
    return to_score.filter(isnotnull("route_level")).select(
        "line_id", *FLIGHT_KEY, "price", forecast
    )


def _fit_corrections(daily_prices: DataFrame, curve: Column) -> DataFrame:
    """Return the corrections per flight, each fitted to the residuals of the previous ones."""
    flights = daily_prices.groupBy(*FLIGHT_KEY).agg(
        count("*").alias("days"), avg(col("log_price") - curve).alias("error")
    )
    for name, (keys, shrinkage) in _CORRECTIONS.items():
        window = Window.partitionBy(*keys)
        correction = F.sum(expr("error * days")).over(window) / (
            F.sum("days").over(window) + shrinkage
        )
        flights = flights.withColumn(name, correction).withColumn(
            "error", expr(f"error - {name}")
        )
    return flights


def _fit_curve(daily_prices: DataFrame, terms: Sequence[str] = _CURVE_TERMS) -> Column:
    """Fit the shared curve to the deviations of log prices from their route mean."""

    def demean_by_route(value: Column) -> Column:
        return value - avg(value).over(Window.partitionBy(*_ROUTE_KEY))

    deviations = daily_prices.select(
        array_to_vector(array(*(demean_by_route(expr(term)) for term in terms))).alias(
            "features"
        ),
        demean_by_route(col("log_price")).alias("label"),
    )
    if deviations.filter("label != 0").isEmpty():
        return lit(0.0)
    model = LinearRegression(regParam=1e-4, solver="normal", standardization=False).fit(
        deviations
    )
    return sum(
        float(weight) * expr(term) for weight, term in zip(model.coefficients, terms)
    )
