"""Derive tickets and purchases from orders and order details."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from wayfare.functions.airports import normalize_route
from wayfare.functions.clock import day_start
from wayfare.operators.joins import skew_join

# Status codes that indicate a paid order.
PAID_STATES = ("5", "52", "53", "71", "73", "74", "75")

TICKET_COLUMNS = (
    "order_id",
    "orderstatue",
    "user_id",
    "dep_code",
    "arr_code",
    "dep_time",
    "cabin",
    "create_time",
)


def _filter_paid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("orderstatue").isin(*PAID_STATES))


def _is_exported_since_yesterday(run_day: date) -> Column:
    return col("dt") >= str(run_day - timedelta(1))


def get_recent_payments(orders: DataFrame, run_day: date) -> DataFrame:
    """Return paid order status records exported on or after the day before the run day."""
    return (
        _filter_paid_orders(orders)
        .filter(_is_exported_since_yesterday(run_day))
        .drop("dt")
    )


def get_recent_bookings(details: DataFrame, run_day: date) -> DataFrame:
    """Return order details exported since the previous day that depart on or after the run day."""
    is_upcoming = col("dep_time") >= day_start(run_day)
    return details.filter(_is_exported_since_yesterday(run_day) & is_upcoming).drop(
        "dt"
    )


def get_paid_tickets(orders: DataFrame, details: DataFrame, run_day: date) -> DataFrame:
    """Join recent bookings to recent payments on ``order_id``, yielding one ticket per pair."""
    bookings = get_recent_bookings(details, run_day)
    payments = get_recent_payments(orders, run_day)
    return skew_join(bookings, payments, ["order_id"]).select(*TICKET_COLUMNS)


def count_tickets_per_route(
    orders: DataFrame,
    details: DataFrame,
    run_day: date,
    per: Sequence[Column | str] = (),
) -> DataFrame:
    """Count :func:`get_paid_tickets` rows by user, route and any additional ``per`` columns.

    Both sides are pre-aggregated to avoid row explosion in the join.
    """
    payment_counts = get_recent_payments(orders, run_day).groupBy("order_id").count()
    booking_counts = (
        get_recent_bookings(details, run_day)
        .filter(isnotnull("user_id"))
        .groupBy(
            "order_id",
            col("user_id").alias("userid"),
            *normalize_route("dep_code", "arr_code"),
            *per,
        )
        .agg(count("*").alias("passengers"))
    )
    return (
        skew_join(booking_counts, payment_counts, ["order_id"])
        .groupBy(*booking_counts.columns[1:-1])
        .agg(F.sum(col("passengers") * col("count")).alias("tickets"))
    )


def get_purchases(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Return distinct ``order_id, userid, dep, arr, moment`` rows for paid orders.

    Rows with a null in any of these columns are dropped.
    """
    non_null_details = details.select(
        "order_id",
        col("user_id").alias("userid"),
        *normalize_route("dep_code", "arr_code"),
        col("create_time").alias("moment"),
    ).dropna()
    paid_order_ids = _filter_paid_orders(orders).select("order_id").distinct()
    return skew_join(
        non_null_details.distinct(), paid_order_ids, ["order_id"], "left_semi"
    )
