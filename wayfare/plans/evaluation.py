"""Evaluate ranked route predictions against purchased tickets.

``tickets`` is always the output of :func:`wayfare.plans.tickets.count_tickets_per_route`. A null
airport code never matches a prediction.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exists,
    first,
    flatten,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from wayfare.functions.parsing import real_date
from wayfare.functions.route_text import packed_routes
from wayfare.operators.joins import skew_join
from wayfare.plans.preferences import (
    USER_ROUTE_KEY,
    ScoringConfig,
    age_in_days,
    top_routes,
)
from wayfare.plans.searches import filter_scorable_searches
from wayfare.plans.serving import group_routes_by_user
from wayfare.plans.tickets import count_tickets_per_route


def _sum_tickets(condition: Column | None = None) -> Column:
    tickets = col("tickets")
    return zeroifnull(F.sum(tickets if condition is None else when(condition, tickets)))


def _codes(route: Column) -> Column:
    return struct(route["dep"].alias("dep"), route["arr"].alias("arr"))


def with_predicted_rank(tickets: DataFrame, ranked_routes: DataFrame) -> DataFrame:
    """Add each purchased route's rank ``rk`` in the buyer's predictions, or null if absent."""
    return tickets.join(
        ranked_routes.select(*USER_ROUTE_KEY, "rk"), list(USER_ROUTE_KEY), "left"
    )


def count_hits_by_buyer(tickets: DataFrame, ranked_routes: DataFrame) -> DataFrame:
    """Count predicted ``routes``, tickets (``ticketsize``) and hits (``num``) per buyer."""
    route_counts = ranked_routes.groupBy("userid").agg(
        count("*").cast("int").alias("routes")
    )
    ticket_counts = (
        with_predicted_rank(tickets, ranked_routes)
        .groupBy("userid")
        .agg(
            _sum_tickets().cast("int").alias("ticketsize"),
            _sum_tickets(isnotnull("rk")).cast("int").alias("num"),
        )
    )
    results = ticket_counts.join(route_counts, "userid", "left").fillna({"routes": 0})
    return results.select("userid", "routes", "ticketsize", "num")


def evaluate_by_buyer(tickets: DataFrame, ranked_routes: DataFrame) -> DataFrame:
    """Return each buyer's ``tickets`` and predictions, with ``num`` hits out of ``ticketsize``.

    ``predicted`` lists the predicted routes in rank order; ``predict`` holds them as a packed string.
    """
    purchased_routes = sort_array(collect_list(struct("dep", "arr", "tickets")))
    dep, arr = col("dep"), col("arr")
    is_hit = exists("routes", lambda route: (route.dep == dep) & (route.arr == arr))
    buyers = (
        tickets.join(group_routes_by_user(ranked_routes), "userid", "left")
        .groupBy("userid")
        .agg(
            _sum_tickets(is_hit).cast("int").alias("num"),
            _sum_tickets().cast("int").alias("ticketsize"),
            purchased_routes.alias("bought"),
            coalesce(first("routes"), array()).alias("routes"),
        )
    )
    repeated_routes = transform(
        "bought", lambda route: array_repeat(_codes(route), route.tickets.cast("int"))
    )
    return buyers.select(
        "userid",
        "num",
        "ticketsize",
        flatten(repeated_routes).alias("tickets"),
        transform("routes", _codes).alias("predicted"),
        packed_routes(col("routes")).alias("predict"),
    )


def hit_rate_by_rank(
    tickets: DataFrame, ranked_routes: DataFrame, max_rank: int
) -> DataFrame:
    """Compute top-``k`` ticket hits, buyer hits and hit rate for each ``k`` up to ``max_rank``."""
    cutoffs = range(1, max_rank + 1)
    buyers = (
        with_predicted_rank(tickets, ranked_routes)
        .groupBy("userid")
        .agg(
            _sum_tickets().alias("tickets"),
            *(_sum_tickets(col("rk") <= k).alias(f"hits_{k}") for k in cutoffs),
        )
    )
    cutoff_metrics = (
        struct(
            lit(k).alias("k"),
            _sum_tickets().alias("tickets"),
            zeroifnull(F.sum(f"hits_{k}")).alias("hits"),
            count("*").alias("users"),
            count_if(col(f"hits_{k}") > 0).alias("users_hit"),
        )
        for k in cutoffs
    )
    report = buyers.agg(array(*cutoff_metrics).alias("rows")).select(inline("rows"))
    return report.withColumn("hit_rate", try_divide("hits", "tickets"))


def day_and_cabin_accuracy(
    orders: DataFrame,
    order_details: DataFrame,
    ranked_routes: DataFrame,
    run_day: date,
    near_days: int,
) -> DataFrame:
    """Count ticket hits per rank ``rk``, and how many also match the predicted day or cabin."""
    actual_cols = [
        to_date("dep_time").alias("flown_on"),
        col("cabin").alias("flown_in"),
    ]
    hits = skew_join(
        count_tickets_per_route(orders, order_details, run_day, actual_cols),
        ranked_routes,
        USER_ROUTE_KEY,
    )
    error_days = F.abs(datediff("flown_on", real_date(col("depdate"))))
    return hits.groupBy("rk").agg(
        _sum_tickets().alias("tickets"),
        _sum_tickets(error_days == 0).alias("same_day"),
        _sum_tickets(error_days <= near_days).alias("near_day"),
        _sum_tickets(col("flown_in") == col("cabin")).alias("same_cabin"),
    )


def run_parameter_sweep(
    search_log: DataFrame,
    tickets: DataFrame,
    training_day: date,
    decay_percents: Sequence[int],
    windows: Sequence[int],
) -> DataFrame:
    """Count top-1 and top-5 ticket hits for every combination of decay and window length.

    The log is scanned once, and only buyers' searches are scored.
    """
    param_grid = list(product(decay_percents, windows))
    searches = filter_scorable_searches(search_log, [training_day], max(windows))
    daily_counts = (
        skew_join(
            searches, tickets.select("userid").distinct(), ["userid"], "left_semi"
        )
        .groupBy(*USER_ROUTE_KEY, age_in_days(training_day).alias("age"))
        .agg(count("*").alias("searches"))
    )
    rates = (
        F.sum(
            ScoringConfig(Decimal(percent) / 100, days).weight(
                col("age"), col("searches")
            )
        )
        for percent, days in param_grid
    )
    scores = (
        daily_counts.groupBy(*USER_ROUTE_KEY)
        .agg(array(*rates).alias("rates"))
        .select(*USER_ROUTE_KEY, posexplode("rates").alias("setting", "rate"))
        .filter(isnotnull("rate"))
    )
    hits = top_routes(scores, 5, per=["setting"]).join(tickets, list(USER_ROUTE_KEY))
    hit_counts = hits.groupBy("setting").agg(
        _sum_tickets(col("rk") == 1).alias("hits_top1"),
        _sum_tickets().alias("hits_top5"),
    )
    settings = tickets.agg(_sum_tickets().alias("tickets")).select(
        "tickets",
        posexplode(lit([list(pair) for pair in param_grid])).alias("setting", "pair"),
    )
    report = settings.join(hit_counts, "setting", "left").fillna(0)
    return report.selectExpr(
        "pair[0] AS decay_percent",
        "pair[1] AS window_days",
        "tickets",
        "hits_top1",
        "hits_top5",
    )
