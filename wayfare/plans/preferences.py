"""Route preference scoring and ranking per user.

A *scores* DataFrame has one row per ``userid, dep, arr``; null airport codes are valid key values.
``rate`` is the total weight of the user's searches, ``depdate`` the upper median of the searched
departure dates and ``cabin`` the cabin of the latest search. A *ranked* DataFrame adds the rank
``rk``, where 1 is the top route.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    zeroifnull,
)

from wayfare.functions.decay import RATE_DECIMAL_TYPE, decay_weight
from wayfare.functions.parsing import UNSIGNED_DECIMAL_PATTERN, full_match
from wayfare.functions.route_text import (
    RATE_DECIMALS,
    ROUTE_FIELDS,
    split_entry_fields,
    split_packed_entries,
    packed_routes,
    parse_rate,
)
from wayfare.operators.joins import skew_join
from wayfare.operators.ranking import latest, summarize_with_median, top_k
from wayfare.plans.searches import filter_scorable_searches, get_online_searches

USER_ROUTE_KEY = ("userid", "dep", "arr")


@dataclass(frozen=True)
class ScoringConfig:
    """Configuration for the route preference model."""

    decay: Decimal = Decimal("0.7")
    window_days: int = 15
    stored_routes: int = 6
    served_routes: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.decay <= 1:
            raise ValueError(f"decay must be above 0 and at most 1, got {self.decay}")
        if min(self.window_days, self.stored_routes, self.served_routes) < 1:
            raise ValueError(
                f"the window and the list lengths must be at least 1: {self}"
            )

    def weight(self, age: Column, search_count: Column | None = None) -> Column:
        """Return the decayed weight of searches ``age`` days old, or null outside the window."""
        return decay_weight(age, self.decay, self.window_days, search_count)


def age_in_days(run_day: Column | date) -> Column:
    """Return the number of days from a log row's ``dt`` to the run day."""
    return datediff(lit(run_day), col("dt").try_cast("date"))


def _preaggregate_searches(
    searches: DataFrame, order_col: str, weight: Column, *per: str
) -> DataFrame:
    """Pre-aggregate search counts and weights to reduce hot-key skew before the first shuffle."""
    return searches.groupBy(*USER_ROUTE_KEY, "depdate", "cabin", *per).agg(
        count("*").alias("searches"),
        F.sum(weight).alias("rate"),
        F.max(order_col).alias("arrival"),
    )


def _aggregate_route_scores(search_counts: DataFrame, *per: str) -> DataFrame:
    return summarize_with_median(
        search_counts,
        [*USER_ROUTE_KEY, *per],
        "depdate",
        "searches",
        max_by("cabin", "arrival").alias("cabin"),
        F.sum("rate").cast(RATE_DECIMAL_TYPE).alias("rate"),
    )


def score_routes(
    log: DataFrame, run_day: date, scoring: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Compute time-decayed route scores over the lookback window before the run day."""
    searches = filter_scorable_searches(log, [run_day], scoring.window_days)
    return _aggregate_route_scores(
        _preaggregate_searches(searches, "log_id", scoring.weight(age_in_days(run_day)))
    )


def score_routes_by_day(
    log: DataFrame, run_days: Sequence[date], scoring: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Compute :func:`score_routes` for each ``run_day`` in a single scan of the log.

    Daily counts are shuffled before being exploded to the run days they contribute to.
    """
    age = age_in_days(col("run_day"))
    search_counts = (
        _preaggregate_searches(
            filter_scorable_searches(log, run_days, scoring.window_days),
            "log_id",
            lit(1),
            "dt",
        )
        .repartition(*USER_ROUTE_KEY)
        .withColumn("run_day", explode(lit(list(run_days))))
        .filter(age.between(1, scoring.window_days))
        .filter(col("depdate") >= col("run_day").cast("string"))
        .withColumn("rate", scoring.weight(age, col("searches")))
    )
    return _aggregate_route_scores(search_counts, "run_day")


def score_current_day(
    live_searches: DataFrame, run_day: date, users: DataFrame | None = None
) -> DataFrame:
    """Score the run day's searches with a weight of 1 each, optionally filtered to ``users``."""
    return _aggregate_route_scores(
        _preaggregate_searches(
            filter_by_users(get_online_searches(live_searches, run_day), users),
            "rowkey",
            lit(1),
        )
    )


def top_routes(scores: DataFrame, k: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` routes by rate for each user and ``per`` group.

    Ties are broken by airport codes in ascending order.
    """
    return top_k(scores, ["userid", *per], [desc("rate"), "dep", "arr"], k)


def stored_entries(store: DataFrame) -> DataFrame:
    """Explode the serving table's packed text into one row per non-empty ``entry``.

    ``pos`` is the entry's 1-based position and ``ok`` flags well-formed entries. The five route
    fields are returned as strings, or as nulls if the entry is malformed.
    """
    exploded = store.select(
        "userid", posexplode(split_packed_entries(col("data"))).alias("at", "entry")
    )
    fields = col("fields")
    is_valid = (size(fields) == len(ROUTE_FIELDS)) & full_match(
        element_at(fields, -1), UNSIGNED_DECIMAL_PATTERN
    )
    return (
        exploded.filter("entry != ''")
        .withColumn("fields", split_entry_fields(col("entry")))
        .withColumn("ok", is_valid)
        .selectExpr(
            "userid",
            "at + 1 AS pos",
            "entry",
            "ok",
            *(
                f"IF(ok, fields[{i}], NULL) AS {name}"
                for i, name in enumerate(ROUTE_FIELDS)
            ),
        )
    )


def unreadable_entries(entries: DataFrame) -> DataFrame:
    """Return the malformed :func:`stored_entries` rows that :func:`entries_to_scores` skips."""
    return entries.filter("NOT ok").select("userid", "pos", "entry")


def entries_to_scores(entries: DataFrame) -> DataFrame:
    """Convert :func:`stored_entries` to scores with six decimal places.

    Deduplicates by user and route, keeping the last valid entry.
    """
    valid_entries = entries.filter("ok").withColumn("rate", parse_rate(col("rate")))
    return latest(
        valid_entries.select("userid", *ROUTE_FIELDS, "pos"), USER_ROUTE_KEY, ["pos"]
    ).drop("pos")


def parse_stored_scores(store: DataFrame) -> DataFrame:
    """Parse scores from the serving table's packed text."""
    return entries_to_scores(stored_entries(store))


def filter_by_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    """Keep rows whose ``userid`` is in ``users``, or all rows if ``users`` is None."""
    if users is None:
        return df
    return skew_join(df, users.select("userid").distinct(), ["userid"], "left_semi")


def compose(stored_scores: DataFrame, today_scores: DataFrame) -> DataFrame:
    """Merge stored scores with today's scores.

    Sums the rates, takes the later departure date and prefers today's cabin. ``today_rate`` and
    ``today_depdate`` hold today's values, and are null for routes not searched today.
    """
    today_scores = today_scores.withColumn(
        "rate", col("rate").cast(stored_scores.schema["rate"].dataType)
    )
    combined = stored_scores.select("userid", *ROUTE_FIELDS).unionByName(
        today_scores.selectExpr("*", "rate AS today_rate", "depdate AS today_depdate"),
        allowMissingColumns=True,
    )
    # Rates parsed from text have six decimals. Round their sums so float error can't break ties.
    total_rate = F.sum("rate")
    needs_rounding = dict(stored_scores.dtypes)["rate"] == "double"
    return combined.groupBy(*USER_ROUTE_KEY).agg(
        F.max("depdate").alias("depdate"),
        max_by("cabin", isnotnull("today_rate")).alias("cabin"),
        (F.round(total_rate, RATE_DECIMALS) if needs_rounding else total_rate).alias(
            "rate"
        ),
        F.sum("today_rate").alias("today_rate"),
        F.max("today_depdate").alias("today_depdate"),
    )


def served_routes(
    stored_scores: DataFrame,
    live_searches: DataFrame,
    run_day: date,
    scoring: ScoringConfig = ScoringConfig(),
    users: DataFrame | None = None,
) -> DataFrame:
    """Rank the routes to serve from stored scores and all of today's searches.

    If ``users`` is given, only those users are included.
    """
    merged_scores = compose(
        filter_by_users(stored_scores, users),
        score_current_day(live_searches, run_day, users),
    )
    return top_routes(
        merged_scores.select("userid", *ROUTE_FIELDS), scoring.served_routes
    )


def format_rankings(ranked: DataFrame, *leading_cols: str) -> DataFrame:
    """Select the report columns from ranked routes and cast ``rate`` to double."""
    report = ranked.select(*leading_cols, "userid", "rk", *ROUTE_FIELDS)
    return report.withColumn("rate", col("rate").cast("double"))


def best_routes(ranked: DataFrame) -> DataFrame:
    """Return each user's top-ranked route in report format."""
    return format_rankings(ranked).filter("rk = 1").drop("rk")


def compute_route_churn(stored_scores: DataFrame, ranked: DataFrame) -> DataFrame:
    """Count the ``kept``, ``entered`` and ``dropped`` routes for each user in the new ranking.

    Routes are compared after a serialization round trip, which turns a null code into the string
    "null". Routes that fail the round trip, e.g. with a comma in a code, count as ``unstorable``.
    ``new_best`` is true if the top storable route is absent from the stored scores.
    """
    packed = packed_routes(array(struct(*ROUTE_FIELDS)))
    serialized_routes = ranked.select(
        struct("userid", "rk").alias("userid"), packed.alias("data")
    )
    storable_routes = (
        stored_entries(serialized_routes).filter("ok").select("userid.*", "dep", "arr")
    )
    routes = (
        stored_scores.select(*USER_ROUTE_KEY, lit(True).alias("stored"))
        .unionByName(storable_routes, allowMissingColumns=True)
        .groupBy(*USER_ROUTE_KEY)
        .agg(
            *map(
                expr, ("count(stored) > 0 AS stored", "min(rk) AS rk", "count(rk) AS n")
            )
        )
    )
    was_stored = col("stored")
    is_ranked = isnotnull("rk")
    ranked_flags = ranked.select("userid", lit(True).alias("listed"))
    return (
        routes.unionByName(ranked_flags, allowMissingColumns=True)
        .groupBy("userid")
        .agg(
            count_if(is_ranked & was_stored).alias("kept"),
            count_if(is_ranked & ~was_stored).alias("entered"),
            count_if(~is_ranked & was_stored).alias("dropped"),
            min_by(~was_stored, "rk").eqNullSafe(True).alias("new_best"),
            (count("listed") - zeroifnull(F.sum("n"))).alias("unstorable"),
        )
        .filter("kept + entered + unstorable > 0")
    )
