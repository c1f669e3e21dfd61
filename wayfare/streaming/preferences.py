"""Streaming jobs that incrementally update route preferences.

Both are streaming aggregations: partial aggregation combines a hot user's rows before the shuffle,
the state has one entry per user and route, and each micro-batch emits only the updated totals.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, zeroifnull

from wayfare.functions.route_text import RATE_DECIMALS
from wayfare.plans.preferences import (
    USER_ROUTE_KEY,
    ScoringConfig,
    age_in_days,
    parse_stored_scores,
    top_routes,
)
from wayfare.plans.searches import filter_scorable_searches, get_online_searches
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs
from wayfare.streaming.job import StreamJob
from wayfare.streaming.sinks import BatchLog, HashBuckets, KeyedTable, build_key_filter


class RouteScores(StreamJob):
    """Maintain each user's time-decayed route scores for one run day."""

    output_mode = "update"

    def __init__(
        self,
        inputs: Inputs,
        outputs: Outputs,
        run_day: date,
        scoring: ScoringConfig = ScoringConfig(),
    ):
        super().__init__(inputs, outputs)
        self.name = f"route_scores_{run_day}"
        self.run_day = run_day
        self.scoring = scoring
        self.scores = KeyedTable(
            outputs.table(self.name),
            """userid string, dep string, arr string, searches bigint, rate double,
               last_dt string, cabin string""",
            USER_ROUTE_KEY,
        )

    def source(self) -> DataFrame:
        search_log = self.inputs.stream("search_log")
        return (
            filter_scorable_searches(
                search_log, [self.run_day], self.scoring.window_days
            )
            .dropna(subset=["dep", "arr"])
            .groupBy(*USER_ROUTE_KEY)
            .agg(
                count("*").alias("searches"),
                F.sum(self.scoring.weight(age_in_days(self.run_day))).alias("rate"),
                F.max("dt").alias("last_dt"),
                max_by("cabin", "log_id").alias("cabin"),
            )
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


class ComposedPreferences(StreamJob):
    """Maintain the top routes served to each user who searches on the run day.

    Scores only increase during the day, so a user's new ranking can be computed from the previous
    ranking, the batch's routes and the stored routes without rereading earlier searches. The
    preference store is parsed once and hash-partitioned by user, so each micro-batch reads only
    the buckets containing its users.
    """

    output_mode = "update"
    buckets = HashBuckets("userid")

    def __init__(
        self,
        inputs: Inputs,
        outputs: Outputs,
        run_day: date,
        scoring: ScoringConfig = ScoringConfig(),
    ):
        super().__init__(inputs, outputs)
        self.name = f"served_routes_{run_day}"
        self.run_day = run_day
        self.scoring = scoring
        self.totals = BatchLog(
            outputs.table(f"{self.name}_totals"),
            "userid string, dep string, arr string, searches bigint",
        )
        self.stored = BatchLog(
            outputs.table(f"{self.name}_stored"),
            "userid string, dep string, arr string, rate double",
            self.buckets,
        )
        self.lists = KeyedTable(
            outputs.table(self.name),
            "userid string, rk int, dep string, arr string, searches bigint, rate double",
            ["userid", "rk"],
            self.buckets,
        )

    def source(self) -> DataFrame:
        searches = get_online_searches(
            self.inputs.stream("live_searches"), self.run_day
        )
        return searches.groupBy(*USER_ROUTE_KEY).agg(count("*").alias("searches"))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.stored.exists():
            self.stored.append(parse_stored_scores(self.inputs.read("pref_store")), 0)
        updated_totals = self.totals.append(batch_df, batch_id)
        user_filter = build_key_filter(updated_totals, ["userid"])
        bucket_ids = self.buckets.of(updated_totals)
        previous_top_routes = self.lists.read(batch_id, user_filter, bucket_ids).select(
            updated_totals.columns
        )
        stored_scores = self.stored.read(None, user_filter, bucket_ids)
        search_count = zeroifnull(F.max("searches"))
        rate = F.round(zeroifnull(F.max("rate")) + search_count, RATE_DECIMALS)
        scores = (
            updated_totals.unionByName(previous_top_routes)
            .unionByName(stored_scores, allowMissingColumns=True)
            .groupBy(*USER_ROUTE_KEY)
            .agg(search_count.alias("searches"), rate.alias("rate"))
        )
        self.lists.upsert(top_routes(scores, self.scoring.served_routes), batch_id)

    def result(self) -> DataFrame:
        return self.lists.read()
