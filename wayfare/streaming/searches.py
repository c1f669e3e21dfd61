"""Streaming jobs that deduplicate the search log so each search is counted exactly once."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    struct,
    substring,
)

from wayfare.functions.airports import normalize_route
from wayfare.functions.clock import interval, time_bucket_start, time_bucket
from wayfare.operators.ranking import top_k
from wayfare.plans.searches import (
    has_online_key,
    members,
    to_online_rows,
    normalize_routes,
)
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs
from wayfare.sources.schemas import SCHEMAS
from wayfare.streaming.job import StreamJob
from wayfare.streaming.sinks import (
    BatchLog,
    KeyedTable,
    SearchDeduplicator,
    build_key_filter,
)


class SearchIngest(StreamJob):
    """Ingest the search log into the online table and quarantine rows without a valid key."""

    name = "online_searches"

    def __init__(self, inputs: Inputs, outputs: Outputs):
        super().__init__(inputs, outputs)
        online_schema = f"log_id bigint, {SCHEMAS['live_searches']}"
        self.online = SearchDeduplicator(outputs.table(self.name), online_schema)
        self.rejected = BatchLog(
            outputs.table("rejected_searches"), SCHEMAS["search_log"]
        )

    def source(self) -> DataFrame:
        return self.inputs.stream("search_log")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.online.admit(to_online_rows(batch_df), batch_id)
        self.rejected.append(batch_df.filter(~has_online_key()), batch_id)

    def result(self) -> DataFrame:
        return self.online.read()


class TrendingRoutes(StreamJob):
    """Maintain the ``k`` most searched routes per one-hour window, sliding every 30 minutes.

    Searches are counted in 30-minute buckets. Each micro-batch re-ranks only the affected windows.
    """

    name = "trending_routes"
    slide = timedelta(minutes=30)

    def __init__(self, inputs: Inputs, outputs: Outputs, k: int = 10):
        super().__init__(inputs, outputs)
        self.k = k
        base_schema = "slot bigint, dep string, arr string"
        self.seen = SearchDeduplicator(
            outputs.table(f"{self.name}_seen"), f"log_id bigint, {base_schema}"
        )
        self.counts = BatchLog(
            outputs.table(f"{self.name}_counts"), f"{base_schema}, searches bigint"
        )
        self.lists = KeyedTable(
            outputs.table(self.name),
            f"{base_schema}, searches bigint, rk int",
            ["slot", "rk"],
        )

    def source(self) -> DataFrame:
        searches = normalize_routes(self.inputs.stream("search_log")).filter(
            isnotnull("search_time")
        )
        slot = time_bucket(col("search_time"), self.slide)
        return searches.select("log_id", slot.alias("slot"), "dep", "arr")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_searches = self.seen.admit(batch_df, batch_id)
        new_counts = self.counts.append(
            new_searches.groupBy("slot", "dep", "arr").agg(
                count("*").alias("searches")
            ),
            batch_id,
        )
        min_slot = new_counts.agg(F.min("slot") - 1).scalar()
        previous_counts = self.counts.read(
            batch_id, lambda df: df.filter(col("slot") >= min_slot)
        )
        new_counts = self._by_window(new_counts)
        totals = (
            self._by_window(previous_counts)
            .transform(build_key_filter(new_counts, ["slot"]))
            .unionByName(new_counts)
            .groupBy("slot", "dep", "arr")
            .agg(F.sum("searches").alias("searches"))
        )
        order_by = [desc("searches"), "dep", "arr"]
        self.lists.upsert(top_k(totals, ["slot"], order_by, self.k), batch_id)

    def result(self) -> DataFrame:
        start_time = time_bucket_start(col("slot"), self.slide).cast("string")
        window_start = substring(start_time, 1, len("yyyy-MM-dd HH:mm")).alias(
            "window_start"
        )
        return self.lists.read().select(window_start, "rk", "dep", "arr", "searches")

    @staticmethod
    def _by_window(counts: DataFrame) -> DataFrame:
        """Explode each bucket's counts into its two sliding windows, keyed by starting ``slot``."""
        return counts.withColumn("slot", explode(array(col("slot") - 1, "slot")))


class SearchSessions(StreamJob):
    """Sessionize each member's searches, ending a session after inactivity longer than ``gap``.

    Searches in the same ``gap``-sized time bucket always share a session, so each micro-batch is
    pre-aggregated into one partial session per user and bucket. These are then merged with any
    existing sessions that overlap them or fall within the gap.
    """

    name = "search_sessions"

    def __init__(
        self, inputs: Inputs, outputs: Outputs, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(inputs, outputs)
        self.gap = gap
        search_schema = "userid string, session_end timestamp_ntz, log_id bigint, dep string, arr string"
        self.seen = SearchDeduplicator(
            outputs.table(f"{self.name}_seen"), search_schema
        )
        self.sessions = KeyedTable(
            outputs.table(self.name),
            f"{search_schema}, session_start timestamp_ntz, searches bigint",
            ["userid", "session_start"],
        )

    def source(self) -> DataFrame:
        searches = members(self.inputs.stream("search_log")).filter(
            isnotnull("search_time")
        )
        session_end = col("search_time").alias("session_end")
        return searches.select("userid", session_end, "log_id", *normalize_route())

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_searches = self.seen.admit(batch_df, batch_id)
        per_search_sessions = new_searches.selectExpr(
            "*", "session_end AS session_start", "1L AS searches"
        )
        partial_sessions = self._join(
            per_search_sessions.withColumn(
                "group", time_bucket(col("session_end"), self.gap)
            )
        )

        # session_end never decreases, so this filter is safe to push down to the changelog.
        cutoff = new_searches.agg(F.min("session_end") - interval(self.gap)).scalar()
        is_merge_candidate = col("session_end") >= cutoff
        user_filter = build_key_filter(new_searches, ["userid"])
        existing = self.sessions.read(
            batch_id, lambda df: user_filter(df.filter(is_merge_candidate))
        )
        self.sessions.exchange(
            existing, self._merge(partial_sessions.unionByName(existing)), batch_id
        )

    def result(self) -> DataFrame:
        columns = ("userid", "session_start", "session_end", "searches", "dep", "arr")
        return self.sessions.read().select(*columns)

    def _merge(self, sessions: DataFrame) -> DataFrame:
        """Merge each user's sessions that overlap or are at most ``gap`` apart."""
        user_window = Window.partitionBy("userid").orderBy(
            "session_start", "session_end"
        )
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = sessions.withColumn(
            "opens", col("session_start") > max_previous_end + interval(self.gap)
        )
        return self._join(
            flagged.withColumn("group", count_if("opens").over(user_window))
        )

    @staticmethod
    def _join(sessions: DataFrame) -> DataFrame:
        """Aggregate to one session per user and ``group``, with its last search's ID and route."""
        aggregated = sessions.groupBy("userid", "group").agg(
            F.min("session_start").alias("session_start"),
            F.sum("searches").alias("searches"),
            F.max(struct("session_end", "log_id", "dep", "arr")).alias("last"),
        )
        return aggregated.select("userid", "session_start", "searches", "last.*")
