"""Daily pipeline: train on the search log, publish, blend with today's searches, and evaluate.

Each stage reads its upstream table and records the run day, scoring config and upstream version
in its own table's properties. A stage is complete while those properties are up to date. A restart
therefore skips completed stages, and rerunning a stage invalidates its downstream stages.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from wayfare.jobs import preferences as jobs
from wayfare.plans import evaluation, preferences
from wayfare.plans.preferences import ScoringConfig
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs

# Ticket counts per user and route, published alongside the evaluation metrics.
PURCHASED_ROUTES = "bought_routes"


class _Stage(NamedTuple):
    follows: str | None
    inputs: tuple[str, ...]
    table: str


_STAGES = {
    "train": _Stage(None, ("search_log",), jobs.TOP_ROUTES),
    "publish": _Stage("train", (), jobs.BEST_ROUTES),
    "blend": _Stage("train", ("live_searches",), jobs.SERVED_ROUTES),
    "evaluate": _Stage("blend", ("air_orders", "air_order_details"), jobs.EVALUATION),
}
STAGES = tuple(_STAGES)


@dataclass(frozen=True)
class DailyRun:
    """Runs the pipeline stages for a single run day."""

    inputs: Inputs
    outputs: Outputs
    run_day: date
    scoring: ScoringConfig = ScoringConfig()

    def run(self, stages: Collection[str] = STAGES, redo: bool = False) -> list[str]:
        """Run the incomplete ``stages``, or all of them with ``redo``, and return those that ran."""
        self._check(stages)
        executed_stages = []
        for name in STAGES:
            if name in stages and (redo or not self.is_finished(name)):
                run_metadata = self._stamp(name)
                self.outputs.table(_STAGES[name].table).replace(
                    self._rows(name), **run_metadata
                )
                executed_stages.append(name)
        return executed_stages

    def is_finished(self, name: str) -> bool:
        return self.outputs.table(
            _STAGES[name].table
        ).current().properties == self._stamp(name)

    def result(self, name: str) -> DataFrame:
        """Read the table published by a stage."""
        return self.outputs.table(_STAGES[name].table).read()

    def _check(self, stages: Collection[str]) -> None:
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
            )
        for name in stages:
            upstream, input_tables, _ = _STAGES[name]
            if upstream and upstream not in stages and not self.is_finished(upstream):
                raise ValueError(
                    f"stage {name} needs stage {upstream} to run for {self.run_day}"
                )
            self.inputs.check(*input_tables)

    def _stamp(self, name: str) -> dict:
        upstream = _STAGES[name].follows
        upstream_version = (
            upstream and self.outputs.table(_STAGES[upstream].table).current().number
        )
        return {
            "run_day": str(self.run_day),
            "scoring": str(self.scoring),
            "source": upstream_version,
        }

    def _rows(self, name: str) -> DataFrame:
        run_day, scoring = self.run_day, self.scoring
        if name == "train":
            scores_df = preferences.score_routes(
                self.inputs.read("search_log"), run_day, scoring
            )
            return preferences.top_routes(scores_df, scoring.stored_routes)
        ranked_df = self.result(_STAGES[name].follows)
        if name == "publish":
            jobs.load_serving_cells(ranked_df, self.outputs, run_day)
            return preferences.best_routes(ranked_df)
        if name == "blend":
            live_searches_df = self.inputs.read("live_searches")
            return preferences.served_routes(
                ranked_df, live_searches_df, run_day, scoring
            )
        ticket_counts_df = self.outputs.replace(
            PURCHASED_ROUTES, jobs.count_recent_tickets(self.inputs, run_day)
        )
        return evaluation.count_hits_by_buyer(ticket_counts_df, ranked_df)
