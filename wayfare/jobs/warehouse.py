"""Training and evaluation jobs that read and write tables in the session catalog."""

from datetime import date

from wayfare.jobs.preferences import rank_routes, count_recent_tickets
from wayfare.plans import evaluation, preferences
from wayfare.plans.preferences import ScoringConfig
from wayfare.scratch import Steps
from wayfare.sources.inputs import CATALOG_PREFIX, Inputs
from wayfare.sources.schemas import DAY_PARTITION_COLUMN
from wayfare.sources.warehouse import replace_table

INPUT_TABLES = ("search_log", "live_searches", "air_orders", "air_order_details")


def import_tables(inputs: Inputs, database: str) -> Inputs:
    """Copy searches and orders to a database, partitioned by day; return inputs for the copies."""
    inputs.check(*INPUT_TABLES)
    for name in INPUT_TABLES:
        df = inputs.read(name)
        partition_cols = [
            column for column in df.columns if column == DAY_PARTITION_COLUMN
        ]
        replace_table(df, f"{database}.{name}", partition_cols)
    locations = {name: f"{CATALOG_PREFIX}{database}.{name}" for name in INPUT_TABLES}
    return Inputs(inputs.spark, inputs.folder, locations)


def train_and_evaluate(
    inputs: Inputs,
    run_day: date,
    best_routes_table: str,
    evaluation_table: str,
    scoring: ScoringConfig = ScoringConfig(),
) -> None:
    """Score the log once and overwrite the catalog tables of best routes and hits per buyer."""
    inputs.check(*INPUT_TABLES)
    with Steps(inputs.spark) as steps:
        ranked = steps.keep(rank_routes(inputs, run_day, scoring))
        replace_table(preferences.best_routes(ranked), best_routes_table)
        tickets = steps.keep(count_recent_tickets(inputs, run_day))
        live_searches = inputs.read("live_searches")
        served = preferences.served_routes(
            ranked, live_searches, run_day, scoring, users=tickets
        )
        replace_table(evaluation.count_hits_by_buyer(tickets, served), evaluation_table)
