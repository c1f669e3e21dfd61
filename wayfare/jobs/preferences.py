"""Jobs that compute, publish and evaluate route preferences."""

from datetime import date

from pyspark.sql import DataFrame

from wayfare.functions.clock import date_range
from wayfare.operators.cell_layout import RangeLayout
from wayfare.plans import evaluation, preferences, serving, tickets
from wayfare.plans.preferences import ScoringConfig
from wayfare.scratch import Steps
from wayfare.sources.cell_table import CellTable
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs

TOP_ROUTES = "top_routes"
TOP_ROUTES_BY_DAY = "top_routes_by_day"
BEST_ROUTES = "best_routes"
SERVING_CELLS = "serving_cells"
ROUTE_CELLS = "route_cells"
PACKED_STORE = "pref_store"
UNREADABLE_ENTRIES = "unreadable_entries"
SERVED_ROUTES = "served_routes"
RESPONSES = "responses"
EVALUATION = "evaluation"

BACKFILL_DAYS_PER_SCAN = 7


def rank_routes(
    inputs: Inputs, run_day: date, scoring: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Validate the search log and rank each user's routes from it."""
    inputs.check("search_log")
    scores_df = preferences.score_routes(inputs.read("search_log"), run_day, scoring)
    return preferences.top_routes(scores_df, scoring.stored_routes)


def nightly(
    inputs: Inputs,
    outputs: Outputs,
    run_day: date,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Rank routes once, and publish them as top routes, best routes and serving cells."""
    ranked_df = outputs.replace(TOP_ROUTES, rank_routes(inputs, run_day, scoring))
    publish_best_routes(ranked_df, outputs)
    load_serving_cells(ranked_df, outputs, run_day)
    return preferences.format_rankings(ranked_df)


def publish_best_routes(ranked_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite the best routes table with each user's top-ranked route."""
    return outputs.replace(BEST_ROUTES, preferences.best_routes(ranked_df))


def _get_or_create_serving_table(outputs: Outputs) -> CellTable:
    return outputs.cell_table(SERVING_CELLS).create(
        [serving.SERVING_FAMILY], max_versions=1
    )


def load_serving_cells(
    ranked_df: DataFrame, outputs: Outputs, run_day: date
) -> CellTable:
    """Bulk-load the ranked users' rows into the serving table, leaving other users unchanged."""
    table = _get_or_create_serving_table(outputs)
    table.tidy()
    cells_df = serving.serving_cells(ranked_df, run_day)
    table.bulk_load(
        cells_df, RangeLayout(whole_rows=True), settled=True, label=str(run_day)
    )
    return table


def put_routes(ranked_df: DataFrame, outputs: Outputs, run_day: date) -> CellTable:
    """Write all of a user's ranked routes to the same row, so only the best route is retained."""
    table = outputs.cell_table(ROUTE_CELLS).create(
        [serving.SERVING_FAMILY], max_versions=1
    )
    table.put(serving.build_route_puts(ranked_df, run_day), label=str(run_day))
    return table


def refresh_store(
    inputs: Inputs,
    outputs: Outputs,
    run_day: date,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Upsert this run's route lists into the packed serving table, seeded from the input if new."""
    ranked_df = rank_routes(inputs, run_day, scoring)
    store_table = outputs.table(PACKED_STORE)
    if not store_table.exists():
        inputs.check("pref_store")
        store_table.replace(inputs.read("pref_store"))
    return outputs.replace(
        PACKED_STORE, serving.upsert_route_lists(store_table.read(), ranked_df, run_day)
    )


def read_preference_store(inputs: Inputs) -> DataFrame:
    """Read and validate the ``pref_store`` input, or convert it if it points to serving cells."""
    if "rowkey" in inputs.read_or_empty("pref_store").columns:
        return serving.cells_to_store(inputs.read("pref_store"))
    inputs.check("pref_store")
    return inputs.read("pref_store")


def served_routes(
    inputs: Inputs, run_day: date, scoring: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Compute the routes served to users from the packed serving table and today's searches."""
    stored_scores_df = preferences.parse_stored_scores(inputs.read("pref_store"))
    return preferences.served_routes(
        stored_scores_df, inputs.read("live_searches"), run_day, scoring
    )


def count_recent_tickets(inputs: Inputs, run_day: date) -> DataFrame:
    """Count tickets paid for since the previous day, per user and route."""
    orders_df = inputs.read("air_orders")
    details_df = inputs.read("air_order_details")
    return tickets.count_tickets_per_route(orders_df, details_df, run_day)


def compose(
    inputs: Inputs,
    outputs: Outputs,
    run_day: date,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Publish every user's served routes and quarantine malformed stored entries."""
    inputs.check("live_searches")
    with Steps(inputs.spark) as steps:
        stored_scores_df = _parse_and_quarantine_scores(
            read_preference_store(inputs), outputs, steps
        )
        served_df = preferences.served_routes(
            stored_scores_df, inputs.read("live_searches"), run_day, scoring
        )
        return preferences.format_rankings(outputs.replace(SERVED_ROUTES, served_df))


def respond(
    inputs: Inputs,
    outputs: Outputs,
    run_day: date,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Publish every user's lookup response, in files sorted by user."""
    inputs.check("live_searches")
    store_df = read_preference_store(inputs)
    today_scores_df = preferences.score_current_day(
        inputs.read("live_searches"), run_day
    )
    blended_df = preferences.compose(
        preferences.parse_stored_scores(store_df), today_scores_df
    )
    return _publish_responses(blended_df, store_df, outputs, scoring)


def serve(
    inputs: Inputs,
    outputs: Outputs,
    run_day: date,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Publish served routes and responses from the nightly serving cells and today's searches."""
    inputs.check("live_searches")
    with Steps(inputs.spark) as steps:
        store_df = steps.keep(
            serving.cells_to_store(outputs.cell_table(SERVING_CELLS).writes())
        )
        today_scores_df = preferences.score_current_day(
            inputs.read("live_searches"), run_day
        )
        blended_df = steps.keep(
            preferences.compose(
                _parse_and_quarantine_scores(store_df, outputs, steps), today_scores_df
            )
        )
        _publish_responses(blended_df, store_df, outputs, scoring)
        scores_df = blended_df.drop("today_rate", "today_depdate")
        served_df = preferences.top_routes(scores_df, scoring.served_routes)
        return preferences.format_rankings(outputs.replace(SERVED_ROUTES, served_df))


def load_and_serve(
    inputs: Inputs,
    outputs: Outputs,
    run_day: date,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Seed the serving table from the packed store if new, load this run's cells, and serve."""
    ranked_df = rank_routes(inputs, run_day, scoring)
    inputs.check("live_searches")
    table = _get_or_create_serving_table(outputs)
    if table.is_new():
        inputs.check("pref_store")
        cells_df = serving.store_to_cells(inputs.read("pref_store"), run_day)
        table.bulk_load(cells_df, RangeLayout(whole_rows=True), settled=True)
    load_serving_cells(ranked_df, outputs, run_day)
    return serve(inputs, outputs, run_day, scoring)


def _parse_and_quarantine_scores(
    store_df: DataFrame, outputs: Outputs, steps: Steps
) -> DataFrame:
    """Parse packed entries once, quarantine malformed ones, and return the scores of the rest."""
    entries_df = steps.keep(preferences.stored_entries(store_df))
    outputs.table(UNREADABLE_ENTRIES).replace(
        preferences.unreadable_entries(entries_df)
    )
    return preferences.entries_to_scores(entries_df)


def _publish_responses(
    blended_df: DataFrame, store_df: DataFrame, outputs: Outputs, scoring: ScoringConfig
) -> DataFrame:
    responses_df = serving.responses(blended_df, store_df, scoring.served_routes)
    return outputs.replace(RESPONSES, responses_df.sortWithinPartitions("userid"))


def evaluate(
    inputs: Inputs,
    outputs: Outputs,
    run_day: date,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Publish the number of each buyer's recent tickets that match a served route."""
    inputs.check("air_orders", "air_order_details", "live_searches")
    store_df = read_preference_store(inputs)
    with Steps(inputs.spark) as steps:
        ticket_counts_df = steps.keep(count_recent_tickets(inputs, run_day))
        stored_scores_df = preferences.parse_stored_scores(
            preferences.filter_by_users(store_df, ticket_counts_df)
        )
        live_searches_df = inputs.read("live_searches")
        served_df = preferences.served_routes(
            stored_scores_df, live_searches_df, run_day, scoring, users=ticket_counts_df
        )
        return outputs.replace(
            EVALUATION, evaluation.evaluate_by_buyer(ticket_counts_df, served_df)
        )


def backfill(
    inputs: Inputs,
    outputs: Outputs,
    first_day: date,
    last_day: date,
    scoring: ScoringConfig = ScoringConfig(),
    redo: bool = False,
) -> DataFrame:
    """Backfill top routes for a date range, with one partition per run day.

    Each seven-day batch scans the log once and is published before the next begins. Days already
    computed with the same scoring config are skipped unless ``redo`` is set. Partitions outside
    the range are left unchanged.
    """
    if last_day < first_day:
        raise ValueError(f"the last day {last_day} is before the first day {first_day}")
    inputs.check("search_log")
    table = outputs.table(TOP_ROUTES_BY_DAY)
    day_by_partition = {
        f"run_day={day}": day for day in date_range(first_day, last_day)
    }
    scoring_by_partition = {} if redo else table.current().properties
    pending_partitions = [
        partition
        for partition in day_by_partition
        if scoring_by_partition.get(partition) != str(scoring)
    ]
    for start in range(0, len(pending_partitions), BACKFILL_DAYS_PER_SCAN):
        batch = pending_partitions[start : start + BACKFILL_DAYS_PER_SCAN]
        run_days = [day_by_partition[partition] for partition in batch]
        scores_df = preferences.score_routes_by_day(
            inputs.read("search_log"), run_days, scoring
        )
        ranked_df = preferences.top_routes(
            scores_df, scoring.stored_routes, per=["run_day"]
        )
        table.replace_partitions(
            ranked_df, "run_day", batch, **dict.fromkeys(batch, str(scoring))
        )
    return preferences.format_rankings(table.read(day_by_partition), "run_day")
