"""Queries that evaluate predicted routes against paid tickets."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wayfare.jobs import preferences as jobs
from wayfare.jobs.daily import DailyRun
from wayfare.jobs.warehouse import import_tables, train_and_evaluate
from wayfare.plans import evaluation
from wayfare.plans.order_time import rank_routes_at_order_time
from wayfare.plans.preferences import ScoringConfig
from wayfare.plans.tickets import get_purchases
from wayfare.queries import RUN_DAY
from wayfare.scratch import new_scratch_path
from wayfare.sources.inputs import Inputs
from wayfare.sources.outputs import Outputs


def ticket_evaluation_job(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Count each buyer's recently paid tickets that match one of the five predicted routes.

    ``num`` is the hit count and ``ticketsize`` the ticket count. ``tickets`` and ``predicted`` are
    included for inspection. The predictions use today's searches, even those made after a
    purchase; :func:`point_in_time_evaluation` avoids this data leakage.
    """
    return jobs.evaluate(Inputs(spark, data_dir), Outputs.scratch(spark), day).drop(
        "predict"
    )


def daily_run(spark: SparkSession, data_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Run the full daily pipeline from an empty store and return each buyer's hits.

    Rankings use only the search log and today's searches, and rates are not rounded between stages.
    ``routes`` is the buyer's list length, ``num`` the hit count, ``ticketsize`` the ticket count.
    """
    pipeline = DailyRun(Inputs(spark, data_dir), Outputs.scratch(spark), day)
    pipeline.run()
    return pipeline.result("evaluate")


def catalog_tables_job(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Train and evaluate on catalog tables, then return each user's top route and ticket hits.

    Inputs are imported into a new database, and both result tables are read back by name. Buyers
    without searches have a null route, and searchers without tickets have counts of 0.
    """
    database = f"wayfare_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{at}}",
        at=new_scratch_path(spark, "database"),
    )
    routes_table = f"{database}.{jobs.BEST_ROUTES}"
    hits_table = f"{database}.{jobs.EVALUATION}"
    train_and_evaluate(
        import_tables(Inputs(spark, data_dir), database), day, routes_table, hits_table
    )
    joined = spark.table(routes_table).join(spark.table(hits_table), "userid", "full")
    count_cols = ["ticketsize", "num"]
    return joined.select("userid", "dep", "arr", "rate", *count_cols).fillna(
        0, count_cols
    )


def hit_rate_by_rank(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Compute the share of paid tickets that match the top k served routes, for k from 1 to 5.

    Returns one row per ``k``, showing the gain from each additional route displayed.
    """
    inputs = Inputs(spark, data_dir)
    ticket_counts = jobs.count_recent_tickets(inputs, day)
    served_routes = jobs.served_routes(inputs, day)
    return evaluation.hit_rate_by_rank(
        ticket_counts, served_routes, ScoringConfig().served_routes
    )


def day_and_cabin_accuracy(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Measure how often tickets on a predicted route also match the predicted date and cabin."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.read("air_orders")
    order_details = inputs.read("air_order_details")
    served_routes = jobs.served_routes(inputs, day)
    return evaluation.day_and_cabin_accuracy(
        orders, order_details, served_routes, day, near_days=3
    )


def point_in_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each purchased route using only the searches made before its order.

    Returns one row per paid order, buyer and route. Searches from the order date and the previous
    15 days are scored with the default time decay. A ``hit`` is a rank in the top five.
    """
    inputs = Inputs(spark, data_dir)
    purchases = get_purchases(
        inputs.read("air_orders"), inputs.read("air_order_details")
    )
    ranked_purchases = rank_routes_at_order_time(purchases, inputs.read("search_log"))
    return ranked_purchases.withColumnRenamed("userid", "user_id")


def decay_parameter_sweep(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Run a grid search over five decay factors and three lookback windows to tune the nightly job.

    Training uses only searches from before the ticket purchase dates. Returns one row per parameter
    combination, with its top-1 and top-5 ticket hits.
    """
    inputs = Inputs(spark, data_dir)
    return evaluation.run_parameter_sweep(
        inputs.read("search_log"),
        jobs.count_recent_tickets(inputs, day),
        training_day=day - timedelta(1),
        decay_percents=(30, 50, 70, 90, 100),
        windows=(3, 7, 15),
    )
