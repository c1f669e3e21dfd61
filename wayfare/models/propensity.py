"""Predict a member's short-term purchase propensity for recently searched routes.

A logistic regression is trained on examples built at earlier cutoffs, whose labels are fully
observed by the prediction cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    to_date,
)

from wayfare.plans.preferences import USER_ROUTE_KEY, age_in_days
from wayfare.plans.searches import members, normalize_routes
from wayfare.plans.tickets import get_purchases
from wayfare.scratch import materialize

LOOKBACK_DAYS = 7
HORIZON_DAYS = 2
_NUM_TRAINING_CUTOFFS = 2
_FEATURES = (
    "ln(searches)",
    "ln(fresh_searches)",
    "ln(user_searches)",
    "searches / user_searches",
    "ln(1 + idle_hours)",
    "exp(-idle_hours / 12)",
    "span_days",
    "upcoming / searches",
    "CAST(just_bought AS double)",
)


def predict_purchase_propensity(
    search_log: DataFrame, orders: DataFrame, order_details: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the purchase ``probability`` from ``cutoff`` onward, per member and recent route."""
    before_cutoff = col("dt") < str(cutoff)
    cutoffs = [
        cutoff - timedelta(HORIZON_DAYS * i) for i in range(_NUM_TRAINING_CUTOFFS + 1)
    ]
    purchases = get_purchases(
        orders.filter(before_cutoff), order_details.filter(before_cutoff)
    )
    examples = materialize(_build_examples(search_log, purchases, cutoffs))
    examples = examples.withColumn("features", array_to_vector(col("features")))
    training = examples.filter(col("cutoff") < cutoff)
    to_score = examples.filter(col("cutoff") == cutoff)

    total, positives = training.agg(count("*"), count_if(col("label") == 1)).first()
    if positives in (0, total):
        return to_score.select(
            *USER_ROUTE_KEY, lit((positives + 1) / (total + 2)).alias("probability")
        )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(training)
    probability = vector_to_array(col("probability"))[1]
    return model.transform(to_score).select(
        *USER_ROUTE_KEY, probability.alias("probability")
    )


def _build_examples(
    search_log: DataFrame, purchases: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build pre-cutoff ``features`` and a post-cutoff ``label`` per cutoff, member and route."""
    keys = ["cutoff", *USER_ROUTE_KEY]
    exploded_cutoffs = explode(lit(list(cutoffs))).alias("cutoff")
    age = age_in_days(col("cutoff"))
    idle_hours = (
        expr("(CAST(cutoff AS timestamp_ntz) - search_time) div INTERVAL 1 MINUTE") / 60
    )
    start_date = min(cutoffs) - timedelta(LOOKBACK_DAYS)
    activity = (
        members(normalize_routes(search_log))
        .filter((col("dt") >= str(start_date)) & (col("dt") < str(max(cutoffs))))
        .select("*", exploded_cutoffs)
        .filter(age.between(1, LOOKBACK_DAYS))
        .groupBy(*keys)
        .agg(
            count("*").alias("searches"),
            F.sum(F.pow(0.5, age)).alias("fresh_searches"),
            greatest(F.min(coalesce(idle_hours, age * 24)), lit(0)).alias("idle_hours"),
            (F.max(age) - F.min(age)).alias("span_days"),
            count_if(col("pdate") >= col("cutoff").cast("string")).alias("upcoming"),
        )
    )
    days_since_cutoff = datediff(to_date("moment"), "cutoff")
    outcomes = (
        purchases.select("*", exploded_cutoffs)
        .groupBy(*keys)
        .agg(
            bool_or(days_since_cutoff.between(-HORIZON_DAYS, -1)).alias("just_bought"),
            bool_or(days_since_cutoff.between(0, HORIZON_DAYS - 1)).alias("label"),
        )
    )
    return (
        activity.join(outcomes, keys, "left")
        .fillna(False)
        .withColumn(
            "user_searches",
            F.sum("searches").over(Window.partitionBy("cutoff", "userid")),
        )
        .selectExpr(
            *keys,
            f"array({', '.join(_FEATURES)}) AS features",
            "double(label) AS label",
        )
    )
