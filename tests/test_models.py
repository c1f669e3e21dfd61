"""Test that the models beat simple baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_matches_sql,
    create_df,
    run_sql,
    get_sample_data_dir,
    collect_sorted_tuples,
)
from wayfare.models import propensity, segments
from wayfare.models.fare_forecast import forecast_fares
from wayfare.models.recommender import recommend_routes
from wayfare.plans.fare_prices import get_priced_lines
from wayfare.queries import predictions
from wayfare.queries.catalog import load_expected_sql

LAST_WEEK = date(2024, 12, 14)
LAST_DAYS = date(2024, 12, 19)
USER_ROUTE = ["userid", "dep", "arr"]


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_expected_sql(name), data_dir).to_pandas()


def searched(data_dir: str, start_date: str, end_date: str) -> set[tuple]:
    """Return registered users' distinct (userid, dep, arr) with ``start_date <= dt < end_date``."""
    log_pdf = table("routed_searches", data_dir).dropna(subset="userid")
    filtered_pdf = log_pdf[
        (log_pdf.userid != "0")
        & (log_pdf["dt"] >= start_date)
        & (log_pdf["dt"] < end_date)
    ]
    return set(filtered_pdf[USER_ROUTE].itertuples(index=False, name=None))


def group_routes_by_user(searches: set[tuple]) -> dict[str, set]:
    routes_by_user = defaultdict(set)
    for user, *route in searches:
        routes_by_user[user].add(tuple(route))
    return routes_by_user


def test_recommender_returns_top_five_unseen_routes_per_user(spark, data_dir):
    routes_by_user = group_routes_by_user(searched(data_dir, "", str(LAST_WEEK)))
    all_routes = set().union(*routes_by_user.values())
    recommendations = defaultdict(list)
    for row in predictions.route_recommender(spark, data_dir).sort("rk").collect():
        recommendations[row.userid].append(row)

    assert set(recommendations) <= set(routes_by_user)
    for user, seen_routes in routes_by_user.items():
        rows, unseen_routes = recommendations[user], all_routes - seen_routes
        scores = [row.score for row in rows]
        assert [row.rk for row in rows] == list(
            range(1, min(5, len(unseen_routes)) + 1)
        )
        assert len({(row.dep, row.arr) for row in rows} & unseen_routes) == len(rows)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommender_gets_at_least_twice_the_hits_of_popularity_baseline(spark):
    data_dir = get_sample_data_dir("sf0.01")
    training = searched(data_dir, "", str(LAST_WEEK))
    held_out = searched(data_dir, str(LAST_WEEK), str(date.max))
    user_counts = Counter(search[1:] for search in training)
    popular_routes = sorted(user_counts, key=lambda route: (-user_counts[route], route))
    baseline = {
        (user, *route)
        for user, seen_routes in group_routes_by_user(training).items()
        for route in islice(
            (route for route in popular_routes if route not in seen_routes), 5
        )
    }
    recommended = set(
        collect_sorted_tuples(
            predictions.route_recommender(spark, data_dir), *USER_ROUTE
        )
    )
    assert len(recommended & held_out) >= 2 * len(baseline & held_out) > 0


def test_recommender_ignores_held_out_searches(inputs):
    log_df = inputs.read("search_log")
    train_df = log_df.where(col("dt") < str(LAST_WEEK))
    assert collect_sorted_tuples(
        recommend_routes(log_df, LAST_WEEK)
    ) == collect_sorted_tuples(recommend_routes(train_df, LAST_WEEK))


def test_propensity_meets_auc_threshold_and_is_calibrated(spark):
    data_dir = get_sample_data_dir("sf0.01")
    details_pdf = table("details_with_airports", data_dir)
    paid_pdf = details_pdf[
        details_pdf.paid & (details_pdf.create_time >= str(LAST_DAYS))
    ]
    purchases = set(zip(paid_pdf.user_id, paid_pdf.dep, paid_pdf.arr))
    scored_pdf = (
        predictions.purchase_propensity(spark, data_dir)
        .toPandas()
        .set_index(USER_ROUTE)
    )
    assert sorted(scored_pdf.index) == sorted(
        searched(data_dir, "2024-12-12", str(LAST_DAYS))
    )

    is_positive = scored_pdf.index.isin(purchases)
    probability = scored_pdf.probability
    mean_negatives_outranked = (
        probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~is_positive).sum() >= 0.75
    assert (
        probability.between(0, 1).all()
        and 0.5 <= probability.mean() / is_positive.mean() <= 2
    )


def test_propensity_ignores_held_out_rows(inputs):
    full_dfs = [
        inputs.read(name) for name in ("search_log", "air_orders", "air_order_details")
    ]
    train_dfs = [df.where(col("dt") < str(LAST_DAYS)) for df in full_dfs]
    full_scores, train_only_scores = (
        {
            row[:3]: row[3]
            for row in propensity.predict_purchase_propensity(*dfs, LAST_DAYS).collect()
        }
        for dfs in (full_dfs, train_dfs)
    )
    assert len(set(full_scores.values())) > 1 and full_scores == pytest.approx(
        train_only_scores
    )


def test_fare_forecasts_beat_route_mean_baseline(spark):
    data_dir = get_sample_data_dir("sf0.01")
    priced_pdf = table("priced_fare_lines", data_dir)
    route_means = (
        priced_pdf[priced_pdf.search_day < LAST_DAYS]
        .groupby(["dc", "ac"])
        .price.mean()
        .rename("usual")
    )
    held_out_pdf = priced_pdf[priced_pdf.search_day >= LAST_DAYS].merge(
        route_means, on=["dc", "ac"]
    )
    forecasts_pdf = predictions.fare_forecast(spark, data_dir).toPandas()
    joined_pdf = held_out_pdf.merge(
        forecasts_pdf, on=["line_id", "dc", "ac", "da", "price"]
    )
    assert (
        len(joined_pdf) == len(held_out_pdf) == len(forecasts_pdf)
        and (joined_pdf.forecast > 0).all()
    )
    mae = joined_pdf[["forecast", "usual"]].sub(joined_pdf.price, axis=0).abs().mean()
    assert mae.forecast <= 0.75 * mae.usual


def test_fare_forecasts_ignore_held_out_prices(inputs):
    priced_df = get_priced_lines(inputs.read("fare_lines"))
    is_held_out = col("search_day") >= LAST_DAYS
    masked_df = priced_df.withColumn(
        "price", when(is_held_out, 1).otherwise(col("price"))
    )
    forecasts, masked_forecasts = (
        dict(forecast_fares(df, LAST_DAYS)["line_id", "forecast"].collect())
        for df in (priced_df, masked_df)
    )
    assert all(
        0 < forecast < np.inf for forecast in forecasts.values()
    ) and forecasts == pytest.approx(masked_forecasts)


def test_search_profiles(spark, data_dir):
    profiles_df = segments.search_profiles(
        spark.read.parquet(f"{data_dir}/search_log.parquet")
    )
    assert_matches_sql(profiles_df, "search_profiles", data_dir)


def test_segments_have_low_within_cluster_variance(spark):
    users_pdf = predictions.traveller_segments(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()
    features = np.c_[
        np.log(users_pdf[["searches", "routes", "active_days"]]),
        users_pdf.premium_share,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = users_pdf.segment.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == set(range(5))
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.32 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_five(spark, distinct):
    profiles_df = create_df(
        spark,
        [(f"u{i}", min(i + 1, distinct), 1, 1, 0.1) for i in range(40)],
        "userid string, searches bigint, routes bigint, active_days bigint, premium_share double",
    )
    segment_ids = {row.segment for row in segments.segment(profiles_df).collect()}
    assert segment_ids == set(range(1, min(distinct, 5) + 1))
