"""Test that sketch estimates stay within their error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import run_sql, collect_sorted_tuples
from wayfare.jobs.searches import sketch_audiences
from wayfare.plans import demand
from wayfare.queries.catalog import load_expected_sql
from wayfare.queries.fares.prices import approx_fare_quantiles
from wayfare.queries.searches.demand import approx_route_audience


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    user_ids_by_key = defaultdict(list)
    for row in run_sql(load_expected_sql("log_with_airports"), data_dir).to_pylist():
        if row["userid"] not in (None, "0") and None not in (row["dep"], row["arr"]):
            for period in (row["dt"], "all"):
                user_ids_by_key[row["dep"], row["arr"], period].append(row["userid"])

    for *key, search_count, estimated_users in approx_route_audience(
        spark, data_dir
    ).collect():
        user_ids = user_ids_by_key.pop(tuple(key))
        assert search_count == len(user_ids)
        assert estimated_users >= 1 and estimated_users == pytest.approx(
            len(set(user_ids)), rel=0.05, abs=2
        )
    assert not user_ids_by_key


def test_large_overlapping_audiences_are_not_double_counted(spark):
    log_df = spark.range(300_000).selectExpr(
        "'u' || id % 170000 AS userid",
        "'PEK' AS dep",
        "'SHA' AS arr",
        "id div 100000 AS dt",
    )
    (audience,) = demand.estimate_distinct_users(
        demand.audience_sketches(log_df)
    ).collect()
    assert audience.users == pytest.approx(170_000, rel=0.05)


def test_stored_sketches_match_recomputed_estimates_for_date_range(inputs, outputs):
    date_filter = col("dt").between("2024-12-10", "2024-12-18")
    stored_df = sketch_audiences(inputs, outputs).filter(date_filter)
    recomputed_df = demand.audience_sketches(
        inputs.read("search_log").filter(date_filter)
    )
    assert collect_sorted_tuples(
        demand.estimate_distinct_users(stored_df)
    ) == collect_sorted_tuples(demand.estimate_distinct_users(recomputed_df))


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    offers_sql = f"""
        SELECT dc, ac, cw, list(fp ORDER BY fp) AS prices FROM ({load_expected_sql("parse_fares")})
        WHERE line_id IN (SELECT line_id FROM fare_lines WHERE trim(kind, ' ') = 'zhifei')
            AND fp IS NOT NULL AND cw IS NOT NULL
        GROUP BY ALL"""
    groups = run_sql(offers_sql, data_dir).to_pylist()
    prices_by_key = {
        (group["dc"], group["ac"], group["cw"]): group["prices"] for group in groups
    }

    for row in approx_fare_quantiles(spark, data_dir).collect():
        prices = prices_by_key.pop((row.dc, row.ac, row.cw))
        assert row.offers == len(prices) and row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = (rank for rank, price in enumerate(prices, 1) if price == estimate)
            assert any(
                abs(rank - quantile * row.offers) <= row.offers / 100 + 1
                for rank in ranks
            )
    assert not prices_by_key
