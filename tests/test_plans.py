"""Physical plans: broadcast dimensions, pruned scans, partial aggregation, no Python in SQL work."""

from __future__ import annotations

from airlake.operators import joins, reports, rollups
from airlake.sources.tables import read_star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_are_broadcast(spark, sf_dir):
    flights, airlines, airports = read_star(spark, sf_dir)
    plan = _plan(joins.gold_rows(flights, airlines, airports))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    flights, _, _ = read_star(spark, sf_dir)
    plan = _plan(reports.top_routes(flights))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<origin_airport:string,destination_airport:string>" in scan


def test_aggregates_combine_before_the_shuffle(spark, sf_dir):
    flights, _, _ = read_star(spark, sf_dir)
    plan = _plan(rollups.flights_by_airport(flights))
    assert "partial_sum" in plan and "Exchange hashpartitioning" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf_dir):
    flights, _, _ = read_star(spark, sf_dir)
    plan = _plan(reports.first_departures_all(flights))
    before_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_exchange


def test_relational_work_runs_no_python(spark, sf_dir):
    flights, airlines, airports = read_star(spark, sf_dir)
    for df in (reports.worst_arrival_per_airline(flights, airlines),
               rollups.flights_daily(flights), joins.gold_rows(flights, airlines, airports),
               reports.month_over_month(rollups.flights_monthly(flights))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
