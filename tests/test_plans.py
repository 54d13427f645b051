"""Physical plans: broadcast joins, one fact shuffle, pushed filters, no Python in the hot path."""

import os

import pytest

from tarmac.plans import gold as G
from tarmac.plans import inputs
from tarmac.plans.refresh import read_silver, write_bronze, write_silver
from tarmac.plans.silver import clean_flights


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_silver_has_one_fact_shuffle_and_broadcast_joins(spark, root):
    silver = inputs.silver(spark, root)
    silver.count()
    plan = silver._jdf.queryExecution().executedPlan().toString()
    text = plan
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    assert "hashpartitioning(flight_date" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text


def test_gold_plans_stay_in_the_jvm(spark, root):
    silver = inputs.silver(spark, root)
    for build in (G.airline_monthly_kpis, G.route_annual_performance, G.airport_monthly_performance, G.delay_cause_analysis):
        text = plan_text(build(silver))
        assert "EvalPython" not in text
        assert "PythonUDF" not in text


def test_stored_silver_scans_push_filters_and_prune_columns(spark, root):
    write_bronze(inputs.bronze(spark, root))
    from tarmac.plans.refresh import read_bronze

    write_silver(clean_flights(read_bronze(spark), inputs.airports(spark, root)))
    df = G.delay_cause_analysis(read_silver(spark))
    df.count()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    full = df._jdf.queryExecution().explainString(mode)
    pushed = [line for line in full.split("\n") if line.startswith("PushedFilters")]
    assert any("GreaterThan(arr_delay,0.0)" in p and "EqualTo(is_cancelled," in p for p in pushed)
    schemas = [line for line in full.split("\n") if line.startswith("ReadSchema")]
    assert schemas and all("origin_airport_name" not in r and "tail_number" not in r for r in schemas)


def test_top_ten_reports_limit_ranks_before_the_shuffle(spark, root):
    from tarmac.plans import reports

    silver = inputs.silver(spark, root)
    for df in (reports.busiest_airports_top10(silver), reports.busiest_routes_top10(G.route_annual_performance(silver))):
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        text = df._jdf.queryExecution().explainString(mode)
        assert "WindowGroupLimit" in text
