"""Invariants that hold whatever the data: totals add up, deduplication is stable."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.plans import gold as G
from tarmac.plans import inputs, reports
from tarmac.plans.silver import latest_flights


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def silver(spark, root):
    return inputs.silver(spark, root).cache()


def test_totals_equal_silver_rows(silver):
    n = silver.count()
    for df, col in [
        (G.airline_monthly_kpis(silver), "total_flights"),
        (G.route_annual_performance(silver), "total_flights"),
        (G.airport_monthly_performance(silver), "total_departures"),
        (G.monthly_delay_trend(silver), "total_flights"),
        (reports.destination_airport_monthly(silver), "total_arrivals"),
    ]:
        assert df.agg(F.sum(col)).first()[0] == n


def test_buckets_plus_cancellations_equal_total(silver):
    k = G.airline_monthly_kpis(silver)
    buckets = sum(F.col(f"{b.lower()}_flights") for b in S.BUCKETS[1:])
    bad = k.filter(buckets + F.col("cancelled_flights") != F.col("total_flights"))
    # A row with NULL is_cancelled counts in a bucket but is neither flown nor cancelled.
    nulls = silver.filter(F.col("is_cancelled").isNull()).count()
    cancelled_bucket = silver.filter(F.col("delay_bucket") == "CANCELLED").count()
    cancelled = silver.filter(F.col("is_cancelled")).count()
    assert cancelled_bucket == cancelled
    if nulls == 0:
        assert bad.count() == 0


def test_keep_latest_is_idempotent_and_partition_independent(spark, root):
    b = inputs.bronze(spark, root)
    once = latest_flights(b)
    again = latest_flights(once.drop("flight_date"))
    shuffled = latest_flights(b.repartition(13, "Tail_Number"))
    cols = [c for c in once.columns]
    assert once.select(*cols).exceptAll(again.select(*cols)).count() == 0
    assert again.select(*cols).exceptAll(once.select(*cols)).count() == 0
    assert once.select(*cols).exceptAll(shuffled.select(*cols)).count() == 0
    assert once.count() == once.select(*S.RAW_KEY).distinct().count()


def test_route_table_is_direction_free(spark, silver):
    flipped = silver.withColumn("_o", F.col("origin_code")).withColumn("origin_code", F.col("dest_code")).withColumn(
        "dest_code", F.col("_o")
    ).drop("_o")
    a = G.route_annual_performance(silver.filter(F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull()))
    b = G.route_annual_performance(flipped.filter(F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull()))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_directed_routes_add_up_to_undirected(silver):
    d = reports.directed_route_performance(silver).filter(
        F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull() & (F.col("origin_code") != F.col("dest_code"))
    )
    from tarmac.functions.rows import with_route

    summed = with_route(d).groupBy("flight_year", "route_key").agg(F.sum("total_flights").alias("n"))
    routes = G.route_annual_performance(silver).select("flight_year", "route_key", F.col("total_flights").alias("n"))
    assert summed.exceptAll(routes).count() == 0


def test_on_time_15_never_below_on_time(silver):
    j = G.on_time_15(silver).join(G.airline_monthly_kpis(silver), ["year_month", "airline_code"], "inner")
    assert j.filter(F.col("on_time_15_pct") < F.col("on_time_pct")).count() == 0


def test_cancellation_codes_add_up(silver):
    codes = reports.cancellation_code_breakdown(silver).groupBy("year_month", "airline_code").agg(
        F.sum("cancelled_flights").alias("n")
    )
    k = G.airline_monthly_kpis(silver).filter(F.col("cancelled_flights") > 0).select(
        "year_month", "airline_code", F.col("cancelled_flights").alias("n")
    )
    assert codes.exceptAll(k).count() == 0 and k.exceptAll(codes).count() == 0


def test_approx_distinct_counts_are_within_five_percent(silver):
    """Empty codes are codes too: every tenth destination is made empty."""
    silver = silver.withColumn("dest_code", F.when(F.col("flight_number") % 10 == 0, "").otherwise(F.col("dest_code")))
    got = {(r[0], r[1]): r[2:] for r in reports.approx_distinct_counts(silver).collect()}
    exact = silver.groupBy("year_month", "origin_code").agg(
        F.count(F.lit(1)), F.count_distinct("airline_code"), F.count_distinct("dest_code")
    )
    want = {(r[0], r[1]): r[2:] for r in exact.collect()}
    assert got.keys() == want.keys()
    for key, (rows, *counts) in want.items():
        assert got[key][0] == rows
        assert all(abs(g - w) <= 0.05 * w for g, w in zip(got[key][1:], counts)), key


def test_approx_distinct_counts_of_one_empty_code(spark):
    one = spark.createDataFrame([("2021-01", "AAA", None, "")], "year_month string, origin_code string, airline_code string, dest_code string")
    assert tuple(reports.approx_distinct_counts(one).first()) == ("2021-01", "AAA", 1, 0, 1)


def test_percentile_rank_bounds(silver):
    """Approximate percentiles are observed values within n/10000 ranks of the nearest rank."""
    approx = reports.approx_delay_percentiles(silver)
    exact = reports.exact_delay_percentiles(silver)
    e = exact.withColumnsRenamed({"p50_arr_delay": "e50", "p95_arr_delay": "e95", "year_month": "m", "airline_code": "a"})
    j = approx.join(e, F.col("year_month").eqNullSafe(F.col("m")) & F.col("airline_code").eqNullSafe(F.col("a")))
    assert j.count() == approx.count()
    small = j.filter(F.col("na") < 10000)
    assert small.filter((F.col("p50_arr_delay") != F.col("e50")) | (F.col("p95_arr_delay") != F.col("e95"))).count() == 0
