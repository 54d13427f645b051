"""Row-level rules on hand-built values, including the awkward ones."""

import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.functions import measures as M
from tarmac.functions import rows as R


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_strict_date_parse(spark):
    values = ["2021-01-03", "2022-02-30", "2021-13-01", "n/a", "", None, "20210704", "2021-3-7", " 2021-01-03", "2021-01-03x"]
    got = one_col(spark, values, "string").select(R.parse_flight_date("x").alias("d")).collect()
    assert [r["d"] for r in got] == [datetime.date(2021, 1, 3)] + [None] * 9


def test_calendar_columns(spark):
    df = spark.createDataFrame([(datetime.date(2021, 1, 3),), (None,)], "flight_date date")
    rows = df.select(*[v.alias(k) for k, v in R.calendar_columns().items()]).collect()
    assert tuple(rows[0]) == (2021, 1, 1, "2021-01")
    assert tuple(rows[1]) == (None, None, None, None)


def test_hhmm_minutes(spark):
    values = [5, 1430, 1459, 2400, 1275, None]
    got = [r[0] for r in one_col(spark, values, "bigint").select(R.hhmm_to_minutes("x")).collect()]
    assert got == [5, 870, 899, 1440, 795, None]


def test_indicators_keep_null(spark):
    got = [r[0] for r in one_col(spark, [0.0, 1.0, 2.0, None], "double").select(R.indicator("x")).collect()]
    assert got == [False, True, True, None]


def test_late_is_strictly_above_fifteen(spark):
    got = [r[0] for r in one_col(spark, [15.0, 15.5, 16.0, None], "double").select(R.is_late("x")).collect()]
    assert got == [False, True, True, None]


@pytest.mark.parametrize(
    "arr,cancelled,label",
    [
        (None, 1.0, "CANCELLED"),
        (30.0, 2.0, "CANCELLED"),
        (-1.0, 0.0, "EARLY"),
        (0.0, 0.0, "ON_TIME"),
        (15.0, 0.0, "MINOR_DELAY"),
        (60.0, 0.0, "MAJOR_DELAY"),
        (61.0, 0.0, "SEVERE_DELAY"),
        (None, 0.0, "SEVERE_DELAY"),
        (None, None, "SEVERE_DELAY"),
        (-3.0, None, "EARLY"),
    ],
)
def test_delay_bucket(spark, arr, cancelled, label):
    df = spark.createDataFrame([(arr, cancelled)], "ArrDelay double, Cancelled double")
    assert df.select(R.delay_bucket()).first()[0] == label


def test_cause_mismatch_rules(spark):
    rows = [
        # (Cancelled, ArrDelay, five causes) -> flagged
        ((0.0, 20.0, 10.0, None, None, None, 5.0), False),  # off by exactly 5
        ((0.0, 20.0, 10.0, None, None, None, 4.0), True),  # off by 6
        ((0.0, 20.0, None, None, None, None, None), True),  # no cause data at all
        ((0.0, 5.0, None, None, None, None, None), False),
        ((1.0, 50.0, None, None, None, None, None), False),
        ((None, 50.0, None, None, None, None, None), False),
        ((0.0, None, None, None, None, None, None), False),
        ((0.0, 10.0, 30.0, None, None, None, None), True),  # causes exceed the delay
    ]
    cols = (
        "Cancelled double, ArrDelay double, CarrierDelay double, WeatherDelay double, NASDelay double, "
        "SecurityDelay double, LateAircraftDelay double"
    )
    df = spark.createDataFrame([r for r, _ in rows], cols)
    got = [r[0] for r in df.select(R.cause_mismatch()).collect()]
    assert got == [e for _, e in rows]


def test_cancel_code_mismatch(spark):
    rows = [((1.0, None), True), ((1.0, "A"), False), ((0.0, ""), True), ((0.0, None), False), ((None, "B"), False)]
    df = spark.createDataFrame([r for r, _ in rows], "Cancelled double, CancellationCode string")
    assert [r[0] for r in df.select(R.cancel_code_mismatch()).collect()] == [e for _, e in rows]


def test_route_ends_with_nulls(spark):
    df = spark.createDataFrame(
        [("BBB", "AAA"), ("AAA", "BBB"), (None, "BBB"), ("BBB", None), (None, None), ("AAA ", "AAA")],
        "origin_code string, dest_code string",
    )
    got = [tuple(r) for r in R.with_route(df).select("route_origin", "route_dest", "route_key").collect()]
    assert got == [
        ("AAA", "BBB", "AAA→BBB"),
        ("AAA", "BBB", "AAA→BBB"),
        ("BBB", None, "BBB"),
        (None, "BBB", "BBB"),
        (None, None, ""),
        ("AAA", "AAA ", "AAA→AAA "),
    ]


@pytest.mark.parametrize(
    "n,d,want",
    [(23, 4000, 0.58), (1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (0, 5, 0.0), (5, 5, 100.0), (1, 0, None), (-1, 8, -12.5)],
)
def test_pct_rounds_half_up_exactly(spark, n, d, want):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(M.pct("n", "d")).first()[0] == want


def test_distance_rule_and_expectation_outcomes(spark):
    from tarmac.operators.quality import SILVER_RULES, rule_outcomes

    rules = dict(SILVER_RULES)
    df = spark.createDataFrame([(0.0,), (1.0,), (10000.0,), (10001.0,), (None,)], "distance double")
    got = [r[0] for r in df.select(F.expr(rules["valid_distance"])).collect()]
    assert got == [False, True, True, False, True]
    codes = spark.createDataFrame([("AAA", "AAA"), ("AAA", "BBB"), (None, "BBB")], "origin_code string, dest_code string")
    outcome = rule_outcomes([("origin_ne_dest", rules["origin_ne_dest"])])["origin_ne_dest"]
    assert [r[0] for r in codes.select(outcome).collect()] == ["failed", "passed", "unknown"]
