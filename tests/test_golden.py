"""Twelve hand-built flights through silver and the four gold tables."""

import pytest

from builders import airports_frame, bronze_frame, golden_airports, golden_flights
from tarmac.operators.airports import clean_airports
from tarmac.plans import gold as G
from tarmac.plans.silver import clean_flights


@pytest.fixture(scope="module")
def silver(spark):
    df = clean_flights(bronze_frame(spark, golden_flights()), clean_airports(airports_frame(spark, golden_airports())))
    return df.cache()


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_row_flags(silver):
    rows = by(silver, "airline_code", "flight_number")
    expect = {
        ("C1", 1): ("EARLY", False, False, False),
        ("C1", 2): ("ON_TIME", False, False, False),
        ("C1", 3): ("MINOR_DELAY", False, False, False),
        ("C1", 4): ("MINOR_DELAY", False, True, False),
        ("C1", 5): ("MAJOR_DELAY", True, False, False),
        ("C1", 6): ("MAJOR_DELAY", True, False, False),
        ("C1", 7): ("CANCELLED", None, False, True),
        ("C1", 8): ("SEVERE_DELAY", None, False, False),
        ("C2", 1): ("SEVERE_DELAY", True, True, True),
        ("C3", 1): ("MINOR_DELAY", False, False, False),
        ("C4", 1): ("EARLY", False, False, False),
        ("C5", 1): ("MINOR_DELAY", False, True, False),
    }
    assert len(rows) == 12
    for key, (bucket, late, cause_mm, code_mm) in expect.items():
        r = rows[key]
        assert (r["delay_bucket"], r["is_arr_del15"], r["dq_delay_cause_mismatch"], r["dq_cancel_code_mismatch"]) == (
            bucket,
            late,
            cause_mm,
            code_mm,
        ), key
    assert rows[("C2", 1)]["dq_unknown_dest_airport"] is True
    assert rows[("C2", 1)]["dq_unknown_origin_airport"] is False
    assert len(silver.columns) == 58


def test_airline_kpis(silver):
    k = by(G.airline_monthly_kpis(silver), "airline_code")
    c1 = k[("C1",)]
    assert (c1.total_flights, c1.cancelled_flights, c1.delayed_flights) == (8, 1, 2)
    assert c1.avg_arr_delay_min == pytest.approx(91 / 6)
    assert (c1.p50_arr_delay, c1.p95_arr_delay) == (5.0, 60.0)
    assert (c1.on_time_pct, c1.cancellation_rate_pct, c1.delay_rate_pct) == (25.0, 12.5, 25.0)
    c4 = k[("C4",)]
    assert c4.on_time_pct == 100.0 and c4.avg_arr_delay_min is None
    ranks = {a[0]: r.monthly_rank for a, r in k.items()}
    assert ranks == {"C4": 1, "C1": 2, "C2": 3, "C3": 3, "C5": 3}
    on15 = by(G.on_time_15(silver), "airline_code")
    assert on15[("C1",)].on_time_15_pct == 50.0


def test_routes(silver):
    r = by(G.route_annual_performance(silver), "route_key")
    assert len(r) == 5
    ab = r[("AAA→BBB",)]
    assert ab.total_flights == 6 and ab.avg_arr_delay_min == 3.75 and ab.p95_arr_delay == 15.0
    assert ab.cancellation_rate_pct == 16.67
    assert r[("BBB→CCC",)].total_flights == 2 and r[("BBB→CCC",)].avg_arr_delay_min == 10.0


def test_airports(silver):
    a = by(G.airport_monthly_performance(silver), "origin_code")
    aaa = a[("AAA",)]
    assert aaa.total_departures == 8
    assert aaa.avg_arr_delay_min == pytest.approx(152 / 6)
    assert aaa.p95_arr_delay == 61.0 and aaa.delay_rate_pct == 37.5
    assert (aaa.airlines_operating, aaa.unique_destinations) == (2, 3)


def test_causes(silver):
    c = by(G.delay_cause_analysis(silver), "airline_code")
    assert ("C4",) not in c
    c1 = c[("C1",)]
    assert (c1.delayed_flights, c1.total_delay_min, c1.total_cause_min) == (4, 96.0, 76.0)
    assert (c1.carrier_pct, c1.weather_pct, c1.primary_cause) == (50.0, 50.0, "CARRIER")
    assert (c[("C2",)].nas_pct, c[("C2",)].primary_cause) == (100.0, "NAS")
    for k in ("C3", "C5"):
        assert c[(k,)].primary_cause == "LATE_AIRCRAFT" and c[(k,)].carrier_pct is None


def test_overall_summary(silver):
    s = G.overall_summary(silver).first()
    assert s.total_flights == 12
    # Over all late flown flights: carrier 38, weather 38, NAS 55 minutes.
    assert s.primary_cause == "NAS" and s.primary_cause_pct == 41.98
    assert (s.on_time_pct, s.on_time_15_pct) == (25.0, 58.33)


def test_padded_and_duplicated_airports(spark):
    from builders import airport, flight

    flights = [
        flight(FlightDate="2021-01-04", Reporting_Airline="C1", Flight_Number_Reporting_Airline=1, Origin="AAA", Dest="BBB"),
        flight(FlightDate="2021-01-04", Reporting_Airline="C1", Flight_Number_Reporting_Airline=2, Origin="AAA ", Dest="BBB"),
        flight(FlightDate="2021-01-04", Reporting_Airline="C1", Flight_Number_Reporting_Airline=3, Origin="AAA\t", Dest=None),
    ]
    listings = [airport("AAA"), airport(" BBB "), airport("BBB", "21"), airport("\\N"), airport(""), airport(None), airport("XXX", "90.1")]
    silver = clean_flights(bronze_frame(spark, flights), clean_airports(airports_frame(spark, listings)))
    rows = silver.select("flight_number", "origin_code", "dq_unknown_origin_airport", "dq_unknown_dest_airport").collect()
    counts = {}
    for r in rows:
        counts[r.flight_number] = counts.get(r.flight_number, 0) + 1
    assert counts == {1: 2, 2: 2, 3: 1}
    third = [r for r in rows if r.flight_number == 3][0]
    assert third.dq_unknown_origin_airport and third.dq_unknown_dest_airport
    groups = G.airport_monthly_performance(silver).select("origin_code").distinct().count()
    assert groups == 3


def test_options_trim_codes_unique_airports_unknown_labels(spark):
    from builders import airport, flight

    flights = [
        flight(FlightDate="2021-01-04", Reporting_Airline="C1", Flight_Number_Reporting_Airline=1, Origin="AAA", Dest="BBB", ArrDelay=5.0),
        flight(FlightDate="2021-01-04", Reporting_Airline="C1", Flight_Number_Reporting_Airline=1, Origin="AAA ", Dest="BBB", ArrDelay=9.0),
        flight(FlightDate="2021-01-04", Reporting_Airline="C2", Flight_Number_Reporting_Airline=2, Origin="BBB", Dest="AAA", Diverted=1.0),
    ]
    listings = [airport("AAA"), airport("AAA", "11"), airport("BBB")]
    raw, dim = bronze_frame(spark, flights), clean_airports(airports_frame(spark, listings))
    plain = clean_flights(raw, dim)
    assert plain.count() == 2 * 2 + 2  # both C1 keys and the C2 arrival meet the twice-listed AAA
    fixed = clean_flights(raw, dim, trim_codes=True, unique_airports=True, unknown_label="UNKNOWN")
    rows = sorted((r.airline_code, r.origin_code, r.delay_bucket, r.origin_lat) for r in fixed.collect())
    assert rows == [("C1", "AAA", "MINOR_DELAY", 10.0), ("C2", "BBB", "UNKNOWN", 10.0)]
    causes = {r.airline_code: r.primary_cause for r in G.delay_cause_analysis(fixed, unknown_label="NO_CAUSE_DATA").collect()}
    assert causes == {"C1": "NO_CAUSE_DATA"}
