"""Checks between layers: they pass after a refresh and notice a lost row."""

from builders import airports_frame, bronze_frame, flight, golden_airports
from tarmac.operators.airports import clean_airports
from tarmac.plans.refresh import full_refresh
from tarmac.plans.versions import layer_reconciliation


def leg(number, delay):
    """A made-up flight."""
    return flight(
        FlightDate="2021-01-04", Reporting_Airline="C1", Flight_Number_Reporting_Airline=number, Origin="AAA", Dest="BBB", ArrDelay=delay
    )


def test_layers_agree_until_a_row_is_lost(spark):
    bronze = bronze_frame(spark, [leg(1, 5.0), leg(2, -3.0), leg(2, -3.0)])
    full_refresh(spark, bronze, clean_airports(airports_frame(spark, golden_airports())))
    got = {r.table_name: (r.expected, r.actual, r.passed) for r in layer_reconciliation(spark, bronze).collect()}
    assert got["bronze_flightes"] == (3, 3, True)
    assert got["silver_flights"] == got["gold_airline_monthly_kpis"] == (2, 2, True)
    assert got["gold_delay_cause_analysis"] == (1, 1, True) and len(got) == 6
    more = bronze.union(bronze_frame(spark, [leg(3, 1.0)]))
    failed = [r.table_name for r in layer_reconciliation(spark, more).collect() if not r.passed]
    assert failed == ["bronze_flightes"]
