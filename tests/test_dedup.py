"""Repeated keys are told apart from single ones before any row moves."""

import datetime
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import bronze_frame, flight
from tarmac.operators.dedup import keep_latest, split_by_repeats
from tarmac.operators.models import CATEGORICAL, risk_pipeline
from tarmac.plans.audits import duplicate_key_report
from tarmac.plans.silver import latest_flights
from tarmac.sources.tables import overwrite_partitions, write_table


def keyed(spark):
    """Keys 0 to 999 once, 5 and NULL a second and third time."""
    rows = [(i, 0) for i in range(1000)] + [(5, 1), (5, 2), (None, 0), (None, 1)]
    return spark.createDataFrame(rows, "k long, v int").repartition(5)


def test_only_repeated_keys_are_set_aside(spark):
    single, repeated = split_by_repeats(keyed(spark), ["k"])
    assert {r.k for r in single.collect()} == set(range(1000)) - {5}
    assert sorted((r.k or -1, r.v) for r in repeated.collect()) == [(-1, 0), (-1, 1), (5, 0), (5, 1), (5, 2)]
    latest = {r.k: r.v for r in keep_latest(keyed(spark), ["k"], "v").collect()}
    assert latest == {i: 0 for i in range(1000)} | {5: 2, None: 1}


def test_duplicate_report_counts_repeated_flights_only(spark):
    def row(number, day):
        return flight(
            FlightDate="2021-04-05", Reporting_Airline=None, Flight_Number_Reporting_Airline=number, Origin="AAA", Dest="BBB",
            source_file=f"{day}.parquet", ingestion_time=datetime.datetime(2021, 5, day),
        )

    report = duplicate_key_report(bronze_frame(spark, [row(n, 1) for n in range(50)] + [row(7, 2)]))
    assert [(r.flight_number, r.copies, r.files) for r in report.collect()] == [(7, 2, 2)]
    assert "_bits" in report._jdf.queryExecution().optimizedPlan().toString()


def test_partitions_can_be_replaced_from_their_own_rows(spark):
    """Tasks keep files of several folders open instead of sorting, and nothing is lost on the way."""
    rows = spark.range(1000).select("id", (F.col("id") % 7).cast("string").alias("part"))
    write_table(rows, "t_own_rows", partition_by="part")
    stored = spark.read.table("t_own_rows")
    overwrite_partitions(stored.filter("part = '3'").withColumn("id", -F.col("id")), "t_own_rows")
    got = spark.read.table("t_own_rows")
    assert got.count() == 1000 and got.filter("id < 0").count() == rows.filter("part = '3'").count()


def test_flights_in_the_folder_of_their_month_stay_where_they_are(spark):
    """Flight 3 is corrected, 4 comes late and 5 has no date; the other flights are not moved."""

    def row(number, date="2021-04-05", day=1, month="04"):
        return flight(
            FlightDate=date, Reporting_Airline="C1", Flight_Number_Reporting_Airline=number, Origin="AAA", Dest="BBB",
            OriginState="AA", source_file=f"landing/year=2021/month={month}/{day}.parquet", ingestion_time=datetime.datetime(2021, 6, day),
        )

    rows = [row(n) for n in (1, 2, 3)] + [row(3, day=2), row(4, month="05"), row(5, date=None)]
    bronze = bronze_frame(spark, rows)
    gathered = latest_flights(bronze, by_folder=bronze.withColumn("OriginState", F.lit("stays")))
    got = {r.Flight_Number_Reporting_Airline: (r.OriginState, r.ingestion_time.day) for r in gathered.collect()}
    assert got == {1: ("stays", 1), 2: ("stays", 1), 3: ("AA", 2), 4: ("AA", 1), 5: ("AA", 1)}
    assert gathered.count() == 5


def test_risk_categories_are_indexed_in_one_pass(spark):
    indexers = [s for s in risk_pipeline().getStages() if "StringIndexer" in s.uid]
    assert [s.getInputCols() for s in indexers] == [CATEGORICAL]
