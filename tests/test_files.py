"""Files and tables: publishing, typed reads, period loads with restart, compaction, JSON airports."""

import glob
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.plans import inputs
from tarmac.plans.loads import compact_table, ingest_periods
from tarmac.sources.airports import read_airports
from tarmac.sources.flights import read_delivery_files
from tarmac.sources.tables import overwrite_partitions, table_comment, table_properties, write_table


def test_write_table_publishes_comment_properties_and_survives_a_failed_write(spark):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    write_table(df, "t_publish", comment="a test table", properties={"quality": "gold"})
    assert table_comment(spark, "t_publish") == "a test table"
    assert table_properties(spark, "t_publish")["quality"] == "gold"
    bad = spark.range(5).withColumn("x", F.expr("assert_true(id < 3)"))
    with pytest.raises(Exception):
        write_table(bad, "t_publish", comment="broken")
    assert sorted(r.x for r in spark.read.table("t_publish").collect()) == [0, 2, 4, 6, 8]
    write_table(df.filter("id > 2"), "t_publish", comment="again", properties={"quality": "gold"})
    assert spark.read.table("t_publish").count() == 2


def _write_delivery(path, arr_delay_type):
    """A made-up delivery file where ArrDelay is stored with the given Arrow type."""
    cols = {c: pa.array([None, None], type=pa.string()) for c in S.FLIGHT_COLUMNS}
    for f in S.FLIGHT_SCHEMA.fields:
        if f.dataType.simpleString() == "double":
            cols[f.name] = pa.array([1.0, 2.0], type=pa.float64())
        elif f.dataType.simpleString() == "bigint":
            cols[f.name] = pa.array([100, 200], type=pa.int64())
    cols["ArrDelay"] = pa.array([7, -3], type=arr_delay_type)
    cols["FlightDate"] = pa.array(["2021-01-04", "2021-01-05"])
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(cols), path)


def test_typed_read_casts_other_numeric_types(spark, scratch):
    _write_delivery(f"{scratch}/landing/year=2021/month=01/a.parquet", pa.int64())
    _write_delivery(f"{scratch}/landing/year=2021/month=02/b.parquet", pa.float64())
    df = read_delivery_files(spark, f"{scratch}/landing", at="2024-01-01 00:00:00", cast_types=True)
    assert df.columns == S.BRONZE_COLUMNS
    assert dict(df.dtypes)["ArrDelay"] == "double"
    assert sorted(r.ArrDelay for r in df.collect()) == [-3.0, -3.0, 7.0, 7.0]
    assert {r.source_file.split("/")[-1] for r in df.collect()} == {"a.parquet", "b.parquet"}
    with pytest.raises(Exception):
        read_delivery_files(spark, f"{scratch}/landing/year=2021/month=01").collect()


def test_multi_airport_json(spark, scratch):
    # Made-up listings in the delivered multi-line JSON layout, with the \N marker.
    listings = [
        {"airport_id": 1, "name": "A", "city": "X", "country": "C", "iata": "AAA", "latitude": "10.5", "longitude": "20", "timezone": "\\N", "tz_database": "\\N"},
        {"airport_id": 2, "name": "B", "city": None, "country": "C", "iata": "\\N", "latitude": "1", "longitude": "2", "timezone": "1", "tz_database": "Z"},
        {"airport_id": 3, "name": "C", "city": "Y", "country": "C", "iata": " CCC ", "latitude": "90", "longitude": "-180", "timezone": "5.5", "tz_database": "Z"},
    ]
    path = os.path.join(scratch, "airports.json")
    with open(path, "w") as fh:
        json.dump(listings, fh, indent=2)
    from tarmac.operators.airports import clean_airports

    rows = {r.iata: r for r in clean_airports(read_airports(spark, path)).collect()}
    assert set(rows) == {"AAA", "CCC"}
    assert rows["AAA"].tz_offset is None and rows["CCC"].tz_offset == 5.5 and rows["CCC"].lat == 90.0


@pytest.fixture()
def deliveries(spark, data_dir):
    bronze = inputs.bronze(spark, os.path.join(data_dir, "sf0.001"))
    return bronze.unionByName(bronze.limit(3).withColumn(S.SOURCE_FILE, F.lit("landing/no_period.parquet")))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_yearly_load_keeps_rows_of_a_table_without_partitions(spark, deliveries):
    write_table(deliveries.filter(F.col(S.SOURCE_FILE).contains("year=2021")), "t_flat")
    with pytest.raises(ValueError):
        overwrite_partitions(deliveries, "t_flat")
    ingest_periods(spark, deliveries, years=[2022], table="t_flat")
    assert {r[0] for r in spark.read.table("t_flat").select("year").distinct().collect()} == {2021, 2022}


def test_compaction_caps_rows_per_file(spark, data_dir, scratch):
    silver = inputs.silver(spark, os.path.join(data_dir, "sf0.001"))
    out, path = compact_table(spark, silver, max_records_per_file=100, path=f"{scratch}/compacted")
    assert out.exceptAll(silver).count() == 0 and silver.exceptAll(out).count() == 0
    files = glob.glob(f"{path}/year_month=*/*.parquet")
    assert files and max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 100
    assert any("__HIVE_DEFAULT_PARTITION__" in f for f in files)


def test_period_read_prunes_folders_and_keeps_folder_months(spark, scratch):
    from tarmac.sources.flights import read_delivery_periods

    _write_delivery(f"{scratch}/landing/year=2021/month=01/a.parquet", pa.float64())
    _write_delivery(f"{scratch}/landing/year=2022/month=03/b.parquet", pa.float64())
    df = read_delivery_periods(spark, f"{scratch}/landing", years=[2022], at="2024-01-01 00:00:00")
    rows = df.collect()
    assert {(r.year, r.month) for r in rows} == {(2022, 3)} and len(rows) == 2
    assert df.columns == S.BRONZE_COLUMNS + ["year", "month"]
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_typed_read_casts_doubles_to_bigint_columns(spark, scratch):
    _write_delivery(f"{scratch}/landing/year=2021/month=01/a.parquet", pa.float64())
    made_up = pq.read_table(f"{scratch}/landing/year=2021/month=01/a.parquet")
    idx = made_up.schema.get_field_index("Flight_Number_Reporting_Airline")
    made_up = made_up.set_column(idx, "Flight_Number_Reporting_Airline", pa.array([100.0, 200.0], type=pa.float64()))
    pq.write_table(made_up, f"{scratch}/landing/year=2021/month=01/a.parquet")
    df = read_delivery_files(spark, f"{scratch}/landing", at="2024-01-01 00:00:00", cast_types=True)
    assert dict(df.dtypes)["Flight_Number_Reporting_Airline"] == "bigint"
    assert sorted(r.Flight_Number_Reporting_Airline for r in df.collect()) == [100, 200]
