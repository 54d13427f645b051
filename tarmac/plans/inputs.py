"""Loading the service's input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.airports import clean_airports
from tarmac.sources.airports import read_airports
from tarmac.sources.flights import read_landed

REPORTS = "ontime_reports"
RESUBMISSIONS = "ontime_resubmissions"
AIRPORTS = "airport_refs"
LEGS = "aircraft_legs"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def bronze(spark: SparkSession, root: str, tables=(REPORTS, RESUBMISSIONS)) -> DataFrame:
    """Bronze rows of the landed flight tables (both by default), read with the fixed schema."""
    return read_landed(spark, [table_path(root, t) for t in tables])


def raw_airports(spark: SparkSession, root: str) -> DataFrame:
    return read_airports(spark, table_path(root, AIRPORTS))


def airports(spark: SparkSession, root: str) -> DataFrame:
    return clean_airports(raw_airports(spark, root))


def legs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, LEGS))


def silver(spark: SparkSession, root: str) -> DataFrame:
    from tarmac.plans.silver import clean_flights

    return clean_flights(bronze(spark, root), airports(spark, root))
