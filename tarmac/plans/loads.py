"""Loading and rewriting files: multi-period bronze loads with restart, and silver compaction."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas as S
from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q
from tarmac.plans.refresh import BRONZE, BRONZE_COMMENT, flights_to_store, read_silver, write_bronze, write_silver
from tarmac.sources.files import compact, delivered_years, load_by_year, with_delivery_folder
from tarmac.sources.tables import create_empty, in_values, new_version_path, partition_columns, write_table

PARTITIONED_BRONZE_COLUMNS = S.BRONZE_COLUMNS + ["year", "month"]


def open_by_period(spark: SparkSession, table: str, schema) -> None:
    """Makes sure that `table` exists partitioned by delivery year and month; rows that it holds are kept."""
    about = {"comment": BRONZE_COMMENT, "properties": {"quality": "bronze"}}
    if not spark.catalog.tableExists(table):
        create_empty(spark, table, schema, ["year", "month"], **about)
    elif partition_columns(spark, table) != ["year", "month"]:
        stored = with_delivery_folder(spark.read.table(table).select(*S.BRONZE_COLUMNS))
        write_table(stored, table, partition_by=["year", "month"], **about)


def ingest_periods(
    spark: SparkSession, bronze_rows: DataFrame, years=None, progress: str = None, table: str = BRONZE
) -> DataFrame:
    """Loads bronze rows into `table`, partitioned by delivery year and month, a folder year per batch.

    Years loaded by earlier runs stay. Returns the rows of the years in
    question. With `progress`, a rerun after a stop resumes where the previous
    run left off (see load_by_year).
    """
    rows = with_delivery_folder(bronze_rows.select(*S.BRONZE_COLUMNS))
    open_by_period(spark, table, rows.schema)
    wanted = list(delivered_years(rows)) if years is None else list(years)
    load_by_year(spark, rows, table, years=wanted, progress=progress)
    return spark.read.table(table).filter(in_values("year", wanted)).select(*PARTITIONED_BRONZE_COLUMNS)


def compact_table(spark: SparkSession, source: DataFrame, max_records_per_file: int = 1_000_000, path: str = None, stored: bool = False):
    """Rewrites `source` (silver rows) into a new location partitioned by year_month; returns it read back.

    `stored` says that `source` is the stored table, whose months can be rewritten one by one.
    """
    path = path or new_version_path(spark, "silver_flights_compacted")
    compact(source, path, "year_month", max_records_per_file, stored)
    return spark.read.schema(source.schema).parquet(path).select(*source.columns), path


# Entry points over a folder of input tables.


def multi_period_ingest_job(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Loads the deliveries into stored bronze a year at a time; `years` limits the load to some folder years."""
    return ingest_periods(spark, inputs.bronze(spark, root), years=years)


def compact_files_job(spark: SparkSession, root: str, max_records_per_file: int = 1_000_000) -> DataFrame:
    write_bronze(inputs.bronze(spark, root))
    write_silver(flights_to_store(spark, inputs.airports(spark, root)))
    out, _ = compact_table(spark, read_silver(spark), max_records_per_file, stored=True)
    return out


# Reference SQL (DuckDB) stating what each job returns.

MULTI_PERIOD_INGEST_SQL = (
    f"{Q.BRONZE_WITH} SELECT *, CAST(NULLIF(regexp_extract(source_file, 'year=([0-9]{{4}})', 1), '') AS INTEGER) AS year, "
    "CAST(NULLIF(regexp_extract(source_file, 'month=([0-9]{1,2})', 1), '') AS INTEGER) AS month FROM bronze"
)

COMPACT_FILES_SQL = f"{Q.SILVER_WITH} SELECT * FROM silver"
