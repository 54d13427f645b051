"""Writing the six tables: bronze, silver and the four gold tables, in dependency order.

Silver is read from stored bronze and gold from stored silver. Each table is
published once complete (see tarmac.sources.tables), so an interrupted refresh
leaves every table either as it was or fully rebuilt, and a rerun converges to
the same contents. Row counts and the silver expectation counts are observed
during the writes themselves.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.operators.quality import SILVER_RULES
from tarmac.plans import gold as G
from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q
from tarmac.plans.silver import SILVER_COMMENT, clean_flights
from tarmac.sources.files import read_by_partition, with_delivery_folder
from tarmac.sources.tables import partition_columns, write_table

BRONZE = "bronze_flightes"
SILVER = "silver_flights"
BRONZE_COMMENT = "Bronze: raw flight records read with the fixed 36-column schema, with file lineage"

# Rows per silver file: large enough for efficient scans, small enough to split work evenly.
SILVER_MAX_RECORDS_PER_FILE = 1_000_000

TABLE_ORDER = [
    (BRONZE, "bronze"),
    (SILVER, "silver"),
    ("gold_airline_monthly_kpis", "gold"),
    ("gold_route_annual_performance", "gold"),
    ("gold_airport_monthly_performance", "gold"),
    ("gold_delay_cause_analysis", "gold"),
]

# Stored layout: silver by flight month, gold by the period it summarises.
PARTITIONS = {SILVER: ["year_month"], **G.GOLD_PARTITIONS}


def expectation_metrics(rules=SILVER_RULES) -> list:
    exprs = [F.count(F.lit(1)).alias("rows")]
    for name, pred in rules:
        p = F.expr(pred)
        exprs += [
            F.count_if(F.coalesce(p, F.lit(False))).alias(f"{name}:passed"),
            F.count_if(F.coalesce(~p, F.lit(False))).alias(f"{name}:failed"),
            F.count_if(p.isNull()).alias(f"{name}:unknown"),
        ]
    return exprs


def expectations_frame(spark: SparkSession, observed: dict, rules=SILVER_RULES) -> DataFrame:
    """The observed counts as one row per rule (six rows: built on the driver from six numbers each)."""
    rows = [
        (name, int(observed[f"{name}:passed"]), int(observed[f"{name}:failed"]), int(observed[f"{name}:unknown"]))
        for name, _ in rules
    ]
    return spark.createDataFrame(rows, "rule string, passed long, failed long, unknown long")


def read_silver(spark: SparkSession, name: str = SILVER) -> DataFrame:
    """Stored silver with its columns in silver order (the partition column moves last on disk)."""
    return spark.read.table(name).select(*S.SILVER_COLUMNS)


def read_bronze(spark: SparkSession, name: str = BRONZE) -> DataFrame:
    """Stored bronze rows (the 38 bronze columns; the delivery-folder partition columns left out)."""
    return spark.read.table(name).select(*S.BRONZE_COLUMNS)


def write_bronze(bronze_rows: DataFrame) -> tuple:
    """Writes bronze partitioned by delivery folder year and month, so a reload replaces only its folders."""
    obs = Observation("bronze_rows")
    write_table(
        with_delivery_folder(bronze_rows.select(*S.BRONZE_COLUMNS)),
        BRONZE,
        comment=BRONZE_COMMENT,
        properties={"quality": "bronze"},
        partition_by=["year", "month"],
        metrics=(obs, [F.count(F.lit(1)).alias("rows")]),
    )
    return read_bronze(bronze_rows.sparkSession), int(obs.get["rows"])


def flights_to_store(spark: SparkSession, airports: DataFrame) -> DataFrame:
    """Silver rows from stored bronze, read folder by folder so that each month is written by few tasks."""
    stored = spark.read.table(BRONZE)
    by_folder = read_by_partition(stored, partition_columns(spark, BRONZE), SILVER_MAX_RECORDS_PER_FILE)
    return clean_flights(read_bronze(spark), airports, by_folder=by_folder.select(*S.BRONZE_COLUMNS))


def write_silver(silver: DataFrame, max_records_per_file: int = SILVER_MAX_RECORDS_PER_FILE) -> tuple:
    """Writes silver by flight month; returns (table, row count, expectation counts)."""
    obs = Observation("silver_expectations")
    write_table(
        silver,
        SILVER,
        comment=SILVER_COMMENT,
        properties={"quality": "silver", "expectations": ",".join(n for n, _ in SILVER_RULES)},
        partition_by=PARTITIONS[SILVER],
        max_records_per_file=max_records_per_file,
        metrics=(obs, expectation_metrics()),
    )
    observed = obs.get
    return read_silver(silver.sparkSession), int(observed["rows"]), observed


def write_gold_table(silver: DataFrame, name: str) -> tuple:
    obs = Observation(name)
    table = G.write_gold(silver, name, metrics=(obs, [F.count(F.lit(1)).alias("rows")]))
    return table, int(obs.get["rows"])


def full_refresh(spark: SparkSession, bronze_rows: DataFrame, airports: DataFrame, tables=None) -> tuple:
    """Rebuilds the tables (all six by default) in dependency order.

    Returns (summary, expectations): summary has one row per rebuilt table with
    table_name, quality and row_count; expectations has the silver rule counts
    (None when silver was not rebuilt).
    """
    wanted = [n for n, _ in TABLE_ORDER] if tables is None else list(tables)
    counts, expectations = {}, None
    if BRONZE in wanted:
        _, counts[BRONZE] = write_bronze(bronze_rows)
    if SILVER in wanted:
        _, counts[SILVER], observed = write_silver(flights_to_store(spark, airports))
        expectations = expectations_frame(spark, observed)
    for name, quality in TABLE_ORDER[2:]:
        if name in wanted:
            _, counts[name] = write_gold_table(read_silver(spark), name)
    summary = spark.createDataFrame(
        [(n, q, counts[n]) for n, q in TABLE_ORDER if n in counts], "table_name string, quality string, row_count long"
    )
    return summary, expectations


# Entry points over a folder of input tables.


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    summary, _ = full_refresh(spark, inputs.bronze(spark, root), inputs.airports(spark, root))
    return summary


def bronze_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    stored, _ = write_bronze(inputs.bronze(spark, root))
    return stored


def typed_read_with_cast_job(spark: SparkSession, root: str) -> DataFrame:
    from tarmac.sources.flights import read_landed

    paths = [inputs.table_path(root, t) for t in (inputs.REPORTS, inputs.RESUBMISSIONS)]
    return read_landed(spark, paths, cast_types=True)


def silver_flights_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes bronze, then silver from stored bronze (with its expectation counts); returns stored silver."""
    write_bronze(inputs.bronze(spark, root))
    stored, _, _ = write_silver(flights_to_store(spark, inputs.airports(spark, root)))
    return stored


def expectation_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Expectation counts observed while the silver rows are written (no row is dropped)."""
    write_bronze(inputs.bronze(spark, root))
    _, _, observed = write_silver(flights_to_store(spark, inputs.airports(spark, root)))
    return expectations_frame(spark, observed)


# Reference SQL (DuckDB) stating what each job returns.

BRONZE_INGEST_SQL = f"{Q.BRONZE_WITH} SELECT * FROM bronze"

TYPED_READ_WITH_CAST_SQL = BRONZE_INGEST_SQL


def _groups(keys: str, source: str = "silver", where: str = "") -> str:
    return f"(SELECT count(*) FROM (SELECT 1 FROM {source} {where} GROUP BY {keys}))"


FULL_REFRESH_SQL = (
    f"{Q.SILVER_WITH}, ends AS (SELECT flight_year, {Q.ROUTE_SQL} FROM silver), "
    "routed AS (SELECT *, concat_ws('→', route_origin, route_dest) AS route_key FROM ends) "
    "SELECT 'bronze_flightes' AS table_name, 'bronze' AS quality, (SELECT count(*) FROM bronze) AS row_count "
    "UNION ALL SELECT 'silver_flights', 'silver', (SELECT count(*) FROM silver) "
    f"UNION ALL SELECT 'gold_airline_monthly_kpis', 'gold', {_groups('year_month, flight_year, flight_month, airline_code')} "
    f"UNION ALL SELECT 'gold_route_annual_performance', 'gold', {_groups('flight_year, route_key, route_origin, route_dest', 'routed')} "
    "UNION ALL SELECT 'gold_airport_monthly_performance', 'gold', "
    f"{_groups('year_month, flight_year, flight_month, origin_code, origin_city, origin_state, origin_lat, origin_lon')} "
    "UNION ALL SELECT 'gold_delay_cause_analysis', 'gold', "
    f"{_groups('year_month, flight_year, flight_month, airline_code', where='WHERE is_cancelled = false AND arr_delay > 0')}"
)
