"""The silver table: cleaned, typed, flagged, deduplicated and airport-enriched flights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions import rows as R
from tarmac.operators.airports import enrich_both
from tarmac.operators.dedup import keep_latest
from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q
from tarmac.sources.flights import delivery_folder

SILVER_COMMENT = "Silver: cleaned, typed, deduplicated, airport-enriched flight records"


def with_flight_date(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("flight_date", R.parse_flight_date("FlightDate"))


def in_folder_of_month() -> Column:
    """Whether a flight (with its flight_date) was delivered in the folder of its month, as nearly all are."""
    year, month = delivery_folder(S.SOURCE_FILE)
    return (F.year("flight_date") == year) & (F.month("flight_date") == month)


def latest_flights(bronze: DataFrame, by_folder: DataFrame = None) -> DataFrame:
    """keep_latest over bronze rows: the 38 bronze columns plus flight_date, one row per natural key.

    `by_folder` holds the same rows, each task's from one delivery folder. Nearly
    all flights are delivered in the folder of their month, so most rows are then
    gathered by flight month where they are, and only the others move.
    """
    flights = with_flight_date(bronze)
    if by_folder is None:
        return keep_latest(flights, S.RAW_KEY, S.VERSION_ORDER)
    return keep_latest(
        flights,
        S.RAW_KEY,
        S.VERSION_ORDER,
        group=F.trunc("flight_date", "month"),
        staying=in_folder_of_month(),
        laid_out=with_flight_date(by_folder),
    )


def rename(df: DataFrame, mapping: dict) -> DataFrame:
    """Renames the columns of `mapping` that the frame has; absent ones are skipped."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def silver_projection(deduped: DataFrame, unknown_label: str = S.SEVERE_DELAY) -> DataFrame:
    """Renamed inputs, lineage, calendar, minutes, flags, bucket and the two row checks."""
    derived = {
        **R.calendar_columns("flight_date"),
        "crs_dep_min": R.hhmm_to_minutes("CRSDepTime"),
        "crs_arr_min": R.hhmm_to_minutes("CRSArrTime"),
        **R.status_flags(),
        "delay_bucket": R.delay_bucket(unknown_label=unknown_label),
        "dq_delay_cause_mismatch": R.cause_mismatch(),
        "dq_cancel_code_mismatch": R.cancel_code_mismatch(),
    }
    derived_cols = [v.alias(k) for k, v in derived.items()]
    return rename(deduped.select("*", *derived_cols), S.SILVER_RENAMES).select(
        *S.SILVER_RENAMES.values(), S.SOURCE_FILE, S.INGESTION_TIME, "flight_date", *derived.keys()
    )


def unique_listings(airports: DataFrame) -> DataFrame:
    """One listing per code: the smallest by its attributes, so the choice is the same on every run."""
    attrs = [c for c in airports.columns if c != "iata"]
    return airports.groupBy("iata").agg(F.min(F.struct(*attrs)).alias("_a")).select("iata", "_a.*")


def silver_rows(flights: DataFrame, airports: DataFrame, unknown_label: str = S.SEVERE_DELAY) -> DataFrame:
    """The 58 silver columns of bronze rows with their flight_date; no row is taken for another's version."""
    return enrich_both(silver_projection(flights, unknown_label), airports).select(*S.SILVER_COLUMNS)


def clean_flights(
    bronze: DataFrame,
    airports: DataFrame,
    trim_codes: bool = False,
    unique_airports: bool = False,
    unknown_label: str = S.SEVERE_DELAY,
    by_folder: DataFrame = None,
) -> DataFrame:
    """Bronze rows and cleaned airports to the 58-column silver table.

    Only flights with several versions are shuffled (the deduplication on the
    natural key); both airport joins are broadcast after a size check. By default codes stay as stored, a code
    listed twice repeats its flights, and a flight neither cancelled nor with an
    arrival delay is SEVERE_DELAY; no row is dropped for failing a check.

    Options: `trim_codes` strips spaces from Origin and Dest before
    deduplication, so "AAA " and "AAA" are one key and one group;
    `unique_airports` keeps one listing per code; `unknown_label` labels
    flights with no arrival delay that were not cancelled; `by_folder` (see
    latest_flights) has the rows of a flight month in few tasks, for a write by month.
    """
    if trim_codes:
        trimmed = {"Origin": F.trim("Origin"), "Dest": F.trim("Dest")}
        bronze, by_folder = bronze.withColumns(trimmed), by_folder and by_folder.withColumns(trimmed)
    if unique_airports:
        airports = unique_listings(airports)
    return silver_rows(latest_flights(bronze, by_folder), airports, unknown_label)


def enriched_keys(silver: DataFrame) -> DataFrame:
    """The flight key with the airport attributes and unknown-airport flags."""
    return silver.select(
        *S.SILVER_KEY,
        *[f"origin_{a}" for _, a in S.AIRPORT_ATTRIBUTES],
        *[f"dest_{a}" for _, a in S.AIRPORT_ATTRIBUTES],
        "dq_unknown_origin_airport",
        "dq_unknown_dest_airport",
    )


# Entry points over a folder of input tables.


def silver_flights_job(spark: SparkSession, root: str) -> DataFrame:
    """The 58-column silver table built from both flight tables and the airport reference."""
    return inputs.silver(spark, root)


def keep_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated raw rows: 38 bronze columns plus flight_date, the newest version of each key."""
    return latest_flights(inputs.bronze(spark, root))


def calendar_columns_job(spark: SparkSession, root: str) -> DataFrame:
    b = inputs.bronze(spark, root)
    d = R.parse_flight_date("FlightDate")
    return b.select("FlightDate", d.alias("flight_date"), *[v.alias(k) for k, v in R.calendar_columns(d).items()])


def hhmm_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    b = inputs.bronze(spark, root)
    return b.select(
        "CRSDepTime",
        "CRSArrTime",
        R.hhmm_to_minutes("CRSDepTime").alias("crs_dep_min"),
        R.hhmm_to_minutes("CRSArrTime").alias("crs_arr_min"),
    )


def status_flags_job(spark: SparkSession, root: str) -> DataFrame:
    b = inputs.bronze(spark, root)
    return b.select("Cancelled", "Diverted", "DepDel15", "ArrDelay", *[v.alias(k) for k, v in R.status_flags().items()])


def delay_bucket_job(spark: SparkSession, root: str) -> DataFrame:
    b = inputs.bronze(spark, root)
    return b.select("Cancelled", "ArrDelay", R.delay_bucket().alias("delay_bucket"))


def cause_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    b = inputs.bronze(spark, root)
    causes = [raw for _, raw, _, _ in S.CAUSES]
    return b.select("Cancelled", "ArrDelay", *causes, R.cause_mismatch().alias("dq_delay_cause_mismatch"))


def cancel_code_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    b = inputs.bronze(spark, root)
    return b.select("Cancelled", "CancellationCode", R.cancel_code_mismatch().alias("dq_cancel_code_mismatch"))


def airports_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return inputs.airports(spark, root)


def enrich_airports_job(spark: SparkSession, root: str) -> DataFrame:
    deduped = latest_flights(inputs.bronze(spark, root))
    enriched = enrich_both(silver_projection(deduped), inputs.airports(spark, root))
    return enriched_keys(enriched)


# Reference SQL (DuckDB) stating what each job returns.

SILVER_FLIGHTS_SQL = f"{Q.SILVER_WITH} SELECT * FROM silver"

KEEP_LATEST_SQL = f"{Q.LATEST_WITH} SELECT * FROM latest"

CALENDAR_COLUMNS_SQL = (
    f"{Q.BRONZE_WITH}, d AS (SELECT FlightDate, {Q.FLIGHT_DATE_SQL} AS flight_date FROM bronze) "
    f"SELECT FlightDate, flight_date, {Q.CALENDAR_SQL} FROM d"
)

HHMM_MINUTES_SQL = (
    f"{Q.BRONZE_WITH} SELECT CRSDepTime, CRSArrTime, {Q.hhmm_sql('CRSDepTime')} AS crs_dep_min, "
    f"{Q.hhmm_sql('CRSArrTime')} AS crs_arr_min FROM bronze"
)

STATUS_FLAGS_SQL = f"{Q.BRONZE_WITH} SELECT Cancelled, Diverted, DepDel15, ArrDelay, {Q.FLAGS_SQL} FROM bronze"

DELAY_BUCKET_SQL = f"{Q.BRONZE_WITH} SELECT Cancelled, ArrDelay, {Q.BUCKET_SQL} AS delay_bucket FROM bronze"

CAUSE_MISMATCH_SQL = (
    f"{Q.BRONZE_WITH} SELECT Cancelled, ArrDelay, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, "
    f"LateAircraftDelay, {Q.CAUSE_MISMATCH_SQL} AS dq_delay_cause_mismatch FROM bronze"
)

CANCEL_CODE_MISMATCH_SQL = (
    f"{Q.BRONZE_WITH} SELECT Cancelled, CancellationCode, {Q.CANCEL_MISMATCH_SQL} AS dq_cancel_code_mismatch FROM bronze"
)

AIRPORTS_CLEAN_SQL = f"WITH {Q.AIRPORTS_CTE} SELECT * FROM airports"

ENRICH_AIRPORTS_SQL = (
    f"{Q.SILVER_WITH} SELECT flight_date, airline_code, flight_number, origin_code, dest_code, "
    + ", ".join(f"origin_{a}" for _, a in S.AIRPORT_ATTRIBUTES)
    + ", "
    + ", ".join(f"dest_{a}" for _, a in S.AIRPORT_ATTRIBUTES)
    + ", dq_unknown_origin_airport, dq_unknown_dest_airport FROM silver"
)
