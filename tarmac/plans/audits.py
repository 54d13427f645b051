"""Audits of deliveries and data quality: what arrived, what repeats, what fails a check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions import measures as M
from tarmac.operators.dedup import split_by_repeats
from tarmac.operators.quality import SILVER_RULES, any_rule_failed, expectation_report
from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q
from tarmac.plans.silver import latest_flights, with_flight_date
from tarmac.sources.flights import delivery_folder

# A stored code begins or ends with white space (space, tab or any Unicode white space).
PADDED = r"(?U)^\s|\s$"


def duplicate_key_report(bronze: DataFrame) -> DataFrame:
    """Natural keys held by two or more bronze rows, with copies, files and newest stamp.

    Flights delivered once are set aside first, so tasks hold groups of repeated keys only.
    """
    _, repeated = split_by_repeats(with_flight_date(bronze), S.RAW_KEY)
    agg = repeated.groupBy(*S.RAW_KEY).agg(
        M.total().alias("copies"),
        F.count_distinct(S.SOURCE_FILE).alias("files"),
        F.max(S.INGESTION_TIME).alias("newest_ingestion"),
    )
    return agg.filter(F.col("copies") >= 2).select(
        *[F.col(r).alias(s) for r, s in zip(S.RAW_KEY, S.SILVER_KEY)], "copies", "files", "newest_ingestion"
    )


def load_audit(bronze: DataFrame) -> DataFrame:
    """Per delivered file: rows loaded, rows the deduplication keeps, rows it supersedes.

    Two aggregations: rows per file over bronze, and kept rows per file over
    latest_flights' output (whose per-partition top-1 already cut repeated keys
    down before its shuffle), joined on the file.
    """
    loaded = bronze.groupBy(S.SOURCE_FILE).agg(
        F.max(S.INGESTION_TIME).alias(S.INGESTION_TIME), M.total().alias("bronze_rows")
    )
    kept = latest_flights(bronze).groupBy(S.SOURCE_FILE).agg(M.total().alias("kept_rows"))
    return loaded.join(kept, S.SOURCE_FILE, "left").select(
        S.SOURCE_FILE,
        S.INGESTION_TIME,
        "bronze_rows",
        F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
        (F.col("bronze_rows") - F.coalesce("kept_rows", F.lit(0))).alias("superseded_rows"),
    )


def late_delivery_report(bronze: DataFrame) -> DataFrame:
    """Rows delivered in a later month's folder than their flight month, per file and flight month."""
    year, month = delivery_folder(S.SOURCE_FILE)
    df = with_flight_date(bronze).select(
        S.SOURCE_FILE,
        year.alias("delivery_year"),
        month.alias("delivery_month"),
        F.date_format("flight_date", "yyyy-MM").alias("year_month"),
    )
    delivered = F.format_string("%04d-%02d", F.col("delivery_year"), F.col("delivery_month"))
    known = F.col("delivery_year").isNotNull() & F.col("delivery_month").isNotNull() & F.col("year_month").isNotNull()
    late = df.filter(known & (F.col("year_month") < delivered))
    return late.groupBy(S.SOURCE_FILE, "delivery_year", "delivery_month", "year_month").agg(
        M.total().alias("late_rows")
    )


def _roles(origin: str, dest: str):
    """Stacks the origin and destination codes of each row as (role, code) structs."""
    return F.explode(
        F.array(
            F.struct(F.lit("origin").alias("role"), F.col(origin).alias("code")),
            F.struct(F.lit("dest").alias("role"), F.col(dest).alias("code")),
        )
    )


def code_padding_report(bronze: DataFrame) -> DataFrame:
    """Stored codes with surrounding white space, their space-trimmed form and whether it occurs plain.

    One scan: codes are counted per role first (a few thousand distinct values),
    and the padded and plain codes are compared among those counts.
    """
    codes = (
        bronze.select(_roles("Origin", "Dest").alias("r"))
        .select("r.role", "r.code")
        .filter(F.col("code").isNotNull())
        .groupBy("role", "code")
        .agg(M.total().alias("rows"))
    )
    padded = codes.filter(F.col("code").rlike(PADDED)).withColumn("trimmed_code", F.trim("code"))
    plain = codes.filter(~F.col("code").rlike(PADDED)).select(
        F.col("role").alias("_role"), F.col("code").alias("_plain")
    )
    joined = padded.join(
        plain, (F.col("role") == F.col("_role")) & (F.col("trimmed_code") == F.col("_plain")), "left"
    )
    return joined.select("role", "code", "trimmed_code", F.col("_plain").isNotNull().alias("matches_plain"), "rows")


def unknown_airports(silver: DataFrame) -> DataFrame:
    """Stored codes (per role) of silver rows flagged as having no usable airport listing."""
    stacked = silver.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("origin").alias("role"),
                    F.col("origin_code").alias("code"),
                    F.col("dq_unknown_origin_airport").alias("unknown"),
                ),
                F.struct(
                    F.lit("dest").alias("role"),
                    F.col("dest_code").alias("code"),
                    F.col("dq_unknown_dest_airport").alias("unknown"),
                ),
            )
        ).alias("r")
    ).select("r.*")
    return stacked.filter(F.col("unknown")).groupBy("role", "code").agg(M.total().alias("flights"))


def duplicate_airport_codes(airports: DataFrame) -> DataFrame:
    return airports.groupBy("iata").agg(M.total().alias("listings")).filter(F.col("listings") >= 2)


def quality_monthly_summary(silver: DataFrame, rules=SILVER_RULES) -> DataFrame:
    return silver.groupBy("year_month").agg(
        M.total().alias("flights"),
        M.count_where(F.col("dq_delay_cause_mismatch")).alias("cause_mismatch"),
        M.count_where(F.col("dq_cancel_code_mismatch")).alias("cancel_code_mismatch"),
        M.count_where(F.col("dq_unknown_origin_airport")).alias("unknown_origin"),
        M.count_where(F.col("dq_unknown_dest_airport")).alias("unknown_dest"),
        M.count_where(any_rule_failed(rules)).alias("failed_any_rule"),
    )


def silver_expectations(silver: DataFrame) -> DataFrame:
    return expectation_report(silver).select("rule", "passed", "failed", "unknown")


def expectations_by_file(silver: DataFrame) -> DataFrame:
    return expectation_report(silver, by=[S.SOURCE_FILE])


# Entry points over a folder of input tables.


def duplicate_key_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_report(inputs.bronze(spark, root))


def load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return load_audit(inputs.bronze(spark, root))


def late_delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_delivery_report(inputs.bronze(spark, root))


def code_padding_report_job(spark: SparkSession, root: str) -> DataFrame:
    return code_padding_report(inputs.bronze(spark, root))


def unknown_airports_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_airports(inputs.silver(spark, root))


def duplicate_airport_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_airport_codes(inputs.airports(spark, root))


def quality_monthly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_monthly_summary(inputs.silver(spark, root))


def expectation_report_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_expectations(inputs.silver(spark, root))


def expectation_by_file_job(spark: SparkSession, root: str) -> DataFrame:
    return expectations_by_file(inputs.silver(spark, root))


# Reference SQL (DuckDB) stating what each job returns.

DUPLICATE_KEY_REPORT_SQL = (
    f"{Q.BRONZE_WITH}, d AS (SELECT *, {Q.FLIGHT_DATE_SQL} AS flight_date FROM bronze) "
    "SELECT flight_date, Reporting_Airline AS airline_code, Flight_Number_Reporting_Airline AS flight_number, "
    "Origin AS origin_code, Dest AS dest_code, count(*) AS copies, count(DISTINCT source_file) AS files, "
    "max(ingestion_time) AS newest_ingestion FROM d GROUP BY flight_date, Reporting_Airline, "
    "Flight_Number_Reporting_Airline, Origin, Dest HAVING count(*) >= 2"
)

LOAD_AUDIT_SQL = (
    f"{Q.BRONZE_WITH}, dated AS (SELECT *, {Q.FLIGHT_DATE_SQL} AS flight_date FROM bronze), "
    "m AS (SELECT *, row_number() OVER (PARTITION BY flight_date, Reporting_Airline, Flight_Number_Reporting_Airline, "
    f"Origin, Dest ORDER BY {Q.LATEST_ORDER}) AS v FROM dated) "
    "SELECT source_file, max(ingestion_time) AS ingestion_time, count(*) AS bronze_rows, "
    "count(*) FILTER (WHERE v = 1) AS kept_rows, count(*) - count(*) FILTER (WHERE v = 1) AS superseded_rows "
    "FROM m GROUP BY source_file"
)

LATE_DELIVERY_REPORT_SQL = (
    f"{Q.BRONZE_WITH}, d AS (SELECT source_file, "
    "CAST(NULLIF(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS delivery_year, "
    "CAST(NULLIF(regexp_extract(source_file, 'month=([0-9]{1,2})', 1), '') AS INTEGER) AS delivery_month, "
    f"strftime({Q.FLIGHT_DATE_SQL}, '%Y-%m') AS year_month FROM bronze) "
    "SELECT source_file, delivery_year, delivery_month, year_month, count(*) AS late_rows FROM d "
    "WHERE year_month IS NOT NULL AND year_month < printf('%04d-%02d', delivery_year, delivery_month) "
    "GROUP BY source_file, delivery_year, delivery_month, year_month"
)

# Unicode white space in RE2 syntax: the ASCII controls, NEL and every separator (Zs, Zl, Zp).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

CODE_PADDING_REPORT_SQL = (
    f"{Q.BRONZE_WITH}, r AS (SELECT 'origin' AS role, Origin AS code FROM bronze UNION ALL "
    "SELECT 'dest' AS role, Dest AS code FROM bronze), "
    "c AS (SELECT role, code, count(*) AS rows FROM r WHERE code IS NOT NULL GROUP BY role, code), "
    f"padded AS (SELECT * FROM c WHERE regexp_matches(code, '^{_WS}|{_WS}$')), "
    f"plain AS (SELECT role, code FROM c WHERE NOT regexp_matches(code, '^{_WS}|{_WS}$')) "
    "SELECT p.role, p.code, trim(p.code, ' ') AS trimmed_code, q.code IS NOT NULL AS matches_plain, p.rows "
    "FROM padded p LEFT JOIN plain q ON p.role = q.role AND trim(p.code, ' ') = q.code"
)

UNKNOWN_AIRPORTS_SQL = (
    f"{Q.SILVER_WITH}, r AS (SELECT 'origin' AS role, origin_code AS code FROM silver WHERE dq_unknown_origin_airport "
    "UNION ALL SELECT 'dest' AS role, dest_code AS code FROM silver WHERE dq_unknown_dest_airport) "
    "SELECT role, code, count(*) AS flights FROM r GROUP BY role, code"
)

DUPLICATE_AIRPORT_CODES_SQL = (
    f"WITH {Q.AIRPORTS_CTE} SELECT iata, count(*) AS listings FROM airports GROUP BY iata HAVING count(*) >= 2"
)

_FAILED_ANY = " OR ".join(f"coalesce(NOT ({pred}), false)" for _, pred in SILVER_RULES)

QUALITY_MONTHLY_SUMMARY_SQL = (
    f"{Q.SILVER_WITH} SELECT year_month, count(*) AS flights, {Q.count_where('dq_delay_cause_mismatch')} AS cause_mismatch, "
    f"{Q.count_where('dq_cancel_code_mismatch')} AS cancel_code_mismatch, "
    f"{Q.count_where('dq_unknown_origin_airport')} AS unknown_origin, "
    f"{Q.count_where('dq_unknown_dest_airport')} AS unknown_dest, {Q.count_where(_FAILED_ANY)} AS failed_any_rule "
    "FROM silver GROUP BY year_month"
)


def _rule_rows_sql(by: str = "") -> str:
    parts = []
    for name, pred in SILVER_RULES:
        sel = f"{by}, " if by else ""
        grp = f" GROUP BY {by}" if by else ""
        rows = "count(*) AS rows, " if by else ""
        parts.append(
            f"SELECT {sel}'{name}' AS rule, {rows}count(*) FILTER (WHERE ({pred}) IS TRUE) AS passed, "
            f"count(*) FILTER (WHERE ({pred}) IS FALSE) AS failed, count(*) FILTER (WHERE ({pred}) IS NULL) AS unknown "
            f"FROM silver{grp}"
        )
    return " UNION ALL ".join(parts)


EXPECTATION_REPORT_SQL = f"{Q.SILVER_WITH} {_rule_rows_sql()}"

EXPECTATION_BY_FILE_SQL = f"{Q.SILVER_WITH} {_rule_rows_sql('source_file')}"
