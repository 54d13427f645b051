"""Comparing versions and layers: restated airline-months, and stored tables against what they were built from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions import measures as M
from tarmac.functions.rows import with_calendar
from tarmac.plans import gold as G
from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q
from tarmac.plans import refresh as R
from tarmac.plans.silver import clean_flights

#: Column of each gold table that adds up to the silver rows it summarises.
GOLD_TOTALS = {
    "gold_airline_monthly_kpis": "total_flights",
    "gold_route_annual_performance": "total_flights",
    "gold_airport_monthly_performance": "total_departures",
    "gold_delay_cause_analysis": "delayed_flights",
}
FIGURES = {"total_flights": "total_flights", "on_time_pct": "on_time_pct", "cancellation_rate_pct": "cancellation_rate_pct", "monthly_rank": "rank"}


def kpi_restatement(reports: DataFrame, resubmissions: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airline-month: figures as first reported beside the corrected ones, and the flights behind the change.

    A flight counts as added if only the resubmissions have it, and as
    resubmitted if both have it, however often it is repeated.
    """
    group = ["year_month", "airline_code"]

    def version(bronze: DataFrame, name: str) -> DataFrame:
        kpis = G.airline_monthly_kpis(clean_flights(bronze, airports))
        return kpis.select(*group, *[F.col(c).alias(f"{name}_{out}") for c, out in FIGURES.items()])

    first, corrected = version(reports, "first"), version(reports.unionByName(resubmissions), "corrected")
    tagged = reports.withColumn("again", F.lit(False)).unionByName(resubmissions.withColumn("again", F.lit(True)))
    keys = with_calendar(tagged).groupBy(*S.RAW_KEY, "year_month").agg(F.min("again").alias("added"), F.max("again").alias("again"))
    flights = keys.groupBy("year_month", F.col("Reporting_Airline").alias("airline_code")).agg(
        F.count_if("added").alias("added_flights"), F.count_if(F.col("again") & ~F.col("added")).alias("resubmitted_flights")
    )

    def beside(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.withColumnsRenamed({c: f"_{c}" for c in group})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
        return a.join(b, same[0] & same[1], "left").drop(*[f"_{c}" for c in group])

    change = F.round(F.col("corrected_on_time_pct") - F.col("first_on_time_pct"), 2)
    return beside(beside(corrected, first), flights).select(
        *group,
        F.coalesce("first_total_flights", F.lit(0)).alias("first_total_flights"),
        "corrected_total_flights",
        "first_on_time_pct",
        "corrected_on_time_pct",
        change.alias("on_time_change_pct"),
        "first_cancellation_rate_pct",
        "corrected_cancellation_rate_pct",
        "first_rank",
        "corrected_rank",
        "added_flights",
        "resubmitted_flights",
    )


def layer_reconciliation(spark: SparkSession, delivered: DataFrame) -> DataFrame:
    """Per stored table: rows expected from the layer before, rows found in it, and whether they agree.

    `delivered` are the rows bronze was loaded from. Tables are only read, as
    they are stored; a failed check changes nothing.
    """
    bronze, silver = R.read_bronze(spark), R.read_silver(spark)

    def check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        return expected.toDF("expected").crossJoin(actual.toDF("actual")).select(F.lit(name).alias("table_name"), "expected", "actual")

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(M.total())

    flights = with_calendar(bronze).select(*S.RAW_KEY).distinct()
    out = check(R.BRONZE, rows(delivered), rows(bronze))
    out = out.union(check(R.SILVER, rows(flights), rows(silver.select(*S.SILVER_KEY).distinct())))
    late = silver.where(M.flown() & (F.col("arr_delay") > 0))
    for name, total in GOLD_TOTALS.items():
        source = late if total == "delayed_flights" else silver
        out = out.union(check(name, rows(source), spark.read.table(name).agg(F.coalesce(F.sum(total), F.lit(0)))))
    return out.withColumn("passed", F.col("expected") == F.col("actual"))


# Entry points over a folder of input tables.


def kpi_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    reports, again = (inputs.bronze(spark, root, tables=(t,)) for t in (inputs.REPORTS, inputs.RESUBMISSIONS))
    return kpi_restatement(reports, again, inputs.airports(spark, root))


def layer_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes all six tables, then checks them."""
    bronze = inputs.bronze(spark, root)
    R.full_refresh(spark, bronze, inputs.airports(spark, root))
    return layer_reconciliation(spark, bronze)


# Reference SQL (DuckDB).

_FIRST = G.AIRLINE_MONTHLY_KPIS_SQL.replace(" UNION ALL " + Q.BRONZE_CTE.split(" UNION ALL ")[1][:-1], "")

KPI_RESTATEMENT_SQL = (
    f"WITH a AS ({_FIRST}), b AS ({G.AIRLINE_MONTHLY_KPIS_SQL}), "
    "k AS (SELECT flight_date, Reporting_Airline, bool_or(t = 1) AS r, bool_or(t = 2) AS s FROM ("
    + " UNION ALL ".join(
        f"SELECT {Q.FLIGHT_DATE_SQL} AS flight_date, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, {n} AS t FROM {t}"
        for n, t in ((1, "ontime_reports"), (2, "ontime_resubmissions"))
    )
    + ") GROUP BY flight_date, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest), "
    "n AS (SELECT strftime(flight_date, '%Y-%m') AS ym, Reporting_Airline AS al, count(*) FILTER (WHERE s AND NOT r) AS added_flights, "
    "count(*) FILTER (WHERE s AND r) AS resubmitted_flights FROM k GROUP BY ALL) "
    "SELECT b.year_month, b.airline_code, coalesce(a.total_flights, 0) AS first_total_flights, b.total_flights AS corrected_total_flights, "
    "a.on_time_pct AS first_on_time_pct, b.on_time_pct AS corrected_on_time_pct, round(b.on_time_pct - a.on_time_pct, 2) AS on_time_change_pct, "
    "a.cancellation_rate_pct AS first_cancellation_rate_pct, b.cancellation_rate_pct AS corrected_cancellation_rate_pct, "
    "a.monthly_rank AS first_rank, b.monthly_rank AS corrected_rank, added_flights, resubmitted_flights FROM b "
    "LEFT JOIN a ON a.year_month IS NOT DISTINCT FROM b.year_month AND a.airline_code IS NOT DISTINCT FROM b.airline_code "
    "LEFT JOIN n ON n.ym IS NOT DISTINCT FROM b.year_month AND n.al IS NOT DISTINCT FROM b.airline_code"
)
