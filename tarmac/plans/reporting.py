"""The dashboard views, published in the catalog over the stored tables.

Reporting tools read them in sessions of their own. The views hold no data:
after a refresh they show the new rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q
from tarmac.plans.refresh import full_refresh

SCHEMA = "reporting"


def _pct(n: str, d: str) -> str:
    """n * 100 / d of two counts, rounded half up to 2 places in whole numbers."""
    return f"(CASE WHEN {d} <> 0 THEN ({n} * 20000 + {d}) DIV (2 * {d}) / 100D END)"


VIEWS = {
    "vw_airline_scorecard": """
        SELECT year_month, airline_code, total_flights, on_time_pct, delay_rate_pct, cancellation_rate_pct,
               avg_arr_delay_min, p95_arr_delay, monthly_rank
        FROM gold_airline_monthly_kpis""",
    "vw_delay_trend_monthly": f"""
        SELECT year_month, flight_year, flight_month, total_flights, cancelled_flights, delayed_flights, avg_arr_delay_min,
               {_pct("on_time", "total_flights")} AS on_time_pct,
               {_pct("cancelled_flights", "total_flights")} AS cancellation_rate_pct,
               {_pct("delayed_flights", "total_flights")} AS delay_rate_pct
        FROM (SELECT year_month, flight_year, flight_month, count(*) AS total_flights,
                     count_if(is_cancelled) AS cancelled_flights,
                     count_if(NOT is_cancelled AND is_arr_del15) AS delayed_flights,
                     avg(arr_delay) FILTER (WHERE NOT is_cancelled) AS avg_arr_delay_min,
                     count_if(delay_bucket IN ('EARLY', 'ON_TIME')) AS on_time
              FROM silver_flights GROUP BY year_month, flight_year, flight_month)""",
    "vw_airport_performance_map": """
        SELECT year_month, origin_code, origin_city, origin_state, origin_lat, origin_lon, total_departures,
               avg_dep_delay_min, delay_rate_pct, cancellation_rate_pct
        FROM gold_airport_monthly_performance""",
}


def publish_views(spark: SparkSession, schema: str = SCHEMA) -> list:
    """Creates or replaces the views over the tables of the current schema; returns their full names."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")
    return [f"{schema}.{name}" for name in VIEWS]


def view_sizes(spark: SparkSession, names) -> DataFrame:
    """Rows and columns of each view as another session sees them."""
    reader = spark.newSession()
    views = {name: reader.read.table(name) for name in names}
    sizes = [(name.split(".")[-1], view.count(), len(view.columns)) for name, view in views.items()]
    return spark.createDataFrame(sizes, "view_name string, row_count long, column_count int")


# Entry points over a folder of input tables.


def reporting_views_job(spark: SparkSession, root: str) -> DataFrame:
    full_refresh(spark, inputs.bronze(spark, root), inputs.airports(spark, root))
    return view_sizes(spark, publish_views(spark))


# Reference SQL (DuckDB) stating what each job returns.

_sizes = {
    "vw_airline_scorecard": ("year_month, airline_code", 9),
    "vw_delay_trend_monthly": ("year_month", 10),
    "vw_airport_performance_map": ("year_month, origin_code, origin_city, origin_state, origin_lat, origin_lon", 10),
}
REPORTING_VIEWS_SQL = f"{Q.SILVER_WITH} " + " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, (SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY {keys})) AS row_count, "
    f"{columns} AS column_count"
    for name, (keys, columns) in _sizes.items()
)
