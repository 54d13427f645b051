"""Building blocks of the DuckDB reference SQL that the jobs are tested against.

The SQL restates each job's definition independently of Spark, over views
named after the input tables (ontime_reports, ontime_resubmissions,
airport_refs). Rates use exact integer arithmetic for half-up rounding, and
percentiles the nearest-rank discrete quantile, as the jobs define them.
"""

from tarmac import schemas as S


def pct_sql(n: str, d: str) -> str:
    """n * 100 / d rounded half up (away from zero) to 2 places, exactly; NULL when d is 0."""
    big_n = f"abs(CAST(round({n}) AS HUGEINT))"
    big_d = f"abs(CAST(round({d}) AS HUGEINT))"
    return (
        f"(CASE WHEN ({d}) <> 0 THEN (CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END)"
        f" * (({big_n} * 20000 + {big_d}) // (2 * {big_d})) / 100.0 END)"
    )


def count_where(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


def bucket_in(*labels) -> str:
    return "delay_bucket IN (" + ", ".join(f"'{b}'" for b in labels) + ")"


FLOWN = "is_cancelled = false"
LATE = "is_cancelled = false AND is_arr_del15 = true"
CANCELLED = "is_cancelled = true"

_raw = S.FLIGHT_COLUMNS

BRONZE_CTE = (
    "bronze AS ("
    + " UNION ALL ".join(
        f"SELECT {', '.join(_raw)}, delivery_file AS source_file, delivered_at AS ingestion_time FROM {t}"
        for t in ("ontime_reports", "ontime_resubmissions")
    )
    + ")"
)

FLIGHT_DATE_SQL = (
    "CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END"
)

# Versions equal in all of these differ in no figure of the reports; which of them stays is left open.
LATEST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in S.VERSION_ORDER)

LATEST_CTE = (
    f"dated AS (SELECT *, {FLIGHT_DATE_SQL} AS flight_date FROM bronze), "
    "latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY flight_date, "
    "Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest ORDER BY "
    f"{LATEST_ORDER}) AS _rn FROM dated) WHERE _rn = 1)"
)

AIRPORTS_CTE = (
    "airports AS (SELECT trim(iata, ' ') AS iata, name, city, country, TRY_CAST(latitude AS DOUBLE) AS lat, "
    "TRY_CAST(longitude AS DOUBLE) AS lon, TRY_CAST(timezone AS DOUBLE) AS tz_offset, tz_database "
    "FROM airport_refs WHERE iata IS NOT NULL AND iata <> '\\N' AND iata <> '' "
    "AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180)"
)


def hhmm_sql(c: str) -> str:
    return f"CAST(({c} // 100) * 60 + {c} % 100 AS INTEGER)"


CAUSE_SUM_SQL = " + ".join(f"coalesce({raw}, 0)" for _, raw, _, _ in S.CAUSES)

BUCKET_SQL = (
    "CASE WHEN Cancelled <> 0 THEN 'CANCELLED' WHEN ArrDelay < 0 THEN 'EARLY' WHEN ArrDelay = 0 THEN 'ON_TIME' "
    "WHEN ArrDelay <= 15 THEN 'MINOR_DELAY' WHEN ArrDelay <= 60 THEN 'MAJOR_DELAY' ELSE 'SEVERE_DELAY' END"
)

CALENDAR_SQL = (
    "CAST(year(flight_date) AS INTEGER) AS flight_year, CAST(month(flight_date) AS INTEGER) AS flight_month, "
    "CAST(dayofweek(flight_date) + 1 AS INTEGER) AS flight_day_of_week, strftime(flight_date, '%Y-%m') AS year_month"
)

FLAGS_SQL = (
    "Cancelled <> 0 AS is_cancelled, Diverted <> 0 AS is_diverted, DepDel15 <> 0 AS is_dep_del15, "
    "ArrDelay > 15 AS is_arr_del15"
)
CAUSE_MISMATCH_SQL = (
    f"coalesce(Cancelled = 0 AND ArrDelay > 0 AND abs(({CAUSE_SUM_SQL}) - ArrDelay) > 5, false)"
)
CANCEL_MISMATCH_SQL = (
    "coalesce((Cancelled <> 0 AND CancellationCode IS NULL) OR (Cancelled = 0 AND CancellationCode IS NOT NULL), false)"
)

def _role_cols(alias: str, role: str) -> str:
    return ", ".join(f"{alias}.{src} AS {role}_{dst}" for src, dst in S.AIRPORT_ATTRIBUTES)

SILVER_CTE = (
    "silver AS (SELECT "
    + ", ".join(f"l.{raw} AS {new}" for raw, new in S.SILVER_RENAMES.items())
    + ", l.source_file, l.ingestion_time, l.flight_date, "
    + CALENDAR_SQL
    + f", {hhmm_sql('l.CRSDepTime')} AS crs_dep_min, {hhmm_sql('l.CRSArrTime')} AS crs_arr_min, "
    + FLAGS_SQL
    + f", {BUCKET_SQL} AS delay_bucket, {CAUSE_MISMATCH_SQL} AS dq_delay_cause_mismatch, "
    + f"{CANCEL_MISMATCH_SQL} AS dq_cancel_code_mismatch, "
    + _role_cols("o", "origin")
    + ", "
    + _role_cols("d", "dest")
    + ", o.lat IS NULL AS dq_unknown_origin_airport, d.lat IS NULL AS dq_unknown_dest_airport "
    + "FROM latest l LEFT JOIN airports o ON trim(l.Origin, ' ') = o.iata "
    + "LEFT JOIN airports d ON trim(l.Dest, ' ') = d.iata)"
)

SILVER_WITH = f"WITH {BRONZE_CTE}, {LATEST_CTE}, {AIRPORTS_CTE}, {SILVER_CTE}"
BRONZE_WITH = f"WITH {BRONZE_CTE}"
LATEST_WITH = f"WITH {BRONZE_CTE}, {LATEST_CTE}"

ROUTE_SQL = (
    "CASE WHEN origin_code < dest_code THEN origin_code ELSE dest_code END AS route_origin, "
    "CASE WHEN origin_code < dest_code THEN dest_code ELSE origin_code END AS route_dest"
)


def cause_breakdown_sql(keys: list) -> str:
    """Cause sums, shares and main cause among late flown silver rows, grouped by `keys`."""
    k = ", ".join(keys)
    kc = k + ", " if keys else ""
    group = f" GROUP BY {k}" if keys else ""
    sums = ", ".join(f"sum({silver}) AS {name}_delay_min" for _, _, silver, name in S.CAUSES)
    total = " + ".join(f"coalesce({name}_delay_min, 0)" for _, _, _, name in S.CAUSES)
    shares = ", ".join(f"{pct_sql(f'{name}_delay_min', 'total_cause_min')} AS {name}_pct" for _, _, _, name in S.CAUSES)
    top = "greatest(" + ", ".join(f"coalesce({name}_pct, 0)" for _, _, _, name in S.CAUSES) + ")"
    label = (
        "CASE "
        + " ".join(f"WHEN {name}_pct = {top} THEN '{lab}'" for lab, _, _, name in S.CAUSES[:-1])
        + f" ELSE '{S.CAUSES[-1][0]}' END"
    )
    return (
        f"g AS (SELECT {kc}count(*) AS delayed_flights, {sums}, sum(arr_delay) AS total_delay_min FROM silver "
        f"WHERE {FLOWN} AND arr_delay > 0{group}), "
        f"t AS (SELECT *, ({total}) AS total_cause_min FROM g), "
        f"s AS (SELECT *, {shares} FROM t) "
        f"SELECT {kc}delayed_flights, "
        + ", ".join(f"{name}_delay_min" for _, _, _, name in S.CAUSES)
        + ", total_delay_min, total_cause_min, "
        + ", ".join(f"{name}_pct" for _, _, _, name in S.CAUSES)
        + f", {label} AS primary_cause FROM s"
    )
