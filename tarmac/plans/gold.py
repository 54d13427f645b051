"""The four gold tables and the summaries and reporting views built on them.

Each table is one grouped aggregation over silver (partial aggregation before
the shuffle, so a hub airport or a dominant carrier is pre-reduced on every
task), followed by cheap projections over the grouped rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions import measures as M
from tarmac.functions.causes import cause_sums, with_cause_shares
from tarmac.functions.rows import with_route
from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q

AIRLINE_KEYS = S.MONTH_KEYS + ["airline_code"]

GOLD_COMMENTS = {
    "gold_airline_monthly_kpis": "Gold: volume, lateness, percentile delays, causes, buckets, rates and rank per airline-month",
    "gold_route_annual_performance": "Gold: yearly performance of undirected routes (both directions merged)",
    "gold_airport_monthly_performance": "Gold: monthly departure performance per origin airport with coordinates",
    "gold_delay_cause_analysis": "Gold: delay minutes and shares by cause per airline-month",
}

# Stored layout: each table partitioned by the period it summarises, so one period can be replaced.
GOLD_PARTITIONS = {
    "gold_airline_monthly_kpis": ["year_month"],
    "gold_route_annual_performance": ["flight_year"],
    "gold_airport_monthly_performance": ["year_month"],
    "gold_delay_cause_analysis": ["year_month"],
}


def rank_within(df: DataFrame, partition_by, order_col: str, name: str) -> DataFrame:
    """rank() by `order_col` descending within each partition: ties share a rank and leave gaps."""
    w = Window.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by)).orderBy(
        F.col(order_col).desc()
    )
    return df.withColumn(name, F.rank().over(w))


def airline_monthly_kpis(silver: DataFrame) -> DataFrame:
    """Per airline-month KPIs with the airline's on-time rank within its month."""
    agg = silver.groupBy(*AIRLINE_KEYS).agg(
        M.total().alias("total_flights"),
        F.sum("flights").alias("total_flight_ops"),
        M.count_where(M.cancelled()).alias("cancelled_flights"),
        M.count_where(M.late()).alias("delayed_flights"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.flown_avg("dep_delay").alias("avg_dep_delay_min"),
        M.flown_percentiles("arr_delay", [0.5, 0.95]).alias("_p"),
        *[F.sum(silver_col).alias(f"total_{name}_delay_min") for _, _, silver_col, name in S.CAUSES],
        *[M.bucket_count(b).alias(f"{b.lower()}_flights") for b in S.BUCKETS if b != S.CANCELLED],
    )
    agg = agg.withColumns(
        {
            "p50_arr_delay": F.col("_p")[0],
            "p95_arr_delay": F.col("_p")[1],
            "on_time_pct": M.pct(F.col("early_flights") + F.col("on_time_flights"), "total_flights"),
            "cancellation_rate_pct": M.pct("cancelled_flights", "total_flights"),
            "delay_rate_pct": M.pct("delayed_flights", "total_flights"),
        }
    )
    agg = rank_within(agg, "year_month", "on_time_pct", "monthly_rank")
    return agg.select(
        *AIRLINE_KEYS,
        "total_flights",
        "total_flight_ops",
        "cancelled_flights",
        "delayed_flights",
        "avg_arr_delay_min",
        "avg_dep_delay_min",
        "p50_arr_delay",
        "p95_arr_delay",
        *[f"total_{name}_delay_min" for _, _, _, name in S.CAUSES],
        *[f"{b.lower()}_flights" for b in S.BUCKETS if b != S.CANCELLED],
        "on_time_pct",
        "cancellation_rate_pct",
        "delay_rate_pct",
        "monthly_rank",
    )


def route_annual_performance(silver: DataFrame) -> DataFrame:
    """Per undirected route and year; A->B and B->A share one row."""
    keys = ["flight_year", "route_key", "route_origin", "route_dest"]
    agg = with_route(silver).groupBy(*keys).agg(
        M.total().alias("total_flights"),
        M.count_where(M.cancelled()).alias("cancelled_flights"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.flown_percentiles("arr_delay", [0.95]).alias("_p"),
        F.avg("distance").alias("avg_distance_miles"),
        M.count_where(M.late()).alias("_late"),
    )
    return agg.select(
        *keys,
        "total_flights",
        "cancelled_flights",
        "avg_arr_delay_min",
        F.col("_p")[0].alias("p95_arr_delay"),
        "avg_distance_miles",
        M.pct("_late", "total_flights").alias("delay_rate_pct"),
        M.pct("cancelled_flights", "total_flights").alias("cancellation_rate_pct"),
    )


AIRPORT_KEYS = S.MONTH_KEYS + ["origin_code", "origin_city", "origin_state", "origin_lat", "origin_lon"]


def airport_monthly_performance(silver: DataFrame) -> DataFrame:
    """Per departure airport-month, keyed by the stored code, city, state and coordinates."""
    agg = silver.groupBy(*AIRPORT_KEYS).agg(
        M.total().alias("total_departures"),
        M.count_where(M.cancelled()).alias("cancelled_departures"),
        M.flown_avg("dep_delay").alias("avg_dep_delay_min"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.flown_percentiles("arr_delay", [0.95]).alias("_p"),
        M.count_where(M.late()).alias("_late"),
        M.distinct_count("airline_code").alias("airlines_operating"),
        M.distinct_count("dest_code").alias("unique_destinations"),
    )
    return agg.select(
        *AIRPORT_KEYS,
        "total_departures",
        "cancelled_departures",
        "avg_dep_delay_min",
        "avg_arr_delay_min",
        F.col("_p")[0].alias("p95_arr_delay"),
        M.pct("cancelled_departures", "total_departures").alias("cancellation_rate_pct"),
        M.pct("_late", "total_departures").alias("delay_rate_pct"),
        "airlines_operating",
        "unique_destinations",
    )


CAUSE_COLUMNS = (
    ["delayed_flights"]
    + [f"{name}_delay_min" for _, _, _, name in S.CAUSES]
    + ["total_delay_min", "total_cause_min"]
    + [f"{name}_pct" for _, _, _, name in S.CAUSES]
    + ["primary_cause"]
)


def delayed_flown(silver: DataFrame) -> DataFrame:
    """Flown flights that arrived late at all (arr_delay above 0); pushed down to the scan."""
    return silver.filter(M.flown() & (F.col("arr_delay") > 0))


def cause_breakdown(silver: DataFrame, keys, unknown_label: str = None) -> DataFrame:
    """Cause minutes, shares and main cause among late flown flights, per group of `keys`.

    `unknown_label` replaces LATE_AIRCRAFT as the main cause of groups without cause minutes.
    """
    agg = delayed_flown(silver).groupBy(*keys).agg(
        M.total().alias("delayed_flights"),
        *cause_sums(),
        F.sum("arr_delay").alias("total_delay_min"),
    )
    return with_cause_shares(agg, unknown_label=unknown_label).select(*keys, *CAUSE_COLUMNS)


def delay_cause_analysis(silver: DataFrame, unknown_label: str = None) -> DataFrame:
    return cause_breakdown(silver, AIRLINE_KEYS, unknown_label)


def airline_monthly_rank(flights: DataFrame) -> DataFrame:
    """On-time share and rank per airline-month over rows carrying delay_bucket and year_month."""
    agg = flights.groupBy("year_month", "airline_code").agg(
        M.total().alias("total_flights"),
        M.bucket_count(S.EARLY).alias("early_flights"),
        M.bucket_count(S.ON_TIME).alias("on_time_flights"),
    )
    agg = agg.withColumn("on_time_pct", M.pct(F.col("early_flights") + F.col("on_time_flights"), "total_flights"))
    return rank_within(agg, "year_month", "on_time_pct", "monthly_rank").orderBy("year_month", "monthly_rank")


def on_time_15(silver: DataFrame) -> DataFrame:
    """Share of flights arriving at most 15 minutes late (EARLY, ON_TIME or MINOR_DELAY)."""
    ok = F.col("delay_bucket").isin(S.EARLY, S.ON_TIME, S.MINOR_DELAY)
    agg = silver.groupBy("year_month", "airline_code").agg(
        M.total().alias("total_flights"), M.count_where(ok).alias("on_time_15_flights")
    )
    return agg.withColumn("on_time_15_pct", M.pct("on_time_15_flights", "total_flights"))


def overall_summary(silver: DataFrame) -> DataFrame:
    """One row of headline figures over all flights, the leading cause over all late flown flights."""
    heads = silver.agg(
        M.total().alias("total_flights"),
        M.count_where(F.col("delay_bucket").isin(S.EARLY, S.ON_TIME)).alias("_on_time"),
        M.count_where(F.col("delay_bucket").isin(S.EARLY, S.ON_TIME, S.MINOR_DELAY)).alias("_on_time_15"),
        M.count_where(M.cancelled()).alias("_cancelled"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        *[F.sum(F.when(M.flown() & (F.col("arr_delay") > 0), F.col(c))).alias(f"{n}_delay_min") for _, _, c, n in S.CAUSES],
    )
    heads = with_cause_shares(heads)
    share = None
    for label, _, _, name in S.CAUSES:
        cond = F.col("primary_cause") == label
        share = F.when(cond, F.col(f"{name}_pct")) if share is None else share.when(cond, F.col(f"{name}_pct"))
    return heads.select(
        "total_flights",
        M.pct("_on_time", "total_flights").alias("on_time_pct"),
        M.pct("_on_time_15", "total_flights").alias("on_time_15_pct"),
        "avg_arr_delay_min",
        M.pct("_cancelled", "total_flights").alias("cancellation_rate_pct"),
        "primary_cause",
        share.alias("primary_cause_pct"),
    )


def airline_scorecard(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        "year_month",
        "airline_code",
        "total_flights",
        "on_time_pct",
        "delay_rate_pct",
        "cancellation_rate_pct",
        "avg_arr_delay_min",
        "p95_arr_delay",
        "monthly_rank",
    )


def monthly_delay_trend(silver: DataFrame) -> DataFrame:
    """Network-wide figures per month, computed from flight rows (not averaged airline rows)."""
    agg = silver.groupBy(*S.MONTH_KEYS).agg(
        M.total().alias("total_flights"),
        M.count_where(M.cancelled()).alias("cancelled_flights"),
        M.count_where(M.late()).alias("delayed_flights"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.count_where(F.col("delay_bucket").isin(S.EARLY, S.ON_TIME)).alias("_on_time"),
    )
    return agg.select(
        *S.MONTH_KEYS,
        "total_flights",
        "cancelled_flights",
        "delayed_flights",
        "avg_arr_delay_min",
        M.pct("_on_time", "total_flights").alias("on_time_pct"),
        M.pct("cancelled_flights", "total_flights").alias("cancellation_rate_pct"),
        M.pct("delayed_flights", "total_flights").alias("delay_rate_pct"),
    )


def airport_map(airports_monthly: DataFrame) -> DataFrame:
    return airports_monthly.select(
        "year_month",
        "origin_code",
        "origin_city",
        "origin_state",
        "origin_lat",
        "origin_lon",
        "total_departures",
        "avg_dep_delay_min",
        "delay_rate_pct",
        "cancellation_rate_pct",
    )


def reporting_views(spark: SparkSession, kpis: DataFrame, silver: DataFrame, airports_monthly: DataFrame) -> dict:
    """Registers the three reporting views by name and returns them."""
    views = {
        "airline_scorecard": airline_scorecard(kpis),
        "monthly_delay_trend": monthly_delay_trend(silver),
        "airport_map": airport_map(airports_monthly),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return {name: spark.table(name) for name in views}


# Orderings of the stored gold tables: (column, descending).
GOLD_ORDER = {
    "gold_airline_monthly_kpis": [("year_month", False), ("monthly_rank", False)],
    "gold_route_annual_performance": [("flight_year", False), ("total_flights", True)],
    "gold_airport_monthly_performance": [("year_month", False), ("total_departures", True)],
    "gold_delay_cause_analysis": [("year_month", False), ("airline_code", False)],
}

GOLD_BUILDERS = {
    "gold_airline_monthly_kpis": airline_monthly_kpis,
    "gold_route_annual_performance": route_annual_performance,
    "gold_airport_monthly_performance": airport_monthly_performance,
    "gold_delay_cause_analysis": delay_cause_analysis,
}


def in_order(table: DataFrame, name: str) -> DataFrame:
    """Rows of gold table `name` in the order it is read in."""
    return table.orderBy(*[F.col(c).desc() if desc else F.col(c).asc() for c, desc in GOLD_ORDER[name]])


def gold_table(silver: DataFrame, name: str) -> DataFrame:
    """Gold table `name`, one task's rows per period and in order; readers of several periods use in_order."""
    order = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in GOLD_ORDER[name]]
    return GOLD_BUILDERS[name](silver).hint("rebalance", *GOLD_PARTITIONS[name]).sortWithinPartitions(*order)


def write_gold(silver: DataFrame, name: str, metrics=None) -> DataFrame:
    """Writes gold table `name` from silver rows and returns it as stored, columns and rows in order."""
    from tarmac.sources.tables import write_table

    rows = gold_table(silver, name)
    table = write_table(
        rows,
        name,
        comment=GOLD_COMMENTS[name],
        properties={"quality": "gold"},
        partition_by=GOLD_PARTITIONS[name],
        metrics=metrics,
    )
    return in_order(table.select(*rows.columns), name)


# Entry points over a folder of input tables.


def airline_monthly_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return write_gold(inputs.silver(spark, root), "gold_airline_monthly_kpis")


def route_annual_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return write_gold(inputs.silver(spark, root), "gold_route_annual_performance")


def airport_monthly_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return write_gold(inputs.silver(spark, root), "gold_airport_monthly_performance")


def delay_cause_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return write_gold(inputs.silver(spark, root), "gold_delay_cause_analysis")


def airline_monthly_rank_job(spark: SparkSession, root: str) -> DataFrame:
    from tarmac.functions import rows as R
    from tarmac.plans.silver import latest_flights

    deduped = latest_flights(inputs.bronze(spark, root))
    flights = deduped.select(
        F.col("Reporting_Airline").alias("airline_code"),
        R.calendar_columns("flight_date")["year_month"].alias("year_month"),
        R.delay_bucket().alias("delay_bucket"),
    )
    return airline_monthly_rank(flights)


def on_time_15_job(spark: SparkSession, root: str) -> DataFrame:
    return on_time_15(inputs.silver(spark, root))


def overall_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return overall_summary(inputs.silver(spark, root))


def airline_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    silver = inputs.silver(spark, root)
    kpis = airline_monthly_kpis(silver)
    kpis.createOrReplaceTempView("_kpis_for_scorecard")
    airline_scorecard(spark.table("_kpis_for_scorecard")).createOrReplaceTempView("airline_scorecard")
    return spark.table("airline_scorecard")


def monthly_delay_trend_job(spark: SparkSession, root: str) -> DataFrame:
    monthly_delay_trend(inputs.silver(spark, root)).createOrReplaceTempView("monthly_delay_trend")
    return spark.table("monthly_delay_trend")


def airport_map_job(spark: SparkSession, root: str) -> DataFrame:
    airport_map(airport_monthly_performance(inputs.silver(spark, root))).createOrReplaceTempView("airport_map")
    return spark.table("airport_map")


# Reference SQL (DuckDB) stating what each job returns.

_F, _L, _C = Q.FLOWN, Q.LATE, Q.CANCELLED
_BUCKET_COUNTS = ", ".join(f"{Q.count_where(Q.bucket_in(b))} AS {b.lower()}_flights" for b in S.BUCKETS[1:])

AIRLINE_MONTHLY_KPIS_SQL = (
    f"{Q.SILVER_WITH}, g AS (SELECT year_month, flight_year, flight_month, airline_code, count(*) AS total_flights, "
    f"sum(flights) AS total_flight_ops, {Q.count_where(_C)} AS cancelled_flights, {Q.count_where(_L)} AS delayed_flights, "
    f"avg(CASE WHEN {_F} THEN arr_delay END) AS avg_arr_delay_min, avg(CASE WHEN {_F} THEN dep_delay END) AS avg_dep_delay_min, "
    f"quantile_disc(CASE WHEN {_F} THEN arr_delay END, 0.5) AS p50_arr_delay, "
    f"quantile_disc(CASE WHEN {_F} THEN arr_delay END, 0.95) AS p95_arr_delay, "
    + ", ".join(f"sum({c}) AS total_{n}_delay_min" for _, _, c, n in S.CAUSES)
    + f", {_BUCKET_COUNTS} FROM silver GROUP BY year_month, flight_year, flight_month, airline_code), "
    f"r AS (SELECT *, {Q.pct_sql('early_flights + on_time_flights', 'total_flights')} AS on_time_pct, "
    f"{Q.pct_sql('cancelled_flights', 'total_flights')} AS cancellation_rate_pct, "
    f"{Q.pct_sql('delayed_flights', 'total_flights')} AS delay_rate_pct FROM g) "
    "SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY on_time_pct DESC) AS INTEGER) AS monthly_rank FROM r"
)

ROUTE_ANNUAL_PERFORMANCE_SQL = (
    f"{Q.SILVER_WITH}, r AS (SELECT *, {Q.ROUTE_SQL} FROM silver), "
    "k AS (SELECT *, concat_ws('→', route_origin, route_dest) AS route_key FROM r) "
    f"SELECT flight_year, route_key, route_origin, route_dest, count(*) AS total_flights, "
    f"{Q.count_where(_C)} AS cancelled_flights, avg(CASE WHEN {_F} THEN arr_delay END) AS avg_arr_delay_min, "
    f"quantile_disc(CASE WHEN {_F} THEN arr_delay END, 0.95) AS p95_arr_delay, avg(distance) AS avg_distance_miles, "
    f"{Q.pct_sql(Q.count_where(_L), 'count(*)')} AS delay_rate_pct, "
    f"{Q.pct_sql(Q.count_where(_C), 'count(*)')} AS cancellation_rate_pct "
    "FROM k GROUP BY flight_year, route_key, route_origin, route_dest"
)

AIRPORT_MONTHLY_PERFORMANCE_SQL = (
    f"{Q.SILVER_WITH} SELECT year_month, flight_year, flight_month, origin_code, origin_city, origin_state, origin_lat, "
    f"origin_lon, count(*) AS total_departures, {Q.count_where(_C)} AS cancelled_departures, "
    f"avg(CASE WHEN {_F} THEN dep_delay END) AS avg_dep_delay_min, avg(CASE WHEN {_F} THEN arr_delay END) AS avg_arr_delay_min, "
    f"quantile_disc(CASE WHEN {_F} THEN arr_delay END, 0.95) AS p95_arr_delay, "
    f"{Q.pct_sql(Q.count_where(_C), 'count(*)')} AS cancellation_rate_pct, "
    f"{Q.pct_sql(Q.count_where(_L), 'count(*)')} AS delay_rate_pct, "
    "count(DISTINCT airline_code) AS airlines_operating, count(DISTINCT dest_code) AS unique_destinations "
    "FROM silver GROUP BY year_month, flight_year, flight_month, origin_code, origin_city, origin_state, origin_lat, origin_lon"
)

DELAY_CAUSE_ANALYSIS_SQL = f"{Q.SILVER_WITH}, " + Q.cause_breakdown_sql(AIRLINE_KEYS)

AIRLINE_MONTHLY_RANK_SQL = (
    f"{Q.LATEST_WITH}, b AS (SELECT Reporting_Airline AS airline_code, strftime(flight_date, '%Y-%m') AS year_month, "
    f"{Q.BUCKET_SQL} AS delay_bucket FROM latest), "
    "g AS (SELECT year_month, airline_code, count(*) AS total_flights, "
    f"{Q.count_where(Q.bucket_in(S.EARLY))} AS early_flights, "
    f"{Q.count_where(Q.bucket_in(S.ON_TIME))} AS on_time_flights FROM b GROUP BY year_month, airline_code), "
    f"r AS (SELECT *, {Q.pct_sql('early_flights + on_time_flights', 'total_flights')} AS on_time_pct FROM g) "
    "SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY on_time_pct DESC) AS INTEGER) AS monthly_rank FROM r"
)

ON_TIME_15_SQL = (
    f"{Q.SILVER_WITH}, g AS (SELECT year_month, airline_code, count(*) AS total_flights, "
    f"{Q.count_where(Q.bucket_in(S.EARLY, S.ON_TIME, S.MINOR_DELAY))} AS on_time_15_flights "
    "FROM silver GROUP BY year_month, airline_code) "
    f"SELECT *, {Q.pct_sql('on_time_15_flights', 'total_flights')} AS on_time_15_pct FROM g"
)

_OT = Q.bucket_in(S.EARLY, S.ON_TIME)
_OT15 = Q.bucket_in(S.EARLY, S.ON_TIME, S.MINOR_DELAY)

OVERALL_SUMMARY_SQL = (
    f"{Q.SILVER_WITH}, h AS (SELECT count(*) AS total_flights, {Q.count_where(_OT)} AS n_ot, {Q.count_where(_OT15)} AS n_ot15, "
    f"{Q.count_where(_C)} AS n_c, avg(CASE WHEN {_F} THEN arr_delay END) AS avg_arr_delay_min FROM silver), "
    "c AS (WITH " + Q.cause_breakdown_sql([]) + "), "
    "c2 AS (SELECT primary_cause, CASE primary_cause "
    + " ".join(f"WHEN '{lab}' THEN {n}_pct" for lab, _, _, n in S.CAUSES)
    + " END AS primary_cause_pct FROM c) "
    f"SELECT total_flights, {Q.pct_sql('n_ot', 'total_flights')} AS on_time_pct, {Q.pct_sql('n_ot15', 'total_flights')} AS on_time_15_pct, "
    f"avg_arr_delay_min, {Q.pct_sql('n_c', 'total_flights')} AS cancellation_rate_pct, "
    "primary_cause, primary_cause_pct FROM h, c2"
)

AIRLINE_SCORECARD_SQL = (
    f"SELECT year_month, airline_code, total_flights, on_time_pct, delay_rate_pct, cancellation_rate_pct, "
    f"avg_arr_delay_min, p95_arr_delay, monthly_rank FROM ({AIRLINE_MONTHLY_KPIS_SQL})"
)

MONTHLY_DELAY_TREND_SQL = (
    f"{Q.SILVER_WITH} SELECT year_month, flight_year, flight_month, count(*) AS total_flights, "
    f"{Q.count_where(_C)} AS cancelled_flights, {Q.count_where(_L)} AS delayed_flights, "
    f"avg(CASE WHEN {_F} THEN arr_delay END) AS avg_arr_delay_min, {Q.pct_sql(Q.count_where(_OT), 'count(*)')} AS on_time_pct, "
    f"{Q.pct_sql(Q.count_where(_C), 'count(*)')} AS cancellation_rate_pct, "
    f"{Q.pct_sql(Q.count_where(_L), 'count(*)')} AS delay_rate_pct FROM silver GROUP BY year_month, flight_year, flight_month"
)

AIRPORT_MAP_SQL = (
    "SELECT year_month, origin_code, origin_city, origin_state, origin_lat, origin_lon, total_departures, "
    f"avg_dep_delay_min, delay_rate_pct, cancellation_rate_pct FROM ({AIRPORT_MONTHLY_PERFORMANCE_SQL})"
)
