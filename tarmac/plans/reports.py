"""Reports over silver beyond the four gold tables.

Each is a grouped aggregation over silver rows (partial aggregation first, so a
hub airport or a dominant carrier is pre-reduced on every task), sometimes
followed by a window over the already-aggregated rows, which are small.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions import measures as M
from tarmac.functions.rows import with_route
from tarmac.operators.runs import longest_runs
from tarmac.plans import gold as G
from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q


def _rates(total: str, late: str = "_late", cancelled: str = None):
    out = [M.pct(late, total).alias("delay_rate_pct")]
    if cancelled:
        out.append(M.pct(cancelled, total).alias("cancellation_rate_pct"))
    return out


def destination_airport_monthly(silver: DataFrame) -> DataFrame:
    keys = ["year_month", "dest_code", "dest_city", "dest_state", "dest_lat", "dest_lon"]
    agg = silver.groupBy(*keys).agg(
        M.total().alias("total_arrivals"),
        M.count_where(M.cancelled()).alias("cancelled_arrivals"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.count_where(M.late()).alias("_late"),
        M.distinct_count("airline_code").alias("airlines_operating"),
        M.distinct_count("origin_code").alias("unique_origins"),
    )
    return agg.select(
        *keys,
        "total_arrivals",
        "cancelled_arrivals",
        "avg_arr_delay_min",
        *_rates("total_arrivals", cancelled="cancelled_arrivals"),
        "airlines_operating",
        "unique_origins",
    )


def directed_route_performance(silver: DataFrame) -> DataFrame:
    keys = ["flight_year", "origin_code", "dest_code"]
    agg = silver.groupBy(*keys).agg(
        M.total().alias("total_flights"),
        M.count_where(M.cancelled()).alias("cancelled_flights"),
        M.flown_avg("dep_delay").alias("avg_dep_delay_min"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.count_where(M.late()).alias("_late"),
    )
    return agg.select(
        *keys,
        "total_flights",
        "cancelled_flights",
        "avg_dep_delay_min",
        "avg_arr_delay_min",
        *_rates("total_flights", cancelled="cancelled_flights"),
    )


def airline_route_annual(silver: DataFrame) -> DataFrame:
    keys = ["flight_year", "airline_code", "route_key", "route_origin", "route_dest"]
    agg = with_route(silver).groupBy(*keys).agg(
        M.total().alias("total_flights"),
        M.count_where(M.cancelled()).alias("cancelled_flights"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.count_where(M.late()).alias("_late"),
    )
    return agg.select(
        *keys, "total_flights", "cancelled_flights", "avg_arr_delay_min", *_rates("total_flights", cancelled="cancelled_flights")
    )


def origin_state_monthly(silver: DataFrame) -> DataFrame:
    keys = ["year_month", "origin_state"]
    agg = silver.groupBy(*keys).agg(
        M.total().alias("total_departures"),
        M.count_where(M.cancelled()).alias("cancelled_departures"),
        M.flown_avg("dep_delay").alias("avg_dep_delay_min"),
        M.count_where(M.late()).alias("_late"),
        F.count_distinct("origin_code").alias("airports"),
    )
    return agg.select(
        *keys,
        "total_departures",
        "cancelled_departures",
        "avg_dep_delay_min",
        *_rates("total_departures", cancelled="cancelled_departures"),
        "airports",
    )


def weekday_performance(silver: DataFrame) -> DataFrame:
    keys = ["flight_year", "flight_day_of_week", "airline_code"]
    agg = silver.groupBy(*keys).agg(
        M.total().alias("total_flights"),
        M.count_where(F.col("delay_bucket").isin(S.EARLY, S.ON_TIME)).alias("_on_time"),
        M.count_where(M.late()).alias("_late"),
        M.count_where(M.cancelled()).alias("_cancelled"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
    )
    return agg.select(
        *keys,
        "total_flights",
        M.pct("_on_time", "total_flights").alias("on_time_pct"),
        *_rates("total_flights", cancelled="_cancelled"),
        "avg_arr_delay_min",
    )


def departure_hour_performance(silver: DataFrame) -> DataFrame:
    """dep_hour = crs_dep_min div 60 (0..23, 24 for a scheduled 2400); local hours as reported."""
    hour = F.call_function("div", F.col("crs_dep_min"), F.lit(60)).cast("int")
    agg = silver.withColumn("dep_hour", hour).groupBy("year_month", "dep_hour").agg(
        M.total().alias("total_flights"),
        M.flown_avg("dep_delay").alias("avg_dep_delay_min"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.count_where(M.late()).alias("_late"),
        M.count_where(M.cancelled()).alias("_cancelled"),
    )
    return agg.select(
        "year_month",
        "dep_hour",
        "total_flights",
        "avg_dep_delay_min",
        "avg_arr_delay_min",
        *_rates("total_flights", cancelled="_cancelled"),
    )


def distance_group_performance(silver: DataFrame) -> DataFrame:
    keys = ["flight_year", "distance_group"]
    agg = silver.groupBy(*keys).agg(
        M.total().alias("total_flights"),
        F.avg("distance").alias("avg_distance_miles"),
        M.flown_avg("arr_delay").alias("avg_arr_delay_min"),
        M.count_where(M.late()).alias("_late"),
        M.count_where(M.cancelled()).alias("_cancelled"),
    )
    return agg.select(
        *keys, "total_flights", "avg_distance_miles", "avg_arr_delay_min", *_rates("total_flights", cancelled="_cancelled")
    )


def share_within(df: DataFrame, group, count_col: str, name: str = "share_pct") -> DataFrame:
    """count_col * 100 / the group's total of count_col, over already-aggregated rows."""
    w = Window.partitionBy(*group)
    return df.withColumn(name, M.pct(F.col(count_col), F.sum(count_col).over(w)))


def delay_bucket_distribution(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("year_month", "delay_bucket").agg(M.total().alias("flights"))
    return share_within(agg, ["year_month"], "flights")


def cancellation_code_breakdown(silver: DataFrame) -> DataFrame:
    agg = (
        silver.filter(M.cancelled())
        .groupBy("year_month", "airline_code", "cancellation_code")
        .agg(M.total().alias("cancelled_flights"))
    )
    return share_within(agg, ["year_month", "airline_code"], "cancelled_flights")


def airport_delay_causes(silver: DataFrame) -> DataFrame:
    return G.cause_breakdown(silver, ["year_month", "origin_code"])


def previous_month(year_month: str = "year_month"):
    """yyyy-MM label of the calendar month before (January follows the previous December)."""
    return F.date_format(F.add_months(F.to_date(F.concat(F.col(year_month), F.lit("-01"))), -1), "yyyy-MM")


def airline_on_time_trend(kpis: DataFrame) -> DataFrame:
    """Each airline-month's on-time share beside the same airline's share one calendar month earlier."""
    cur = kpis.filter(F.col("year_month").isNotNull()).select("year_month", "airline_code", "on_time_pct")
    prev = cur.select(
        F.col("year_month").alias("_prev_month"),
        F.col("airline_code").alias("_prev_airline"),
        F.col("on_time_pct").alias("prev_on_time_pct"),
    )
    joined = cur.join(
        prev,
        (previous_month("year_month") == F.col("_prev_month")) & F.col("airline_code").eqNullSafe(F.col("_prev_airline")),
        "left",
    )
    return joined.select(
        "year_month",
        "airline_code",
        "on_time_pct",
        "prev_on_time_pct",
        F.round(F.col("on_time_pct") - F.col("prev_on_time_pct"), 2).alias("change_pct"),
    )


def diversion_report(silver: DataFrame) -> DataFrame:
    diverted = F.col("is_diverted") == F.lit(True)
    severe_by_null = (
        diverted
        & (F.col("delay_bucket") == S.SEVERE_DELAY)
        & F.col("arr_delay").isNull()
        & F.coalesce(F.col("is_cancelled") != F.lit(True), F.lit(True))
    )
    agg = silver.groupBy("year_month", "airline_code").agg(
        M.total().alias("total_flights"),
        M.count_where(diverted).alias("diverted_flights"),
        M.count_where(severe_by_null).alias("diverted_as_severe"),
    )
    return agg.select(
        "year_month",
        "airline_code",
        "total_flights",
        "diverted_flights",
        M.pct("diverted_flights", "total_flights").alias("diversion_rate_pct"),
        "diverted_as_severe",
    )


def top_ranked(df: DataFrame, partition_by, order_col: str, name: str, k: int = 10) -> DataFrame:
    """Rows ranked by order_col descending within each partition, keeping every rank <= k (ties kept).

    rank() over already-aggregated rows; Spark pushes the rank limit below the
    window's shuffle, so each task forwards at most k ranks per partition key.
    """
    ranked = G.rank_within(df, partition_by, order_col, name)
    return ranked.filter(F.col(name) <= k)


def busiest_routes_top10(routes: DataFrame, k: int = 10) -> DataFrame:
    top = top_ranked(routes, "flight_year", "total_flights", "route_rank", k)
    return top.select("flight_year", "route_key", "route_origin", "route_dest", "total_flights", "delay_rate_pct", "route_rank")


def busiest_airports_top10(silver: DataFrame, k: int = 10) -> DataFrame:
    agg = silver.groupBy("year_month", "origin_code").agg(
        M.total().alias("total_departures"),
        M.count_where(M.late()).alias("_late"),
        M.count_where(M.cancelled()).alias("_cancelled"),
    )
    agg = agg.select("year_month", "origin_code", "total_departures", *_rates("total_departures", cancelled="_cancelled"))
    return top_ranked(agg, "year_month", "total_departures", "airport_rank", k)


def route_block_time(silver: DataFrame) -> DataFrame:
    rows = silver.filter(M.flown() & F.col("crs_elapsed_time").isNotNull() & F.col("actual_elapsed_time").isNotNull())
    agg = rows.groupBy("flight_year", "origin_code", "dest_code").agg(
        M.total().alias("flights"),
        F.avg("crs_elapsed_time").alias("avg_scheduled_min"),
        F.avg("actual_elapsed_time").alias("avg_actual_min"),
        F.avg(F.col("crs_elapsed_time") - F.col("actual_elapsed_time")).alias("avg_padding_min"),
        M.count_where(F.col("actual_elapsed_time") > F.col("crs_elapsed_time")).alias("_over"),
    )
    return agg.select(
        "flight_year",
        "origin_code",
        "dest_code",
        "flights",
        "avg_scheduled_min",
        "avg_actual_min",
        "avg_padding_min",
        M.pct("_over", "flights").alias("over_schedule_pct"),
    )


def flown_tail_days(silver: DataFrame) -> DataFrame:
    return silver.filter(M.flown() & F.col("tail_number").isNotNull() & F.col("flight_date").isNotNull())


def aircraft_daily_utilization(silver: DataFrame) -> DataFrame:
    return flown_tail_days(silver).groupBy("flight_date", "tail_number").agg(
        M.total().alias("legs"),
        F.sum("actual_elapsed_time").alias("block_minutes"),
        M.count_where(F.col("is_arr_del15") == F.lit(True)).alias("late_legs"),
        F.count_distinct("airline_code").alias("airlines"),
    )


def late_aircraft_chains(silver: DataFrame) -> DataFrame:
    """Longest run of consecutive late arrivals per aircraft-day.

    Legs are ordered by scheduled departure, flight number and origin (then
    destination, airline and lateness, so equal legs always come in one order
    and the result never depends on partitioning). The runs are counted by
    tarmac.operators.runs, which splits an oversized aircraft-day across tasks
    instead of sorting it in one.
    """
    legs = flown_tail_days(silver).filter(F.col("crs_dep_min").isNotNull())
    is_late = F.coalesce(F.col("is_arr_del15") == F.lit(True), F.lit(False))
    legs = legs.select(
        "flight_date", "tail_number", "crs_dep_min", "flight_number", "origin_code", "dest_code", "airline_code",
        is_late.alias("_late"),
    )
    runs = longest_runs(
        legs,
        ["flight_date", "tail_number"],
        ["crs_dep_min", "flight_number", "origin_code", "dest_code", "airline_code", "_late"],
        "_late",
    )
    return runs.select(
        "flight_date",
        "tail_number",
        F.col("rows").alias("legs"),
        F.col("flagged").alias("late_legs"),
        F.col("longest_run").alias("longest_late_run"),
    )


def exact_delay_percentiles(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile (the ceil(p*n)-th smallest value)."""
    v = silver.withColumn("_v", F.when(M.flown(), F.col("arr_delay")))
    return v.groupBy("year_month", "airline_code").agg(
        F.count("_v").alias("n"),
        M.exact_percentile("_v", 0.5).alias("p50_arr_delay"),
        M.exact_percentile("_v", 0.95).alias("p95_arr_delay"),
    )


def approx_delay_percentiles(silver: DataFrame, accuracy: int = M.PERCENTILE_ACCURACY) -> DataFrame:
    """Sketch-based percentiles; each value ranks within n / accuracy of the exact nearest rank."""
    arr = F.when(M.flown(), F.col("arr_delay"))
    dep = F.when(M.flown(), F.col("dep_delay"))
    agg = silver.groupBy("year_month", "airline_code").agg(
        F.count(arr).alias("na"),
        F.count(dep).alias("nd"),
        F.percentile_approx(arr, [0.5, 0.95], accuracy).alias("_a"),
        F.percentile_approx(dep, [0.5, 0.95], accuracy).alias("_d"),
    )
    return agg.select(
        "year_month",
        "airline_code",
        "na",
        "nd",
        F.col("_a")[0].alias("p50_arr_delay"),
        F.col("_a")[1].alias("p95_arr_delay"),
        F.col("_d")[0].alias("p50_dep_delay"),
        F.col("_d")[1].alias("p95_dep_delay"),
    )


def _sketched_count(column: str):
    """Distinct count from a sketch of 2^14 registers: a relative error under 1%, and exact for small sets.

    The sketch skips empty strings, so every value is counted behind a letter.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("v"), F.col(column)), F.lit(14))
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def approx_distinct_counts(silver: DataFrame) -> DataFrame:
    """Sketch-based distinct airlines and destinations per departure airport-month (no Expand, no exact sets)."""
    return silver.groupBy("year_month", "origin_code").agg(
        M.total().alias("total_departures"),
        _sketched_count("airline_code").alias("airlines_operating"),
        _sketched_count("dest_code").alias("unique_destinations"),
    )


def city_spelling_variants(silver: DataFrame) -> DataFrame:
    """Departure codes whose rows carry more than one (city, state) spelling."""
    base = silver.filter(F.col("origin_code").isNotNull())
    pairs = base.groupBy("origin_code", "origin_city", "origin_state").agg(M.total().alias("_n"))
    city_rows = pairs.filter(F.col("origin_city").isNotNull()).groupBy("origin_code", "origin_city").agg(
        F.sum("_n").alias("_city_n")
    )
    top = city_rows.groupBy("origin_code").agg(
        F.min_by("origin_city", F.struct((-F.col("_city_n")).alias("n"), F.col("origin_city").alias("c"))).alias(
            "top_city"
        )
    )
    per_code = pairs.groupBy("origin_code").agg(M.total().alias("variants"), F.sum("_n").alias("rows"))
    return (
        per_code.filter(F.col("variants") >= 2)
        .join(top, "origin_code", "left")
        .select("origin_code", "variants", "rows", "top_city")
    )


def cancellation_storm_days(silver: DataFrame, min_cancelled: int = 5, factor: float = 3.0) -> DataFrame:
    """Days on which a departure state cancelled far more than its usual share that month.

    A state-day qualifies with at least `min_cancelled` cancellations and a
    cancellation rate at least `factor` times the state's rate over the whole
    flight month. The month rate comes from a window over the day rows, which
    are already aggregated, so the flights are scanned once.
    """
    days = silver.filter(F.col("flight_date").isNotNull()).groupBy("flight_date", "year_month", "origin_state").agg(
        M.total().alias("flights"),
        M.count_where(M.cancelled()).alias("cancelled_flights"),
        F.sum("weather_delay").alias("weather_delay_min"),
    )
    month = Window.partitionBy("origin_state", "year_month")
    days = days.withColumns(
        {"_month_flights": F.sum("flights").over(month), "_month_cancelled": F.sum("cancelled_flights").over(month)}
    )
    rate = F.col("cancelled_flights") * F.col("_month_flights")
    storm = (F.col("cancelled_flights") >= min_cancelled) & (rate >= F.lit(factor) * F.col("_month_cancelled") * F.col("flights"))
    return days.filter(storm).select(
        "flight_date",
        "origin_state",
        "flights",
        "cancelled_flights",
        M.pct("cancelled_flights", "flights").alias("cancellation_rate_pct"),
        M.pct("_month_cancelled", "_month_flights").alias("month_cancellation_rate_pct"),
        "weather_delay_min",
    )


def airline_route_market_share(silver: DataFrame) -> DataFrame:
    """Each carrier's share of an undirected route's flights per year, beside its and the route's on-time share."""
    keys = ["flight_year", "route_key", "route_origin", "route_dest"]
    on_time = F.col("delay_bucket").isin(S.EARLY, S.ON_TIME)
    agg = with_route(silver).groupBy(*keys, "airline_code").agg(
        M.total().alias("flights"), M.count_where(on_time).alias("_on_time")
    )
    route = Window.partitionBy(*keys)
    agg = agg.withColumns({"_route_flights": F.sum("flights").over(route), "_route_on_time": F.sum("_on_time").over(route)})
    return agg.select(
        *keys,
        "airline_code",
        "flights",
        M.pct("flights", "_route_flights").alias("share_pct"),
        M.pct("_on_time", "flights").alias("on_time_pct"),
        M.pct("_route_on_time", "_route_flights").alias("route_on_time_pct"),
    )


# Entry points over a folder of input tables.


def _silver(spark, root):
    return inputs.silver(spark, root)


def destination_airport_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return destination_airport_monthly(_silver(spark, root))


def directed_route_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return directed_route_performance(_silver(spark, root))


def airline_route_annual_job(spark: SparkSession, root: str) -> DataFrame:
    return airline_route_annual(_silver(spark, root))


def origin_state_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return origin_state_monthly(_silver(spark, root))


def weekday_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_performance(_silver(spark, root))


def departure_hour_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return departure_hour_performance(_silver(spark, root))


def distance_group_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return distance_group_performance(_silver(spark, root))


def delay_bucket_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return delay_bucket_distribution(_silver(spark, root))


def cancellation_code_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_code_breakdown(_silver(spark, root))


def airport_delay_causes_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_delay_causes(_silver(spark, root))


def airline_on_time_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return airline_on_time_trend(G.airline_monthly_kpis(_silver(spark, root)))


def diversion_report_job(spark: SparkSession, root: str) -> DataFrame:
    return diversion_report(_silver(spark, root))


def busiest_routes_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return busiest_routes_top10(G.route_annual_performance(_silver(spark, root)))


def busiest_airports_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return busiest_airports_top10(_silver(spark, root))


def route_block_time_job(spark: SparkSession, root: str) -> DataFrame:
    return route_block_time(_silver(spark, root))


def aircraft_daily_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    return aircraft_daily_utilization(_silver(spark, root))


def late_aircraft_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return late_aircraft_chains(_silver(spark, root))


def exact_delay_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_delay_percentiles(_silver(spark, root))


def approx_delay_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_delay_percentiles(_silver(spark, root))


def approx_distinct_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_counts(_silver(spark, root))


def city_spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return city_spelling_variants(_silver(spark, root))


def cancellation_storm_days_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_storm_days(_silver(spark, root))


def airline_route_market_share_job(spark: SparkSession, root: str) -> DataFrame:
    return airline_route_market_share(_silver(spark, root))


# Reference SQL (DuckDB) stating what each job returns.

_F, _L, _C = Q.FLOWN, Q.LATE, Q.CANCELLED
_W = Q.SILVER_WITH


def _rates_sql(total: str = "count(*)") -> str:
    return (
        f"{Q.pct_sql(Q.count_where(_L), total)} AS delay_rate_pct, "
        f"{Q.pct_sql(Q.count_where(_C), total)} AS cancellation_rate_pct"
    )


def _avg(c: str) -> str:
    return f"avg(CASE WHEN {_F} THEN {c} END)"


DESTINATION_AIRPORT_MONTHLY_SQL = (
    f"{_W} SELECT year_month, dest_code, dest_city, dest_state, dest_lat, dest_lon, count(*) AS total_arrivals, "
    f"{Q.count_where(_C)} AS cancelled_arrivals, {_avg('arr_delay')} AS avg_arr_delay_min, {_rates_sql()}, "
    "count(DISTINCT airline_code) AS airlines_operating, count(DISTINCT origin_code) AS unique_origins "
    "FROM silver GROUP BY year_month, dest_code, dest_city, dest_state, dest_lat, dest_lon"
)

DIRECTED_ROUTE_PERFORMANCE_SQL = (
    f"{_W} SELECT flight_year, origin_code, dest_code, count(*) AS total_flights, {Q.count_where(_C)} AS cancelled_flights, "
    f"{_avg('dep_delay')} AS avg_dep_delay_min, {_avg('arr_delay')} AS avg_arr_delay_min, {_rates_sql()} "
    "FROM silver GROUP BY flight_year, origin_code, dest_code"
)

AIRLINE_ROUTE_ANNUAL_SQL = (
    f"{_W}, r AS (SELECT *, {Q.ROUTE_SQL} FROM silver), k AS (SELECT *, concat_ws('→', route_origin, route_dest) AS route_key FROM r) "
    f"SELECT flight_year, airline_code, route_key, route_origin, route_dest, count(*) AS total_flights, "
    f"{Q.count_where(_C)} AS cancelled_flights, {_avg('arr_delay')} AS avg_arr_delay_min, {_rates_sql()} "
    "FROM k GROUP BY flight_year, airline_code, route_key, route_origin, route_dest"
)

ORIGIN_STATE_MONTHLY_SQL = (
    f"{_W} SELECT year_month, origin_state, count(*) AS total_departures, {Q.count_where(_C)} AS cancelled_departures, "
    f"{_avg('dep_delay')} AS avg_dep_delay_min, {_rates_sql()}, count(DISTINCT origin_code) AS airports "
    "FROM silver GROUP BY year_month, origin_state"
)

WEEKDAY_PERFORMANCE_SQL = (
    f"{_W} SELECT flight_year, flight_day_of_week, airline_code, count(*) AS total_flights, "
    f"{Q.pct_sql(Q.count_where(Q.bucket_in(S.EARLY, S.ON_TIME)), 'count(*)')} AS on_time_pct, {_rates_sql()}, "
    f"{_avg('arr_delay')} AS avg_arr_delay_min FROM silver GROUP BY flight_year, flight_day_of_week, airline_code"
)

DEPARTURE_HOUR_PERFORMANCE_SQL = (
    f"{_W}, h AS (SELECT *, CAST(crs_dep_min // 60 AS INTEGER) AS dep_hour FROM silver) "
    f"SELECT year_month, dep_hour, count(*) AS total_flights, {_avg('dep_delay')} AS avg_dep_delay_min, "
    f"{_avg('arr_delay')} AS avg_arr_delay_min, {_rates_sql()} FROM h GROUP BY year_month, dep_hour"
)

DISTANCE_GROUP_PERFORMANCE_SQL = (
    f"{_W} SELECT flight_year, distance_group, count(*) AS total_flights, avg(distance) AS avg_distance_miles, "
    f"{_avg('arr_delay')} AS avg_arr_delay_min, {_rates_sql()} FROM silver GROUP BY flight_year, distance_group"
)

DELAY_BUCKET_DISTRIBUTION_SQL = (
    f"{_W}, g AS (SELECT year_month, delay_bucket, count(*) AS flights FROM silver GROUP BY year_month, delay_bucket) "
    f"SELECT year_month, delay_bucket, flights, "
    f"{Q.pct_sql('flights', 'sum(flights) OVER (PARTITION BY year_month)')} AS share_pct FROM g"
)

CANCELLATION_CODE_BREAKDOWN_SQL = (
    f"{_W}, g AS (SELECT year_month, airline_code, cancellation_code, count(*) AS cancelled_flights FROM silver "
    f"WHERE {_C} GROUP BY year_month, airline_code, cancellation_code) "
    "SELECT year_month, airline_code, cancellation_code, cancelled_flights, "
    f"{Q.pct_sql('cancelled_flights', 'sum(cancelled_flights) OVER (PARTITION BY year_month, airline_code)')} AS share_pct FROM g"
)

AIRPORT_DELAY_CAUSES_SQL = f"{_W}, " + Q.cause_breakdown_sql(["year_month", "origin_code"])

AIRLINE_ON_TIME_TREND_SQL = (
    f"WITH k AS ({G.AIRLINE_MONTHLY_KPIS_SQL}), c AS (SELECT year_month, airline_code, on_time_pct FROM k "
    "WHERE year_month IS NOT NULL) "
    "SELECT c.year_month, c.airline_code, c.on_time_pct, p.on_time_pct AS prev_on_time_pct, "
    "round(c.on_time_pct - p.on_time_pct, 2) AS change_pct FROM c LEFT JOIN c p "
    "ON strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.year_month "
    "AND c.airline_code IS NOT DISTINCT FROM p.airline_code"
)

DIVERSION_REPORT_SQL = (
    f"{_W} SELECT year_month, airline_code, count(*) AS total_flights, {Q.count_where('is_diverted = true')} AS diverted_flights, "
    f"{Q.pct_sql(Q.count_where('is_diverted = true'), 'count(*)')} AS diversion_rate_pct, "
    + Q.count_where(
        "is_diverted = true AND delay_bucket = 'SEVERE_DELAY' AND arr_delay IS NULL AND is_cancelled IS DISTINCT FROM true"
    )
    + " AS diverted_as_severe FROM silver GROUP BY year_month, airline_code"
)

BUSIEST_ROUTES_TOP10_SQL = (
    f"WITH r AS ({G.ROUTE_ANNUAL_PERFORMANCE_SQL}), k AS (SELECT flight_year, route_key, route_origin, route_dest, "
    "total_flights, delay_rate_pct, CAST(rank() OVER (PARTITION BY flight_year ORDER BY total_flights DESC) AS INTEGER) "
    "AS route_rank FROM r) SELECT * FROM k WHERE route_rank <= 10"
)

BUSIEST_AIRPORTS_TOP10_SQL = (
    f"{_W}, g AS (SELECT year_month, origin_code, count(*) AS total_departures, {_rates_sql()} FROM silver "
    "GROUP BY year_month, origin_code), k AS (SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY "
    "total_departures DESC) AS INTEGER) AS airport_rank FROM g) SELECT * FROM k WHERE airport_rank <= 10"
)

ROUTE_BLOCK_TIME_SQL = (
    f"{_W} SELECT flight_year, origin_code, dest_code, count(*) AS flights, avg(crs_elapsed_time) AS avg_scheduled_min, "
    "avg(actual_elapsed_time) AS avg_actual_min, avg(crs_elapsed_time - actual_elapsed_time) AS avg_padding_min, "
    f"{Q.pct_sql(Q.count_where('actual_elapsed_time > crs_elapsed_time'), 'count(*)')} AS over_schedule_pct "
    f"FROM silver WHERE {_F} AND crs_elapsed_time IS NOT NULL AND actual_elapsed_time IS NOT NULL "
    "GROUP BY flight_year, origin_code, dest_code"
)

AIRCRAFT_DAILY_UTILIZATION_SQL = (
    f"{_W} SELECT flight_date, tail_number, count(*) AS legs, sum(actual_elapsed_time) AS block_minutes, "
    f"{Q.count_where('is_arr_del15 = true')} AS late_legs, count(DISTINCT airline_code) AS airlines FROM silver "
    f"WHERE {_F} AND tail_number IS NOT NULL AND flight_date IS NOT NULL GROUP BY flight_date, tail_number"
)

LATE_AIRCRAFT_CHAINS_SQL = (
    f"{_W}, legs AS (SELECT flight_date, tail_number, coalesce(is_arr_del15 = true, false) AS late, "
    "sum(CASE WHEN coalesce(is_arr_del15 = true, false) THEN 0 ELSE 1 END) OVER (PARTITION BY flight_date, tail_number "
    "ORDER BY crs_dep_min NULLS FIRST, flight_number NULLS FIRST, origin_code NULLS FIRST, dest_code NULLS FIRST, "
    "airline_code NULLS FIRST, coalesce(is_arr_del15 = true, false) "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS breaks "
    f"FROM silver WHERE {_F} AND tail_number IS NOT NULL AND flight_date IS NOT NULL AND crs_dep_min IS NOT NULL), "
    "runs AS (SELECT flight_date, tail_number, breaks, count(*) AS n, count(*) FILTER (WHERE late) AS late_n FROM legs "
    "GROUP BY flight_date, tail_number, breaks) "
    "SELECT flight_date, tail_number, sum(n)::BIGINT AS legs, sum(late_n)::BIGINT AS late_legs, "
    "CAST(max(late_n) AS INTEGER) AS longest_late_run FROM runs GROUP BY flight_date, tail_number"
)

EXACT_DELAY_PERCENTILES_SQL = (
    f"{_W} SELECT year_month, airline_code, count(CASE WHEN {_F} THEN arr_delay END) AS n, "
    f"quantile_disc(CASE WHEN {_F} THEN arr_delay END, 0.5) AS p50_arr_delay, "
    f"quantile_disc(CASE WHEN {_F} THEN arr_delay END, 0.95) AS p95_arr_delay FROM silver GROUP BY year_month, airline_code"
)

APPROX_DELAY_PERCENTILES_SQL = (
    f"{_W} SELECT year_month, airline_code, count(CASE WHEN {_F} THEN arr_delay END) AS na, "
    f"count(CASE WHEN {_F} THEN dep_delay END) AS nd, "
    f"quantile_disc(CASE WHEN {_F} THEN arr_delay END, 0.5) AS p50_arr_delay, "
    f"quantile_disc(CASE WHEN {_F} THEN arr_delay END, 0.95) AS p95_arr_delay, "
    f"quantile_disc(CASE WHEN {_F} THEN dep_delay END, 0.5) AS p50_dep_delay, "
    f"quantile_disc(CASE WHEN {_F} THEN dep_delay END, 0.95) AS p95_dep_delay FROM silver GROUP BY year_month, airline_code"
)

CITY_SPELLING_VARIANTS_SQL = (
    f"{_W}, p AS (SELECT origin_code, origin_city, origin_state, count(*) AS n FROM silver WHERE origin_code IS NOT NULL "
    "GROUP BY origin_code, origin_city, origin_state), "
    "c AS (SELECT origin_code, origin_city, sum(n) AS n FROM p WHERE origin_city IS NOT NULL GROUP BY origin_code, origin_city), "
    "t AS (SELECT origin_code, arg_min(origin_city, (-n, origin_city)) AS top_city FROM c GROUP BY origin_code), "
    "v AS (SELECT origin_code, count(*) AS variants, sum(n)::BIGINT AS rows FROM p GROUP BY origin_code) "
    "SELECT v.origin_code, variants, rows, top_city FROM v LEFT JOIN t USING (origin_code) WHERE variants >= 2"
)

CANCELLATION_STORM_DAYS_SQL = (
    f"{_W}, d AS (SELECT flight_date, year_month, origin_state, count(*) AS flights, {Q.count_where(_C)} AS cancelled_flights, "
    "sum(weather_delay) AS weather_delay_min FROM silver WHERE flight_date IS NOT NULL "
    "GROUP BY flight_date, year_month, origin_state), "
    "m AS (SELECT *, sum(flights) OVER (PARTITION BY origin_state, year_month) AS mf, "
    "sum(cancelled_flights) OVER (PARTITION BY origin_state, year_month) AS mc FROM d) "
    f"SELECT flight_date, origin_state, flights, cancelled_flights, {Q.pct_sql('cancelled_flights', 'flights')} AS cancellation_rate_pct, "
    f"{Q.pct_sql('mc', 'mf')} AS month_cancellation_rate_pct, weather_delay_min FROM m "
    "WHERE cancelled_flights >= 5 AND cancelled_flights * mf >= 3.0 * mc * flights"
)

AIRLINE_ROUTE_MARKET_SHARE_SQL = (
    f"{_W}, r AS (SELECT *, {Q.ROUTE_SQL} FROM silver), k AS (SELECT *, concat_ws('→', route_origin, route_dest) AS route_key FROM r), "
    "g AS (SELECT flight_year, route_key, route_origin, route_dest, airline_code, count(*) AS flights, "
    f"{Q.count_where(Q.bucket_in(S.EARLY, S.ON_TIME))} AS ot FROM k GROUP BY flight_year, route_key, route_origin, route_dest, airline_code), "
    "w AS (SELECT *, sum(flights) OVER (PARTITION BY flight_year, route_key, route_origin, route_dest) AS rf, "
    "sum(ot) OVER (PARTITION BY flight_year, route_key, route_origin, route_dest) AS rot FROM g) "
    f"SELECT flight_year, route_key, route_origin, route_dest, airline_code, flights, {Q.pct_sql('flights', 'rf')} AS share_pct, "
    f"{Q.pct_sql('ot', 'flights')} AS on_time_pct, {Q.pct_sql('rot', 'rf')} AS route_on_time_pct FROM w"
)
