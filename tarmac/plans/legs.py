"""Reports over the log of aircraft legs with their gate and runway times.

All times are UTC, whatever the session's time zone.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import measures as M
from tarmac.plans import inputs
from tarmac.plans import reference_sql as Q

#: A leg is late if it reaches the gate more than this many minutes after its scheduled time.
LATE_MINUTES = 15
#: Shortest and longest planned transfer between two legs, in minutes.
TRANSFER_MINUTES = (30, 180)

PHASES = {"taxi_out": ("gate_out", "wheels_off"), "airborne": ("wheels_off", "wheels_on"), "taxi_in": ("wheels_on", "gate_in")}


def minutes(start, end) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 6e7


def utc_hour(time) -> Column:
    """Hours since 1970."""
    return F.floor(F.unix_seconds(time) / 3600)


def utc_month(time) -> Column:
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def delay_by_flight_phase(legs: DataFrame) -> DataFrame:
    """Per departure airport and month: minutes late legs lost at the gate, taxiing out, in the air and taxiing in.

    A phase loses what it takes beyond the median of its route. Time made up
    counts as negative. Legs that are cancelled, or whose times are missing or
    out of order, are left out.
    """
    route = ["origin_code", "dest_code"]
    in_order = (F.col("gate_out") <= F.col("wheels_off")) & (F.col("wheels_off") <= F.col("wheels_on")) & (F.col("wheels_on") <= F.col("gate_in"))
    flown = legs.where(~F.col("is_cancelled") & in_order).dropna(subset=route)
    flown = flown.select(*route, "scheduled_out", "scheduled_in", "gate_out", "gate_in", *[minutes(*t).alias(p) for p, t in PHASES.items()])
    usual = flown.groupBy(*route).agg(*[M.exact_percentile(p, 0.5).alias(f"usual_{p}") for p in PHASES])
    late = flown.where(minutes("scheduled_in", "gate_in") > LATE_MINUTES).join(usual, route)
    return late.groupBy("origin_code", utc_month("scheduled_out").alias("year_month")).agg(
        F.count("*").alias("late_legs"),
        F.sum(minutes("scheduled_out", "gate_out")).alias("gate_delay_min"),
        *[F.sum(F.col(p) - F.col(f"usual_{p}")).alias(f"{p}_excess_min") for p in PHASES],
    )


def missed_connections(legs: DataFrame, transfer: tuple[int, int] = TRANSFER_MINUTES) -> DataFrame:
    """Per airport: planned connections between legs, and how many break.

    Legs meet on the airport and the hour of the departure, so a hub's legs are
    spread over many tasks; pairs are only counted, never stored.
    """
    shortest, longest = transfer
    arriving = legs.where("dest_code is not null").select(
        F.col("dest_code").alias("airport_code"),
        F.col("origin_code").alias("came_from"),
        F.col("scheduled_in").alias("due"),
        F.col("gate_in"),
        F.col("is_cancelled").alias("in_cancelled"),
        F.explode(
            F.sequence(*[utc_hour(F.col("scheduled_in") + F.make_dt_interval(mins=F.lit(m))) for m in transfer])
        ).alias("hour"),
    )
    leaving = legs.select(
        F.col("origin_code").alias("airport_code"), "dest_code", "scheduled_out", "gate_out", "is_cancelled", utc_hour("scheduled_out").alias("hour")
    )
    onward = F.coalesce(F.col("dest_code") != F.col("came_from"), F.lit(True))
    pairs = arriving.join(leaving, ["airport_code", "hour"]).where(minutes("due", "scheduled_out").between(shortest, longest) & onward)
    broken = F.coalesce(F.col("in_cancelled"), F.lit(False)) | F.coalesce(F.col("is_cancelled"), F.lit(False))
    unknown = F.col("gate_in").isNull() | F.col("gate_out").isNull()
    out = pairs.groupBy("airport_code").agg(
        F.count("*").alias("connections"),
        F.count_if(broken).alias("cancelled"),
        F.count_if(~broken & unknown).alias("unknown"),
        M.count_where(~broken & (minutes("gate_in", "gate_out") < shortest)).alias("missed"),
    )
    return out.withColumn("missed_pct", M.pct("missed", F.col("connections") - F.col("cancelled") - F.col("unknown")))


def route_delay_propagation(legs: DataFrame) -> DataFrame:
    """Per origin airport and hour of day: how much departure delay came in with aircraft due an hour earlier.

    Legs without a tail number have no inbound leg; each is a window of its own.
    """
    one_aircraft = Window.partitionBy("tail_number", F.when(F.col("tail_number").isNull(), F.col("leg_id"))).orderBy("scheduled_out", "leg_id")
    before = F.lag(F.struct("dest_code", "scheduled_in", "gate_in")).over(one_aircraft)
    flown = legs.where(~F.col("is_cancelled")).withColumn("inbound", before).where("gate_out is not null and origin_code is not null")
    late_in = minutes("inbound.scheduled_in", "inbound.gate_in")
    inherits = (
        (F.col("inbound.dest_code") == F.col("origin_code"))
        & (utc_hour("inbound.scheduled_in") == utc_hour("scheduled_out") - 1)
        & (late_in > LATE_MINUTES)
    )
    rows = flown.withColumn("late", F.greatest(minutes("scheduled_out", "gate_out"), F.lit(0.0)))
    out = rows.groupBy("origin_code", F.pmod(utc_hour("scheduled_out"), F.lit(24)).cast("int").alias("dep_hour")).agg(
        F.count("*").alias("departures"),
        F.sum("late").alias("dep_delay_min"),
        M.count_where(inherits & (F.col("late") > 0)).alias("inherited_departures"),
        F.sum(F.when(inherits, F.least("late", late_in)).otherwise(0.0)).alias("inherited_delay_min"),
    )
    return out.withColumn("inherited_pct", M.pct("inherited_delay_min", "dep_delay_min"))


# Entry points over a folder of input tables.


def delay_by_flight_phase_job(spark: SparkSession, root: str) -> DataFrame:
    return delay_by_flight_phase(inputs.legs(spark, root))


def missed_connections_job(spark: SparkSession, root: str) -> DataFrame:
    return missed_connections(inputs.legs(spark, root))


def route_delay_propagation_job(spark: SparkSession, root: str) -> DataFrame:
    return route_delay_propagation(inputs.legs(spark, root))


# Reference SQL (DuckDB) over the view aircraft_legs.


def _min(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / 6e7)"


DELAY_BY_FLIGHT_PHASE_SQL = (
    "WITH f AS (SELECT *, " + ", ".join(f"{_min(*t)} AS {p}" for p, t in PHASES.items()) + " FROM aircraft_legs "
    "WHERE is_cancelled = false AND origin_code IS NOT NULL AND dest_code IS NOT NULL AND gate_out <= wheels_off "
    "AND wheels_off <= wheels_on AND wheels_on <= gate_in), "
    "u AS (SELECT origin_code, dest_code, " + ", ".join(f"quantile_disc({p}, 0.5) AS u_{p}" for p in PHASES) + " FROM f GROUP BY ALL) "
    "SELECT origin_code, strftime(scheduled_out, '%Y-%m') AS year_month, count(*) AS late_legs, "
    f"sum({_min('scheduled_out', 'gate_out')}) AS gate_delay_min, " + ", ".join(f"sum({p} - u_{p}) AS {p}_excess_min" for p in PHASES)
    + f" FROM f JOIN u USING (origin_code, dest_code) WHERE {_min('scheduled_in', 'gate_in')} > 15 GROUP BY ALL"
)

MISSED_CONNECTIONS_SQL = (
    "WITH p AS (SELECT i.dest_code AS airport_code, i.is_cancelled OR o.is_cancelled AS c, i.gate_in, o.gate_out "
    "FROM aircraft_legs i JOIN aircraft_legs o ON i.dest_code = o.origin_code "
    "AND o.scheduled_out BETWEEN i.scheduled_in + INTERVAL 30 MINUTE AND i.scheduled_in + INTERVAL 180 MINUTE "
    "WHERE coalesce(o.dest_code <> i.origin_code, true)), "
    "g AS (SELECT airport_code, count(*) AS connections, count(*) FILTER (WHERE c) AS cancelled, "
    "count(*) FILTER (WHERE NOT c AND (gate_in IS NULL OR gate_out IS NULL)) AS unknown, "
    "count(*) FILTER (WHERE NOT c AND gate_out < gate_in + INTERVAL 30 MINUTE) AS missed FROM p GROUP BY airport_code) "
    f"SELECT *, {Q.pct_sql('missed', '(connections - cancelled - unknown)')} AS missed_pct FROM g"
)

ROUTE_DELAY_PROPAGATION_SQL = (
    "WITH w AS (SELECT *, lag(dest_code) OVER a AS p_dest, lag(scheduled_in) OVER a AS p_due, lag(gate_in) OVER a AS p_in "
    "FROM aircraft_legs WHERE is_cancelled = false WINDOW a AS (PARTITION BY tail_number ORDER BY scheduled_out, leg_id)), "
    f"d AS (SELECT *, greatest({_min('scheduled_out', 'gate_out')}, 0) AS late, {_min('p_due', 'p_in')} AS late_in, "
    "coalesce(tail_number IS NOT NULL AND p_dest = origin_code AND p_in > p_due + INTERVAL 15 MINUTE "
    "AND date_trunc('hour', p_due) + INTERVAL 1 HOUR = date_trunc('hour', scheduled_out), false) AS h "
    "FROM w WHERE gate_out IS NOT NULL AND origin_code IS NOT NULL), "
    "g AS (SELECT origin_code, CAST(hour(scheduled_out) AS INTEGER) AS dep_hour, count(*) AS departures, sum(late) AS dep_delay_min, "
    "count(*) FILTER (WHERE h AND late > 0) AS inherited_departures, "
    "sum(CASE WHEN h THEN least(late, late_in) ELSE 0 END) AS inherited_delay_min FROM d GROUP BY ALL) "
    f"SELECT *, {Q.pct_sql('inherited_delay_min * 60', 'dep_delay_min * 60')} AS inherited_pct FROM g"
)
