"""Data-quality expectations: named predicates counted without dropping rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The six expectations on silver rows, as (name, SQL predicate).
SILVER_RULES = [
    ("valid_flight_date", "flight_date IS NOT NULL"),
    ("valid_airline", "airline_code IS NOT NULL"),
    ("valid_origin", "origin_code IS NOT NULL"),
    ("valid_dest", "dest_code IS NOT NULL"),
    ("origin_ne_dest", "origin_code != dest_code"),
    ("valid_distance", "distance IS NULL OR (distance >= 1 AND distance <= 10000)"),
]


def rule_outcomes(rules=SILVER_RULES) -> dict:
    """{rule: outcome column} with outcome 'passed', 'failed' or 'unknown' (a NULL result)."""
    out = {}
    for name, pred in rules:
        p = F.expr(pred)
        out[name] = F.when(p, F.lit("passed")).when(~p, F.lit("failed")).otherwise(F.lit("unknown"))
    return out


def expectation_report(df: DataFrame, rules=SILVER_RULES, by=()) -> DataFrame:
    """Rows passing, failing or undecided per rule (and per `by` group), in one aggregation pass.

    Every rule is counted in the same scan: one partial aggregate per task, then
    the rules are unpivoted into one row each.
    """
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, pred in rules:
        p = F.expr(pred)
        aggs += [
            F.count_if(F.coalesce(p, F.lit(False))).alias(f"{name}__passed"),
            F.count_if(F.coalesce(~p, F.lit(False))).alias(f"{name}__failed"),
            F.count_if(p.isNull()).alias(f"{name}__unknown"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule"),
                    F.col(f"{name}__passed").alias("passed"),
                    F.col(f"{name}__failed").alias("failed"),
                    F.col(f"{name}__unknown").alias("unknown"),
                )
                for name, _ in rules
            ]
        )
    ).alias("r")
    return wide.select(*by, "rows", stacked).select(*by, "r.rule", "rows", "r.passed", "r.failed", "r.unknown")


def any_rule_failed(rules=SILVER_RULES):
    """True when at least one rule is false for the row (an undecided rule is not a failure)."""
    cond = None
    for _, pred in rules:
        c = F.coalesce(~F.expr(pred), F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond
