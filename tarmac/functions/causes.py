"""Delay-cause shares and the primary cause of a group."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac import schemas as S
from tarmac.functions.measures import pct
from tarmac.functions.rows import sum_or_zero


def cause_sums(prefix: str = "", suffix: str = "_delay_min") -> list:
    """Sum of each silver cause column; NULL when every input is NULL."""
    return [F.sum(silver).alias(f"{prefix}{name}{suffix}") for _, _, silver, name in S.CAUSES]


def with_cause_shares(df, sum_suffix: str = "_delay_min", total: str = "total_cause_min", unknown_label: str = None):
    """Adds total_cause_min (NULL-as-0 sum), each <cause>_pct and primary_cause.

    A share is NULL when its cause sum is NULL or the total is 0. The primary
    cause is the first of CARRIER, WEATHER, NAS, SECURITY whose share equals the
    largest share (NULL counted as 0), else LATE_AIRCRAFT, so a group without
    cause data is LATE_AIRCRAFT unless `unknown_label` names another label for it.
    """
    sums = [f"{name}{sum_suffix}" for _, _, _, name in S.CAUSES]
    df = df.withColumn(total, sum_or_zero(sums))
    df = df.withColumns({f"{name}_pct": pct(f"{name}{sum_suffix}", total) for _, _, _, name in S.CAUSES})
    label = primary_cause([f"{name}_pct" for _, _, _, name in S.CAUSES])
    if unknown_label is not None:
        label = F.when(F.col(total) == 0, F.lit(unknown_label)).otherwise(label)
    return df.withColumn("primary_cause", label)


def primary_cause(share_cols) -> Column:
    labels = [label for label, _, _, _ in S.CAUSES]
    top = F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in share_cols])
    expr = None
    for label, c in zip(labels[:-1], share_cols[:-1]):
        cond = F.col(c) == top
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
