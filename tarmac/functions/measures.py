"""Aggregate measures shared by every summary table.

One definition serves all marts: `flown` is is_cancelled = false, `late` is
flown and is_arr_del15; a row whose is_cancelled is NULL counts in totals and
buckets only. Rates divide by all rows of the group, cancelled included.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


# Rank error of the approximate percentile sketch: a returned value ranks
# within n / PERCENTILE_ACCURACY of the exact nearest rank.
PERCENTILE_ACCURACY = 10000


def flown() -> Column:
    return F.col("is_cancelled") == F.lit(False)


def late() -> Column:
    return flown() & (F.col("is_arr_del15") == F.lit(True))


def cancelled() -> Column:
    return F.col("is_cancelled") == F.lit(True)


def total() -> Column:
    return F.count(F.lit(1))


def count_where(cond: Column) -> Column:
    """Rows where the condition is true; NULL conditions count as false (0 for an empty group)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def flown_avg(c: str) -> Column:
    return F.avg(F.when(flown(), F.col(c)))


def flown_percentiles(c: str, ps, accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """One sketch per group for several percentiles of flown values (an observed value, not interpolated)."""
    return F.percentile_approx(F.when(flown(), F.col(c)), list(ps), accuracy)


def exact_percentile(name: str, p: float) -> Column:
    """Exact nearest-rank percentile of column `name`: the ceil(p*n)-th smallest non-NULL value.

    percentile_disc keeps a value -> count map per group, so its memory grows
    with the distinct values (whole minutes), not with the rows.
    """
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `{name}`)")


def bucket_count(label: str) -> Column:
    return count_where(F.col("delay_bucket") == label)


def pct(numer, denom) -> Column:
    """numer * 100 / denom rounded half up (away from zero) to 2 places, computed exactly.

    Uses integer division on decimals, so 23 * 100 / 4000 = 0.575 gives 0.58
    whatever the binary value of the quotient; NULL when denom is 0 or NULL.
    """
    n = (F.col(numer) if isinstance(numer, str) else numer).cast("decimal(28,6)")
    d = (F.col(denom) if isinstance(denom, str) else denom).cast("decimal(28,6)")
    q = F.call_function("div", F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(d != 0, sign * q / 100.0)


def distinct_count(column: str):
    """Exact number of distinct non-NULL values in one pass; for columns with few values per group (codes)."""
    return F.size(F.collect_set(column)).cast("long")
