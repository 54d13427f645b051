"""Row-level derivations: dates, clock times, status flags, delay buckets, routes.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
are safe under ANSI mode (no expression here can raise on dirty input).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac import schemas as S

# A flight date is accepted only in this exact shape (four-digit year, two-digit
# month and day); the parser then rejects impossible dates such as 2022-02-30.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flight_date(c="FlightDate") -> Column:
    """Strict yyyy-MM-dd parse; anything else (n/a, 2021-3-7, 20210704, 2022-02-30) is NULL."""
    s = _col(c)
    return F.when(s.rlike(DATE_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))


def calendar_columns(date_col="flight_date") -> dict:
    """Year, month, weekday (1 = Sunday .. 7 = Saturday) and yyyy-MM label of a date."""
    d = _col(date_col)
    return {
        "flight_year": F.year(d),
        "flight_month": F.month(d),
        "flight_day_of_week": F.dayofweek(d),
        "year_month": F.date_format(d, "yyyy-MM"),
    }


def with_calendar(df, source="FlightDate"):
    """Adds flight_date and its calendar columns parsed from the raw date string."""
    return df.withColumn("flight_date", parse_flight_date(source)).withColumns(calendar_columns())


def hhmm_to_minutes(c) -> Column:
    """Minutes after midnight of an HHMM value: (x div 100) * 60 + x mod 100, unvalidated.

    1430 -> 870, 2400 -> 1440, 1275 -> 795; NULL stays NULL. Division truncates
    toward zero, as integer division does.
    """
    x = _col(c).cast("long")
    return (F.call_function("div", x, F.lit(100)) * 60 + x % 100).cast("int")


def indicator(c) -> Column:
    """0/1 indicator to boolean: 0 is false, any other number true, NULL stays NULL."""
    return _col(c) != 0


def is_late(delay_col, minutes: float = 15) -> Column:
    """True when the delay is strictly above `minutes`; NULL when the delay is NULL."""
    return _col(delay_col) > minutes


def status_flags(cancelled="Cancelled", diverted="Diverted", dep_del15="DepDel15", arr_delay="ArrDelay") -> dict:
    return {
        "is_cancelled": indicator(cancelled),
        "is_diverted": indicator(diverted),
        "is_dep_del15": indicator(dep_del15),
        "is_arr_del15": is_late(arr_delay),
    }


def delay_bucket(arr_delay="ArrDelay", cancelled="Cancelled", unknown_label: str = S.SEVERE_DELAY) -> Column:
    """First matching rule: CANCELLED, EARLY (<0), ON_TIME (=0), MINOR (<=15), MAJOR (<=60), else SEVERE.

    A flight that is not cancelled but has no arrival delay (a diversion, or a
    NULL cancellation indicator) falls through to `unknown_label`, SEVERE_DELAY
    by default.
    """
    d = _col(arr_delay)
    return (
        F.when(indicator(cancelled), F.lit(S.CANCELLED))
        .when(d < 0, F.lit(S.EARLY))
        .when(d == 0, F.lit(S.ON_TIME))
        .when(d <= 15, F.lit(S.MINOR_DELAY))
        .when(d <= 60, F.lit(S.MAJOR_DELAY))
        .when(d.isNull(), F.lit(unknown_label))
        .otherwise(F.lit(S.SEVERE_DELAY))
    )


def sum_or_zero(cols) -> Column:
    """Row-wise sum with NULL counted as 0."""
    total = None
    for c in cols:
        term = F.coalesce(_col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total


def cause_mismatch(
    cancelled="Cancelled", arr_delay="ArrDelay", causes=None, tolerance: float = 5
) -> Column:
    """True when a flown, late leg's cause minutes miss its arrival delay by more than `tolerance`.

    Missing causes count as 0; the result is never NULL.
    """
    causes = causes or [raw for _, raw, _, _ in S.CAUSES]
    d = _col(arr_delay)
    hit = (_col(cancelled) == 0) & (d > 0) & (F.abs(sum_or_zero(causes) - d) > tolerance)
    return F.coalesce(hit, F.lit(False))


def cancel_code_mismatch(cancelled="Cancelled", code="CancellationCode") -> Column:
    """True for a cancelled leg without a code or a flown leg with one (an empty string is a code)."""
    c = _col(cancelled)
    k = _col(code)
    hit = ((c != 0) & k.isNull()) | ((c == 0) & k.isNotNull())
    return F.coalesce(hit, F.lit(False))


def route_ends(a="origin_code", b="dest_code"):
    """Undirected route ends: the byte-wise smaller code first; a NULL code swaps the pair."""
    x, y = _col(a), _col(b)
    first = F.when(x < y, x).otherwise(y)
    second = F.when(x < y, y).otherwise(x)
    return first, second


def with_route(df, a="origin_code", b="dest_code"):
    """Adds route_origin, route_dest and route_key (ends joined by an arrow, NULL parts skipped)."""
    first, second = route_ends(a, b)
    return df.withColumns({"route_origin": first, "route_dest": second}).withColumn(
        "route_key", F.concat_ws("→", "route_origin", "route_dest")
    )
