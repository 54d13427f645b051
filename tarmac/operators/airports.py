"""Airport reference cleaning and flight enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas as S

NULL_MARKER = "\\N"  # the two characters backslash and N mark a missing value

DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Largest dimension broadcast to every executor. The airport list of a whole
# country is a few thousand rows; beyond this bound the joins fall back to a
# shuffled join rather than shipping an unbounded table to each task.
BROADCAST_MAX_ROWS = 200_000


def decimal_number(name: str) -> Column:
    """A text column as a double; NULL unless it is written as a decimal number (`10.5d` and `0x1p3` are not)."""
    return F.when(F.col(name).rlike(DECIMAL_NUMBER), F.col(name).try_cast("double"))


def clean_airports(raw: DataFrame) -> DataFrame:
    """Usable listings with typed coordinates and a space-trimmed code.

    A listing is kept when iata is not NULL, not the marker \\N and not empty
    (tested before trimming, so a code of spaces survives as an empty code), and
    both coordinates parse with latitude in [-90, 90] and longitude in
    [-180, 180]. Listings sharing a code all stay.
    """
    lat = decimal_number("latitude")
    lon = decimal_number("longitude")
    return raw.filter(
        F.col("iata").isNotNull() & (F.col("iata") != NULL_MARKER) & (F.col("iata") != "")
        & lat.between(-90, 90)
        & lon.between(-180, 180)
    ).select(
        F.trim(F.col("iata")).alias("iata"),
        "name",
        "city",
        "country",
        lat.alias("lat"),
        lon.alias("lon"),
        decimal_number("timezone").alias("tz_offset"),
        "tz_database",
    )


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks `dim` for broadcast only after checking it holds at most `max_rows` rows.

    The check reads at most max_rows + 1 rows. A larger dimension is returned
    unmarked, and the join is planned as a shuffled (sort-merge) join with
    adaptive skew handling.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def airport_role(airports: DataFrame, role: str) -> DataFrame:
    """The airport columns prefixed for one role (origin or dest), keyed by _<role>_iata."""
    return airports.select(
        F.col("iata").alias(f"_{role}_iata"),
        *[F.col(src).alias(f"{role}_{dst}") for src, dst in S.AIRPORT_ATTRIBUTES],
    )


def enrich(df: DataFrame, airports: DataFrame, role: str, code_col: str = None, broadcast=True) -> DataFrame:
    """Left-joins one role's airport attributes on the space-trimmed code.

    A NULL code matches nothing; a code listed k times repeats the flight k times.
    """
    code_col = code_col or f"{role}_code"
    dim = airport_role(airports, role)
    if broadcast is True:
        dim = broadcast_if_small(dim)
    elif broadcast == "force":
        dim = F.broadcast(dim)
    joined = df.join(dim, F.trim(F.col(code_col)) == F.col(f"_{role}_iata"), "left")
    return joined.drop(f"_{role}_iata")


def enrich_both(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin and destination attributes plus the two unknown-airport flags.

    The size check runs once and both roles reuse the same broadcast relation.
    """
    dim = broadcast_if_small(airports)
    marked = dim is not airports
    out = enrich(df, airports, "origin", broadcast="force" if marked else False)
    out = enrich(out, airports, "dest", broadcast="force" if marked else False)
    return out.withColumns(
        {
            "dq_unknown_origin_airport": F.col("origin_lat").isNull(),
            "dq_unknown_dest_airport": F.col("dest_lat").isNull(),
        }
    )
