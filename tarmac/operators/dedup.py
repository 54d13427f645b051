"""Keep the latest version of each flight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import schemas as S

# Size of the map of repeated keys: 2^27 bits, in at most 2^21 words of 64 bits.
REPEAT_BITS = 27

# Bits of a key's hash that are counted: fewer than 64 make the counts smaller when they are shuffled.
COUNTED_BITS = 40


def latest_first_order(df: DataFrame, order_by=S.INGESTION_TIME, keys=()):
    """Greatest values of `order_by` first, then a total order by a hash of the remaining columns.

    The survivor is thus the same under any partitioning and on every retry of a
    lost task. The hash is computed before the shuffle: a column that the query
    does not use is read for it but never shuffled.
    """
    first = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in first and c not in keys and not c.startswith("_")]
    return [F.col(c).desc_nulls_last() for c in first] + ([F.xxhash64(*rest).asc()] if rest else [])


def split_by_repeats(df: DataFrame, keys, staying=None, laid_out: DataFrame = None, counted: DataFrame = None) -> tuple:
    """(rows whose key no other row has, the remaining rows), without moving a row.

    With `staying`, a condition, rows that do not meet it are on the second side
    as well. `laid_out` holds the rows of `df` once more, dealt to tasks in the
    way that the first side is to have. `counted` holds the keys of all rows that
    count, in the order of `keys`, if those of another table do as well.

    Only hashes of the keys are counted. Those seen more than once are broadcast
    as a bit map of bounded size, so a few rows with a key of their own land on
    the second side too; rows that share a key (NULL equal to NULL) always do.
    """
    key = F.shiftrightunsigned(F.xxhash64(*keys), 64 - COUNTED_BITS)

    def bit(key):
        return F.shiftright(key, COUNTED_BITS - REPEAT_BITS)

    rows = df if counted is None else counted.toDF(*keys)
    counts = rows.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    bits = counts.filter(F.col("_rows") > 1).select(bit("_key").alias("_bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_bit") % 64).cast("int"))
    words = bits.groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.bit_or(one).alias("_bits"))

    def marked(rows):
        return rows.join(F.broadcast(words), F.shiftright(bit(key), 6) == F.col("_word"), "left")

    first = F.coalesce(F.getbit("_bits", (bit(key) % 64).cast("int")), F.lit(0)) == 0
    if staying is not None:
        first = first & F.coalesce(staying, F.lit(False))
    return (
        marked(df if laid_out is None else laid_out).filter(first).select(*df.columns),
        marked(df).filter(~first).select(*df.columns),
    )


def keep_latest(
    df: DataFrame, keys=S.RAW_KEY, order_by=S.INGESTION_TIME, group=None, staying=None, laid_out: DataFrame = None
) -> DataFrame:
    """One row per key (NULL equal to NULL, values compared as stored), the newest winning.

    Rows with a key of their own stay where they are. The others are planned as
    row_number() = 1 over the key, which Spark executes with a per-partition top-1
    before the shuffle: a key repeated many times is cut to one row per input
    partition before any row moves, so a hot key cannot pile up in one task.

    With `group`, a column, the rows that move are gathered by it in evenly sized
    tasks; `staying` and `laid_out` (see split_by_repeats) say which rows need not.
    """
    single, repeated = split_by_repeats(df, keys, staying, laid_out)
    latest = mark_latest(repeated, keys, order_by).filter(F.col("_version") == 1).drop("_version")
    if group is not None:
        latest = latest.withColumn("_group", group).hint("rebalance", "_group").drop("_group")
    return single.unionByName(latest)


def mark_latest(df: DataFrame, keys=S.RAW_KEY, order_by=S.INGESTION_TIME) -> DataFrame:
    """Adds _version: 1 for the row keep_latest keeps, 2, 3, ... for the versions it supersedes."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*latest_first_order(df, order_by, keys))
    return df.withColumn("_version", F.row_number().over(w))
