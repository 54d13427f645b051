"""Helpers the corpus operators share: word splitting, free column names and tables written for reuse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import scratch_dir

#: Runs of ASCII white space separate words.
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def bind(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it (also inside lambdas)."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(df: DataFrame, base: str) -> str:
    """`base`, with underscores in front until no column of `df` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


#: For every byte, what terms are split from: a-z for A-Z, a space for all other ASCII but digits and a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and characters beyond ASCII, as UTF-8; a null text has none."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def in_blocks(queries: DataFrame, text: str, chars: int):
    """Yields the rows of a table of queries in lists of about `chars` characters of `text`, so that tasks can hold one.

    An empty table gives one empty list.
    """
    blocks = (queries.agg(F.sum(F.char_length(text))).first()[0] or 0) // chars + 1
    for b in range(blocks):
        yield queries.where(F.pmod(F.xxhash64(*queries.columns), F.lit(blocks)) == b).collect()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` to a new folder of the session's shared checkpoint folder and reads it back.

    Later steps then start from those files, whatever happens to the executors
    that made them.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, column: str, buckets: int, purpose: str) -> DataFrame:
    """Like `stored`, but as a table bucketed by `column`: grouping by it later needs no shuffle."""
    path = scratch_dir(df.sparkSession, purpose)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    rows = df.repartition(buckets, column)
    rows.write.bucketBy(buckets, column).option("path", path).saveAsTable(name)
    return df.sparkSession.read.table(name)
