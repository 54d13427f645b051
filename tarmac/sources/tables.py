"""Named tables with a comment and properties, published once they are complete.

A write lands in a new version folder under the table's location. The finished
folder is registered under a temporary name, partitions included, and then takes
the table's name. A failed or interrupted write leaves the current table as it
was; between dropping the old entry and the renaming, the name is briefly
missing, but it never shows part of the rows. Earlier version folders are left
in place for a retention job to remove.
"""

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import warehouse_dir


# Codec of stored tables: a third smaller than Parquet's default.
COMPRESSION = "zstd"

# Partition folders that a task writes to at once.
OPEN_FOLDERS = 100


@contextmanager
def open_folders(spark: SparkSession, most: int = OPEN_FOLDERS):
    """Lets writes keep a file open in each of up to `most` partition folders.

    Otherwise every task first sorts its rows by folder, which spills once they
    outgrow its memory. Rows of further folders are still sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _quote(s: str) -> str:
    return "'" + str(s).replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_version_path(spark: SparkSession, name: str, root: str = None) -> str:
    root = (root or warehouse_dir(spark)).rstrip("/")
    return f"{root}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    name: str,
    comment: str = None,
    properties: dict = None,
    partition_by=None,
    max_records_per_file: int = None,
    root: str = None,
    rebalance: bool = False,
    metrics=None,
) -> DataFrame:
    """Writes `df` as a new version of table `name` and returns the stored table.

    `partition_by` lays files out in key=value folders; `max_records_per_file`
    caps file size; `rebalance` adds a rebalance hint so adaptive execution
    evens out file sizes before the write. `metrics` is an optional
    (Observation, [Column]) pair computed during the write itself, without a
    second pass over the rows.
    """
    spark = df.sparkSession
    path = new_version_path(spark, name, root)
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    out = df
    if metrics is not None:
        observation, exprs = metrics
        out = out.observe(observation, *exprs)
    if rebalance:
        out = out.hint("rebalance", *parts) if parts else out.hint("rebalance")
    w = out.write.mode("errorifexists").format("parquet").option("compression", COMPRESSION)
    if parts:
        w = w.partitionBy(*parts)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    with open_folders(spark):
        w.save(path)
    publish(spark, name, path, comment=comment, properties=properties, partition_by=parts, schema=df.schema)
    return spark.read.table(name)


def schema_ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def publish(spark: SparkSession, name: str, path: str, comment=None, properties=None, partition_by=None, schema=None):
    """Points catalog table `name` at a completed folder, with its comment and properties.

    With `schema` the table is declared explicitly (so an empty folder is a
    valid empty table); otherwise the schema is read from the files.
    """
    new = f"{name}_{uuid.uuid4().hex[:12]}"
    ddl = [f"CREATE TABLE {new}" + (f" ({schema_ddl(schema)})" if schema is not None else "") + " USING parquet"]
    if partition_by:
        ddl.append("PARTITIONED BY (" + ", ".join(partition_by) + ")")
    ddl.append(f"LOCATION {_quote(path)}")
    if comment:
        ddl.append(f"COMMENT {_quote(comment)}")
    if properties:
        ddl.append(
            "TBLPROPERTIES (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items()) + ")"
        )
    spark.sql(" ".join(ddl))
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {new}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise KeyError(name)


def table_properties(spark: SparkSession, name: str) -> dict:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def table_comment(spark: SparkSession, name: str):
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if r["col_name"] == "Comment":
            return r["data_type"]
    return None


def create_empty(spark: SparkSession, name: str, schema, partition_by=None, comment=None, properties=None, root=None):
    """Registers an empty table with `schema` at a new location (the starting point of an incremental store)."""
    path = new_version_path(spark, name, root)
    spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(path)
    publish(spark, name, path, comment=comment, properties=properties, partition_by=partition_by, schema=schema)
    return spark.read.table(name)


def overwrite_partitions(df: DataFrame, name: str, max_records_per_file: int = 0) -> None:
    """Replaces, in place, only the partitions of table `name` that `df` holds rows for.

    `df` may read the partitions being replaced: they stay until all its rows
    are written. A table without partitions is refused: it could only be
    replaced whole.
    """
    spark = df.sparkSession
    parts = partition_columns(spark, name)
    if not parts:
        raise ValueError(f"table {name} is not partitioned, so replacing part of it would drop its other rows")
    w = df.select(*spark.read.table(name).columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    w = w.option("compression", COMPRESSION)
    with open_folders(spark):
        w.option("maxRecordsPerFile", int(max_records_per_file)).partitionBy(*parts).parquet(table_location(spark, name))
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.sql(f"REFRESH TABLE {name}")


def clear_partitions(spark: SparkSession, name: str, partitions) -> None:
    """Leaves the given partitions of `name` without rows.

    Each partition is a tuple of values, one for every partition column or for
    the first few of them; None is the NULL partition.
    """
    parts = partition_columns(spark, name)
    path, schema = table_location(spark, name), spark.read.table(name).drop(*parts).schema
    for values in partitions:
        folders = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(parts, values)]
        spark.createDataFrame([], schema).write.mode("overwrite").parquet("/".join([path, *folders]))
    spark.sql(f"REFRESH TABLE {name}")


def partition_columns(spark: SparkSession, name: str) -> list:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def stored_partitions(spark: SparkSession, name: str) -> set:
    """The partitions of `name` as tuples of strings (None for NULL), from the catalog alone."""

    def value(part: str):
        v = part.split("=", 1)[1]
        return None if v in ("__HIVE_DEFAULT_PARTITION__", "null") else v

    return {tuple(value(p) for p in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def in_values(col: str, values) -> F.Column:
    """col IN values, with None in values matching NULL (a static filter: partitions are pruned)."""
    vals = [v for v in values if v is not None]
    cond = F.col(col).isin(vals) if vals else F.lit(False)
    return cond | F.col(col).isNull() if any(v is None for v in values) else cond
