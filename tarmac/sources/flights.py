"""Reading flight delivery files into bronze rows with lineage.

Two shapes of input are supported:

* raw delivery files holding the fixed 36-column record; lineage comes from the
  file itself (`_metadata.file_path`) and the load time;
* landed delivery tables that already carry their landing lineage as the
  columns `delivery_file` and `delivered_at` (one value per delivered file).

Either way the output is the 38-column bronze row: the 36 schema columns in
schema order with unchanged values, then `source_file` and `ingestion_time`.
"""

from collections import defaultdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas as S

LANDED_SCHEMA = T.StructType(
    S.FLIGHT_SCHEMA.fields
    + [T.StructField(S.LANDED_FILE, T.StringType()), T.StructField(S.LANDED_AT, T.TimestampType())]
)


def read_delivery_files(spark: SparkSession, path, at=None, cast_types: bool = False) -> DataFrame:
    """Bronze rows from raw delivery files (any Hadoop-supported URI or list of them).

    The fixed schema is enforced: extra file columns are ignored, missing ones
    read as NULL, and a stored type that differs fails the read unless
    `cast_types` is set. `ingestion_time` is `at` if given, else the load's
    timestamp, so every row of one load shares one stamp.
    """
    df = _read(spark, path, S.FLIGHT_SCHEMA, cast_types)
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.select(
        *S.FLIGHT_COLUMNS,
        F.col("_metadata.file_path").cast("string").alias(S.SOURCE_FILE),
        stamp.alias(S.INGESTION_TIME),
    )


def read_delivery_periods(spark: SparkSession, root: str, years=None, at=None, cast_types: bool = False) -> DataFrame:
    """Bronze rows plus integer year and month from raw delivery files under root/year=YYYY/month=MM/.

    The folders are discovered as partitions, so a `years` filter prunes whole
    folders before any file is opened; year and month always come from the
    folder a file was delivered in, never from its flight dates.
    """
    schema = T.StructType(S.FLIGHT_SCHEMA.fields + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    if cast_types:
        df = _read_cast(spark, [root], S.FLIGHT_SCHEMA)
        year, month = delivery_folder(F.col("_metadata.file_path"))
        df = df.withColumns({"year": year, "month": month})
    if years is not None:
        df = df.filter(F.col("year").isin([int(y) for y in years]))
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.select(
        *S.FLIGHT_COLUMNS,
        F.col("_metadata.file_path").cast("string").alias(S.SOURCE_FILE),
        stamp.alias(S.INGESTION_TIME),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    )


def read_landed(spark: SparkSession, path, cast_types: bool = False) -> DataFrame:
    """Bronze rows from landed delivery tables whose rows carry delivery_file and delivered_at."""
    return landed_to_bronze(_read(spark, path, LANDED_SCHEMA, cast_types))


def landed_to_bronze(df: DataFrame) -> DataFrame:
    """Maps the landing lineage columns onto source_file and ingestion_time."""
    return df.select(
        *S.FLIGHT_COLUMNS,
        F.col(S.LANDED_FILE).alias(S.SOURCE_FILE),
        F.col(S.LANDED_AT).alias(S.INGESTION_TIME),
    )


def delivery_folder(source_file="source_file"):
    """(year, month) integers of the year=YYYY/month=MM folder in a delivery path."""
    p = F.col(source_file) if isinstance(source_file, str) else source_file
    year = F.regexp_extract(p, r"year=([0-9]{4})", 1)
    month = F.regexp_extract(p, r"month=([0-9]{1,2})", 1)
    return (
        F.when(year != "", year.cast("int")).alias("year"),
        F.when(month != "", month.cast("int")).alias("month"),
    )


def _read(spark, path, schema: T.StructType, cast_types: bool) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    if not cast_types:
        return spark.read.schema(schema).parquet(*paths)
    return _read_cast(spark, paths, schema)


def _read_cast(spark, paths, schema: T.StructType) -> DataFrame:
    """Reads files whose numeric columns may be stored with other numeric types.

    Files are grouped by the stored types of the schema columns; each group is
    scanned with its own types and cast to the schema, and the groups are
    unioned into one plan.
    """
    groups = stored_type_groups(spark, paths, schema)
    parts = []
    for stored, files in groups:
        stored_schema = T.StructType(
            [T.StructField(f.name, stored.get(f.name, f.dataType)) for f in schema.fields]
        )
        part = spark.read.schema(stored_schema).parquet(*files)
        cols = []
        for f in schema.fields:
            c = F.col(f.name)
            kept = stored.get(f.name, f.dataType)
            if kept != f.dataType:
                if isinstance(kept, T.StringType) or isinstance(f.dataType, T.StringType):
                    raise TypeError(f"{f.name}: stored as {kept.simpleString()}, strings are never cast")
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        cols.append(F.col("_metadata"))
        parts.append(part.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_type_groups(spark, paths, schema: T.StructType):
    """[(stored types of the schema columns, files)] for the Parquet files under `paths`."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
        .select("path")
    )
    files = sorted(r["path"] for r in listing.toLocalIterator())  # file names, which the scans list as well
    grouped = defaultdict(list)
    for stored, part in _runs_of_one_schema(spark, files):
        grouped[tuple((n, stored[n].dataType) for n in schema.fieldNames() if n in stored.fieldNames())] += part
    return [(dict(types), part) for types, part in grouped.items()]


def _runs_of_one_schema(spark, files) -> list:
    """Splits files, in name order, into runs that share a schema, as Spark reads it from their footers.

    Spark merges the footers of all files in one distributed job, which fails if
    a column has two types; the halves are then tried on their own. A type that
    changes at some delivery costs about log2(files) such jobs.
    """
    try:
        return [(spark.read.option("mergeSchema", "true").parquet(*files).schema, files)]
    except (PySparkException, Py4JJavaError) as e:
        if len(files) == 1 or "CANNOT_MERGE_SCHEMA" not in str(e):
            raise
    half = len(files) // 2
    return _runs_of_one_schema(spark, files[:half]) + _runs_of_one_schema(spark, files[half:])
