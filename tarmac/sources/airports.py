"""Reading the airport reference file with every field as a string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas as S


def read_airports(spark: SparkSession, path: str, fmt: str = None) -> DataFrame:
    """Airport listings from a multi-line JSON file (the delivered format) or a Parquet copy.

    The schema is declared rather than inferred: every field but the id is a
    string, so the `\\N` null marker and stray text load as they are and are
    dealt with by cleaning.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "json")
    if fmt == "json":
        return spark.read.schema(S.AIRPORT_SCHEMA).option("multiLine", True).json(path)
    df = spark.read.parquet(path)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in S.AIRPORT_SCHEMA.fields
        ]
    )
