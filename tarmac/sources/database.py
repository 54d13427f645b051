"""Delivering tables to a SQL database over JDBC and confirming what arrived."""

from pyspark.sql import DataFrame, SparkSession


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict = None, num_partitions: int = 8) -> None:
    """Replaces `table` in the database with the rows of `df` (parallel inserts, bounded connections)."""
    props = dict(properties or {})
    (
        df.coalesce(num_partitions)
        .write.mode("overwrite")
        .option("truncate", "false")
        .jdbc(url, table, properties=props)
    )


def read_back(spark: SparkSession, url: str, table: str, properties: dict = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def export_and_confirm(spark: SparkSession, tables: dict, url: str, properties: dict = None) -> DataFrame:
    """Writes each {name: DataFrame} to the database, reads it back and reports rows and columns."""
    rows = []
    for name, df in tables.items():
        export_jdbc(df, url, name, properties)
        back = read_back(spark, url, name, properties)
        rows.append((name, back.count(), len(back.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count long, column_count int")
