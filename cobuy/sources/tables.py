"""Named Parquet tables in a data folder (one ``<name>.parquet`` per table)."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``.

    Only the columns and filters a plan uses reach the Parquet reader, so jobs
    select what they need and let Catalyst prune the rest.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
