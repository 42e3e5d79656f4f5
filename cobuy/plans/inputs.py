"""Table readers that bind the point-of-sale tables to operator roles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.sources.tables import read_table

# Default end day of the decay weights: the last business day of the data span.
DEFAULT_END_DAY = "2026-06-30"


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_lines")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity job's dated interaction file with role names.

    Columns: country, region, daypart, actor, item, day (the raw day text).
    """
    log = read_table(spark, data_dir, "interaction_log")
    return log.select(
        "country", "region", "daypart",
        F.col("actor_id").alias("actor"), F.col("item_id").alias("item"), F.col("day_text").alias("day"),
    )


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


def served(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "served_recs")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_text")
