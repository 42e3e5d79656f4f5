"""Data-quality and distribution reports over the sales lines."""

from pyspark.sql import DataFrame, SparkSession

from cobuy.operators import audits
from cobuy.plans import inputs


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.basket_size_quantiles(inputs.sales(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.basket_size_distribution(inputs.sales(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_lines(inputs.sales(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrivals(inputs.sales(spark, data_dir))


def region_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.region_variants(inputs.sales(spark, data_dir))
