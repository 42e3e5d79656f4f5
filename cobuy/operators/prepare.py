"""Preparation: recent sales lines matched to the catalogue, labelled and summed.

The whole preparation is one lazy plan: the look-back anchor is a scalar
subquery over all sales lines, the catalogue is cleaned (exact duplicates and
unusable SKUs removed) and joined on the numeric value of product number and
SKU, quantities are summed per line group and the daypart is derived.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.dayparts import daypart
from cobuy.functions.numbers import integer_value
from cobuy.operators.joins import maybe_broadcast

# Column names of a raw sales line.
SALES_GROUP = ("store_country", "store_region", "guest_id", "tx_stamp", "producthash", "trans_date", "hhmmss")
PREPARED_NAMES = ("country", "region", "actor", "stamp", "item", "day", "hhmmss")


def latest_day(sales: DataFrame, day: str = "trans_date") -> DataFrame:
    """One row: the greatest sales day over the whole table."""
    return sales.agg(F.max(day).alias("latest_day"))


def lookback(sales: DataFrame, days: int = 30, end_day=None, day: str = "trans_date") -> DataFrame:
    """Keep rows dated strictly after (anchor - ``days``).

    The anchor is ``end_day`` when given (a literal, so file and partition
    pruning apply) and otherwise the latest day over all of ``sales``,
    evaluated once as a scalar subquery before any join.
    """
    if end_day is not None:
        anchor = F.lit(end_day).cast("date")
    else:
        anchor = sales.select(F.max(day)).scalar()
    return sales.where(F.col(day) > F.date_sub(anchor, days))


def distinct_catalog(products: DataFrame) -> DataFrame:
    """Remove exact duplicate catalogue rows, comparing every column."""
    return products.distinct()


def valid_skus(products: DataFrame, sku: str = "sku") -> DataFrame:
    """Keep rows whose SKU is not null, not empty and has no hyphen."""
    s = F.col(sku)
    return products.where(s.isNotNull() & (s != "") & ~s.contains("-"))


def clean_catalog(products: DataFrame) -> DataFrame:
    """Distinct catalogue rows with usable SKUs, as the preparation joins them."""
    return valid_skus(distinct_catalog(products))


def attach_products(
    sales: DataFrame,
    products: DataFrame,
    prod_num: str = "prod_num",
    sku: str = "sku",
    product_cols=("businesskey", "producthash"),
) -> DataFrame:
    """Inner join on the 64-bit integer value of product number and SKU.

    ``007`` matches ``7``; text that is not an integer matches nothing. A line
    matching several catalogue rows appears once per match. The catalogue side
    is broadcast only when its row count is proven small.
    """
    cat = products.select(integer_value(sku).alias("_sku_value"), *product_cols).where(
        F.col("_sku_value").isNotNull()
    )
    lines = sales.withColumn("_sku_value", integer_value(prod_num))
    return lines.join(maybe_broadcast(cat), "_sku_value", "inner").drop("_sku_value")


def sum_quantities(lines: DataFrame, group=SALES_GROUP, names=PREPARED_NAMES, qty: str = "line_qty") -> DataFrame:
    """Sum quantities per line group; null keys form their own groups."""
    return lines.groupBy(*[F.col(g).alias(n) for g, n in zip(group, names)]).agg(
        F.sum(qty).cast("bigint").alias("qty")
    )


def prepare(
    sales: DataFrame,
    products: DataFrame,
    days: int | None = 30,
    end_day=None,
    scheme: str = "five",
) -> DataFrame:
    """The preparation query: look-back, catalogue match, sums and daypart.

    Columns: country, region, actor, stamp, item, qty, day, hhmmss, daypart.
    ``days=None`` keeps every day.
    """
    recent = sales if days is None else lookback(sales, days, end_day)
    joined = attach_products(recent, clean_catalog(products))
    summed = sum_quantities(joined)
    return summed.select(
        "country", "region", "actor", "stamp", "item", "qty", "day", "hhmmss",
        daypart("hhmmss", scheme).alias("daypart"),
    )


def matched_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line joined to each usable catalogue row it matches."""
    return attach_products(sales, clean_catalog(products))


def count_purchases(lines: DataFrame, scheme: str = "four") -> DataFrame:
    """Documented interaction layout: distinct transactions per customer and item.

    ``lines`` are matched sales lines. One row per (country, region, actor,
    item, daypart) with ``purchases`` = distinct transaction stamps, so repeated
    lines and catalogue fan-out do not raise it.
    """
    return (
        lines.groupBy(
            F.col("store_country").alias("country"),
            F.col("store_region").alias("region"),
            F.col("guest_id").alias("actor"),
            F.col("producthash").cast("string").alias("item"),
            daypart("hhmmss", scheme).alias("daypart"),
        )
        .agg(F.count_distinct("tx_stamp").alias("purchases"))
        .select("country", "region", "actor", "item", "purchases", "daypart")
    )
