"""Preparation jobs: sales lines matched to the catalogue, labelled, summed and stored."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.functions.dayparts import daypart_five as five_part_label
from cobuy.operators import audits
from cobuy.operators import prepare as prep
from cobuy.plans import inputs
from cobuy.plans.outputs import lines_with_text, persist_parquet
from cobuy.sources.delimited import import_rows
from cobuy.sources.sinks import export_rows, materialize, unload_lines
from cobuy.sources.workspace import new_run_dir, path_exists, unique_table_name

PREPARED_COLUMNS = ("country", "region", "actor", "stamp", "item", "qty", "day", "hhmmss", "daypart")
GROUP_KEY = ("country", "region", "actor", "stamp", "item", "day", "hhmmss")


def latest_sales_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest business day over all sales lines."""
    return prep.latest_day(inputs.sales(spark, data_dir))


def lookback_lines(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Sales lines of the last ``days`` business days before the latest one."""
    return prep.lookback(inputs.sales(spark, data_dir), days)


def distinct_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.distinct_catalog(inputs.products(spark, data_dir))


def valid_sku_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.valid_skus(inputs.products(spark, data_dir))


def attach_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with each catalogue row (as given) its product number matches."""
    joined = prep.attach_products(inputs.sales(spark, data_dir), inputs.products(spark, data_dir))
    return joined.withColumnRenamed("producthash", "item")


def daypart_five(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.daypart_counts(inputs.sales(spark, data_dir), "five")


def daypart_four(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.daypart_counts(inputs.sales(spark, data_dir), "four")


def line_quantity_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.line_quantity_sums(inputs.sales(spark, data_dir))


def purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented interaction layout from matched sales lines, four-part dayparts."""
    lines = prep.matched_lines(inputs.sales(spark, data_dir), inputs.products(spark, data_dir))
    return prep.count_purchases(lines, "four")


def prepared_rows(spark: SparkSession, data_dir: str, days: int | None = 30, scheme: str = "five") -> DataFrame:
    """The preparation query as a lazy plan (no table written)."""
    return prep.prepare(inputs.sales(spark, data_dir), inputs.products(spark, data_dir), days, scheme=scheme)


def prepare_sales_input(spark: SparkSession, data_dir: str, days: int = 30, table: str | None = None) -> DataFrame:
    """Prepare recent sales lines and store them as a new named table.

    The table's files go to a fresh folder under the session's checkpoint
    folder; creating it fails if the name is taken. Returns the table.
    """
    name = table or unique_table_name("prepared_sales")
    path = f"{new_run_dir(spark, 'prepared_sales')}/table"
    return materialize(prepared_rows(spark, data_dir, days), name, path)


def prepared_segment_profile(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Rows, customers, transactions, items, units and anonymous share per segment."""
    rows = prepared_rows(spark, data_dir, days)
    anon = F.count(F.when(F.col("actor") == "000000000000", 1))
    return rows.groupBy("country", "region", "daypart").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("actor").alias("actors"),
        F.count_distinct("stamp").alias("transactions"),
        F.count_distinct("item").alias("items"),
        F.sum("qty").cast("bigint").alias("units"),
        (anon / F.count(F.lit(1))).alias("anonymous_share"),
    )


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's history per item over all matched sales lines."""
    lines = prep.matched_lines(inputs.sales(spark, data_dir), inputs.products(spark, data_dir))
    return lines.groupBy(F.col("guest_id").alias("actor"), F.col("producthash").cast("string").alias("item")).agg(
        F.count_distinct("tx_stamp").alias("transactions"),
        F.sum("line_qty").cast("bigint").alias("units"),
        F.min("trans_date").alias("first_day"),
        F.max("trans_date").alias("last_day"),
    )


def unmatched_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmatched_lines(inputs.sales(spark, data_dir), inputs.products(spark, data_dir))


def sku_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.sku_fanout(inputs.products(spark, data_dir), inputs.sales(spark, data_dir))


def unload_prepared_text(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Export prepared rows as headerless tab-separated lines with NULL for null.

    The text files go to a fresh folder under the checkpoint folder.
    """
    lines = unload_lines(prepared_rows(spark, data_dir, days).select(*PREPARED_COLUMNS), "\t", "NULL")
    return lines_with_text(spark, lines, new_run_dir(spark, "prepared_unload"))


def prepared_table_transfer(spark: SparkSession, data_dir: str, days: int = 30, sep: str = "\t") -> DataFrame:
    """Move the prepared rows into a new table by way of text files, as between warehouses; no value changes."""
    run = new_run_dir(spark, "prepared_transfer")
    rows = prepared_rows(spark, data_dir, days)
    export_rows(rows, f"{run}/text", sep)
    return materialize(import_rows(spark, f"{run}/text", rows.schema, sep), unique_table_name("transferred_sales"), f"{run}/table")


def basket_files(lines: DataFrame, cut_day: str, path: str) -> DataFrame:
    """Split matched sales lines into training and test baskets, written as comma-separated files.

    A transaction is a test basket if its first business day is ``cut_day`` or
    later. Each part's files (``<path>/part=train`` and ``part=test``) have no header and
    hold transaction, country, region, customer, item, an unused field and
    daypart; a value with a comma or quote is quoted. All lines of a transaction follow each
    other in one file. Repeated lines are written once. Returns the rows.
    """
    rows = lines.select(
        F.col("tx_stamp").alias("tx_id"), F.col("store_country").alias("country"), F.col("store_region").alias("region"),
        F.col("guest_id").alias("customer_id"), F.col("producthash").cast("string").alias("item_id"),
        five_part_label("hhmmss").alias("daypart"), "trans_date").distinct()
    first_day = F.min("trans_date").over(Window.partitionBy("tx_id"))
    part = F.when(first_day >= F.lit(cut_day).cast("date"), "test").otherwise("train")
    columns = ["tx_id", "country", "region", "customer_id", "item_id", "daypart"]
    stored = persist_parquet(rows.withColumn("part", part).select("part", *columns).distinct(), f"{path}/rows")
    fields = [*columns[:5], F.lit("").alias("unused"), "daypart"]
    (stored.repartition("part", "tx_id").sortWithinPartitions("part", "tx_id").select("part", *fields).write.partitionBy("part")
     .option("maxRecordsPerFile", 0).csv(f"{path}/text", emptyValue="", nullValue="", escape='"', ignoreLeadingWhiteSpace=False,
                                         ignoreTrailingWhiteSpace=False))
    return stored


def train_test_basket_files(spark: SparkSession, data_dir: str, cut_day: str = "2026-05-01") -> DataFrame:
    """Training and test basket files of all matched sales, split at ``cut_day``."""
    lines = prep.matched_lines(inputs.sales(spark, data_dir), inputs.products(spark, data_dir))
    return basket_files(lines, cut_day, new_run_dir(spark, "basket_files"))


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def _prepared_by_load(sales: DataFrame, products: DataFrame, lo, hi) -> DataFrame:
    loaded = F.col("loaded_at")
    window = loaded < _ts(hi) if lo is None else (loaded >= _ts(lo)) & (loaded < _ts(hi))
    return prep.prepare(sales.where(window), products, days=None)


def _record(spark: SparkSession, ledger: str, cut1, cut2, state: str) -> None:
    entry = spark.range(1).select(_ts(cut1).alias("cut1"), _ts(cut2).alias("cut2"), F.lit(state).alias("state"),
                                  F.current_timestamp().alias("recorded_at"))
    entry.write.mode("append").parquet(ledger)


def _staging(table_path: str, cut1: dt.datetime, cut2: dt.datetime) -> str:
    return f"{table_path}_staging/{cut1:%Y%m%dT%H%M%S%f}_{cut2:%Y%m%dT%H%M%S%f}"


def _publish(spark: SparkSession, table_path: str, ledger: str, cut1: dt.datetime, cut2: dt.datetime) -> None:
    """Replace the staged days in the table, then record the range as merged."""
    staged = spark.read.schema(spark.read.parquet(table_path).schema).parquet(_staging(table_path, cut1, cut2))
    staged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day").parquet(table_path)
    _record(spark, ledger, cut1, cut2, "merged")


def merge_late_lines(spark: SparkSession, sales: DataFrame, products: DataFrame, table_path: str,
                     cut1, cut2) -> None:
    """Upsert the lines loaded in [cut1, cut2) into the prepared table at ``table_path``.

    The table is Parquet partitioned by ``day``; each row carries
    ``loaded_through``, the load-time bound of its last update. The merge sums
    the touched days anew into a staging folder, records in a ledger that they
    are staged, replaces just those days, and records the range as merged.

    A run stopped before the ledger's first entry has not changed the table. A
    run stopped later is finished from the staged days, never from the table,
    which may then lack a day; any later merge does that first. Ranges already
    included add nothing. A range must start where the table ends; another one
    raises ``ValueError``, because the table could not tell what it lacks.
    """
    ledger = f"{table_path}_merged_ranges"
    first, last = spark.range(1).select(_ts(cut1), _ts(cut2)).first()
    bound = None
    if path_exists(spark, ledger):
        ranges = spark.read.parquet(ledger).groupBy("cut1", "cut2").agg(
            F.max((F.col("state") == "merged").cast("int")).alias("merged")).orderBy("cut2").collect()
        for r in ranges:
            if not r["merged"]:
                _publish(spark, table_path, ledger, r["cut1"], r["cut2"])
            bound = r["cut2"]
    current = spark.read.parquet(table_path)
    bound = bound or current.agg(F.max("loaded_through")).first()[0] or first
    if last <= bound:
        return
    if first != bound:
        raise ValueError(f"the table includes lines loaded before {bound}; a merge cannot start at {first}")
    batch = _prepared_by_load(sales, products, cut1, cut2).select(*PREPARED_COLUMNS)
    old = current.join(batch.select("day").distinct(), "day", "left_semi").select(*PREPARED_COLUMNS)
    merged = (
        old.unionByName(batch)
        .groupBy(*GROUP_KEY)
        .agg(F.sum("qty").cast("bigint").alias("qty"))
        .withColumn("daypart", five_part_label("hhmmss"))
        .withColumn("loaded_through", _ts(cut2))
    )
    merged.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(_staging(table_path, first, last))
    _record(spark, ledger, cut1, cut2, "staged")
    _publish(spark, table_path, ledger, first, last)


def late_lines_merge(
    spark: SparkSession,
    data_dir: str,
    cut1: str = "2026-06-01T00:00:00Z",
    cut2: str = "2026-07-01T00:00:00Z",
    table_path: str | None = None,
) -> DataFrame:
    """Build the prepared table from lines loaded before ``cut1``, then merge [cut1, cut2).

    Cut-offs are ISO instants; give a zone (``Z`` for UTC) so they do not
    depend on the session time zone.

    Without ``table_path`` a fresh table folder is made under the checkpoint
    folder. The result equals a full preparation (all days) over lines loaded
    before ``cut2``.
    """
    sales = inputs.sales(spark, data_dir)
    products = inputs.products(spark, data_dir)
    path = table_path or f"{new_run_dir(spark, 'prepared_merge')}/prepared"
    if not path_exists(spark, path):
        base = _prepared_by_load(sales, products, None, cut1).withColumn("loaded_through", _ts(cut1))
        base.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
    merge_late_lines(spark, sales, products, path, cut1, cut2)
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)
