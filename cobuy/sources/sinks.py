"""Sinks: delimited text lines, bulk unloads and tables.

Every writer fails when its target already exists, so a rerun never mixes its
files with an earlier run's.
"""

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cobuy import SEGMENT
from cobuy.functions.text import check_separator, double_text, escaped_field

# Typed product catalogue; the table declares no key.
PRODUCTS_SCHEMA = StructType(
    [
        StructField("businesskey", IntegerType()),
        StructField("name", StringType()),
        StructField("producttypeid", StringType()),
        StructField("sku", StringType()),
        StructField("department", StringType()),
        StructField("departmentid", IntegerType()),
        StructField("url", StringType()),
        StructField("producthash", IntegerType()),
    ]
)

EDGE_MEASURES = ("jaccard", "intersection_size", "union_size")


def _joined(cols: Sequence[Column], sep: str) -> Column:
    # concat_ws would skip nulls and shift later fields, so nulls become "".
    return F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])


def edge_lines(edges: DataFrame, sep: str = ",", segment: Sequence[str] = SEGMENT) -> DataFrame:
    """One text line per edge: segment, both items, then the three measures.

    Measures are printed as the shortest decimal that reads back to the same
    double (``3.0``, ``0.3333333432674408``, ``1.0E-4``); a null field is empty.
    """
    cols = [F.col(c).cast("string") for c in (*segment, "item_a", "item_b")]
    cols += [double_text(m) for m in EDGE_MEASURES]
    return edges.select(_joined(cols, sep).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column text DataFrame as text files; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def write_edges(edges: DataFrame, path: str, sep: str = ",", segment: Sequence[str] = SEGMENT) -> None:
    """Write the similarity graph as headerless delimited text, one line per edge."""
    write_lines(edge_lines(edges, sep, segment), path)


def unload_lines(df: DataFrame, sep: str = "\t", null: str = "NULL") -> DataFrame:
    """Render rows as headerless delimited lines for a warehouse load.

    Null is written as ``null``, empty text as nothing and other text exactly
    as stored; integers in plain decimal, dates as yyyy-MM-dd. No quoting.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(null)) for c in df.columns]
    return df.select(F.concat_ws(sep, *cols).alias("line"))


def unload_query(df: DataFrame, path: str, sep: str = "\t", null: str = "NULL", header: bool = False) -> None:
    """Export a query result as delimited text files; with ``header`` each file starts with the column names."""
    lines = unload_lines(df, sep, null)
    if not header:
        return write_lines(lines, path)
    _write_with_header(lines, path, sep.join(df.columns))


def _write_with_header(lines: DataFrame, path: str, header: str) -> None:
    # Whole lines go out as the one column of a CSV file, named by the header; a separator is never written.
    lines.toDF(header).write.mode("errorifexists").csv(
        path, header=True, sep="\x01", quote="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def export_rows(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write rows as delimited text from which ``import_rows`` gets back every value as it was.

    Each file starts with the column names. Null is written as NULL.
    Separators, line breaks and backslashes in values, empty texts and the text
    NULL are written with a backslash, so every row is one line. Takes texts,
    numbers, booleans, dates and timestamps; fails if ``path`` exists.
    """
    check_separator(sep)
    lines = df.select(F.concat_ws(sep, *[escaped_field(F.col(f"`{c}`"), sep) for c in df.columns]).alias("line"))
    _write_with_header(lines, path, sep.join(df.columns))


def materialize(df: DataFrame, table: str, path: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create-table-as-select under a caller-chosen name; fails if it exists.

    With ``path`` the table's files live there (an external table), otherwise
    in the warehouse. Returns the new table.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def append_to_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append rows to a table, creating it on first use."""
    writer = df.write.mode("append").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def create_catalog(spark: SparkSession, table: str, path: str | None = None) -> DataFrame:
    """Create the empty, typed product catalogue table."""
    kwargs = {"path": path} if path is not None else {}
    return spark.catalog.createTable(table, schema=PRODUCTS_SCHEMA, source="parquet", **kwargs)


def run_query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run stored SQL with named parameters.

    Values bind to ``:name`` markers; a table name binds through
    ``IDENTIFIER(:name)``. The result is a lazy DataFrame.
    """
    return spark.sql(sql, args=params)
