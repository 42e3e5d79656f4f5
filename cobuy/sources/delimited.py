"""Positional delimited text: interaction files and tab-separated bulk exports.

Lines are split on a literal separator with no quoting; fields are bound to
names once, by position, and every later step uses names. Malformed lines are
not dropped silently: each reader returns them as quarantine rows carrying the
file, the line number and the raw text.
"""

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobuy.functions.numbers import INTEGER_TEXT
from cobuy.functions.text import check_separator, split_literal, strip_trailing_cr, unescaped_field
from cobuy.sources.sinks import append_to_table

# Field positions of the documented interaction layout (comma separated,
# no header): country, region, customer, item, purchase count, daypart.
INTERACTION_FIELDS = ("country", "region", "actor", "item", "purchases", "daypart")

# Field positions of a tab-separated sales-line export; line 1 is a header.
BULK_SALES_FIELDS = (
    ("store_country", "string"),
    ("store_region", "string"),
    ("guest_id", "string"),
    ("tx_stamp", "string"),
    ("prod_num", "string"),
    ("line_qty", "int"),
    ("trans_date", "date"),
    ("hhmmss", "int"),
)

QUARANTINE_COLUMNS = ("path", "line_no", "line", "reason")

# Field positions (0-based) of the five positional layouts the similarity
# job's inputs have used; pass one as ``positions`` to ``read_positional``.
LAYOUTS = {
    # country, region, actor, item, count, daypart
    "documented": {"country": 0, "region": 1, "actor": 2, "item": 3, "purchases": 4, "daypart": 5},
    # country, region, actor, item, (unused), daypart, day, qty
    "dated": {"country": 0, "region": 1, "actor": 2, "item": 3, "daypart": 5, "day": 6, "qty": 7},
    # country, region, daypart, actor, item, qty
    "compact": {"country": 0, "region": 1, "daypart": 2, "actor": 3, "item": 4, "qty": 5},
    # tx, country, region, customer, item, (unused), daypart
    "basket": {"tx_id": 0, "country": 1, "region": 2, "customer_id": 3, "item_id": 4, "daypart": 6},
    # country, region, actor, stamp, item, qty, day, hhmmss, daypart
    "prepared": {"country": 0, "region": 1, "actor": 2, "stamp": 3, "item": 4, "qty": 5, "day": 6,
                 "hhmmss": 7, "daypart": 8},
}


def parse_positional(
    lines: DataFrame,
    positions: Mapping[str, int],
    sep: str = ",",
    line_col: str = "line",
    keep: Sequence[str] = (),
    on_short: str = "fail",
) -> DataFrame:
    """Pick named fields out of delimited lines by position.

    ``positions`` maps output names to 0-based field indexes, so any of the
    layouts the similarity job has used can be bound. A line with too few
    fields raises (``on_short="fail"``) or is left out (``"drop"``);
    ``short_lines`` returns those lines.
    """
    fields = split_literal(F.col(line_col), sep)
    need = max(positions.values()) + 1
    parsed = lines.withColumn("_fields", fields)
    if on_short == "drop":
        parsed = parsed.where(F.size("_fields") >= need)
    elif on_short == "fail":
        parsed = parsed.withColumn(
            "_fields",
            F.when(F.size("_fields") >= need, F.col("_fields")).otherwise(
                F.raise_error(F.concat(F.lit("short delimited line: "), F.col(line_col)))
            ),
        )
    else:
        raise ValueError("on_short must be 'fail' or 'drop'")
    cols = [F.col(k) for k in keep] + [F.col("_fields")[i].alias(name) for name, i in positions.items()]
    return parsed.select(*cols)


def short_lines(lines: DataFrame, positions: Mapping[str, int], sep: str = ",", line_col: str = "line") -> DataFrame:
    """The lines with too few fields for ``positions``, unchanged, for quarantine."""
    return lines.where(F.size(split_literal(F.col(line_col), sep)) <= max(positions.values()))


def read_positional(
    spark: SparkSession,
    path: str,
    positions: Mapping[str, int],
    sep: str = ",",
    on_short: str = "fail",
) -> DataFrame:
    """Scan headerless delimited text files and bind fields by position."""
    return parse_positional(spark.read.text(path).withColumnRenamed("value", "line"), positions, sep, on_short=on_short)


def _clean_lines(lines: DataFrame, suffix: str) -> DataFrame:
    return (
        lines.where(F.col("path").endswith(suffix))
        .select("path", "line_no", "line", strip_trailing_cr("line").alias("_text"))
        .where(F.col("_text") != "")
    )


def ingest_interaction_lines(lines: DataFrame, sep: str = ","):
    """Parse interaction lines of ``.csv`` files into typed rows and quarantine.

    ``lines`` has (path, line_no, line). One trailing carriage return is
    removed and blank lines are skipped. Fields 0-5 are country, region, actor,
    item, purchases and daypart, kept exactly; later fields are ignored. Lines
    with fewer than six fields, or a purchases field that is not an integer,
    go to quarantine.

    Returns ``(rows, quarantine)``.
    """
    f = split_literal(F.col("_text"), sep)
    staged = _clean_lines(lines, ".csv").withColumn("_f", f)
    purchases = F.col("_f")[4]
    ok_purchases = purchases.rlike(INTEGER_TEXT) & purchases.try_cast("int").isNotNull()
    reason = (
        F.when(F.size("_f") < len(INTERACTION_FIELDS), F.lit("short line"))
        .when(~ok_purchases, F.lit("purchases is not an integer"))
    )
    staged = staged.withColumn("_reason", reason)
    rows = staged.where(F.col("_reason").isNull()).select(
        "path",
        "line_no",
        *[
            (F.col("_f")[i].try_cast("int") if name == "purchases" else F.col("_f")[i]).alias(name)
            for i, name in enumerate(INTERACTION_FIELDS)
        ],
    )
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        "path", "line_no", "line", F.col("_reason").alias("reason")
    )
    return rows, quarantine


def _convert(text, type_: str):
    if type_ == "string":
        return text, F.lit(True)
    if type_ == "int":
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    elif type_ == "date":
        value = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    else:
        raise ValueError(f"unsupported bulk field type {type_}")
    return value, text.isNull() | value.isNotNull()


def load_bulk_lines(lines: DataFrame, fields=BULK_SALES_FIELDS, sep: str = "\t", null: str = "NULL"):
    """Parse tab-separated export lines of ``.tsv`` files into typed rows.

    Line 1 of each file is its header and is skipped, blank lines are
    skipped and one trailing carriage return is removed. There is no quoting:
    quotes and spaces stay in values. The text ``NULL`` and the empty field
    are null. A line with a different number of fields, or with a value that
    does not convert to its type, is quarantined.

    Returns ``(rows, quarantine)``; rows carry path and line_no.
    """
    staged = _clean_lines(lines, ".tsv").where(F.col("line_no") != 1)
    staged = staged.withColumn("_f", split_literal(F.col("_text"), sep))
    values, oks = [], []
    for i, (name, type_) in enumerate(fields):
        raw = F.col("_f")[i]
        text = F.when((raw != null) & (raw != ""), raw)
        value, ok = _convert(text, type_)
        values.append(value.alias(name))
        oks.append(ok)
    n = len(fields)
    bad_value = ~oks[0]
    for ok in oks[1:]:
        bad_value = bad_value | ~ok
    reason = (
        F.when(F.size("_f") != n, F.lit("wrong number of fields"))
        .when(bad_value, F.lit("value does not convert"))
    )
    staged = staged.withColumn("_reason", reason)
    rows = staged.where(F.col("_reason").isNull()).select("path", "line_no", *values)
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        "path", "line_no", "line", F.col("_reason").alias("reason")
    )
    return rows, quarantine


def read_bulk_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = "\t",
    header: bool = True,
    null: str = "NULL",
) -> DataFrame:
    """Read bulk delimited files with Spark's CSV reader.

    Each file's first line is skipped when ``header`` is set, ``null`` reads
    as null and quoting is off. The reader also turns empty fields into null.
    Rows that do not fit the schema keep their text in ``_corrupt_record``.
    """
    full = StructType(list(schema.fields)).add("_corrupt_record", "string")
    return (
        spark.read.schema(full)
        .option("sep", sep)
        .option("header", header)
        .option("nullValue", null)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_table(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType,
    sep: str = "\t",
    header: bool = True,
    null: str = "NULL",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Append bulk delimited files to ``table``; rows that do not fit go to quarantine.

    Quarantined lines are appended as Parquet at ``quarantine_path``, or to the
    table ``<table>_rejected`` when no path is given. They are stored first.
    Each file's first line is skipped when ``header`` is set and ``null``
    reads as null. Returns the table.
    """
    raw = read_bulk_files(spark, path, schema, sep, header, null).cache()
    bad = F.col("_corrupt_record").isNotNull()
    rejected = raw.where(bad).select(F.col("_corrupt_record").alias("line"))
    if quarantine_path is not None:
        rejected.write.mode("append").parquet(quarantine_path)
    else:
        append_to_table(rejected, f"{table}_rejected")
    append_to_table(raw.where(~bad).drop("_corrupt_record"), table)
    raw.unpersist()
    return spark.table(table)


def import_rows(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Read the files of ``export_rows``, skipping the first line of each.

    A line with another number of fields than ``schema``, or a value that does
    not convert to its type, raises an error.
    """
    check_separator(sep)
    lines = spark.read.schema("line string").csv(
        path, header=True, enforceSchema=True, sep="\x01", quote="", lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    fields = split_literal("line", sep)
    checked = F.when(F.size(fields) == len(schema), fields).otherwise(F.raise_error(F.concat(F.lit("wrong number of fields: "), "line")))
    return lines.select(checked.alias("fields")).select(
        [unescaped_field(F.col("fields")[k], sep).cast(f.dataType).alias(f.name) for k, f in enumerate(schema)])
