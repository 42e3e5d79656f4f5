"""Landing-area ingestion: delimited lines into typed tables, with quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators.graph import similarity_graph
from cobuy.plans import inputs
from cobuy.plans.outputs import edges_with_text
from cobuy.sources.delimited import ingest_interaction_lines, load_bulk_lines
from cobuy.sources.sinks import append_to_table, materialize
from cobuy.sources.workspace import new_run_dir, unique_table_name


def bulk_load_exports(spark: SparkSession, data_dir: str, table: str | None = None,
                      table_path: str | None = None) -> DataFrame:
    """Load tab-separated sales exports into a typed sales table.

    Parsed rows are appended to ``table`` (created on first use); malformed
    lines are written with path, line number, text and reason to a quarantine
    folder beside it. Loading the same files again appends them again.
    """
    run = new_run_dir(spark, "bulk_load")
    name = table or unique_table_name("sales_lines")
    lines = inputs.feed_lines(spark, data_dir).where(F.col("path").endswith(".tsv")).persist()
    rows, quarantine = load_bulk_lines(lines)
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    append_to_table(rows, name, table_path or (None if table else f"{run}/table"))
    lines.unpersist()
    return spark.table(name)


def interaction_feed_ingest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Parse comma-separated interaction files by position into a new typed table.

    Malformed lines are written to a quarantine folder with path, line number,
    text and reason. Returns the new table.
    """
    run = new_run_dir(spark, "interaction_ingest")
    lines = inputs.feed_lines(spark, data_dir).where(F.col("path").endswith(".csv")).persist()
    rows, quarantine = ingest_interaction_lines(lines)
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    out = materialize(rows, table or unique_table_name("interactions"), f"{run}/table")
    lines.unpersist()
    return out


def feed_affinity_graph(spark: SparkSession, data_dir: str, min_intersection: int = 100) -> DataFrame:
    """Build the customer item graph straight from landed comma-separated interaction files.

    Lines are parsed into a table first. Malformed ones are written with path,
    line number, text and reason to a quarantine folder and affect no score.
    The edges are also written as headerless delimited text.
    """
    rows = interaction_feed_ingest(spark, data_dir)
    edges = similarity_graph(rows, min_intersection=min_intersection)
    return edges_with_text(spark, edges, new_run_dir(spark, "feed_graph"))
