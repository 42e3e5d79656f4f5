"""Readers and writers: Parquet tables, positional delimited text, bulk files, tables."""

from cobuy.sources.tables import read_table
from cobuy.sources.workspace import work_root, new_run_dir, unique_table_name
from cobuy.sources.delimited import (
    parse_positional,
    read_positional,
    ingest_interaction_lines,
    load_bulk_lines,
    read_bulk_files,
    load_table,
    import_rows,
    LAYOUTS,
)
from cobuy.sources.sinks import (
    edge_lines,
    write_lines,
    write_edges,
    unload_lines,
    unload_query,
    export_rows,
    materialize,
    append_to_table,
    create_catalog,
    run_query,
    PRODUCTS_SCHEMA,
)

__all__ = [
    "read_table",
    "work_root",
    "new_run_dir",
    "unique_table_name",
    "parse_positional",
    "read_positional",
    "ingest_interaction_lines",
    "load_bulk_lines",
    "read_bulk_files",
    "load_table",
    "import_rows",
    "LAYOUTS",
    "edge_lines",
    "write_lines",
    "write_edges",
    "unload_lines",
    "unload_query",
    "export_rows",
    "materialize",
    "append_to_table",
    "create_catalog",
    "run_query",
    "PRODUCTS_SCHEMA",
]
