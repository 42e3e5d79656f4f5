"""Sources and sinks: exact formats and round trips in fresh folders."""

import os

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cobuy.sources import (
    create_catalog, edge_lines, materialize, read_bulk_files, read_positional, run_query, unload_lines,
    write_edges,
)
from cobuy.sources.delimited import ingest_interaction_lines, load_bulk_lines


def test_edge_lines_format(spark):
    e = spark.createDataFrame(
        [("US", None, "m", "A", "B", 0.3333333432674408, 1.0, 3.0), ("US", "WA", "m", "A", "A", 1.0, 0.0001, 12345678.0)],
        "country string, region string, daypart string, item_a string, item_b string, jaccard double, intersection_size double, union_size double")
    got = sorted(r.line for r in edge_lines(e).collect())
    assert got == ["US,,m,A,B,0.3333333432674408,1.0,3.0", "US,WA,m,A,A,1.0,1.0E-4,1.2345678E7"]


def test_write_edges_round_trip_and_refuses_existing(spark, scratch):
    e = spark.createDataFrame([("US", "WA", "m", "A", "B", 0.5, 1.0, 2.0)],
                              "country string, region string, daypart string, item_a string, item_b string, jaccard double, intersection_size double, union_size double")
    path = os.path.join(scratch, "edges")
    write_edges(e, path, sep="\t")
    back = read_positional(spark, path, {"country": 0, "item_b": 4, "jaccard": 5}, sep="\t")
    assert [tuple(r) for r in back.collect()] == [("US", "B", "0.5")]
    with pytest.raises(Exception):
        write_edges(e, path)


def test_positional_reader_fails_or_drops_short_rows(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "w") as f:
        f.write("US,WA,u1,A,1,morning\nUS,WA\nUS,WA,u2,,1,night,extra\n")
    kept = read_positional(spark, path, {"actor": 2, "item": 3, "daypart": 5}, on_short="drop")
    assert sorted(tuple(r) for r in kept.collect()) == [("u1", "A", "morning"), ("u2", "", "night")]
    with pytest.raises(Exception):
        read_positional(spark, path, {"actor": 2, "item": 3}).collect()


def test_unload_writes_null_as_text(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " x ")], "k int, v string")
    assert sorted(r.line for r in unload_lines(df).collect()) == ["1\tNULL", "2\t", "3\t x "]


def test_bulk_files_via_csv_reader(spark, scratch):
    path = os.path.join(scratch, "bulk.tsv")
    with open(path, "w") as f:
        f.write('k\tv\n1\tNULL\n2\t\n3\t"x"\n')
    schema = StructType([StructField("k", IntegerType()), StructField("v", StringType())])
    got = sorted((r.k, r.v) for r in read_bulk_files(spark, path, schema).collect())
    assert got == [(1, None), (2, None), (3, '"x"')]


# Lines below are made up for the test, including the malformed ones.
FEED = [
    ("landing/bulk/a.tsv", 1, "store_country\tstore_region\tguest_id\ttx_stamp\tprod_num\tline_qty\ttrans_date\thhmmss"),
    ("landing/bulk/a.tsv", 2, "US\tWA \tg1\tt1\t007\t2\t2026-01-02\t101010\r"),
    ("landing/bulk/a.tsv", 3, "US\tNULL\tg1\tt1\t\"8\"\t\t2026-01-02\tNULL"),
    ("landing/bulk/a.tsv", 4, "US\tWA\tg1\tt1\t8\tx\t2026-01-02\t1"),
    ("landing/bulk/a.tsv", 5, "US\tWA\tg1"),
    ("landing/bulk/a.tsv", 6, ""),
    ("landing/interactions/b.csv", 1, "US,WA,u1,A,1,morning"),
    ("landing/interactions/b.csv", 2, "US,WA,u1,,2,midday,extra\r"),
    ("landing/interactions/b.csv", 3, "US,WA,u1,A,one,morning"),
    ("landing/interactions/b.csv", 4, "US,WA"),
    ("landing/interactions/b.csv", 5, "\r"),
]


def test_feed_parsers_quarantine_bad_lines(spark):
    lines = spark.createDataFrame(FEED, "path string, line_no bigint, line string")
    rows, bad = load_bulk_lines(lines)
    got = sorted(tuple(r)[1:] for r in rows.collect())
    import datetime as dt
    assert got == [
        (2, "US", "WA ", "g1", "t1", "007", 2, dt.date(2026, 1, 2), 101010),
        (3, "US", None, "g1", "t1", '"8"', None, dt.date(2026, 1, 2), None),
    ]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5]
    rows, bad = ingest_interaction_lines(lines)
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [(1, "US", "WA", "u1", "A", 1, "morning"),
                                                          (2, "US", "WA", "u1", "", 2, "midday")]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4]


def test_tables_and_stored_sql(spark, scratch):
    name = "cobuy_test_catalog"
    create_catalog(spark, name, path=os.path.join(scratch, "catalog"))
    assert spark.table(name).count() == 0
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    t = materialize(df, "cobuy_test_table", os.path.join(scratch, "t"))
    assert t.count() == 1
    with pytest.raises(Exception):
        materialize(df, "cobuy_test_table", os.path.join(scratch, "t2"))
    out = run_query(spark, "SELECT k FROM IDENTIFIER(:t) WHERE v = :v", t="cobuy_test_table", v="a")
    assert [r.k for r in out.collect()] == [1]
    spark.sql("DROP TABLE cobuy_test_table")
    spark.sql(f"DROP TABLE {name}")


def test_load_table_appends_and_quarantines(spark, scratch):
    from cobuy.sources import load_table
    path = os.path.join(scratch, "in")
    os.makedirs(path)
    # Made-up bulk file with one malformed row.
    with open(os.path.join(path, "a.tsv"), "w") as f:
        f.write("k\tv\n1\tNULL\nnot-a-number\tx\n3\ty\n")
    schema = StructType([StructField("k", IntegerType()), StructField("v", StringType())])
    t = load_table(spark, path, "cobuy_test_loaded", schema, quarantine_path=os.path.join(scratch, "q"))
    load_table(spark, path, "cobuy_test_loaded", schema)
    assert sorted((r.k, r.v) for r in t.collect()) == [(1, None), (1, None), (3, "y"), (3, "y")]
    assert spark.read.parquet(os.path.join(scratch, "q")).count() == 1
    # Without a path, lines that do not fit go to a table of their own.
    assert spark.table("cobuy_test_loaded_rejected").count() == 1
    spark.sql("DROP TABLE cobuy_test_loaded_rejected")
    spark.sql("DROP TABLE cobuy_test_loaded")


@pytest.mark.parametrize("header", [True, False])
def test_unloaded_files_load_again(spark, scratch, header):
    from cobuy.sources import unload_query

    rows = [(1, "two words"), (2, None), (3, ' "quoted" '), (4, "# not a comment"), (5, "back\\slash, comma")]
    df = spark.createDataFrame(rows, "id int, name string").repartition(3)
    unload_query(df, os.path.join(scratch, "out"), header=header)
    again = read_bulk_files(spark, os.path.join(scratch, "out"), df.schema, header=header)
    assert sorted((r.id, r.name) for r in again.collect()) == rows
