"""Small hand-worked cases with known answers."""

import math

from pyspark.sql import functions as F

from cobuy.functions.dates import age_days
from cobuy.functions.dayparts import daypart_five, daypart_four
from cobuy.operators import prepare as prep
from cobuy.operators.graph import similarity_graph

SEG_SCHEMA = "country string, region string, actor string, item string, purchases int, daypart string"
PLAIN_ROWS = [
    ("US", "WA", "u1", "A", 1, "morning"),
    ("US", "WA", "u1", "A", 4, "morning"),
    ("US", "WA", "u2", "A", 1, "morning"),
    ("US", "WA", "u2", "B", 1, "morning"),
    ("US", "WA", "u3", "B", 2, "morning"),
    ("US", "WA", "u1", "C", 1, "morning"),
    ("US", "WA", "u2", "C", 1, "morning"),
    ("US", "WA", "u4", "D", 1, "morning"),
    ("US", "WA", "u1", "B", 1, "evening"),
]
THIRD = 0.3333333432674408


def edges_of(df):
    return {(r.daypart, r.item_a, r.item_b): (r.jaccard, r.intersection_size, r.union_size) for r in df.collect()}


def test_plain_jaccard(spark):
    df = spark.createDataFrame(PLAIN_ROWS, SEG_SCHEMA)
    e = edges_of(similarity_graph(df, min_intersection=0))
    assert len(e) == 11
    assert e[("morning", "A", "A")] == (1.0, 3.0, 3.0)
    assert e[("morning", "A", "C")] == (1.0, 2.0, 2.0)
    assert e[("morning", "B", "C")] == (THIRD, 1.0, 3.0)
    assert e[("morning", "C", "B")] == (THIRD, 1.0, 3.0)
    assert e[("evening", "B", "B")] == (1.0, 1.0, 1.0)
    assert similarity_graph(df, min_intersection=1).count() == 5
    assert set(edges_of(similarity_graph(df, min_intersection=2))) == {("morning", "A", "A")}
    assert similarity_graph(df, min_intersection=100).count() == 0


DATED_SCHEMA = "country string, region string, actor string, item string, daypart string, day string"


def test_time_decay(spark):
    rows = [
        ("US", "WA", "u1", "A", "morning", "2016-04-10"),
        ("US", "WA", "u1", "B", "morning", "2016-04-10"),
        ("US", "WA", "u2", "A", "morning", "2016-04-09"),
        ("US", "WA", "u2", "B", "morning", "2016-04-08"),
    ]
    df = spark.createDataFrame(rows, DATED_SCHEMA)
    half = edges_of(similarity_graph(df, min_intersection=0, decay=True, alpha=math.log(2), end_day="2016-04-10"))
    assert half[("morning", "A", "B")] == (1.0 / 1.75, 1.0, 1.75)
    assert half[("morning", "A", "A")] == (1.0, 2.0, 2.0)
    flat = edges_of(similarity_graph(df, min_intersection=0, decay=True, alpha=0.0, end_day="2016-04-10"))
    assert flat[("morning", "B", "A")] == (1.0 / 3.0, 1.0, 3.0)
    plain = edges_of(similarity_graph(df, min_intersection=0))
    assert plain[("morning", "A", "B")] == (1.0, 2.0, 2.0)


def test_repeated_rows_under_decay(spark):
    rows = [("US", "WA", "u1", "A", "morning", "2016-04-10")] + [("US", "WA", "u1", "B", "morning", "2016-04-10")] * 3
    df = spark.createDataFrame(rows, DATED_SCHEMA)
    e = edges_of(similarity_graph(df, min_intersection=0, decay=True, alpha=0.3, end_day="2016-04-10"))
    assert e[("morning", "A", "B")] == (3.0, 3.0, 1.0)
    assert e[("morning", "B", "A")] == (1.0 / 3.0, 1.0, 3.0)
    assert e[("morning", "A", "A")] == (1.0, 1.0, 1.0)
    assert e[("morning", "B", "B")] == (1.0, 3.0, 3.0)
    d = edges_of(similarity_graph(df, min_intersection=0, decay=True, alpha=0.3, end_day="2016-04-10", dedupe=True))
    assert set(d.values()) == {(1.0, 1.0, 1.0)} and len(d) == 4
    # A weighs only 1, yet A->B survives threshold 2: pruning must not drop A.
    kept = edges_of(similarity_graph(df, min_intersection=2, decay=True, alpha=0.3, end_day="2016-04-10"))
    assert set(kept) == {("morning", "A", "B"), ("morning", "B", "B")}


def test_age_in_days(spark):
    texts = ["2016-04-09", "2016-4-9", "2016-04-09 13:00:00", "2016-04-12", "junk", "2016", "", None, "2016-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ages = [r.a for r in df.select(age_days("t", "2016-04-10").alias("a")).collect()]
    assert ages == [1, 1, 1, -2, 0, 0, 0, 0, 0]


def test_dayparts(spark):
    times = [0, 39999, 40000, 105959, 110000, 135959, 140000, 142959, 143000, 165959, 170000, 175959, 180000,
             225959, 230000, None]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    got = [(r.f, r.g) for r in df.select(daypart_five("t").alias("f"), daypart_four("t").alias("g")).collect()]
    five = ["night", "night", "morning", "morning", "lunch", "lunch", "afternoon", "afternoon", "afternoon",
            "afternoon", "evening", "evening", "evening", "evening", "night", "night"]
    four = ["morning", "morning", "morning", "morning", "midday", "midday", "midday", "midday", "evening",
            "evening", "evening", "evening", "night", "night", "night", "night"]
    assert got == list(zip(five, four))


PRODUCTS = "businesskey int, name string, producttypeid string, sku string, department string, departmentid int, url string, producthash int"
SALES = "store_country string, store_region string, guest_id string, tx_stamp string, prod_num string, line_qty int, trans_date date, hhmmss int"


def test_preparation(spark):
    products = spark.createDataFrame(
        [(1, "tea", "t", "007", "drinks", 1, "u", 70), (1, "tea", "t", "007", "drinks", 1, "u", 70),
         (2, "bun", "t", "8", "food", 2, "u", 80), (3, "large bun", "t", "08", "food", 2, "u", 80),
         (4, "blank", "t", "", "food", 2, "u", 90), (5, "bundle", "t", "9-1", "food", 2, "u", 91)], PRODUCTS)
    import datetime as dt
    d = dt.date.fromisoformat
    sales = spark.createDataFrame(
        [("US", "WA", "s1", "d1", "7", 1, d("2016-04-30"), 105959), ("US", "WA", "s1", "d1", "7", 2, d("2016-04-30"), 105959),
         ("US", "WA", "s2", "d2", "8", 1, d("2016-04-01"), 110000), ("US", "WA", "s3", "d3", "7", 1, d("2016-03-31"), 120000),
         ("US", "WA", "s4", "d4", "9", 1, d("2016-04-30"), 230000)], SALES)
    out = sorted(tuple(r) for r in prep.prepare(sales, products, days=30).collect())
    assert out == [
        ("US", "WA", "s1", "d1", 70, 3, d("2016-04-30"), 105959, "morning"),
        ("US", "WA", "s2", "d2", 80, 2, d("2016-04-01"), 110000, "lunch"),
    ]


def test_other_measure_through_the_hook(spark):
    df = spark.createDataFrame(PLAIN_ROWS, SEG_SCHEMA)

    def overlap(i, n_a, n_b):
        return i.cast("double") / F.least(n_a, n_b)

    e = edges_of(similarity_graph(df, min_intersection=0, measure=overlap))
    assert e[("morning", "A", "B")] == (0.5, 1.0, 3.0)
    assert e[("morning", "A", "A")] == (1.0, 3.0, 3.0)


def test_all_positional_layouts_load(spark, scratch):
    import os
    from cobuy.sources.delimited import LAYOUTS, read_positional
    path = os.path.join(scratch, "wide.csv")
    with open(path, "w") as fh:
        fh.write(",".join(f"f{i}" for i in range(9)) + "\n")
    for name, positions in LAYOUTS.items():
        row = read_positional(spark, path, positions).first().asDict()
        assert row == {k: f"f{i}" for k, i in positions.items()}, name
