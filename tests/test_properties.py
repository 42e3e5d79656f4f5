"""Properties of the graph that must hold on real tables."""

from pyspark.sql import functions as F

from cobuy.operators import graph as g
from cobuy.plans import inputs
from compare import normalized, spark_rows


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_salting_heavy_actors_changes_nothing(spark, data_root):
    log = inputs.interactions(spark, f"{data_root}/sf0.001")
    normal = g.similarity_graph(log, min_intersection=0)
    salted = g.similarity_graph(log, min_intersection=0, heavy_items=2)
    assert rows(normal) == rows(salted)
    dec = g.similarity_graph(log, min_intersection=0, decay=True, alpha=0.05, end_day="2026-06-30")
    dec_salted = g.similarity_graph(log, min_intersection=0, decay=True, alpha=0.05, end_day="2026-06-30",
                                    heavy_items=2)
    # Weighted sums may add in another order, so compare at 9 significant digits.
    assert normalized(spark_rows(dec)) == normalized(spark_rows(dec_salted))


def test_partition_count_does_not_matter(spark, data_root):
    log = inputs.interactions(spark, f"{data_root}/sf0.001")
    a = rows(g.similarity_graph(log, min_intersection=1))
    b = rows(g.similarity_graph(log.repartition(3), min_intersection=1))
    assert a == b


def test_plain_scores_symmetric_and_bounded(spark, data_root):
    log = inputs.interactions(spark, f"{data_root}/sf0.001")
    e = g.jaccard(g.item_vectors(log))
    assert e.where((F.col("jaccard") <= 0) | (F.col("jaccard") > 1)).count() == 0
    back = e.select(*[F.col(c) for c in ("country", "region", "daypart")], F.col("item_b").alias("item_a"),
                    F.col("item_a").alias("item_b"), "jaccard", "intersection_size", "union_size")
    assert rows(e) == rows(back)


def test_raising_threshold_only_removes_edges(spark, data_root):
    log = inputs.interactions(spark, f"{data_root}/sf0.001")
    low = set(rows(g.similarity_graph(log, min_intersection=0)))
    high = set(rows(g.similarity_graph(log, min_intersection=1)))
    assert high <= low and len(high) < len(low)


def test_duplicate_rows_change_only_the_diagonal(spark, data_root):
    log = inputs.interactions(spark, f"{data_root}/sf0.001")
    once = g.similarity_graph(log, min_intersection=0).where(F.col("item_a") != F.col("item_b"))
    twice = g.similarity_graph(log.unionByName(log), min_intersection=0).where(F.col("item_a") != F.col("item_b"))
    assert rows(once) == rows(twice)


def test_decay_end_day_rescales_but_keeps_scores(spark):
    rows_ = [("US", "WA", "u1", "A", "m", "2026-01-03"), ("US", "WA", "u1", "B", "m", "2026-01-03"),
             ("US", "WA", "u2", "A", "m", "2026-01-05"), ("US", "WA", "u2", "B", "m", "2026-01-05"),
             ("US", "WA", "u3", "A", "m", "2026-01-06")]
    df = spark.createDataFrame(rows_, "country string, region string, actor string, item string, daypart string, day string")
    one = {(r.item_a, r.item_b): r.jaccard for r in g.similarity_graph(df, min_intersection=0, decay=True, alpha=0.2, end_day="2026-02-01").collect()}
    two = {(r.item_a, r.item_b): r.jaccard for r in g.similarity_graph(df, min_intersection=0, decay=True, alpha=0.2, end_day="2026-03-01").collect()}
    assert one.keys() == two.keys()
    assert all(abs(one[k] - two[k]) < 1e-12 for k in one)
