"""Sums over item pairs against a plain count, on baskets made up for the test."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from cobuy.operators.graph import similarity_graph
from cobuy.operators.pairing import pair_sums


def test_pairs_leave_their_task_with_final_sums(spark):
    draw = random.Random(1)
    held = {(draw.choice(["S", None]), f"k{draw.randrange(30)}", f"i{draw.randrange(12)}"): draw.randrange(1, 4) for _ in range(400)}
    rows = spark.createDataFrame([(*k, m) for k, m in held.items()], "seg string, key string, item string, m long")
    rows = rows.withColumn("w", F.substring("key", 2, 2).cast("double")).checkpoint()
    items = rows.groupBy("seg", "item").agg(F.count(F.lit(1)).alias("n"))
    shared, ab, ba, n = Counter(), Counter(), Counter(), Counter((s, i) for s, _, i in held)
    for (s, k, a), (t, other, b) in combinations(sorted(held, key=lambda x: (x[2], str(x[0]), x[1])), 2):
        if (s, k) == (t, other) and a < b:
            shared[s, a, b] += 1
            ab[s, a, b] += held[t, k, b] * int(k[1:])
            ba[s, a, b] += held[s, k, a] * int(k[1:])
    plain = pair_sums(rows, items, ["seg"], ["key"], 3, carried=["n"], least=1)
    # Each pair has one row, with its final count.
    assert sorted(map(str, plain.collect())) == sorted(
        str(r) for r in spark.createDataFrame([(*p, c, float(n[p[0], p[1]]), float(n[p[0], p[2]])) for p, c in shared.items() if c > 1],
                                              plain.schema).collect())
    weighted = pair_sums(rows, items, ["seg"], ["key"], 3, weights=["w"])
    got = {(r.seg, r.item_a, r.item_b): (r.ab0, r.ba0) for r in weighted.collect()}
    assert got == {p: (ab[p], ba[p]) for p in shared if ab[p] or ba[p]}


def test_tallied_pairs_leave_their_task_as_counts(spark):
    draw = random.Random(2)
    held = sorted({(draw.choice(["S", None]), f"k{draw.randrange(30)}", f"i{draw.randrange(12):02}") for _ in range(300)}, key=str)
    rows = spark.createDataFrame(held, "seg string, key string, item string").checkpoint()
    shared = Counter((s, *sorted((a, b))) for (s, k, a), (t, other, b) in combinations(held, 2) if (s, k) == (t, other))
    expected = Counter((s, count) for (s, _, _), count in shared.items() if count > 1)
    found = pair_sums(rows, rows.select("seg", "item").distinct(), ["seg"], ["key"], 3, least=1, tally=True).collect()
    assert {(r.seg, r.i): r.pairs for r in found} == expected and len(found) == len(expected)


def test_tallied_graph_counts_the_edges_of_the_whole_graph(spark):
    draw = random.Random(3)
    rows = spark.createDataFrame([(draw.choice(["S", None]), f"k{draw.randrange(30)}", f"i{draw.randrange(12)}") for _ in range(400)],
                                 "seg string, actor string, item string").checkpoint()
    graph = similarity_graph(rows, ["seg"], min_intersection=1, heavy_items=3)
    expected = Counter((e.seg, e.item_a == e.item_b, e.intersection_size) for e in graph.collect())
    tallied = similarity_graph(rows, ["seg"], min_intersection=1, heavy_items=3, tally=True).collect()
    assert {(t.seg, t.diagonal, t.intersection_size): t.edges for t in tallied} == expected and len(tallied) == len(expected)
