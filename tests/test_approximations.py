"""Approximate jobs stay within their stated error against exact answers."""

import pytest
from cobuy.operators.sketches import minhash_signatures, minhash_similarity


def test_similarity_estimates(spark):
    """Estimates lie within four standard errors; equal items are linked through the smallest of them."""
    actors = {"a": range(0, 300), "b": range(30, 330), "c": range(100, 400), "same1": range(1000, 1300),
              "same2": range(1000, 1300), "same3": range(1000, 1300), "near": range(1015, 1315), "far": range(5000, 5001)}
    rows = [("X", None, item, str(n)) for item, ns in actors.items() for n in ns] + [("X", None, None, "1")]
    log = spark.createDataFrame(rows, "country string, region string, item string, actor string")
    segment = ("country", "region")
    sigs = minhash_signatures(log, segment, "item", "actor", num_hashes=64)
    found = {(r.item_a, r.item_b): r.estimate for r in minhash_similarity(sigs, segment).collect()}
    assert all(found[b, a] == e for (a, b), e in found.items())
    for (a, b), estimate in found.items():
        x, y = set(actors[a]), set(actors[b])
        assert abs(estimate - len(x & y) / len(x | y)) <= 4 * 0.5 / 64**0.5, (a, b, estimate)
    assert {("a", "b"), ("near", "same1"), ("same1", "same2"), ("same1", "same3")} <= set(found)
    assert ("same2", "same3") not in found and not any("far" in pair for pair in found)
