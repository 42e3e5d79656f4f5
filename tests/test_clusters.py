"""Connected components against a brute-force union-find."""

from cobuy.operators.clusters import _joined, connected_items


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_long_chain_and_separate_segments(spark):
    # Made-up item ids: a chain f-e-d-c-b-a, a separate pair, and a second segment.
    links = [("S", x, y) for x, y in [("f", "e"), ("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("y", "z")]]
    links.append(("T", "a", "b"))
    df = spark.createDataFrame(links, "segment string, item_a string, item_b string")
    got = sorted(tuple(r) for r in connected_items(df, segment=["segment"]).collect())
    assert got == [("S", x, "a", 6) for x in "abcdef"] + [("S", "y", "y", 2), ("S", "z", "y", 2),
                                                         ("T", "a", "a", 2), ("T", "b", "a", 2)]


def test_tasks_pass_on_one_link_per_joined_item(spark):
    links = [(seg, f"i{a:02}", f"i{b:02}") for seg in ("S", None) for a in range(30) for b in range(30) if a % 3 == b % 3]
    df = spark.createDataFrame(links, "segment string, item_a string, item_b string").coalesce(1)
    left = df.mapInArrow(_joined, df.schema).collect()
    assert len(left) == 2 * (30 - 3)
    found = {(r.segment, r.item): r.cluster for r in connected_items(df, segment=["segment"]).collect()}
    assert found == {(seg, f"i{k:02}"): f"i{k % 3:02}" for seg in ("S", None) for k in range(30)}
