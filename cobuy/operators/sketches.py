"""Approximate measures from compact per-item sketches.

Distinct reach uses HyperLogLog sketches (``hll_sketch_agg``), which merge
across partitions, keep small sets as an exact list of hashed coupons and grow
to at most 2**lg_k registers, so small counts are exact and large ones have a
relative standard error of about 1.04 / sqrt(2**lg_k). Similarity uses MinHash signatures: for each of K
independent hash functions the minimum hash of an item's actors, computed as
K ``min`` aggregates (no actor lists are ever collected). The fraction of
equal signature positions estimates the Jaccard similarity of two items.
Candidate pairs come from locality-sensitive banding: items whose signatures
agree on a whole band share a bucket, and buckets are an equi-join key, so no
segment's items are ever paired exhaustively.
"""

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy import SEGMENT
from cobuy.sources.workspace import work_root


def reach_sketch(actor, lg_k: int = 14):
    """Aggregate: HyperLogLog sketch of the distinct values of ``actor``."""
    return F.hll_sketch_agg(F.col(actor) if isinstance(actor, str) else actor, lg_k)


def item_reach(df: DataFrame, segment: Sequence[str] = SEGMENT, item: str = "item_id",
               actor: str = "actor_id", lg_k: int = 14) -> DataFrame:
    """(segment..., item, reach, rows): estimated distinct actors and exact row count."""
    rows = df.where(F.col(item).isNotNull() & F.col(actor).isNotNull())
    agg = rows.groupBy(*segment, F.col(item).alias("item")).agg(
        reach_sketch(actor, lg_k).alias("_sketch"), F.count(F.lit(1)).alias("rows")
    )
    return agg.select(*segment, "item", F.hll_sketch_estimate("_sketch").alias("reach"), "rows")


def minhash_signatures(df: DataFrame, segment: Sequence[str] = SEGMENT, item: str = "item_id",
                       actor: str = "actor_id", num_hashes: int = 64) -> DataFrame:
    """(segment..., item, actors, sig): K-position MinHash signature per item."""
    rows = df.where(F.col(item).isNotNull() & F.col(actor).isNotNull())
    mins = [F.min(F.xxhash64(F.lit(i), F.col(actor))).alias(f"_h{i}") for i in range(num_hashes)]
    agg = rows.groupBy(*segment, F.col(item).alias("item")).agg(
        F.hll_sketch_estimate(reach_sketch(actor)).alias("actors"), *mins
    )
    return agg.select(*segment, "item", "actors", F.array(*[f"_h{i}" for i in range(num_hashes)]).alias("sig"))


def minhash_similarity(sigs: DataFrame, segment: Sequence[str] = SEGMENT, bands: int = 16) -> DataFrame:
    """Estimated Jaccard for item pairs sharing at least one band bucket.

    Output: (segment..., item_a, item_b, estimate, bands_matched), both
    directions. With K hashes in ``bands`` bands of r rows, a pair of true
    similarity s becomes a candidate with probability 1 - (1 - s^r)^bands, and
    its estimate has a standard error of at most 0.5 / sqrt(K).

    Items with equal signatures form a class. Each is linked to the smallest
    item of its class with estimate 1, and that item alone is paired with other
    classes: what holds for it holds for all of them.
    """
    work_root(sigs.sparkSession)
    # Null segment values match each other inside a struct.
    sigs = sigs.select(F.struct(*segment).alias("seg"), "item", "sig").checkpoint()
    heads = sigs.groupBy("seg", "sig").agg(F.min("item").alias("head"))
    same = sigs.join(heads, ["seg", "sig"]).where(F.col("item") != F.col("head")).select(
        "seg", F.col("head").alias("item_a"), F.col("item").alias("item_b"), F.lit(1.0).alias("estimate"),
        F.lit(bands).cast("bigint").alias("bands_matched"))

    r = F.size("sig") / F.lit(bands)
    buckets = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                          lambda b: F.xxhash64(F.slice("sig", (b * r + 1).cast("int"), r.cast("int"))))
    banded = heads.select("seg", "head", F.posexplode(buckets).alias("band", "bucket"))
    # Only ids are paired; signatures join the distinct pairs.
    on = ["seg", "band", "bucket"]
    pairs = (banded.withColumnRenamed("head", "item_a").join(banded.withColumnRenamed("head", "item_b"), on)
             .where(F.col("item_a") < F.col("item_b"))
             .groupBy("seg", "item_a", "item_b").agg(F.count(F.lit(1)).alias("bands_matched")))
    for side in ("a", "b"):
        pairs = pairs.join(heads.select("seg", F.col("head").alias(f"item_{side}"), F.col("sig").alias(f"sig_{side}")),
                           ["seg", f"item_{side}"])
    equal = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda e: e))
    found = pairs.select("seg", "item_a", "item_b", (equal / F.size("sig_a")).alias("estimate"), "bands_matched")

    a, b, rest = F.col("item_a"), F.col("item_b"), [F.col("estimate"), F.col("bands_matched")]
    both = [F.struct(x.alias("item_a"), y.alias("item_b"), *rest) for x, y in ((a, b), (b, a))]
    return found.unionByName(same).select(*[F.col("seg")[s].alias(s) for s in segment], F.inline(F.array(*both)))
