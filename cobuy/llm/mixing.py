"""Mixing sources to target weights by repeating documents.

Each source gets a target number of words. Its repetition rate is the target
over the words it has: every document is taken floor(rate) times, plus once
more with a chance equal to the rate's fraction. That draw is a hash of the
document's id and a seed, so reruns agree. Of ``SEEDS`` seeds, each source uses
the one whose draws bring it closest to its target.
"""

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.sources.workspace import work_root

WEIGHTS = (5, 2, 1)
SEEDS = 32
BROADCAST_SOURCES = 100_000

_WORD = "[^\\x20\\x09-\\x0D]+"


def n_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _draw(seed: Column) -> Column:
    """A number from 0 up to 1 that the row's id and the seed decide."""
    return F.pmod(F.xxhash64("id", seed), F.lit(1 << 53)) / float(1 << 53)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, weigh ``weights`` in turn, and
    share ``share`` times all words by weight. No target passes ``most`` times
    its source's size; the excess goes to the others by weight. The windows
    here run over one row per source.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = found.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                             (place - 1) % len(weights) + 1).alias("weight"))
    every = Window.partitionBy(F.lit(0))
    by_room = every.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.sum(most * F.col("source_size")).over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    # Words per unit of weight if the sources before this one are full; the largest such level is the one that fits.
    level = (share * F.sum("source_size").over(every) - F.coalesce(full, F.lit(0.0))) / open_weight
    levels = weighed.select("*", level.alias("level"))
    return levels.select("source", "source_size", F.least(
        most * F.col("source_size"), F.max("level").over(every) * F.col("weight")).alias("target"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns (doc, size, source_size, target, copies) for every row, where
    ``doc`` holds the row's own columns, whatever their names. Null and empty
    texts have size 0. Rows without a source are a source of their own. Rows
    that repeat an id, or have none, share one draw.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       n_words(F.col(text_col)).alias("size"))
    sizes = rows.select("id", "source", "size").checkpoint()
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)).checkpoint()
    small = targets.count() <= BROADCAST_SOURCES

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "of")
        return left.join(F.broadcast(right) if small else right, F.col("source").eqNullSafe(F.col("of")))

    taken = [F.sum(F.when(_draw(F.lit(k)) < F.col("part"), F.col("size")).otherwise(0)).alias(f"s{k}")
             for k in range(SEEDS)]
    drawn = with_source(sizes, targets.select("source", "part")).groupBy("source").agg(*taken)
    drawn = with_source(targets, drawn)
    aim = F.col("part") * F.col("source_size")
    seed = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{k}") - aim), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    plan = drawn.select("source", "source_size", "target", "whole", "part", seed["seed"].alias("seed")).checkpoint()
    once_more = (_draw(F.col("seed")) < F.col("part")).cast("long")
    return with_source(rows, plan).select("doc", "size", "source_size", "target",
                                          (F.col("whole") + once_more).alias("copies"))


def mixed(plan: DataFrame) -> DataFrame:
    """The mix itself: each document as often as the plan takes it."""
    taken = plan.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("doc.*")
