"""Item-to-item similarity graphs within segments.

Within each segment (by default country, region and daypart) every pair of
items is scored by the Jaccard similarity of the sets of actors (customers or
transactions) that bought them, either plainly or with each shared event
weighted by ``exp(-alpha * age)``. The output is a directed edge list with
both (a, b) and (b, a), plus a diagonal (a, a) weighted by the item's raw row
count, filtered by a strict support threshold on the intersection.

Plan shape, chosen for data far larger than memory:

* Raw rows are first reduced to distinct (segment, item, actor) vectors with
  map-side partial aggregation, so an actor with a third of all rows becomes
  at most one row per item it bought.
* The vectors are written once as a reliable checkpoint; everything after reads
  them, so the raw rows are scanned and grouped once per graph. So are the
  per-item sizes, which are much smaller.
* Items that cannot reach the threshold are pruned before pairing.
* Pairs are summed up block by block of items (see ``pairing``): what is
  shuffled grows with the vectors, not with the pairs, and only pairs above the
  threshold leave their task, each unordered pair once, mirrored later.
* Per-item sizes reach each task once, with the items' names, so union sizes
  need no join against the (large) pair table.
"""

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy import SEGMENT
from cobuy.functions.dates import age_days, decay_weight
from cobuy.functions.numbers import single_precision_ratio
from cobuy.operators.pairing import pair_sums
from cobuy.sources.workspace import work_root

# A segment's items are paired in blocks of about this many, so an actor with
# more distinct items than this in one segment is split over several tasks.
HEAVY_KEY_ITEMS = 1000

EDGE_COLUMNS = ("item_a", "item_b", "jaccard", "intersection_size", "union_size")


def _select_roles(df: DataFrame, segment, roles: dict) -> DataFrame:
    return df.select(*segment, *[F.col(src).alias(dst) for dst, src in roles.items()])


def stored(rows: DataFrame) -> DataFrame:
    """The rows written once, so that what reads them twice does not build them twice."""
    work_root(rows.sparkSession)
    return rows.checkpoint()


def item_vectors(df: DataFrame, segment: Sequence[str] = SEGMENT, item: str = "item", actor: str = "actor") -> DataFrame:
    """Actors of every item per segment: (segment..., item, actor, m).

    Rows with a null item or actor are ignored; empty text is an ordinary id.
    ``m`` counts the rows of each (segment, item, actor), repeats included.
    """
    rows = _select_roles(df, segment, {"item": item, "actor": actor})
    rows = rows.where(F.col("item").isNotNull() & F.col("actor").isNotNull())
    return rows.groupBy(*segment, "item", "actor").agg(F.count(F.lit(1)).alias("m"))


def dated_vectors(
    df: DataFrame,
    segment: Sequence[str] = SEGMENT,
    item: str = "item",
    actor: str = "actor",
    day: str = "day",
) -> DataFrame:
    """(actor, day) events of every item per segment: (segment..., item, actor, day, m).

    The day is taken exactly as given, so ``2026-3-4`` and ``2026-03-04`` are
    different events and null is one value.
    """
    rows = _select_roles(df, segment, {"item": item, "actor": actor, "day": day})
    rows = rows.where(F.col("item").isNotNull() & F.col("actor").isNotNull())
    return rows.groupBy(*segment, "item", "actor", "day").agg(F.count(F.lit(1)).alias("m"))


def self_edges(vectors: DataFrame, segment: Sequence[str] = SEGMENT) -> DataFrame:
    """Diagonal edge (a, a) of every item: 1.0 and its raw row count twice."""
    sizes = vectors.groupBy(*segment, "item").agg(F.sum("m").alias("rows"))
    return _diagonal(sizes, segment, "rows")


def _diagonal(sizes: DataFrame, segment, rows_col: str) -> DataFrame:
    n = F.col(rows_col).cast("double")
    return sizes.select(
        *segment,
        F.col("item").alias("item_a"),
        F.col("item").alias("item_b"),
        F.lit(1.0).alias("jaccard"),
        n.alias("intersection_size"),
        n.alias("union_size"),
    )


def item_stats(rows: DataFrame, segment: Sequence[str] = SEGMENT, aggs: dict | None = None) -> DataFrame:
    """(segment..., item, n, <aggs>): each item's rows and aggregates, written once as a reliable checkpoint."""
    return stored(rows.groupBy(*segment, "item").agg(
        F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in (aggs or {}).items()]))


def _mirror(stats: DataFrame, segment, forward: dict, backward: dict) -> DataFrame:
    """Emit (a, b) with ``forward`` measures and (b, a) with ``backward`` ones."""
    fwd = F.struct(F.col("item_a").alias("item_a"), F.col("item_b").alias("item_b"),
                   *[e.alias(n) for n, e in forward.items()])
    bwd = F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"),
                   *[e.alias(n) for n, e in backward.items()])
    return stats.select(*segment, F.inline(F.array(fwd, bwd)))


def shared_actor_counts(
    vectors: DataFrame,
    segment: Sequence[str] = SEGMENT,
    heavy_items: int = HEAVY_KEY_ITEMS,
    tally: bool = False,
) -> DataFrame:
    """Unordered co-occurrence: (segment..., item_a, item_b, shared), item_a < item_b.

    With ``tally`` (segment..., shared, pairs): how many pairs share so many actors.
    """
    rows = stored(vectors.select(*segment, "actor", "item"))
    return pair_sums(rows, item_stats(rows, segment), segment, ["actor"], heavy_items, tally=tally).withColumnRenamed("i", "shared")


def cooccurrence(vectors: DataFrame, segment: Sequence[str] = SEGMENT, heavy_items: int = HEAVY_KEY_ITEMS) -> DataFrame:
    """Distinct shared actors for each ordered pair of different items."""
    stats = shared_actor_counts(vectors, segment, heavy_items)
    return _mirror(stats, segment, {"shared": F.col("shared")}, {"shared": F.col("shared")})


def jaccard_measure(i: Column, n_a: Column, n_b: Column) -> Column:
    """I / (n_a + n_b - I), rounded to single precision and widened to double."""
    return single_precision_ratio(i, n_a + n_b - i)


def jaccard(
    vectors: DataFrame,
    segment: Sequence[str] = SEGMENT,
    min_intersection: int | None = None,
    heavy_items: int = HEAVY_KEY_ITEMS,
    measure=jaccard_measure,
    stats=None,
) -> DataFrame:
    """Plain Jaccard for every co-bought ordered pair (no diagonal).

    I = distinct shared actors, N = |U(a)| + |U(b)| - I, jaccard = I / N in
    single precision widened to double. With ``min_intersection`` only pairs
    with I > min_intersection are kept, and items with at most that many
    actors are pruned before pairing (they cannot reach it).

    ``measure(i, n_a, n_b)`` may replace the score with another set
    similarity built from the same counts (cosine, overlap, lift...); it is
    evaluated for both directions, with the item sizes swapped. ``stats`` may
    pass an ``item_stats`` result computed by the caller.
    """
    counts = pair_counts(vectors, segment, min_intersection, heavy_items, stats)
    i, n_a, n_b = F.col("i"), F.col("n_a"), F.col("n_b")
    union = (n_a + n_b - i).cast("double")
    forward = {"jaccard": measure(i, n_a, n_b), "intersection_size": i.cast("double"), "union_size": union}
    backward = {"jaccard": measure(i, n_b, n_a), "intersection_size": i.cast("double"), "union_size": union}
    return _mirror(counts, segment, forward, backward)


def pair_counts(
    vectors: DataFrame,
    segment: Sequence[str] = SEGMENT,
    min_intersection: int | None = None,
    heavy_items: int = HEAVY_KEY_ITEMS,
    stats=None,
    with_actors: bool = False,
) -> DataFrame:
    """(segment..., item_a, item_b, i, n_a, n_b) once per co-bought pair, item_a < item_b.

    i is the number of shared distinct actors and n_a, n_b the items' distinct
    actors. With ``min_intersection`` only i > min_intersection is kept and
    items that cannot reach it are pruned before pairing. ``with_actors`` adds
    ``actors``, the segment's distinct actors. They come to the pairs with the
    items' sizes, so pairs need no join.
    """
    if stats is None:
        vectors = stored(vectors)
        stats = item_stats(vectors, segment)
    carried = ["n"]
    if with_actors:
        # Structs are equal if their fields are, nulls included.
        key = F.struct(*segment).alias("_segment")
        actors = vectors.select(key, "actor").distinct().groupBy("_segment").agg(F.count(F.lit(1)).alias("actors"))
        stats = stats.withColumn("_segment", key).join(actors, "_segment").drop("_segment")
        carried.append("actors")
    if min_intersection is not None:
        stats = stats.where(F.col("n") > min_intersection)
    pairs = pair_sums(vectors, stats, segment, ["actor"], heavy_items, carried=carried, least=max(0, min_intersection or 0))
    return pairs.select(*segment, "item_a", "item_b", "i", *[F.col(n).cast("long").alias(n) for n in ("n_a", "n_b")],
                        *[F.col("actors_a").cast("long").alias("actors") for _ in carried[1:]])


def decay_weights(dated: DataFrame, alpha: float, end_day, segment: Sequence[str] = SEGMENT) -> DataFrame:
    """Per (segment, item): total decayed weight sum(m * w) and raw row count."""
    w = decay_weight(age_days("day", end_day), alpha)
    return dated.groupBy(*segment, "item").agg(
        F.sum(F.col("m") * w).alias("weight"), F.sum("m").cast("bigint").alias("rows")
    )


def _finite_positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) & (c > 0)


def _decay_base(dated: DataFrame, alphas, end_day, segment, dedupe: bool) -> DataFrame:
    """Dated vectors with m (1 each under ``dedupe``) and one weight column per alpha."""
    m = F.lit(1).cast("bigint") if dedupe else F.col("m")
    age = age_days("day", end_day)
    base = dated.select(*segment, "item", "actor", "day", m.alias("m"), age.alias("age"))
    return base.select("*", *[decay_weight("age", a).alias(f"w{j}") for j, a in enumerate(alphas)])


def decay_stats(dated: DataFrame, alphas: Iterable[float], end_day, segment: Sequence[str] = SEGMENT,
                dedupe: bool = False) -> DataFrame:
    """``item_stats`` of the decayed graph: per item total weights per alpha and rows."""
    alphas = [float(a) for a in alphas]
    base = _decay_base(dated, alphas, end_day, segment, dedupe)
    aggs = {f"total{j}": F.sum(F.col("m") * F.col(f"w{j}")) for j in range(len(alphas))}
    return item_stats(base, segment, {**aggs, "rows": F.sum("m")})


def decayed_jaccard(
    dated: DataFrame,
    alphas: Iterable[float],
    end_day,
    segment: Sequence[str] = SEGMENT,
    min_intersection: float | None = None,
    dedupe: bool = False,
    heavy_items: int = HEAVY_KEY_ITEMS,
    stats=None,
) -> DataFrame:
    """Time-decayed Jaccard for every ordered pair sharing an event, per alpha.

    An event is (actor, day text). With w(e) = exp(-alpha * age(e)) and
    m(a, e) the rows of item a at e: W(a) = sum m(a,e) w(e); for a != b,
    I(a, b) = sum over events of a of m(b, e) w(e) (the second item's rows),
    N = W(a) + W(b) - I(a, b), jaccard = I / N in double. Repeated rows can
    make scores asymmetric and exceed 1; ``dedupe=True`` counts each
    (item, event) once, which makes them symmetric and within (0, 1].

    Several alphas share one pairing pass; the output has an ``alpha`` column.
    Pairs with a null, non-finite or non-positive score are absent; with
    ``min_intersection`` only I > min_intersection remains.
    """
    alphas = [float(a) for a in alphas]
    if stats is None:
        dated = stored(dated)
        stats = decay_stats(dated, alphas, end_day, segment, dedupe)
    base = _decay_base(dated, alphas, end_day, segment, dedupe)
    ws = [f"w{j}" for j in range(len(alphas))]
    totals = [f"total{j}" for j in range(len(alphas))]
    if min_intersection is not None and dedupe:
        # I <= min(W(a), W(b)): an item with W <= T can reach no edge.
        stats = stats.where(F.greatest(*totals, F.lit(float("-inf"))) > min_intersection)
    pair_stats = pair_sums(base, stats, segment, ["actor", "day"], heavy_items, ws, totals, max(0, min_intersection or 0))
    # Every (alpha, direction) row of a pair comes out of one generator.
    variants = []
    for j, a in enumerate(alphas):
        wa, wb, iab, iba = F.col(f"total{j}_a"), F.col(f"total{j}_b"), F.col(f"ab{j}"), F.col(f"ba{j}")
        for first, second, inter in (("item_a", "item_b", iab), ("item_b", "item_a", iba)):
            variants.append(F.struct(
                F.lit(a).alias("alpha"), F.col(first).alias("item_a"), F.col(second).alias("item_b"),
                inter.alias("intersection_size"), (wa + wb - inter).alias("union_size"),
            ))
    out = pair_stats.select(*segment, F.inline(F.array(*variants)))
    out = out.withColumn("jaccard", F.try_divide(F.col("intersection_size"), F.col("union_size")))
    keep = _finite_positive(F.col("jaccard"))
    if min_intersection is not None:
        keep = keep & (F.col("intersection_size") > min_intersection)
    return out.where(keep).select("alpha", *segment, *EDGE_COLUMNS)


def _edge_tally(vectors: DataFrame, stats: DataFrame, segment, min_intersection: int, heavy_items: int, include_self: bool) -> DataFrame:
    pairs = pair_sums(vectors, stats.where(F.col("n") > min_intersection), segment, ["actor"], heavy_items,
                      least=max(0, min_intersection), tally=True)
    # Each pair is an edge both ways.
    edges = pairs.select(*segment, F.lit(False).alias("diagonal"), F.col("i").cast("double").alias("intersection_size"),
                         (F.col("pairs") * 2).alias("edges"))
    if not include_self:
        return edges
    sizes = stats.where(F.col("rows") > min_intersection).groupBy(*segment, "rows").agg(F.count(F.lit(1)).alias("edges"))
    return edges.unionByName(sizes.select(*segment, F.lit(True).alias("diagonal"),
                                          F.col("rows").cast("double").alias("intersection_size"), "edges"))


def similarity_graph(
    df: DataFrame,
    segment: Sequence[str] = SEGMENT,
    item: str = "item",
    actor: str = "actor",
    min_intersection: int = 100,
    decay: bool = False,
    alpha: float = 0.0,
    end_day=None,
    day: str = "day",
    dedupe: bool = False,
    include_self: bool = True,
    heavy_items: int = HEAVY_KEY_ITEMS,
    measure=jaccard_measure,
    tally: bool = False,
) -> DataFrame:
    """The similarity job: scored edges plus the diagonal, above the support threshold.

    Columns: segment..., item_a, item_b, jaccard, intersection_size, union_size.
    With ``decay`` the score is the time-decayed Jaccard with ``alpha`` per day
    counted back from ``end_day`` (today when None). The diagonal (a, a) has
    jaccard 1.0 and the item's raw row count (distinct events with ``dedupe``)
    and obeys the same strict threshold.

    With ``tally`` the plain graph's edges are counted where they are found:
    (segment..., diagonal, intersection_size, edges), one row per size.
    """
    if tally and decay:
        raise ValueError("only the plain graph can be tallied")
    if not decay:
        vectors = stored(item_vectors(df, segment, item, actor))
        stats = item_stats(vectors, segment, {"rows": F.sum("m")})
        if tally:
            return _edge_tally(vectors, stats, segment, min_intersection, heavy_items, include_self)
        edges = jaccard(vectors, segment, min_intersection, heavy_items, measure, stats=stats)
    else:
        end = F.current_date() if end_day is None else end_day
        dated = stored(dated_vectors(df, segment, item, actor, day))
        stats = decay_stats(dated, [alpha], end, segment, dedupe)
        edges = decayed_jaccard(dated, [alpha], end, segment, min_intersection, dedupe, heavy_items,
                                stats=stats).drop("alpha")
    if not include_self:
        return edges
    # The diagonal counts raw rows (distinct events under dedupe), from the item stats.
    diagonal = _diagonal(stats.where(F.col("rows") > min_intersection), segment, "rows")
    return edges.unionByName(diagonal)


def decayed_graphs(
    df: DataFrame,
    alphas: Iterable[float],
    end_day,
    segment: Sequence[str] = SEGMENT,
    item: str = "item",
    actor: str = "actor",
    day: str = "day",
    min_intersection: int = 100,
    dedupe: bool = False,
    heavy_items: int = HEAVY_KEY_ITEMS,
) -> DataFrame:
    """Decayed graphs for several alphas from one pairing pass, with an ``alpha`` column."""
    alphas = [float(a) for a in alphas]
    dated = stored(dated_vectors(df, segment, item, actor, day))
    stats = decay_stats(dated, alphas, end_day, segment, dedupe)
    edges = decayed_jaccard(dated, alphas, end_day, segment, min_intersection, dedupe, heavy_items, stats=stats)
    sizes = stats.where(F.col("rows") > min_intersection)
    diagonal = _diagonal(sizes, segment, "rows").withColumn("_alphas", F.array(*[F.lit(a) for a in alphas]))
    diagonal = diagonal.select(F.explode("_alphas").alias("alpha"), *segment, *EDGE_COLUMNS)
    return edges.unionByName(diagonal)
