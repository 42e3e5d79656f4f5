"""Top-n rows per group without sorting a whole group in one task.

A window over a group puts all of that group's rows in one task. For groups
that can be large (all customers of a segment, all edges of a popular item)
the first pass ranks within (group, bucket) sub-groups, keeps each bucket's
best ``n`` and only then ranks the at most ``buckets * n`` survivors per
group. The result is exactly the top ``n`` of the whole group, because any
row of the overall top ``n`` is also in its bucket's top ``n``.
"""

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    buckets: int = 0,
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (which must be total).

    With ``buckets > 1`` the ranking first runs per hash bucket of
    ``bucket_by`` columns inside each group.
    """
    if buckets and buckets > 1:
        salt = F.pmod(F.xxhash64(*bucket_by), F.lit(buckets))
        staged = df.withColumn("_bucket", salt)
        w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
        staged = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= n).drop("_r1", "_bucket")
    else:
        staged = df
    w = Window.partitionBy(*group).orderBy(*order)
    return staged.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
