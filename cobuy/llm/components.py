"""Groups of ids connected through links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) for each id of the links (a, b): the smallest id that it is connected with.

    Each round, an id takes the smallest label among its neighbours' and its
    own, then that label's own label, until no label changes. Links and labels
    are checkpointed, so a round depends on no lost executor's files. An id
    linked with a third of all ids is one skewed join key, which adaptive
    execution splits.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.where("a <> b").distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
    labels = labels.select("id", F.least("id", "low").alias("group")).checkpoint()
    while True:
        near = (edges.join(labels.select(F.col("id").alias("b"), "group"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("group").alias("low")))
        lower = labels.join(near, "id").select("id", "group", F.least("group", "low").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("group").alias("jumped"))
        labels = lower.join(jump, "low").select(
            "id", F.least("low", "jumped").alias("group"), (F.least("low", "jumped") < F.col("group")).alias("changed")
        ).checkpoint()
        if labels.where("changed").isEmpty():
            return labels.drop("changed")
        labels = labels.drop("changed")
