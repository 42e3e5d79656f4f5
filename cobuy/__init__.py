"""cobuy: product-affinity analytics on Spark.

Point-of-sale lines are prepared against a product catalogue, turned into an
item-to-item similarity graph per (country, region, daypart) using plain or
time-decayed Jaccard similarity, served as ranked recommendations for baskets
and evaluated offline with hold-one-out hit positions and reciprocal rank.

Every step is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans whole jobs end to end.
"""

SEGMENT = ("country", "region", "daypart")

__all__ = ["SEGMENT"]
