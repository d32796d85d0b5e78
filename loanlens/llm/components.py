"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest number reachable from every linked number: columns ``node`` and ``component``.

    ``links`` has two columns of whole numbers, ``a`` and ``b``, in any order
    and with repeats. In turns every node hands its smallest neighbour to its
    larger and to its smaller neighbours until all links of a component lead
    to one node, which takes few turns even for long chains. The links are
    stored after each turn, so a lost executor costs one turn at most.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        larger = (both.where("b > a").join(smallest, F.col("a") == F.col("of"))
                  .select(F.col("b").alias("a"), F.least("least", "of").alias("b")))
        larger = larger.where("a != b").distinct()
        lowest = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        turned = smaller.where("a != b").union(lowest.select("of", "least")).distinct()
        links = stored(turned, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b"), F.col("b")).distinct()))
