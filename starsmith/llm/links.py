"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); component is the least id reachable.

    Large-star and small-star steps alternate (Kiveris et al., 2014): each hooks
    an id's neighbours to the least of them, until every id hangs on the least
    id of its component.  A step is one grouped minimum and one join, so an id
    with very many links is summed before the shuffle and its join is split.
    The links are checkpointed after each round.  Links that hang on the least
    ids already need no round.
    """
    def lowest(both: DataFrame) -> DataFrame:
        return both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    while not _hang_on_least(pairs):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(lowest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = small.unionByName(low.select("a", F.col("low").alias("b"))).where("a > b").distinct().checkpoint()
    roots = pairs.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _hang_on_least(pairs: DataFrame) -> bool:
    """Whether each id has one lesser neighbour and no greater one, or greater ones only."""
    ends = pairs.select(F.col("a").alias("id"), F.lit(1).alias("lesser"), F.lit(0).alias("greater")).unionByName(
        pairs.select(F.col("b").alias("id"), F.lit(0).alias("lesser"), F.lit(1).alias("greater")))
    found = ends.groupBy("id").agg(F.sum("lesser").alias("lesser"), F.max("greater").alias("greater"))
    return found.where("lesser + greater > 1 and lesser > 0").agg(F.count("*")).first()[0] == 0
