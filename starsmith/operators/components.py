"""Connected components of a bipartite graph: ids linked through shared values.

Two ids are linked when they share a value (for example a normalised name);
links chain.  Labels propagate by minimum: each value takes the least label of
its ids, each id the least label of its values, until no label changes.  Every
round is two joins and two grouped aggregates (partial aggregation keeps a
value shared by very many ids cheap), and the labels are checkpointed so the
lineage stays one round deep.  The number of rounds follows the graph's
diameter; there is no cap, the loop ends when nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_label_components(ids: DataFrame, edges: DataFrame, id_col: str, value_col: str,
                         label_col: str = "component") -> DataFrame:
    """Each id of ``ids`` with the least id of its component as ``label_col``.

    ``ids`` has one column ``id_col`` (distinct, non-NULL); ``edges`` has
    ``id_col`` and ``value_col`` (distinct pairs, non-NULL).  Ids without edges
    are their own component.
    """
    labels = ids.select(id_col, F.col(id_col).alias(label_col)).checkpoint(eager=True)
    links = edges.select(id_col, value_col).checkpoint(eager=True)
    while True:
        per_value = (links.join(labels, on=id_col)
                     .groupBy(value_col).agg(F.min(label_col).alias("__v")))
        per_id = (links.join(per_value, on=value_col)
                  .groupBy(id_col).agg(F.min("__v").alias("__best")))
        updated = (labels.join(per_id, on=id_col, how="left")
                   .select(id_col, F.least(F.col(label_col), F.coalesce("__best", label_col))
                           .alias(label_col), (F.col("__best") < F.col(label_col))
                           .alias("__changed"))
                   .checkpoint(eager=True))
        changed = updated.where(F.col("__changed")).limit(1).count()
        labels = updated.drop("__changed")
        if changed == 0:
            return labels
