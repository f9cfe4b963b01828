"""Connected components by iterative graph contraction. No component has to fit in a single task."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from staygauge.llm.corpus import repartition_by_size, salted_join
from staygauge.operators.partitioning import estimated_bytes
from staygauge.sources.workspace import materialize

# Duplicate clusters contract fastest onto their minimum node ID. Long chains don't, so later iterations rank nodes by
# a reseeded hash, which removes a constant fraction of any graph's nodes in expectation (Bögeholz et al., 2020).
_PASSES_IN_NATURAL_ORDER = 3


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, salt_column: str
) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    labelled = salted_join(df, labels.toDF(column, "new_label"), column, salt_column)
    return labelled.withColumn(column, coalesce("new_label", column)).drop("new_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``left``, ``right``) with a ``label``: its component's representative node.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then relabels the edges.
    Iterations are materialized to shared storage to truncate the query plan and survive executor loss.
    """
    mappings = []
    edges = materialize(edges.select("left", "right"), "links")
    for iteration in count():
        n_bytes = estimated_bytes(edges)
        symmetric_edges = edges.toDF("node", "other").union(
            edges.select("right", "left")
        )
        candidates = symmetric_edges.select(
            "node", explode(array("node", "other")).alias("choice")
        )
        rank = (
            col("choice")
            if iteration < _PASSES_IN_NATURAL_ORDER
            else xxhash64("choice", lit(iteration))
        )
        representatives = candidates.groupBy("node").agg(
            min_by("choice", rank).alias("label")
        )
        mappings.append(
            materialize(repartition_by_size(representatives, n_bytes), "merges")
        )
        contracted = _relabel(
            _relabel(edges, "left", mappings[-1], "right").distinct(),
            "right",
            mappings[-1],
            "left",
        )
        remaining = contracted.where("left != right").select(
            least("left", "right"), greatest("left", "right")
        )
        edges = materialize(
            repartition_by_size(remaining.toDF("left", "right").distinct(), n_bytes),
            "links",
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(
            _relabel(mapping, "label", labels, "node").select("node", "label"), "labels"
        )
    return labels
