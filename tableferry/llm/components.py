"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.tasks import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its component's unique ``label``.

    Each iteration rehashes the nodes and merges every node into the one with the lowest hash within
    two hops. Stars and cliques take one iteration, and paths shrink severalfold in each. Neighbours
    are aggregated to a minimum and never collected, so there is no limit on node degree.
    """
    edges = edges.select("a", "b")
    mappings = []
    while not edges.isEmpty():
        mappings.append(settle(_min_within_two_hops(edges, seed=len(mappings))))
        contracted = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a != b")
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = settle(contracted.select(*endpoints).distinct())
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "label", labels)
    return labels


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    min_label = F.min_by("label", F.xxhash64("label", F.lit(seed))).alias("label")
    one_hop_labels = symmetric_edges.select(
        "node", F.explode(F.array("node", "other")).alias("label")
    )
    one_hop_labels = (
        one_hop_labels.groupBy("node").agg(min_label).toDF("other", "label")
    )
    return symmetric_edges.join(one_hop_labels, "other").groupBy("node").agg(min_label)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, F.coalesce("merged", column)).select(df.columns)
