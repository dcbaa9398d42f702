"""Resolve parent chains in a forest of any depth using pointer jumping.

Each node points to an ancestor, and every pass follows four more pointers, multiplying the distance
covered by five. A tree of depth d therefore takes about log5(d) passes, and no step collects a
whole tree, a path or a node's children in one task. Each pass is materialized to shared storage, so
losing an executor only recomputes part of one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.frames import ObservedMetrics

# Possible outcomes of resolving a node's parent chain, stored in the ``fate`` column.
OK = "ok"
OTHER_ROOT = "other_root"
MISSING_PARENT = "missing_parent"
CYCLE = "cycle"

# All jumps in a pass join against the same pointer table, so it is shuffled and written only once.
JUMPS_PER_PASS = 4


def climb(
    nodes: DataFrame,
    root: str,
    tree_keys: Sequence[str] = (),
    *,
    subtree_sums: Sequence[str] = (),
    path_sums: Sequence[str] = (),
) -> DataFrame:
    """Resolve the ``parent`` chain of each ``node``, adding its outcome (``fate``) and ``depth``.

    ``nodes`` must be cheap to read repeatedly and unique on ``tree_keys`` and ``node``. The
    ``subtree_sums`` columns become sums over a node and its descendants, and the ``path_sums``
    columns sums over a node and its ancestors. In or below a cycle, only ``fate`` is meaningful.
    """
    is_root = F.col("parent").isNull()
    initial_cols = {
        "ancestor": F.col("parent"),
        "depth": (~is_root).cast("long"),
        "fate": F.when(F.col("node") == root, OK)
        .when(is_root, OTHER_ROOT)
        .otherwise(CYCLE),
    }
    state_df = pointers_df = nodes.withColumns(initial_cols)
    sum_cols = ["depth", *path_sums]
    lookup_cols = [
        F.col(name).alias(f"_{name}")
        for name in [*tree_keys, "node", *initial_cols, *path_sums]
    ]
    # A node resolved mid-pass joins to itself, which avoids skew on a null join key.
    # AQE splits the skewed partitions caused by an ancestor shared by many nodes.
    same_tree = [F.col(name) == F.col(f"_{name}") for name in tree_keys]
    join_condition = [*same_tree, F.coalesce("ancestor", "node") == F.col("_node")]
    jump_cols = _pointer_jump_columns([*state_df.columns, "passed"], sum_cols)
    is_resolved = F.col("ancestor").isNull()

    pointer_span, previous_folder = 1, None
    while True:
        lookup_df = pointers_df.select(lookup_cols)
        state_df = state_df.withColumn("passed", F.array().cast("array<string>"))
        jumped_df = state_df.where(~is_resolved)
        for _ in range(JUMPS_PER_PASS):
            jumped_df = jumped_df.join(lookup_df, join_condition, "left").select(
                jump_cols
            )
        jumped_df = jumped_df.unionByName(state_df.where(is_resolved))
        metrics = ObservedMetrics(
            jumped_df if subtree_sums else jumped_df.drop("passed"),
            climbing=F.count_if(~is_resolved),
            deepest=F.max(F.when(is_resolved, F.col("depth")).otherwise(0)),
        )
        folder = storage.create_scratch_folder(nodes.sparkSession, "climb")
        pointers_df = storage.materialize(metrics.rows, folder)
        state_df = (
            _propagate_sums_to_ancestors(pointers_df, tree_keys, subtree_sums)
            if subtree_sums
            else pointers_df
        )
        if previous_folder is not None:
            previous_folder.remove()
        pointer_span = pointer_span * (JUMPS_PER_PASS + 1)
        previous_folder = folder
        # All paths shorter than pointer_span are resolved. If none has length pointer_span - 1,
        # no longer path exists, so any unresolved node is in or below a cycle.
        if metrics["climbing"] == 0 or metrics["deepest"] < pointer_span - 1:
            return state_df.drop("ancestor")


def _pointer_jump_columns(
    column_names: Sequence[str], sum_cols: Sequence[str]
) -> list[Column]:
    """Build the projection for one pointer jump. The ancestor's columns are prefixed with ``_``."""
    updates = {
        **{name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sum_cols},
        "ancestor": F.col("_ancestor"),
        "fate": F.coalesce("_fate", F.lit(MISSING_PARENT)),
        "passed": F.array_append("passed", F.col("ancestor")),
    }
    is_unresolved = F.col("ancestor").isNotNull()
    return [
        (
            F.when(is_unresolved, updates[name]).otherwise(F.col(name)).alias(name)
            if name in updates
            else F.col(name)
        )
        for name in column_names
    ]


def _propagate_sums_to_ancestors(
    state_df: DataFrame, tree_keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add each node's sums to the ancestors it visited in this pass.

    A node's sums cover the levels within the previous pointer span, and the visited ancestors are
    exactly that far apart, so every descendant within the new span is counted once.
    """
    contributions_df = (
        state_df.select(*tree_keys, F.explode("passed").alias("node"), *sum_cols)
        .groupBy(*tree_keys, "node")
        .agg(*[F.sum(name).alias(f"_{name}") for name in sum_cols])
    )
    updated_sums = {
        name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sum_cols
    }
    joined_df = state_df.drop("passed").join(
        contributions_df, [*tree_keys, "node"], "left"
    )
    return joined_df.withColumns(updated_sums).drop(*[f"_{name}" for name in sum_cols])
