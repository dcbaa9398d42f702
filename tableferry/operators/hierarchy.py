"""Operations on parent-child hierarchies: nested sets, traversal, validation and roll-ups.

The tree is never traversed node by node. A node's depth-first position is derived by summing the
subtree sizes of preceding siblings along its path to the root.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.frames import column
from tableferry.operators.ancestors import OK, climb
from tableferry.operators.ordering import SortedRows

# Left and right nested set bound for rows that are unreachable from the root.
UNREACHED = 1


def clean_key(key: Column) -> Column:
    """Cast a child or parent key to string, trim spaces and convert an empty result to null."""
    return F.nullif(F.trim(key.cast("string")), F.lit(""))


class Hierarchy:
    """A tree rooted at ``root``, built from a parent-child table (adjacency list).

    Keys are compared as space-trimmed strings, and siblings are ordered by code point. The root
    does not need its own row, and its parent is ignored. A duplicated child takes the parent from
    its row with the highest ``entry_order``, or its maximum parent if that is not set. If ``tree``
    is set, it must name a non-null column, and each of its values identifies a separate tree.
    """

    def __init__(
        self,
        df: DataFrame,
        root: str,
        *,
        child: str = "child",
        parent: str = "parent",
        entry_order: str | None = None,
        tree: str | None = None,
    ):
        self._rows = df
        self._root = root
        self._child = F.coalesce(clean_key(column(child)), F.lit(""))
        self._parent = clean_key(column(parent))
        self._entry = column(entry_order) if entry_order else self._parent
        self._tree = [tree] if tree else []

    def nested_sets(self, left: str = "left_no", right: str = "right_no") -> DataFrame:
        """Add nested set bounds (depth-first entry and exit numbers) to every input row.

        A node's descendants are the rows whose bounds lie within its own. Rows that are unreachable
        from the root get 1 for both bounds.
        """
        bounds_df = self._numbered.select(
            *self._tree,
            F.col("node").alias("_node"),
            F.col("entered").alias("_left"),
            (F.col("entered") + 2 * F.col("size") - 1).alias("_right"),
        )
        keyed_df = self._rows.withColumn("_node", self._child)
        return keyed_df.join(bounds_df, [*self._tree, "_node"], "left").select(
            *map(column, self._rows.columns),
            F.coalesce("_left", F.lit(UNREACHED)).alias(left),
            F.coalesce("_right", F.lit(UNREACHED)).alias(right),
        )

    def traverse(self) -> DataFrame:
        """Return the reachable nodes with their preorder position and level, both 1-based."""
        # The entry number counts ancestors once (entry) and other earlier nodes twice (entry, exit).
        preorder_position = F.shiftright(F.col("entered") + F.col("depth") + 1, 1)
        return self._numbered.select(
            *self._tree,
            "node",
            preorder_position.alias("visit_no"),
            (F.col("depth") + 1).cast("int").alias("level_no"),
            F.col("parent").alias("parent_node"),
            (F.col("size") == 1).alias("is_leaf"),
        )

    def validate(self) -> DataFrame:
        """Return the row count, distinct parent count and ``fate`` of each input node.

        ``fate`` is the status of the node's ancestor chain: ok, other_root, missing_parent or cycle.
        """
        status_df = climb(self._nodes, self._root, self._tree).where(
            F.col("listings") > 0
        )
        return status_df.select(*self._tree, "node", "listings", "parent_count", "fate")

    def parent_problems(self) -> DataFrame:
        """List the children that have ``conflicting`` parents or whose parent is ``missing``."""
        keys_df = self._nodes.select(
            *self._tree, F.col("node").alias("_key"), F.lit(1).alias("seen")
        )
        return (
            self._nodes.withColumn("_key", F.coalesce("parent", "node"))
            .join(keys_df, [*self._tree, "_key"], "left")
            .select(
                *self._tree,
                "node",
                "parent",
                (F.col("parent_count") > 1).alias("conflicting"),
                F.col("seen").isNull().alias("missing"),
            )
            .where(F.col("conflicting") | F.col("missing"))
        )

    def roll_up(self, fact_df: DataFrame, key: str, **measures: Column) -> DataFrame:
        """Aggregate additive measures, such as counts or sums, over each reachable node's subtree.

        Facts are joined to nodes on ``key``. Each measure ``x`` produces ``own_x`` for the node's
        own facts and ``total_x``, which includes all descendants. Both default to 0.
        """
        measures_df = fact_df.groupBy(
            *self._tree, column(key).cast("string").alias("node")
        ).agg(*[measure.alias(name) for name, measure in measures.items()])
        own_cols = [f"own_{name}" for name in measures]
        total_cols = [f"total_{name}" for name in measures]
        values = [F.coalesce(name, F.lit(0)) for name in measures]
        nodes_df = self._nodes.join(measures_df, [*self._tree, "node"], "left")
        nodes_df = nodes_df.withColumns(
            dict(zip([*own_cols, *total_cols], values * 2))
        ).drop(*measures)
        rollup_df = climb(
            storage.materialize(nodes_df),
            self._root,
            self._tree,
            subtree_sums=total_cols,
        )
        return rollup_df.where(F.col("fate") == OK).select(
            *self._tree, "node", *own_cols, *total_cols
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per node, including the root, with its resolved parent."""
        edges_df = self._rows.select(
            *self._tree,
            self._child.alias("node"),
            self._parent.alias("parent"),
            self._entry.alias("entry"),
            F.lit(True).alias("listed"),
        )
        trees_df = (
            edges_df.select(self._tree).distinct()
            if self._tree
            else edges_df.sparkSession.range(1)
        )
        roots_df = trees_df.select(*self._tree, F.lit(self._root).alias("node"))
        parent = F.when(F.col("node") != self._root, F.max_by("parent", "entry"))
        return storage.materialize(
            edges_df.unionByName(roots_df, allowMissingColumns=True)
            .groupBy(*self._tree, "node")
            .agg(
                parent.alias("parent"),
                F.count("listed").alias("listings"),
                F.count_distinct("parent").alias("parent_count"),
            )
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        """The reachable nodes with their subtree ``size``, ``depth`` and left bound (``entered``)."""
        cols = [*self._tree, "node", "parent", "size"]
        nodes_df = self._nodes.withColumn("size", F.lit(1).cast("long")).select(cols)
        sizes_df = climb(nodes_df, self._root, self._tree, subtree_sums=["size"])
        reachable_df = sizes_df.where(F.col("fate") == OK).select(cols)
        siblings = SortedRows(reachable_df, ["node"], by=[*self._tree, "parent"])
        # Offset from the parent's left bound: 1, plus 2 per node in preceding siblings' subtrees.
        left_offset = 1 + 2 * (F.col("running") - F.col("size"))
        offsets_df = siblings.with_running_total(F.col("size"), "running")
        offsets_df = storage.materialize(
            offsets_df.select(*cols, left_offset.alias("entered"))
        )
        return climb(offsets_df, self._root, self._tree, path_sums=["entered"])
