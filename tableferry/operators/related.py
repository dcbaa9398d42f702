"""Copy a subset of rows from related tables while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.concurrency import run_concurrently
from tableferry.errors import OptionError
from tableferry.frames import Condition, all_of, any_of, columns, to_column, union_all
from tableferry.operators.load import LoadReport, Mode, load_rows
from tableferry.sources import Table, Target
from tableferry.storage import materialize


@dataclass(frozen=True)
class Reference:
    """A foreign key from ``keys`` in ``table`` to ``to_keys`` in ``to_table``.

    Keys are SQL expressions, and ``to_keys`` defaults to ``keys``. Null keys never match.

    If ``to_table`` is a hierarchy with a single key, ``parent`` gives each row's parent key, and
    all ancestors are included too. The ``within`` columns split the table into separate trees, and
    ancestors are resolved within each tree.
    """

    table: str
    keys: Sequence[str]
    to_table: str
    to_keys: Sequence[str] | None = None
    parent: str | None = None
    within: Sequence[str] = ()


def copy_related(
    tables: Mapping[str, tuple[Table, Target]],
    start_table: str,
    where: Condition,
    references: Sequence[Reference],
    *,
    workers: int = 1,
    **options,
) -> dict[str, LoadReport]:
    """Copy the ``start_table`` rows matching ``where`` and all rows they transitively reference.

    ``tables`` maps each name to its source and its target, which must be empty. Each selected row
    is copied exactly as many times as it occurs in the source. Joins between tables use only
    distinct keys, so a key may repeat any number of times. Other options are passed to
    ``load_rows``.
    """
    referenced_by = {
        name: {ref.table for ref in references if ref.to_table == name}
        for name in tables
    }
    if unknown := {
        start_table,
        *(n for ref in references for n in (ref.table, ref.to_table)),
    } - set(tables):
        raise OptionError(f"{sorted(unknown)} are not among the tables")
    try:
        table_order = list(TopologicalSorter(referenced_by).static_order())
    except CycleError as error:
        raise OptionError(
            f"tables refer to each other in a circle: {error.args[1]}"
        ) from None

    subsets: dict[str, DataFrame] = {}
    for name in table_order:
        df = source_df = tables[name][0].read()
        conditions = [to_column(where)] if name == start_table else []
        for index, reference in enumerate(
            ref for ref in references if ref.to_table == name
        ):
            join_key, keys_df = _get_referenced_keys(
                subsets[reference.table], source_df, reference
            )
            referenced_key = F.col(f"_wanted_{index}")
            df = df.join(
                keys_df.toDF(f"_wanted_{index}"), join_key == referenced_key, "left"
            )
            conditions.append(referenced_key.isNotNull())
        subsets[name] = df.where(any_of(conditions)).select(columns(source_df.columns))

    options = {"mode": Mode.IF_EMPTY, **options}
    load_tasks = [
        partial(load_rows, subsets[name], tables[name][1], **options) for name in tables
    ]
    return dict(
        zip(tables, run_concurrently(tables[start_table][0].spark, load_tasks, workers))
    )


def _composite_key(key_exprs: Sequence[str]) -> Column:
    """Combine SQL expressions into a struct key, which is null if any of them is null."""
    values = [F.expr(expr) for expr in key_exprs]
    fields = [value.alias(f"part_{index}") for index, value in enumerate(values)]
    return F.when(all_of(value.isNotNull() for value in values), F.struct(fields))


def _get_referenced_keys(
    referencing_df: DataFrame, referenced_df: DataFrame, reference: Reference
) -> tuple[Column, DataFrame]:
    """Return the referenced table's join key and the distinct key values to include."""
    to_keys = reference.to_keys or reference.keys
    direct_keys_df = (
        referencing_df.select(_composite_key(reference.keys).alias("_key"))
        .dropna()
        .distinct()
    )
    if reference.parent is None:
        return _composite_key(to_keys), materialize(direct_keys_df)
    tree_key = f"struct(0, {', '.join(reference.within)})" if reference.within else "0"
    node_key = _composite_key([tree_key, *to_keys])
    parent_key = _composite_key([tree_key, reference.parent])
    seeds_df = referenced_df.join(
        direct_keys_df, _composite_key(to_keys) == F.col("_key"), "semi"
    ).select(node_key.alias("node"))
    edges_df = referenced_df.select(
        node_key.alias("node"), parent_key.alias("ancestor")
    ).dropna()
    return node_key, _with_ancestors(seeds_df, edges_df)


def _with_ancestors(seeds_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the distinct nodes reachable from the seeds, including the seeds themselves.

    Multiple parents and cycles are supported. Each iteration expands the frontier by one hop. It
    also uses pointer jumping along each node's smallest parent to add shortcut edges that double
    in length each time, so a deep tree takes only about log2(depth) iterations.
    """
    all_edges_df = materialize(edges_df.distinct())
    shortcuts_df = all_edges_df.groupBy("node").agg(F.min("ancestor").alias("ancestor"))
    max_doublings = all_edges_df.count().bit_length()
    frontiers = [materialize(seeds_df.distinct())]
    while not frontiers[-1].isEmpty():
        if len(frontiers) <= max_doublings:
            two_hop_df = shortcuts_df.toDF("node", "via").join(
                shortcuts_df.toDF("via", "ancestor"), "via"
            )
            shortcuts_df = materialize(two_hop_df.drop("via"))
            all_edges_df = all_edges_df.union(shortcuts_df)
        ancestors_df = all_edges_df.join(frontiers[-1], "node", "semi").select(
            F.col("ancestor").alias("node")
        )
        frontiers.append(
            materialize(
                ancestors_df.distinct().join(union_all(frontiers), "node", "anti")
            )
        )
    return union_all(frontiers)
