"""Registry of the actions available to steps in a declarative job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter
from typing import Any

from pyspark.sql.types import StructType

from tableferry.errors import OptionError
from tableferry.operators import compaction, copy, merge, reconcile, swap
from tableferry.operators.hierarchy import Hierarchy
from tableferry.operators.load import LoadReport, Mode, load_rows
from tableferry.operators.matching import Match
from tableferry.operators.schema_copy import copy_schema
from tableferry.plans.resume import copy_resumable
from tableferry.sources import Table, Target
from tableferry.streaming.sinks import fold_loads
from tableferry.textfiles.archive import archive_partitions
from tableferry.textfiles.export import export_table
from tableferry.textfiles.load import load_each_file, load_files


@dataclass(frozen=True)
class Action:
    """A library function and a callback that extracts the row count from its result."""

    function: Callable
    count_rows: Callable[[Any], int | None] = lambda _: None


def create_table(
    target: Target,
    source: Table | None = None,
    schema: StructType | None = None,
    **options,
) -> None:
    """Create an empty table from a source table's schema or an explicit schema.

    Catalog tables also accept ``partitioning`` and ``location`` options.
    """
    if (source is None) == (schema is None):
        raise OptionError("a new table needs either a source or a schema")
    target.create(schema if source is None else source.schema, **options)


def load_nested_sets(
    source: Table,
    target: Target,
    root: str,
    left: str = "left_no",
    right: str = "right_no",
    mode: Mode | str = Mode.APPEND,
    **options,
) -> LoadReport:
    """Load a parent-child table with nested-set bounds. Options are passed to ``Hierarchy``."""
    nested_sets_df = Hierarchy(source.read(), root, **options).nested_sets(left, right)
    return load_rows(nested_sets_df, target, mode=mode, match=Match.NAME)


_GET_ROWS_WRITTEN = attrgetter("rows_written")

ACTIONS = {
    action.function.__name__: action
    for action in [
        Action(create_table),
        Action(copy.copy_table, _GET_ROWS_WRITTEN),
        Action(copy.copy_by_name, lambda reports: sum(map(_GET_ROWS_WRITTEN, reports))),
        Action(copy.copy_sharded, attrgetter("load.rows_written")),
        Action(copy.copy_bucket, _GET_ROWS_WRITTEN),
        Action(copy_resumable),
        Action(
            copy_schema, lambda results: sum(result.source_rows for result in results)
        ),
        Action(swap.safe_copy, int),
        Action(swap.clone_table),
        Action(swap.clone_database_table, int),
        Action(swap.exchange_partition),
        Action(compaction.compact_partitions),
        Action(fold_loads),
        Action(
            archive_partitions, lambda results: sum(result.rows for result in results)
        ),
        Action(reconcile.verify_counts, int),
        Action(reconcile.repair_partitions),
        Action(
            merge.upsert, lambda report: report.keys_inserted + report.keys_replaced
        ),
        Action(merge.delete_rows, int),
        Action(merge.update_rows, int),
        Action(export_table, attrgetter("manifest.record_count")),
        Action(load_files, _GET_ROWS_WRITTEN),
        Action(load_each_file),
        Action(load_nested_sets, _GET_ROWS_WRITTEN),
    ]
}
