"""Bulk table operations on Spark: copy, export, load, reconciliation and hierarchy numbering."""

from tableferry.errors import FerryError
from tableferry.functions.partitions import Partitioning
from tableferry.functions.schemas import declare
from tableferry.operators.compaction import compact_partitions
from tableferry.operators.copy import (
    copy_bucket,
    copy_by_name,
    copy_query,
    copy_sharded,
    copy_table,
    copy_tables,
)
from tableferry.operators.hierarchy import Hierarchy
from tableferry.operators.load import LoadReport, Mode, load_rows
from tableferry.operators.matching import Match
from tableferry.operators.merge import delete_rows, update_rows, upsert
from tableferry.operators.reconcile import (
    compare_counts,
    compare_distinct_keys,
    compare_rows,
    compare_values,
    repair_partitions,
    verify_counts,
)
from tableferry.operators.rejects import Rejects
from tableferry.operators.related import Reference, copy_related
from tableferry.operators.selection import RecentDays, created_since, select_rows
from tableferry.plans.description import job_from_description
from tableferry.plans.resume import Progress, copy_resumable
from tableferry.session import build_session
from tableferry.sources import (
    CatalogTable,
    Database,
    FileTable,
    View,
    embedded_database,
)
from tableferry.streaming.jobs import (
    copy_stream,
    keep_latest,
    load_arriving_files,
    track_lag,
)
from tableferry.streaming.sinks import StreamRun, fold_loads
from tableferry.textfiles.archive import archive_partitions, list_archives
from tableferry.textfiles.export import (
    export_lines,
    export_numbered,
    export_query,
    export_rows,
    export_table,
    export_tables,
)
from tableferry.textfiles.formats import Delimited, FixedWidth, Quoted
from tableferry.textfiles.load import load_each_file, load_exports, load_files
from tableferry.textfiles.manifest import Export

__all__ = [
    "CatalogTable",
    "Database",
    "Delimited",
    "Export",
    "FerryError",
    "FileTable",
    "FixedWidth",
    "Hierarchy",
    "LoadReport",
    "Match",
    "Mode",
    "Partitioning",
    "Progress",
    "Quoted",
    "RecentDays",
    "Reference",
    "Rejects",
    "StreamRun",
    "View",
    "archive_partitions",
    "build_session",
    "compare_counts",
    "compare_distinct_keys",
    "compare_rows",
    "compare_values",
    "copy_bucket",
    "copy_by_name",
    "copy_query",
    "copy_related",
    "copy_resumable",
    "copy_sharded",
    "copy_stream",
    "copy_tables",
    "created_since",
    "declare",
    "delete_rows",
    "embedded_database",
    "export_lines",
    "export_numbered",
    "export_query",
    "export_rows",
    "export_table",
    "export_tables",
    "fold_loads",
    "job_from_description",
    "keep_latest",
    "list_archives",
    "load_arriving_files",
    "load_each_file",
    "load_exports",
    "load_files",
    "load_rows",
    "repair_partitions",
    "select_rows",
    "track_lag",
    "update_rows",
    "upsert",
    "verify_counts",
]
