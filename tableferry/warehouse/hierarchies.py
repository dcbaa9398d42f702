"""Jobs for the management hierarchy. Each version is a complete tree rooted at TOTAL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry.operators.hierarchy import clean_key
from tableferry.warehouse.sandbox import Sandbox
from tableferry.warehouse.tables import source_rows

log = logging.getLogger(__name__)

ROOT = "TOTAL"
PIPE_DELIMITED_FORMAT = ferry.Delimited(separator="|", terminator="\n")


def _load_current_hierarchy(
    spark: SparkSession, data_dir: str, root: str = ROOT
) -> ferry.Hierarchy:
    segments_df = source_rows(spark, data_dir, "segments")
    latest_version = segments_df.agg(F.max("version_no")).scalar()
    current_df = segments_df.where(F.col("version_no") == latest_version).select(
        "row_id", "child", "parent"
    )
    return ferry.Hierarchy(current_df, root, entry_order="row_id")


def _build_versioned_hierarchy(segments_df: DataFrame) -> ferry.Hierarchy:
    return ferry.Hierarchy(segments_df, ROOT, entry_order="row_id", tree="version_no")


def hierarchy_nested_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the current hierarchy as nested sets and report conflicting or missing parents."""
    hierarchy = _load_current_hierarchy(spark, data_dir)
    problems_table = Sandbox(spark, data_dir).table("parent_problems")
    problem_count = ferry.load_rows(
        hierarchy.parent_problems(), problems_table, mode="create"
    ).rows_written
    if problem_count:
        log.warning(
            "%d children have conflicting or missing parents: see %s",
            problem_count,
            problems_table.name,
        )
    return hierarchy.nested_sets("left_no", "right_no")


def hierarchy_traverse(
    spark: SparkSession, data_dir: str, start_node: str = "DIV_A"
) -> DataFrame:
    """Traverse the current hierarchy depth-first from ``start_node``."""
    return _load_current_hierarchy(spark, data_dir, start_node).traverse()


def hierarchy_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every node in every version for root reachability and conflicting parents."""
    return _build_versioned_hierarchy(
        source_rows(spark, data_dir, "segments")
    ).validate()


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trade counts and USD amounts to every node of the current hierarchy."""
    totals_df = _load_current_hierarchy(spark, data_dir).roll_up(
        source_rows(spark, data_dir, "trades"),
        "segment_key",
        trades=F.count("*"),
        usd=F.sum("usd_amount").cast("decimal(38,2)"),
    )
    return totals_df.drop("own_usd")


def hierarchy_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all versions as text, encode each as nested sets, and load the converted records."""
    sandbox = Sandbox(spark, data_dir)
    segments = sandbox.source("segments")
    columns = ["row_id", "version_no", "child", "parent"]
    adjacency_export = ferry.export_table(
        segments, sandbox.path("listed"), PIPE_DELIMITED_FORMAT, names=columns
    )
    cleaned_df = adjacency_export.read().withColumns(
        {key: clean_key(F.col(key)) for key in ("child", "parent")}
    )
    nested_sets_df = _build_versioned_hierarchy(cleaned_df).nested_sets(
        "left_no", "right_no"
    )
    nested_sets_export = ferry.export_rows(
        nested_sets_df, sandbox.path("converted"), PIPE_DELIMITED_FORMAT, name="nested"
    )
    target = sandbox.table("nested_segments")
    ferry.copy_table(nested_sets_export, target, mode="create")
    return target.read()
