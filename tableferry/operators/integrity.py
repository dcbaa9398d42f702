"""Key integrity checks for tables that were bulk-loaded with constraints disabled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate_to_rows, column, columns, union_all


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the column of the same name in ``parent``."""

    column: str
    parent: DataFrame


def check_business_key(
    fact_df: DataFrame, extension_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Check that a business key is unique in a fact table and matches its extension table.

    The checks are ``repeated_key`` and ``no_extension`` on fact rows, and ``no_fact`` on extension
    rows. Returns ``check_name``, ``row_count`` (violating rows) and ``key_count`` (distinct
    violating keys).
    """
    fact_keys_df = fact_df.select(*columns(key), F.lit(True).alias("_is_fact"))
    extension_keys_df = extension_df.select(
        *columns(key), F.lit(False).alias("_is_fact")
    )
    key_counts_df = (
        fact_keys_df.unionByName(extension_keys_df)
        .groupBy(columns(key))
        .agg(
            F.count_if("_is_fact").alias("_facts"),
            F.count_if(~F.col("_is_fact")).alias("_extensions"),
        )
    )
    fact_count = F.col("_facts")
    extension_count = F.col("_extensions")
    violations = {
        "repeated_key": F.when(fact_count > 1, fact_count),
        "no_extension": F.when(extension_count == 0, fact_count),
        "no_fact": F.when(fact_count == 0, extension_count),
    }
    return _summarize_violations(key_counts_df, violations)


def check_foreign_keys(
    fact_df: DataFrame, checks: Mapping[str, ForeignKey]
) -> DataFrame:
    """Count the orphaned fact rows for each named foreign key check.

    All checks share one scan of the fact table and one shuffle of its distinct key values. Returns
    ``check_name``, ``row_count`` and ``key_count`` (distinct values missing from the parent).
    """

    def build_key_struct(index: int, fk: ForeignKey, is_parent: bool) -> Column:
        value = column(fk.column).cast("string").alias("value")
        return F.struct(
            F.lit(index).alias("check"), value, F.lit(is_parent).alias("known")
        )

    indexed_fks = list(enumerate(checks.values()))
    fact_keys_df = fact_df.select(
        F.inline(F.array([build_key_struct(i, fk, False) for i, fk in indexed_fks]))
    )
    parent_key_dfs = [
        fk.parent.select(F.inline(F.array(build_key_struct(i, fk, True))))
        for i, fk in indexed_fks
    ]
    orphans_df = (
        union_all([fact_keys_df, *parent_key_dfs])
        .where(F.col("value").isNotNull())
        .groupBy("check", "value")
        .agg(F.count("*").alias("uses"), F.bool_or("known").alias("known"))
        .where(~F.col("known"))
    )
    violations = {
        name: F.when(F.col("check") == i, F.col("uses"))
        for i, name in enumerate(checks)
    }
    return _summarize_violations(orphans_df, violations)


def _summarize_violations(
    key_counts_df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Aggregate per-key counts of violating rows (null for valid keys) into one row per check."""
    aggregations = [
        {
            "check_name": F.lit(name),
            "row_count": F.coalesce(F.sum(violation_count), F.lit(0)),
            "key_count": F.count(violation_count),
        }
        for name, violation_count in violations.items()
    ]
    return aggregate_to_rows(key_counts_df, aggregations)


def count_row_occurrences(df: DataFrame, output_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return df.groupBy(columns(df.columns)).agg(F.count("*").alias(output_col))
