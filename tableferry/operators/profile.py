"""Profile a table's text columns before choosing a target or record format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tableferry.frames import aggregate_to_rows, column
from tableferry.functions.schemas import declared_length, type_class


def count_terminator_collisions(
    df: DataFrame, text_col: str, terminators: Sequence[str]
) -> DataFrame:
    """Count the rows where ``text_col`` contains each candidate terminator, in a single scan.

    Returns ``terminator``, ``hit_rows`` and ``is_safe``.
    """
    aggregations = [
        {
            "terminator": F.lit(terminator),
            "hit_rows": F.count_if(column(text_col).contains(terminator)),
        }
        for terminator in terminators
    ]
    return aggregate_to_rows(df, aggregations).withColumn(
        "is_safe", F.col("hit_rows") == 0
    )


def profile_texts(df: DataFrame) -> DataFrame:
    """Profile every text column in a single scan, counting values a copy could reject or alter.

    A target that enforces ``declared_length`` rejects the ``too_long_rows``. Unquoted formats
    convert the ``empty_rows`` to nulls, and fixed-width formats also trim the ``padded_rows``.
    """

    def build_metrics(field: StructField) -> dict[str, Column]:
        text = column(field.name)
        length_limit = F.lit(declared_length(field)).cast("int")
        return {
            "column_name": F.lit(field.name),
            "declared_length": length_limit,
            "longest": F.max(F.length(text)),
            "too_long_rows": F.count_if(F.length(text) > length_limit),
            "null_rows": F.count_if(text.isNull()),
            "empty_rows": F.count_if(text == ""),
            "padded_rows": F.count_if(text.endswith(" ")),
        }

    text_fields = [field for field in df.schema if type_class(field) == "text"]
    return aggregate_to_rows(df, map(build_metrics, text_fields))
