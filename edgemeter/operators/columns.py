"""Helpers for adding expensive columns without recomputing them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from recomputing it.

    Predicate pushdown inlines projected expressions into filters, which would split or search each
    line repeatedly. Spark does not push a filter on a generator's output below the generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def split_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Split `line` on tabs and add the raw fields as columns, along with `field_count`.

    Missing fields are null and empty fields stay empty. Fields beyond `field_names` are only counted.
    """
    split_df = with_column_once(lines, "_fields", F.split("line", "\t"))
    fields = (
        F.get("_fields", index).alias(name) for index, name in enumerate(field_names)
    )
    return split_df.select(
        *lines.columns, F.size("_fields").alias("field_count"), *fields
    )
