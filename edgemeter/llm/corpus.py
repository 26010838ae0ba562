"""Shared document helpers for text access, document keys, joins and row selection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.operators.joins import broadcast_if_small
from edgemeter.storage.scratch import materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    return text(column).cast("binary")


def document_key() -> Column:
    """Build a sortable document key that tolerates null or duplicate IDs.

    Keys sort by `doc_id` with nulls last, and then by a hash of the text. Rows with equal keys are
    duplicates of the same document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    name: str,
    how: str = "inner",
    key: Column | None = None,
) -> DataFrame:
    """Join materialized `results` to the documents on `key`, as the struct column `name`.

    The documents are not shuffled if the results are small enough to broadcast.
    """
    lookup = broadcast_if_small(results).select(F.struct("*").alias(name))
    return docs.join(
        lookup, (document_key() if key is None else key) == F.col(name)["key"], how
    )


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per kept document, given each one's `key`, `rows` count and `kept` flag.

    If duplicates differ in other columns, the row whose JSON sorts first is kept, so the result
    is deterministic.
    """
    dropped_or_duplicated = materialize_as_parquet(
        decisions.filter(~F.col("kept") | (F.col("rows") > 1)).select("key", "kept")
    )
    decision_col = unique_column_name(docs, "verdict")
    unique_rows = join_document_results(
        docs, dropped_or_duplicated, decision_col, "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = join_document_results(docs, duplicate_keys, decision_col).select(
        F.struct("*").alias("row")
    )
    min_row = F.min_by("row", F.to_json("row")).alias("row")
    deduplicated = duplicate_rows.groupBy(F.col("row")[decision_col]).agg(min_row)
    return unique_rows.union(deduplicated.select("row.*").drop(decision_col))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
