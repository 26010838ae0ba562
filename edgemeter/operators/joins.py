"""Skew-tolerant joins using broadcasting and key salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from edgemeter import settings
from edgemeter.storage.scratch import checkpoint_eagerly

_SALT = "_salt"
_SLOT_BYTES = 8
_MAX_EXPANSION_FACTOR = 1000
_UNKNOWN_BYTES = 2**63


def join_lookup(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per join key.

    A lookup within the broadcast limit is broadcast to avoid shuffling `df`. A larger one falls
    back to `join_salted`. Right and full outer joins are not supported.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, *keys, how=how)


def join_salted(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on a salted key to spread hot keys, at the cost of replicating `lookup` per salt.

    Salting also forces a new shuffle on both sides, which adaptive query execution (AQE) needs to
    split skewed partitions further. A lookup already aggregated by the join key would otherwise
    have no shuffle directly below the join.
    """
    num_salts = settings.join_salts(df.sparkSession)
    # Unlike a random salt, the partition ID is stable across task retries.
    salted = df.withColumn(_SALT, F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(_prevent_broadcast(replicated), [*keys, _SALT], how).drop(_SALT)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast limit; otherwise prevent broadcasting."""
    return F.broadcast(df) if fits_broadcast(df) else _prevent_broadcast(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of `df` is within the broadcast limit.

    Spark's estimate uses compressed file sizes and assumes that filters and aggregations remove no
    rows, so it reflects scan cost rather than in-memory size. If the estimate is within the limit,
    a job measures the size, unless the data would fit even after a 1000x expansion.
    """
    limit = settings.broadcast_limit(df.sparkSession)
    if (estimate := _estimated_bytes(df)) > limit:
        return False
    if estimate * _MAX_EXPANSION_FACTOR <= limit:
        return True
    row_bytes = _SLOT_BYTES + sum(
        _bytes_in_memory(df[index], field.dataType)
        for index, field in enumerate(df.schema)
    )
    return (df.coalesce(1).select(F.sum(row_bytes)).collect()[0][0] or 0) <= limit


def materialize_if_size_uncertain(lookup: DataFrame) -> DataFrame:
    """Checkpoint a lookup that `fits_broadcast` would measure, so the join does not recompute it.

    A lookup that is clearly small or too large is never measured and is returned unchanged.
    """
    limit = settings.broadcast_limit(lookup.sparkSession)
    estimate = _estimated_bytes(lookup)
    return (
        checkpoint_eagerly(lookup)
        if estimate <= limit < estimate * _MAX_EXPANSION_FACTOR
        else lookup
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark might auto-broadcast `df` based on its on-disk size."""
    if _estimated_bytes(df) > settings.broadcast_limit(df.sparkSession):
        return df
    return df.hint("merge")


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`.

    Streams and plans containing a join have no meaningful estimate and return `_UNKNOWN_BYTES`.
    """
    if df.isStreaming:
        return _UNKNOWN_BYTES
    plan = df._jdf.queryExecution().optimizedPlan()
    join_pattern = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.JOIN()
    )
    return (
        _UNKNOWN_BYTES
        if plan.containsPattern(join_pattern)
        else int(plan.stats().sizeInBytes())
    )


def _bytes_in_memory(column: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format: a fixed slot plus any variable-length data."""
    if isinstance(data_type, StructType):
        var_bytes = sum(
            _bytes_in_memory(column[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        sizes = F.transform(
            column, lambda element: _bytes_in_memory(element, data_type.elementType)
        )
        var_bytes = F.aggregate(
            sizes, F.lit(0).cast("long"), lambda total, size: total + size
        )
    elif isinstance(data_type, MapType):
        key_bytes = _bytes_in_memory(F.map_keys(column), ArrayType(data_type.keyType))
        var_bytes = key_bytes + _bytes_in_memory(
            F.map_values(column), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StringType | BinaryType):
        var_bytes = F.octet_length(column).cast("long")
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(var_bytes, F.lit(0)) + _SLOT_BYTES
