"""Running sums and top-N rankings that avoid shuffling a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.storage.scratch import checkpoint_eagerly


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based row number in `place`.

    Spark applies the limit within each input partition before the shuffle, as long as `n` does
    not exceed `spark.sql.optimizer.windowGroupLimitThreshold` (default 1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_sum(
    df: DataFrame,
    value_col: Column | str,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a per-group `running_count`, plus the `running_sum` and `group_sum` of `value_col`.

    Rows are range-partitioned by (keys, order) into evenly sized blocks. Each block computes its
    own running totals, offset by the totals of the group's preceding blocks. Only those subtotals,
    one row per block, are shuffled to a single task. Null keys form a group like any other value.
    If `keys` is empty, all rows form one group.
    """
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    blocks = checkpoint_eagerly(
        df.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)

    def get_offset(name: str) -> Column:
        return (F.sum(name).over(group_window.orderBy("_block")) - F.col(name)).alias(
            name
        )

    offset = F.struct(
        get_offset("_count"),
        get_offset("_sum"),
        F.sum("_sum").over(group_window).alias("_all"),
    )
    block_offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_count"), F.sum(value_col).alias("_sum"))
        .select(*keys, "_block", offset.alias("_start"))
    )
    # Union the offsets in as leading rows. A join would hash-partition the blocks and cause skew.
    running_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(F.col("_start").isNull(), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.first("_start").over(running_window)
    return (
        blocks.withColumn(
            "_amount", F.col(value_col) if isinstance(value_col, str) else value_col
        )
        .unionByName(block_offsets, allowMissingColumns=True)
        .repartitionById(max(blocks.rdd.getNumPartitions(), 1), "_block")
        .withColumns(
            {
                "running_count": offset["_count"]
                + F.row_number().over(running_window)
                - 1,
                "running_sum": offset["_sum"] + F.sum("_amount").over(running_window),
                "group_sum": offset["_all"],
            }
        )
        .filter(F.col("_start").isNull())
        .drop("_block", "_amount", "_start")
    )


def with_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group. Like `row_number`, but scales to any group size."""
    numbered = with_running_sum(df, F.lit(1), keys, order)
    return numbered.select(*df.columns, F.col("running_count").alias(output_col))
