"""Exact ranking within groups of any size.

A window function sorts a whole group in one task. The operators here count their input and use a plain window
only when all of it fits in one task. Larger inputs are range-partitioned; each partition is ranked independently and
offset by the size of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

ROWS_FOR_ONE_TASK = 25_000

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def top(df: DataFrame, order_by: SortOrder, n: int, rank: str) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1 in the ``rank`` column."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    row_number: str,
    size: str,
) -> DataFrame:
    """Add each row's 1-based position in its group as ``row_number`` and the group's row count as ``size``."""
    df = materialize(df)
    if df.count() <= ROWS_FOR_ONE_TASK:
        group_window = Window.partitionBy(*group_cols)
        position = F.row_number().over(group_window.orderBy(*order_by)).cast("bigint")
        return df.withColumns(
            {row_number: position, size: F.count("*").over(group_window)}
        )
    running_counts = _with_preceding_weight(
        df.withColumn("_weight", F.lit(1)), group_cols, order_by
    )
    return running_counts.select(
        *df.columns,
        (F.col("_before") + 1).alias(row_number),
        F.col("_total").alias(size),
    )


def with_dense_ranks(df: DataFrame, ranks: dict[str, str]) -> DataFrame:
    """Add a descending dense rank column for each ``rank: measure`` entry in ``ranks``."""
    df = materialize(df)
    if df.count() <= ROWS_FOR_ONE_TASK:
        return df.withColumns(
            {
                rank: F.dense_rank().over(Window.orderBy(F.desc(measure)))
                for rank, measure in ranks.items()
            }
        )
    ranked = df
    for rank, measure in ranks.items():
        values = _with_preceding_weight(
            df.select(measure).distinct().withColumn("_weight", F.lit(1)),
            [],
            [F.desc(measure)],
        )
        ranked = lookup_join(
            ranked,
            values.select(measure, (F.col("_before") + 1).cast("int").alias(rank)),
            [measure],
        )
    return ranked


def with_percent_ranks(
    df: DataFrame, group_cols: Sequence[str], ranks: dict[str, str]
) -> DataFrame:
    """Add an ascending, per-group percent rank column for each ``rank: measure`` entry in ``ranks``."""
    df = materialize(df)
    if df.count() <= ROWS_FOR_ONE_TASK:
        group_window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {
                rank: F.percent_rank().over(group_window.orderBy(measure))
                for rank, measure in ranks.items()
            }
        )
    ranked = df
    for rank, measure in ranks.items():
        keys = [*group_cols, measure]
        values = _with_preceding_weight(
            df.groupBy(*keys).agg(F.count("*").alias("_weight")), group_cols, [measure]
        )
        ranked = lookup_join(
            ranked,
            values.select(
                *keys, F.expr("_before / greatest(_total - 1, 1)").alias(rank)
            ),
            keys,
        )
    return ranked


def _with_preceding_weight(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add the sum of ``_weight`` over the group's preceding rows as ``_before`` and over all its rows as ``_total``."""
    # Range boundaries are sampled. Materialize so that both uses below, and any retry, see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *group_cols,
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("_total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn(
        "_before", F.sum("_weight").over(running_window) - F.col("_weight")
    )
    return lookup_join(local_sums, offsets, [*group_cols, "_slice"]).withColumn(
        "_before", F.col("_before") + F.col("_offset")
    )
