"""Skew-tolerant sorting, row numbering and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from playtide.sources.storage import materialize

Order = Sequence[Column | str]

# Minimum number of rows that justifies the overhead of a separate task.
MIN_TASK_ROWS = 16_384
# Maximum number of rows that one task should sort in memory.
MAX_TASK_ROWS = 1_000_000


def compute_num_partitions(
    spark: SparkSession, n_rows: int | None, rows_per_task: int = MIN_TASK_ROWS
) -> int:
    """Return the partition count for shuffling ``n_rows``, capped at the session's parallelism.

    If ``n_rows`` is None, the input is assumed to be large and the cap is returned. The cap is
    exceeded only when a task would otherwise get more than ``MAX_TASK_ROWS``. Adaptive query
    execution sizes partitions by bytes instead, and a hot key's rows compress so well that it
    would coalesce them back into one task.
    """
    max_partitions = max(
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    if n_rows is None:
        return max_partitions
    return max(
        min(1 + n_rows // rows_per_task, max_partitions), 1 + n_rows // MAX_TASK_ROWS
    )


def _sort_salt() -> Column:
    """Return a trailing sort key that lets range partitioning split duplicate rows.

    Unlike a random salt, the source partition ID stays the same when a failed task
    is retried.
    """
    return spark_partition_id()


def salted_sort(df: DataFrame, order: Order, n_tasks: int | None = None) -> DataFrame:
    """Sort like ``orderBy``, with a salt that spreads equal sort keys across tasks.

    Unless ``n_tasks`` is given, Spark may coalesce partitions whose compressed size is small.
    """
    df = df.withColumn("_origin", _sort_salt())
    if n_tasks:
        df = df.repartitionByRange(n_tasks, *order, "_origin")
    return df.orderBy(*order, "_origin").drop("_origin")


def add_row_number(
    df: DataFrame,
    order: Order,
    output_col: str,
    keys: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Add a 1-based row number in ``order`` without moving all rows to a single partition.

    With ``keys``, numbering restarts for each key. Spark chooses the number of range
    partitions unless ``n_tasks`` is given.

    The sorted rows are materialized first so that counts and rows stay consistent across retries.
    The offsets (one row per key and partition) are also materialized, and broadcast if small.
    """
    sorted_df = (
        df.withColumn("_origin", _sort_salt())
        .repartitionByRange(*([n_tasks] if n_tasks else []), *keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
        .drop("_origin")
    )
    partition_id = spark_partition_id()
    row_id = monotonically_increasing_id()
    indexed_df = materialize(
        sorted_df.withColumns({"_piece": partition_id, "_step": row_id})
    )
    n_preceding_rows = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("_piece")
    ) - col("size")
    offsets_df = (
        indexed_df.groupBy(*keys, "_piece")
        .agg(count("*").alias("size"), F.min("_step").alias("first_step"))
        .select(
            *keys, "_piece", (n_preceding_rows + 1 - col("first_step")).alias("_offset")
        )
    )
    return (
        indexed_df.join(materialize(offsets_df), [*keys, "_piece"])
        .withColumn(output_col, col("_step") + col("_offset"))
        .drop("_piece", "_step", "_offset")
    )


def top_k_rows(
    df: DataFrame, order: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows in ``order``, numbered from 1.

    The limit is applied first, so the unpartitioned window processes only ``k`` rows.
    """
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias(output_col), "*")
    )


def top_k_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return each group's first ``k`` rows in ``order``, numbered from 1.

    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` values for each key; nulls rank lowest.

    The remaining columns break ties. Partial aggregation reduces hot keys before the shuffle.
    """
    tiebreak_columns = [name for name in df.columns if name not in (*keys, *precedence)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*precedence, *tiebreak_columns)).alias("_greatest"))
        .select(*keys, "_greatest.*")
        .select(*df.columns)
    )
