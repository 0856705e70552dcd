"""Exact positions in a total order, without funnelling a group into one task.

A window ``row_number() OVER (PARTITION BY city ORDER BY ...)`` sorts a
whole city in one task; when one city holds a third of the rows, that task
holds a third of the data. Here the rows are instead range-partitioned on
the full sort key, so a hot city is split across many balanced partitions,
and positions come from a per-partition count table whose size is bounded
by the partition count plus the group count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.session import ensure_checkpoint_dir


def _sort_key(c) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def number_rows(df: DataFrame, order, group: str | None = None, out: str = "position",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``out`` position in ``order`` (restarting per ``group`` if given).

    ``order`` lists sort columns (names sort ascending, NULLs last) or
    column expressions. All remaining columns are appended as tie-breakers,
    so rows tied on the key are numbered in a fixed order and only truly
    identical rows are interchangeable.

    Plan: one range shuffle on the full key and a sort within partitions;
    a monotonically increasing id is then increasing in the global order.
    The rows with their ids are checkpointed once; a small table of per
    (partition, group) counts and first ids then gives each block its
    starting position.
    """
    spark = df.sparkSession
    keys = ([F.col(group).asc_nulls_last()] if group else []) + [_sort_key(c) for c in order]
    named = {c for c in order if isinstance(c, str)} | ({group} if group else set())
    ties = [F.col(c).asc_nulls_last() for c in df.columns if c not in named
            and _orderable(df, c)]
    # Range bounds come from a sample, so two evaluations of the range
    # shuffle may cut the data differently; the ids are written once to the
    # shared folder so that the block table and the rows agree.
    ensure_checkpoint_dir(spark)
    ranged = (range_partition(df, num_partitions, keys + ties)
              .sortWithinPartitions(*keys, *ties)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    block_keys = ["_pid"] + ([group] if group else [])
    blocks = ranged.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    # Blocks are few (at most partitions + groups - 1, since each range
    # partition covers a contiguous run of groups), so this window is tiny
    # and the table is safe to broadcast.
    prior = Window.partitionBy(*([group] if group else [])).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("_pid").alias("_bpid"),
        *([F.col(group).alias("_bgroup")] if group else []),
        "_first",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_start"))
    cond = F.col("_pid") == F.col("_bpid")
    if group:
        cond = cond & F.col(group).eqNullSafe(F.col("_bgroup"))
    joined = ranged.join(F.broadcast(blocks), cond)
    pos = (F.col("_start") + (F.col("_id") - F.col("_first")) + F.lit(1)).cast("long")
    return joined.select(*df.columns, pos.alias(out))


def range_partition(df: DataFrame, num_partitions: int | None, keys) -> DataFrame:
    """Range-partition on ``keys``; without a count, adaptive execution sizes the ranges.

    Coalescing merges adjacent ranges, so partition order still follows
    the key order.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *keys)
    return df.repartitionByRange(*keys)


def _orderable(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType
    return not isinstance(dtype, (T.MapType,))
