"""Exact row ranks without a single-partition window.

``row_number()`` over a window with no partition key moves every row into one
task. Here rows are range-partitioned on the ordering key, sorted within
each partition, numbered locally, and shifted by the row counts of earlier
partitions, which form a small table (one row per partition and group, at most partitions + groups rows). The
result is the same global order regardless of how many partitions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.session import materialize


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
              group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order`` (within ``group_cols``).

    ``order`` must be a total order (end it with a unique key) for the ranks
    to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The partition boundaries come from sampling, so the numbered rows are
    # written once and both uses below read the same rows.
    numbered = materialize(numbered, "ranked-rows")
    part_keys = ["_pid", *group_cols]
    counts = numbered.groupBy(*part_keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return (
        numbered.join(offsets.select(*part_keys, "_offset", "_first"), part_keys, "inner")
        .withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                    .cast("long"))
        .drop("_pid", "_mid", "_offset", "_first")
    )
