"""Incremental refresh of the listing snapshot from newly landed export lines.

A file stream of export lines feeds ``foreachBatch``. Each batch:

1. merges its typed lines into the current snapshot. The snapshot keeps,
   per listing id, the minimum of an ordering struct (fewest NULLs, newest
   export, smallest path and line), a commutative and associative
   reduction, so merging batch by batch gives the same snapshot as one pass
   over all lines, in any batch order and split;
2. commits the merged snapshot as a new version. Listings lie in buckets by
   their id, and only the buckets that the batch touches are read and rewritten;
3. rescores the whole snapshot (scores depend on the whole population,
   never on one batch) and publishes the deals as a version of its own.

Progress is tracked by the stream's checkpoint; a batch replayed after a
failure finds its committed version, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valuora.operators import listings as ops
from valuora.streaming.versions import BucketedTable, VersionedTable


def accepted_lines(exports: DataFrame) -> DataFrame:
    """The typed export lines that the snapshot takes in."""
    return ops.typed_lines(exports).filter(F.col("reason").isNull()).select(*ops.SNAPSHOT_COLUMNS)


def merge_snapshot(previous: DataFrame | None, exports_batch: DataFrame) -> DataFrame:
    """The snapshot of ``previous`` snapshot rows plus a batch of export lines."""
    lines = accepted_lines(exports_batch)
    rows = lines if previous is None else previous.select(*ops.SNAPSHOT_COLUMNS).unionByName(lines)
    return ops.deduplicate_snapshot_rows(rows)


class SnapshotRefresher:
    """The per-batch work of the refresh stream (callable by ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, state_dir: str,
                 rescore: Callable[[DataFrame], DataFrame] | None = None):
        self.snapshots = BucketedTable(spark, f"{state_dir}/snapshot", ops.listing_key())
        self.deals = VersionedTable(spark, f"{state_dir}/deals")
        self.rescore = rescore

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        snapshot = self.snapshots.merge(accepted_lines(batch), batch_id, ops.deduplicate_snapshot_rows)
        if self.rescore is not None and snapshot is not None:
            self.deals.write(self.rescore(snapshot), batch_id)

    def current_snapshot(self) -> DataFrame | None:
        v = self.snapshots.latest()
        return None if v is None else self.snapshots.read(v)

    def current_deals(self) -> DataFrame | None:
        v = self.deals.latest()
        return None if v is None else self.deals.read(v)


def start_refresh(spark: SparkSession, landing_dir: str, schema, state_dir: str,
                  checkpoint_location: str,
                  rescore: Callable[[DataFrame], DataFrame] | None = None,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> tuple[StreamingQuery, SnapshotRefresher]:
    """Start the refresh stream over Parquet export files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    refresher = SnapshotRefresher(spark, state_dir, rescore)
    writer = (stream.writeStream.foreachBatch(refresher)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), refresher
