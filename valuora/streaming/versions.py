"""Versioned tables for streaming state.

Each micro-batch adds the next state as a version named after its batch id.
A version counts only once Spark's commit marker (``_SUCCESS``) exists, so
readers never see a half-written state. Every attempt writes a folder of its
own (``v=0000000007-…``): one that was cut short is never read or removed, and
a batch replayed after its version was committed writes nothing. State and
stream checkpoint therefore belong together and start anew together.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="


class VersionedTable:
    """Committed versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _folders(self) -> dict[int, str]:
        """The folder of each committed version."""
        paths = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        store = paths(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = store.globStatus(paths(self.root, f"{_PREFIX}*/_SUCCESS")) or []
        names = sorted((s.getPath().getParent().getName() for s in found), reverse=True)
        return {int(n.removeprefix(_PREFIX).split("-")[0]): os.path.join(self.root, n) for n in names}

    def committed(self) -> list[int]:
        """Committed version numbers, ascending."""
        return sorted(self._folders())

    def latest_before(self, version: int) -> int | None:
        return max((v for v in self._folders() if v < version), default=None)

    def latest(self) -> int | None:
        return max(self._folders(), default=None)

    def path(self, version: int) -> str:
        """The folder of a committed version."""
        return self._folders()[version]

    def new_path(self, version: int) -> str:
        """A folder for a new attempt at writing ``version``."""
        return os.path.join(self.root, f"{_PREFIX}{version:010d}-{uuid.uuid4().hex}")

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Commit ``df`` as ``version``, unless that was committed before."""
        if version not in self._folders():
            df.write.parquet(self.new_path(version))
        return self.read(version)


class BucketedTable:
    """A keyed table in which a new version rewrites only the buckets it changes.

    Rows are dealt to buckets by a hash of their key. Each version is a list that
    names the current folder of every bucket, so untouched buckets keep their
    files. Take more buckets for larger tables; the number is fixed for a root.
    """

    def __init__(self, spark: SparkSession, root: str, key: Column, buckets: int = 32):
        self.spark = spark
        self.root = root
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        self.buckets = buckets
        self.lists = VersionedTable(spark, f"{root}/lists")

    def folders(self, version: int | None) -> dict[int, str]:
        """The folder that holds each bucket in ``version``."""
        if version is None:
            return {}
        rows = self.lists.read(version).collect()
        if any(r.buckets != self.buckets for r in rows):
            raise ValueError(f"{self.root} has {rows[0].buckets} buckets, not {self.buckets}")
        return {r.bucket: r.folder for r in rows}

    def read(self, version: int) -> DataFrame | None:
        """All rows of ``version``; None while there are none."""
        folders = self.folders(version)
        return self.spark.read.parquet(*folders.values()) if folders else None

    def latest(self) -> int | None:
        return self.lists.latest()

    def merge(self, changes: DataFrame, version: int,
              reduce: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Commit ``reduce`` of the rows before and ``changes``, bucket by changed bucket.

        ``reduce`` must treat keys apart and keep a row of each.
        """
        if version in self.lists.committed():
            return self.read(version)
        current = self.folders(self.lists.latest_before(version))
        changes = changes.persist()
        touched = [r[0] for r in changes.select(self.bucket).distinct().collect()]
        if touched:
            rows, old = changes, [current[b] for b in touched if b in current]
            if old:
                rows = self.spark.read.parquet(*old).unionByName(changes)
            folder = f"{self.root}/rows/{version:010d}-{uuid.uuid4().hex}"
            (reduce(rows).withColumn("bucket", self.bucket).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(folder))
            current |= {b: f"{folder}/bucket={b}" for b in touched}
        changes.unpersist()
        self.lists.write(self.spark.createDataFrame(
            [(b, f, self.buckets) for b, f in sorted(current.items())],
            "bucket int, folder string, buckets int").coalesce(1), version)
        return self.read(version)
