"""Result tables that later jobs and other sessions read by name.

A table lives under the shared checkpoint folder, in one version per state of the
input files and of this library. Running a job again over the same inputs finds its version there, so
the folder grows with new data, not with every run. The ``current`` table names
the versions in the order they were finished; a write that fails adds none.
Counts about the rows are taken while they are written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from valuora.session import input_signature, lasting_dir, path_exists


@lru_cache(maxsize=1)
def _library_state() -> str:
    """A hash of the library's own source files: results of other code are not taken over."""
    digest = hashlib.sha1()
    for path in sorted(Path(__file__).parent.parent.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()


def output_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the versions of the result ``name`` for ``data_dir`` live."""
    base = lasting_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/valuora-tables/{hashlib.sha1(data_dir.encode()).hexdigest()[:16]}/{name}"


def publish(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame],
            split_by: dict[str, Column] | None = None, counts: Sequence[Column] = ()) -> DataFrame:
    """The rows of ``build()``, written as the current version of the table ``name``.

    ``split_by`` names folders to split the files by; readers skip those that
    a filter on them excludes. ``counts`` are aggregates over the written rows.
    """
    folder = output_folder(spark, data_dir, name)
    rows = build()
    shape = f"{_library_state()}|{rows.schema.simpleString()}|{list(split_by or ())}|{list(map(str, counts))}"
    version = f"{folder}/{hashlib.sha1((input_signature(spark, data_dir) + shape).encode()).hexdigest()[:16]}"
    if not path_exists(spark, f"{version}/rows/_SUCCESS"):
        seen = Observation(name)
        written = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).withColumns(split_by or {})
        if split_by:
            written = written.hint("rebalance", *split_by)
        written.write.partitionBy(*(split_by or ())).mode("ignore").parquet(f"{version}/rows")
        found = seen.get
        spark.createDataFrame([tuple(found.values())], ", ".join(f"{c} long" for c in found)).coalesce(
            1).write.mode("ignore").parquet(f"{version}/counts")
        spark.range(1).select(F.current_timestamp().alias("finished_at"), F.lit(version).alias("version")).coalesce(
            1).write.mode("append").parquet(f"{folder}/current")
    return spark.read.parquet(f"{version}/rows").select(rows.columns)


def _current(spark: SparkSession, data_dir: str, name: str) -> str:
    versions = spark.read.parquet(f"{output_folder(spark, data_dir, name)}/current")
    return versions.orderBy(F.desc("finished_at"), "version").first()["version"]


def published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The current version of the result table ``name``, with the columns it is split by."""
    return spark.read.parquet(f"{_current(spark, data_dir, name)}/rows")


def published_counts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One row: how many rows the current version has, and what else was counted."""
    return spark.read.parquet(f"{_current(spark, data_dir, name)}/counts")
