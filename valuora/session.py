"""Spark session setup and stage materialization.

Every job in this package is a lazy DataFrame plan. Stages that many reports
read (the listing snapshot, the prepared table, the trained model's
predictions) are materialized once per session and data folder, so later
reports scan a written table instead of replaying the whole lineage.

Materialized stages are written as Parquet under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). A written table survives the
loss of any executor, unlike a local checkpoint. When no checkpoint folder is
configured the stage is persisted in memory and on disk instead; its lineage
is kept, so a lost block is recomputed.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SCRATCH_CHECKPOINT_KEY = "spark.valuora.scratchCheckpoint"
_LOCK = threading.Lock()
_STAGES: dict[tuple[str, str, str], DataFrame] = {}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "valuora",
    extra_conf: dict[str, str] | None = None,
    driver_memory: str = "16g",
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ANSI mode stays on (the Spark default); all parsing uses ``try_*``
    functions. Timestamps are zone-less wall-clock times, so the session runs
    in UTC. AQE is on so shuffle partition counts and join strategies adapt
    to the data at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the checkpoint folder, creating a scratch one only in local mode.

    A cluster must name a shared folder itself; a machine-local temporary
    folder would not be visible to other executors, so none is invented there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:  # setting it again would start another folder inside
        return current
    existing = checkpoint_dir(spark)
    if existing:
        spark.sparkContext.setCheckpointDir(existing)
        return existing
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="valuora-ckpt-")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set(SCRATCH_CHECKPOINT_KEY, "true")
        return spark.sparkContext.getCheckpointDir() or path
    return None


def lasting_dir(spark: SparkSession) -> str | None:
    """The shared folder for what later sessions read.

    Spark gives each session a folder of its own inside the configured one.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)


def has_scratch_checkpoint(spark: SparkSession) -> bool:
    """Whether the checkpoint folder is a per-session scratch folder made here."""
    return spark.conf.get(SCRATCH_CHECKPOINT_KEY, "false") == "true"


def scratch_path(spark: SparkSession, name: str) -> str | None:
    """A fresh, unique path under the checkpoint folder for a written stage."""
    base = checkpoint_dir(spark)
    if not base:
        return None
    return os.path.join(base, "valuora-stages", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later plans scan the written Parquet (with column
    pruning and filter pushdown) instead of recomputing the stage. Without a
    checkpoint folder the frame is persisted instead.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if path is None:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def input_signature(spark: SparkSession, data_dir: str) -> str:
    """A hash that changes when a table's files in ``data_dir`` are added, replaced or removed."""
    paths = spark._jvm.org.apache.hadoop.fs.Path
    store = paths(data_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f"{s.getPath()}|{s.getLen()}|{s.getModificationTime()}"
             for depth in ("*", "*/*") for s in store.globStatus(paths(f"{data_dir}/{depth}")) or []]
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def _session_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId + ":" + str(id(spark))


def stage(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """Materialize the stage ``name`` for ``data_dir`` once per session and state of its files.

    ``build`` is a zero-argument callable returning the lazy stage plan.
    """
    key = (_session_key(spark), data_dir + input_signature(spark, data_dir), name)
    with _LOCK:
        cached = _STAGES.get(key)
    if cached is not None:
        return cached
    result = materialize(build(), name)
    with _LOCK:
        _STAGES.setdefault(key, result)
        return _STAGES[key]


def forget_stages() -> None:
    """Drop the stage registry (used when a session is stopped)."""
    with _LOCK:
        _STAGES.clear()
