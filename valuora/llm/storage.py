"""Shared-folder files that tasks write and read beside Spark's own tables.

Binary formats (archives, token files) are written by tasks through the file
system that the folder's URI names. Every attempt of a task writes a file of
its own name, and only the index table, which Spark commits, says which files
count. A retried or speculative task can thus never damage a result; it only
leaves a file that no index names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from valuora.session import checkpoint_dir, ensure_checkpoint_dir, materialize

READ_BYTES = 8 << 20
MAX_GAP = 64 << 10


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the session's shared checkpoint folder."""
    base = checkpoint_dir(spark) or ensure_checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, with its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return materialize(df, name)


def open_folder(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system and plain path of a folder or file URI."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return arrow_fs.LocalFileSystem(), uri
    return arrow_fs.FileSystem.from_uri(uri)


def coalesced_reads(rows: Iterable[tuple[str, int, int, object]],
                    most: int = READ_BYTES, gap: int = MAX_GAP) -> Iterator[tuple[bytes, object]]:
    """Yield (bytes, tag) for each (file, offset, length, tag), in the given order.

    Neighbouring ranges of one file become one read as long as the gap between
    them stays under ``gap`` bytes and the read under ``most`` bytes; a single
    longer record is read on its own. Sorted input gives the fewest reads.
    """
    group: list[tuple[str, int, int, object]] = []
    handle, opened = None, None

    def flush() -> Iterator[tuple[bytes, object]]:
        nonlocal handle, opened
        if not group:
            return
        path, first = group[0][0], group[0][1]
        if path != opened:
            if handle:
                handle.close()
            files, plain = open_folder(path)
            handle, opened = files.open_input_file(plain), path
        end = max(offset + length for _, offset, length, _ in group)
        block = memoryview(handle.read_at(end - first, first))
        for _, offset, length, tag in group:
            yield bytes(block[offset - first:offset - first + length]), tag

    for row in rows:
        if group:
            path, first = group[0][0], group[0][1]
            end = group[-1][1] + group[-1][2]
            if row[0] != path or not 0 <= row[1] - end <= gap or row[1] + row[2] - first > most:
                yield from flush()
                group = []
        group.append(row)
    yield from flush()
    if handle:
        handle.close()
