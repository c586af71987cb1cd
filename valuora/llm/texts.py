"""Joining per-document results to whole texts.

A row is named by its id and a 64-bit hash of its text, so that rows which
share an id, or have none, keep their own results. Texts travel compressed,
which halves what a join moves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 256


def text_check(text: bytes) -> int:
    """A 64-bit hash of the text, as a signed integer."""
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, bytes]]]:
    """(doc_id, text in UTF-8) of a few rows at a time; null counts as the empty text."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield [(doc_id, (text or "").encode()) for doc_id, text in
                   zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)]


def packed_texts(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """doc_id, text_check, the compressed text, and ``carried`` columns in a struct of that name."""
    # A struct needs a field, but none that could clash with a carried one.
    fields = F.struct(*carried) if carried else F.struct(F.lit(True).alias("none"))
    source = documents.select("doc_id", "text", fields.alias("carried"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(text_check, texts), pa.int64()),
                 pa.array(map(press.compress, texts), pa.binary()), batch.column(2)],
                names=["doc_id", "text_check", "packed", "carried"])

    return source.mapInArrow(pack, T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("text_check", T.LongType()),
        T.StructField("packed", T.BinaryType()), source.schema["carried"]]))


def join_rows(packed: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join results by doc_id and text_check; missing ids match each other."""
    named = rows.withColumnsRenamed({"doc_id": "_id", "text_check": "_check"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_check") == F.col("_check"))
    return packed.join(named, same, how).drop("_id", "_check")
