"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else goes, in all its places. Strings are judged on the texts as they came in
and never cross documents.

A row per byte would multiply the corpus, so strings are compared in blocks.
Each string has an anchor: its 64-byte part with the smallest hash. Neighbouring
strings with the same anchor form a block, and equal strings always have equal
anchors at the same place. Blocks are compared whole, by hash:

- an anchor met once cannot belong to a repeated string;
- an anchor whose blocks are all equal makes all of them repeated;
- only where blocks differ around one anchor are single strings compared. Such
  blocks meet by anchor, many anchors to a task, and their suffixes are sorted
  bucket by bucket with the ranks of a difference-cover sample; repeated
  strings are then neighbours. Anchors with very many different blocks are
  compared string by string over the whole cluster.

Null and empty texts stay as they are, as do texts shorter than ``LENGTH``.
Repeated rows repeat each other's strings. Rows are told apart by id and a
hash of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuora.llm.hot_keys import join_by_key
from valuora.llm.storage import written
from valuora.llm.suffix_order import repeated_strings
from valuora.llm.texts import ROWS_AT_ONCE, join_rows, packed_texts, text_check, text_rows

LENGTH = 200
ANCHOR = 64
#: Anchors with more different blocks than this (about 7 MB) are compared string by string.
BLOCKS_TOGETHER = 20_000
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 32-bit hash of the ``length`` bytes (a power of two) from each position."""
    hashes, step = data.astype(np.uint32) + np.uint32(1), 1
    while step < length:
        factor = np.uint32(pow(0x9E3779B1, step, 1 << 32))
        hashes = hashes[:-step] * factor + hashes[step:]
        step *= 2
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    rows = np.append(values, np.full(-len(values) % width, _TOP)).reshape(-1, width)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(down[:count], up[width - 1:width - 1 + count])


def text_blocks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(first string of each block and the end, anchor position of each block)."""
    grams = gram_hashes(np.frombuffer(text, np.uint8), ANCHOR).astype(np.uint64)
    ranked = grams << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    least = sliding_minimum(ranked, LENGTH - ANCHOR + 1)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return np.append(starts, len(least)), (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def corpus_blocks(documents: DataFrame) -> DataFrame:
    """All blocks: doc_id, text_check, first string, number of strings, anchor and block hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for rows in text_rows(batches):
            ids, checks, starts, counts, anchors, blocks = [], [], [], [], [], []
            for doc_id, text in rows:
                if len(text) < LENGTH:
                    continue
                bounds, places = text_blocks(text)
                first = bounds.tolist()
                ids += [doc_id] * len(places)
                checks += [text_check(text)] * len(places)
                starts += first[:-1]
                counts += np.diff(bounds).tolist()
                anchors += [digest(text[p:p + ANCHOR]) for p in places.tolist()]
                blocks += [digest(text[a:b + LENGTH - 1])
                           for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(checks, pa.int64()),
                 pa.array(starts, pa.int32()), pa.array(counts, pa.int32()),
                 _signed(anchors), _signed(blocks)],
                names=["doc_id", "text_check", "start", "strings", "anchor", "block"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, text_check long, start int, strings int, anchor long, block long")


_RUN = "doc_id long, text_check long, start int, strings int"


def _different_blocks(contested: DataFrame, packed: DataFrame) -> DataFrame:
    """One place of each different block around a contested anchor, with its bytes."""
    places = contested.groupBy("doc_id", "text_check").agg(F.collect_list(
        F.struct("anchor", "start", "strings", "met_once", "kinds")).alias("places"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                out = []
                for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                    text = unpress.decompress(row["packed"])
                    out += [{"doc_id": row["doc_id"], "text_check": row["text_check"], **p,
                             "bytes": text[p["start"]:p["start"] + p["strings"] + LENGTH - 1]}
                            for p in row["places"]]
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=_BLOCK_SCHEMA)

    joined = join_rows(packed, places, "inner").select("doc_id", "text_check", "packed", "places")
    return joined.mapInArrow(fetch, "doc_id long, text_check long, anchor long, start int, "
                                    "strings int, met_once boolean, kinds long, bytes binary")


_BLOCK_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text_check", pa.int64()),
                           ("anchor", pa.int64()), ("start", pa.int32()), ("strings", pa.int32()),
                           ("met_once", pa.bool_()), ("kinds", pa.int64()), ("bytes", pa.binary())])


def _repeated_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that two blocks share, found one bucket of whole anchors at a time."""
    def compare(rows: list[dict]) -> pa.RecordBatch:
        text = b"".join(r["bytes"] for r in rows)
        starts = np.cumsum([0, *(len(r["bytes"]) for r in rows[:-1])])
        places = np.concatenate([np.arange(s, s + r["strings"])
                                 for s, r in zip(starts.tolist(), rows, strict=True)])
        repeated, at, out = repeated_strings(text, places, LENGTH), 0, []
        for r in rows:
            flags = repeated[at:at + r["strings"]]
            at += r["strings"]
            if r["met_once"] and flags.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]])))
                out += [(r["doc_id"], r["text_check"], r["start"] + a, b - a)
                        for a, b in edges.reshape(-1, 2).tolist()]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(),
                                                      pa.int32()), strict=True)],
            names=["doc_id", "text_check", "start", "strings"])

    held: list[dict] = []
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                if len(held) >= 4096 and row["anchor"] != held[-1]["anchor"]:
                    yield compare(held)
                    held = []
                held.append(row)
    if held:
        yield compare(held)


def _string_hashes(rows: list[dict]) -> np.ndarray:
    """A 64-bit hash of every string of every block, in order."""
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(r["bytes"][k:k + LENGTH]) for r in rows for k in range(r["strings"])],
                    np.uint64)


def _each_string(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE).to_pylist()
            flat = [(r["doc_id"], r["text_check"], r["start"] + k, r["met_once"])
                    for r in rows for k in range(r["strings"])]
            columns = zip(*flat, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(),
                                                            pa.bool_()), strict=True)),
                 pa.array(_string_hashes(rows).view(np.int64))],
                names=["doc_id", "text_check", "start", "met_once", "string"])


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated strings: doc_id, text_check, first string and their number."""
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = written(corpus_blocks(documents), "blocks")
    anchors = (blocks.groupBy("anchor").agg(F.count("*").alias("met"), F.min("block").alias("low"),
                                            F.max("block").alias("high")).where("met > 1")
               .select("anchor", "met", (F.col("low") != F.col("high")).alias("contested")))
    met = written(join_by_key(blocks, written(anchors, "anchors"), ["anchor"], "met"), "met-blocks")
    contested = met.where("contested")
    kinds = written(contested.groupBy("anchor", "block").agg(
        F.count("*").alias("met"),
        F.min(F.struct("doc_id", "text_check", "start", "strings")).alias("first")), "block-kinds")
    sizes = written(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("met").alias("least"))
                    .where("least = 1 and kinds > 1"), "anchor-sizes")
    different = written(_different_blocks(
        join_by_key(kinds, sizes, ["anchor"], "kinds")
        .select("first.*", "anchor", (F.col("met") == 1).alias("met_once"), "kinds"),
        packed_texts(documents)), "different-blocks")
    together = (different.where(F.col("kinds") <= BLOCKS_TOGETHER).repartition(tasks, "anchor")
                .sortWithinPartitions("anchor").mapInArrow(_repeated_in_task, _RUN))
    single = different.where(F.col("kinds") > BLOCKS_TOGETHER).mapInArrow(
        _each_string, "doc_id long, text_check long, start int, met_once boolean, string long")
    again = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    spread = single.where("met_once").join(again, "string").select(
        "doc_id", "text_check", "start", F.lit(1).alias("strings"))
    columns = ["doc_id", "text_check", "start", "strings"]
    equal = join_by_key(contested.drop("met"), kinds.where("met > 1").select("anchor", "block", "met"),
                        ["anchor", "block"], "met")
    return (met.where("not contested").select(columns).unionAll(equal.select(columns))
            .unionAll(together).unionAll(spread))


def removed_spans(runs: list[dict]) -> list[tuple[int, int]]:
    """The byte ranges that runs of repeated strings cover, merged where they touch."""
    spans: list[list[int]] = []
    for start, end in sorted((r["start"], r["start"] + r["strings"] + LENGTH - 1) for r in runs):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(a, b) for a, b in spans]


def remove_repeated_text(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (bytes) and carried, per document.

    Cuts can fall inside a character; ``kept`` holds the bytes as they remain.
    The struct ``carried`` holds the further columns asked for.
    """
    runs = repeated_runs(documents).groupBy("doc_id", "text_check").agg(
        F.collect_set(F.struct("start", "strings")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, out = batch.slice(at, ROWS_AT_ONCE), []
                for packed, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist(),
                                         strict=True):
                    text = unpress.decompress(packed)
                    spans = removed_spans(found or [])
                    ends = [0, *(x for span in spans for x in span), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
                    out.append((len(text), len(text) - len(kept), len(spans),
                                hashlib.sha256(kept).hexdigest(), kept))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in
                                       zip(zip(*out, strict=True), types, strict=True)),
                     part.column(3)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept",
                           "carried"])

    joined = join_rows(packed_texts(documents, carried), runs, "left").select(
        "doc_id", "packed", "runs", "carried")
    counts = [T.StructField(c, T.LongType()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")]
    return joined.mapInArrow(cut, T.StructType([
        *counts, T.StructField("kept_sha256", T.StringType()), T.StructField("kept", T.BinaryType()),
        joined.schema["carried"]]))


def cut_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated strings cut from text, and n_chars counted anew.

    Characters that a cut splits go too. Documents that lose all but white
    space are left out; null and empty texts stay as they are.
    """
    cut = remove_repeated_text(documents, documents.columns)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, text).otherwise(F.col("carried.text"))}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(changed, F.length(text).cast("long")).otherwise(
            F.col("carried.n_chars"))
    return (cut.where(~changed | (F.trim(F.regexp_replace(text, r"\s", "")) != ""))
            .select(*(new.get(c, F.col("carried").getField(c)).alias(c) for c in documents.columns)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated strings are removed."""
    return remove_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
