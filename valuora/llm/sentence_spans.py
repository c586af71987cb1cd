"""Removal of repeated passages by sliding spans of sentences.

From every sentence on, and back from every sentence, the shortest run of
sentences with at least ``MIN_WORDS`` words is hashed: mostly two to four
sentences, or one that is that long by itself. Both kinds together cover every
sentence of a repeated passage that has so many words. Runs meet over the whole
corpus, and sentences covered by any occurrence but the first (by document id,
then position) are removed.

Null and empty texts stay empty, as does what has fewer words. Sentences end at
a full stop, question or exclamation mark before white space, and at line ends.
Repeated rows are occurrences of their own, told apart by a hash of the
text; rows alike in both lose the same sentences. White space is kept with the
sentence before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.llm.hot_keys import join_by_key
from valuora.llm.storage import written
from valuora.llm.texts import ROWS_AT_ONCE, join_rows, packed_texts, text_check, text_rows

MIN_WORDS = 20
_END = re.compile(rb"[.!?]+[\"')\]]*\s+|\n\s*")


def sentence_bounds(text: bytes) -> list[int]:
    """Where each sentence of a UTF-8 text starts, and the end of the text."""
    ends = [m.end() for m in _END.finditer(text)]
    return [0, *(e for e in ends if e < len(text)), len(text)] if text else [0]


def span_hashes(text: bytes, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(first sentence, number of sentences, hash) of every span."""
    bounds = sentence_bounds(text)
    words = [text[a:b].split() for a, b in zip(bounds, bounds[1:], strict=False)]
    hashes = np.array([xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words], np.uint64).tobytes()
    total = np.cumsum([0, *map(len, words)])
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    runs = {(i, j) for i, j in enumerate(ends.tolist()) if j <= len(words)}
    runs.update((i, j) for j, i in enumerate(starts.tolist(), 1) if i >= 0)
    return [(i, j - i, xxhash.xxh3_64_intdigest(hashes[8 * i:8 * j])) for i, j in sorted(runs)]


def corpus_spans(documents: DataFrame) -> DataFrame:
    """All spans: doc_id, text_check, start, sentences, span (hash)."""
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_rows(batches):
            flat = [(doc_id, check, *span) for doc_id, text in rows for check in (text_check(text),)
                    for span in span_hashes(text)]
            columns = list(zip(*flat, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:2]),
                 *(pa.array(c, pa.int32()) for c in columns[2:4]),
                 pa.array(np.array(columns[4], np.uint64).view(np.int64))],
                names=["doc_id", "text_check", "start", "sentences", "span"])

    return documents.select("doc_id", "text").mapInArrow(
        spans, "doc_id long, text_check long, start int, sentences int, span long")


def remove_repeated_sentences(documents: DataFrame) -> DataFrame:
    """doc_id, n_sentences, n_removed and the remaining text of every document."""
    spans = written(corpus_spans(documents), "sentence-spans")
    place = F.struct("doc_id", "text_check", "start")
    repeated = written(spans.groupBy("span").agg(F.count("*").alias("met"), F.min(place).alias("first"))
                       .where("met > 1"), "repeated-spans")
    later = (join_by_key(spans, repeated, ["span"], "met").where(~place.eqNullSafe(F.col("first")))
             .groupBy("doc_id", "text_check")
             .agg(F.collect_set(F.struct("start", "sentences")).alias("repeats")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                out = []
                for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                    text = unpress.decompress(row["packed"])
                    bounds = sentence_bounds(text)
                    gone = {k for r in row["repeats"] or []
                            for k in range(r["start"], r["start"] + r["sentences"])}
                    kept = b"".join(text[a:b] for k, (a, b) in
                                    enumerate(zip(bounds, bounds[1:], strict=False)) if k not in gone)
                    out.append((row["doc_id"], len(bounds) - 1, len(gone), kept.decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                        pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                    names=["doc_id", "n_sentences", "n_removed", "text"])

    return (join_rows(packed_texts(documents), later, "left").select("doc_id", "packed", "repeats")
            .mapInArrow(cut, "doc_id long, n_sentences long, n_removed long, text string"))


def documents_without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place already holds."""
    return remove_repeated_sentences(spark.read.parquet(f"{data_dir}/documents.parquet"))
