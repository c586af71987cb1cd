"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its word pairs with their counts. For
each of the fingerprint's positions, gamma-distributed variates that depend
only on the term and the position pick one (term, level) sample, such that two
documents agree at a position with a probability equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger.

Null and empty texts have no terms and share one fingerprint of their own.
Texts of one word have that word as their only term. Equal texts have equal
fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.llm.storage import written

SAMPLES = 128
TABLE_BITS = 11
CACHED_WORDS = 500_000
TERMS_AT_ONCE = 256


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of r and ln c (both from gamma(2, 1)), of uniform b, and of r (1 - b).

    Each has one column per sample. A term takes its row of the c table by other
    bits of its hash than its row of the rest, so few terms share both.
    """
    rng, shape = np.random.default_rng(20), (1 << TABLE_BITS, SAMPLES)
    r = rng.gamma(2, 1, shape).astype(np.float32)
    log_c = np.log(rng.gamma(2, 1, shape)).astype(np.float32)
    b = rng.random(shape, np.float32)
    return r, log_c, b, r * (1 - b)


def sample_terms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 16-bit sample per position for hashed ``terms`` with positive ``weights``."""
    r_table, c_table, b_table, single_table = _variates()
    mask = np.uint64((1 << TABLE_BITS) - 1)
    best = np.full(SAMPLES, np.inf, np.float32)
    out = np.zeros(SAMPLES, np.uint64)
    columns = np.arange(SAMPLES)

    def take(part: np.ndarray, cost: np.ndarray, level: np.ndarray | None) -> None:
        row = cost.argmin(axis=0)
        least = cost[row, columns]
        better = least < best
        best[better] = least[better]
        sample = part[row]
        if level is not None:
            sample = sample + level[row, columns].astype(np.int64).astype(np.uint64) * np.uint64(
                0x9E3779B97F4A7C15)
        out[better] = sample[better]

    single = weights == 1  # their level is always 0
    for part in _slices(terms[single]):
        take(part, c_table[part >> np.uint64(40) & mask] - single_table[part >> np.uint64(8) & mask],
             None)
    log_w = np.log(weights[~single]).astype(np.float32)[:, None]
    for part, w in zip(_slices(terms[~single]), _slices(log_w), strict=True):
        near = part >> np.uint64(8) & mask
        r, b = r_table[near], b_table[near]
        level = np.floor(w / r + b)
        take(part, c_table[part >> np.uint64(40) & mask] - r * (level - b + 1), level)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return (out >> np.uint64(48)).astype("<u2")


def _slices(values: np.ndarray) -> list[np.ndarray]:
    return [values[at:at + TERMS_AT_ONCE] for at in range(0, len(values), TERMS_AT_ONCE)]


class Fingerprinter:
    """Fingerprints texts; word hashes are kept in a bounded cache."""

    def __init__(self) -> None:
        self._words: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if not words:
            return np.full(SAMPLES, 0xFFFF, "<u2")
        known = self._words
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(words) > 1:
            hashes = hashes[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[1:]
            hashes ^= hashes >> np.uint64(31)
            hashes *= np.uint64(0x94D049BB133111EB)
        terms, counts = np.unique(hashes, return_counts=True)
        return sample_terms(terms, counts)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of positions where two fingerprints agree: their estimated similarity."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, "
           "edited_fingerprint binary, near_edited double, near_next double")
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
          "binary": pa.binary()}


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, _TYPES[t]) for c, (_, t) in zip(columns, fields, strict=True)],
        names=[name for name, _ in fields])


def _compared(doc_id: int, text: str, own: np.ndarray, following: str, after: np.ndarray,
              print_of: Fingerprinter) -> tuple:
    changed = edited(text, following)
    new = print_of(changed)
    return (doc_id, len(text), hashlib.sha256(changed.encode()).digest(), own.tobytes(),
            new.tobytes(), likeness(own, new), likeness(own, after))


def fingerprints_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, and its half that the next document by id overwrites.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited text and to the next
    document. The last document is followed by the first. Texts move once, in
    id order; only the first and last document of each partition are kept
    aside, to be compared across partitions.
    """
    spark = documents.sparkSession
    schema = _RESULT + ", shard int, first_text string, last_text string"

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, print_of, held = TaskContext.get().partitionId(), Fingerprinter(), None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    text = text or ""
                    own = print_of(text)
                    if held is None:
                        rows.append((None,) * 7 + (shard, text, None))
                    else:
                        rows.append((*_compared(*held, text, own, print_of), None, None, None))
                    held = doc_id, text, own
                yield _batch(schema, rows)
        if held is not None:
            yield _batch(schema, [(held[0],) + (None,) * 6 + (shard, None, held[1])])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        print_of = Fingerprinter()
        for batch in batches:
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield _batch(_RESULT, [_compared(doc_id, text, print_of(text), following,
                                                 print_of(following), print_of)])

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = written(documents.select("doc_id", "text").repartitionByRange(shards, "doc_id")
                   .sortWithinPartitions("doc_id").mapInArrow(in_order, schema), "fingerprints")
    ends = rows.where("shard is not null").groupBy("shard").agg(
        F.max("doc_id").alias("doc_id"), F.max("last_text").alias("text"),
        F.max("first_text").alias("first_text"))
    order = Window.orderBy("shard")  # one row per partition
    follows = F.coalesce(F.lead("first_text").over(order),
                         F.first("first_text").over(order.rowsBetween(
                             Window.unboundedPreceding, Window.unboundedFollowing)))
    edge = ends.select("doc_id", "text", follows.alias("following")).mapInArrow(across, _RESULT)
    both = rows.where("shard is null").select(edge.columns).unionAll(edge)
    # Written as bytes, which take half the room of the digits they are shown as.
    return both.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and their edited texts."""
    return fingerprints_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
