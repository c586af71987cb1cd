"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

A fingerprint's 64 bits are cut into three segments. When two fingerprints
differ in at most two bits, at least one segment agrees fully (pigeonhole) and
the next one differs in at most two bits. The perfect binary Golay code turns
that second segment into at most six codeword indices such that segments up to
two bits apart share one. An agreeing segment with a shared index is a join
key; candidate pairs are verified by their exact bit distance.

Keys that many different fingerprints share are not paired. Their members link
through the 65 words at most one bit away instead: two fingerprints share such
a word exactly if they differ in at most two bits, so a link from each word's
members to the smallest of them joins the same components without pairs.

Null and empty texts have fingerprint zero and link like any other. Equal
fingerprints are one node, so copies of a document never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.llm.components import connected_components
from valuora.llm.storage import written

HASH_SEED = 42
MAX_DISTANCE = 2
#: Generator polynomial of the [23, 12, 7] Golay code.
GOLAY_POLYNOMIAL = 0xAE3
#: (lowest bit, bits) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
PAIRED_MEMBERS = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash as an unsigned integer."""
    words = (text or "").encode().lower().split()  # of bytes: lowers A-Z and splits at ASCII space
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts, ends[-n:].tolist(), strict=True)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        ones += np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint (as a signed 64-bit integer) and text_hash, of the exact text, of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], "<u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view("<i8")), batch.column(2)],
                names=["doc_id", "fingerprint", "text_hash"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        hashed, "doc_id long, fingerprint long, text_hash long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's polynomial: equal within a coset."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def _error_patterns() -> np.ndarray:
    """Per syndrome, the bits that lead to the nearby codewords; unused places hold -1.

    A word at most two bits from a codeword has that one alone. A word three
    bits away also has the five codewords at distance four.
    """
    table = np.full((2048, 6), -1, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for error, syndrome in zip(errors, _syndrome(errors), strict=True):
            row = table[syndrome]
            if weight < 4 or row[0].item().bit_count() == 3:
                row[np.argmax(row < 0)] = error
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Up to six 12-bit codeword indices per 23-bit word; unused places hold -1."""
    errors = _error_patterns()[_syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def segment_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``values``, join key) for every key of every fingerprint."""
    parts = [(values >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64)
             for low, bits in SEGMENTS]
    rows, keys = [], []
    for k in range(3):
        near = codeword_indices(parts[(k + 1) % 3])
        key = (k << 34) | (parts[k][:, None] << 12) | near
        row, column = np.nonzero(near >= 0)
        rows.append(row)
        keys.append(key[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(nodes: DataFrame) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = segment_keys(values.view("<u8"))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])],
                                             names=["key", "fingerprint"])

    return nodes.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) that join exactly the fingerprints up to two bits apart, directly or by steps.

    ``nodes`` has one row per different fingerprint.
    """
    keyed = _keyed(nodes)
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = written(keyed.join(shared, "key"), "fuzzy-keys")
    few = members.where(F.col("members") <= PAIRED_MEMBERS).select("key", "fingerprint")
    pairs = (few.withColumnRenamed("fingerprint", "a")
             .join(few.withColumnRenamed("fingerprint", "b"), "key").where("a > b")
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE).select("a", "b"))
    ball = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    around = (members.where(F.col("members") > PAIRED_MEMBERS).select("fingerprint").distinct()
              .select("fingerprint", F.explode(ball).alias("flip"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word")))
    least = around.groupBy("word").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n"))
    stars = (around.join(least.where("n > 1"), "word").where("fingerprint <> b")
             .select(F.col("fingerprint").alias("a"), "b"))
    return pairs.unionAll(stars).distinct()


def _with_components(hashed: DataFrame) -> DataFrame:
    """``hashed`` with root, the same for a whole component, and component_id, its smallest id."""
    nodes = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "nodes")
    roots = connected_components(fingerprint_links(nodes)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = written(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"),
                     "labels")
    return hashed.join(labels, "fingerprint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest id reachable over links.

    Rows without an id keep their fingerprint's component.
    """
    hashed = written(fingerprints(documents, shingle_words), "fingerprints")
    return _with_components(hashed).select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame) -> DataFrame:
    """One document of each group, unchanged: the one with the smallest id, missing ids last.

    A hash of the text decides between rows that share an id or have none, so
    different texts under one id stay apart. Rows alike in both count as one.
    """
    key = {"no_id": F.col("doc_id").isNull(), "id": F.coalesce("doc_id", F.lit(0))}
    first = (_with_components(written(fingerprints(documents), "fingerprints")).withColumns(key)
             .groupBy("root").agg(F.min(F.struct(*key, "text_hash")).alias("first")).select("first"))
    # The given columns travel in a struct, where no name of theirs can clash.
    rows = documents.select(F.struct(*(column.alias(name) for name, column in key.items()),
                                     F.xxhash64("text").alias("text_hash")).alias("first"),
                            F.struct("*").alias("row"))
    return rows.join(first, "first", "left_semi").dropDuplicates(["first"]).select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
