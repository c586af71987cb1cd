"""Token-id files with one compressed frame per document.

Documents are encoded in ascending id order into shard files. A zstandard
dictionary, trained once on a bounded sample of serialized id arrays, lets even
short documents compress well on their own, so any document can be read with
one small range read. The index table holds each document's file, offset,
length and token count, and the hash of the dictionary that reads it.

File format: 6 bytes ``TOKZ1`` and a line feed, the dictionary's SHA-256 (32
bytes), then the frames. A frame is the zstandard-compressed array of the
document's ids, the end id included, as little-endian unsigned integers of 2
bytes if the vocabulary fits in them and of 4 bytes otherwise.

Null and empty texts hold the end id alone. Repeated rows are kept, each with
its own frame. Rows without an id come first. An empty table gives an empty
index. Columns other than id and text are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.llm.encoding import shared_encoder
from valuora.llm.storage import coalesced_reads, open_folder, shared_folder

MAGIC = b"TOKZ1\n"
INDEX = ("doc_id long, shard int, file string, offset long, length long, start_in_shard long, "
         "n_tokens long, id_bytes int, dictionary_sha256 string")
ROWS_AT_ONCE = 256


def _width(tokenizer_path: str) -> int:
    from tokenizers import Tokenizer
    return 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size(True) <= 1 << 16 else 4


def _serialize(ids: bytes, end_id: int, width: int) -> bytes:
    return np.append(np.frombuffer(ids, "<u4"), end_id).astype(f"<u{width}").tobytes()


def train_dictionary(documents: DataFrame, tokenizer_path: str, end_id: int,
                     sample_documents: int = 512, sample_chars: int = 20_000,
                     dictionary_bytes: int = 65_536) -> bytes:
    """A shared dictionary from a bounded sample of the documents' id arrays.

    The sample is the ``sample_documents`` documents of at most
    ``sample_chars`` characters whose id hashes are smallest. Too few samples
    to train on give an empty dictionary, with which frames simply stand alone.
    """
    draw = F.xxhash64("doc_id")
    usable = documents.select("doc_id", "text", draw.alias("draw")).where(
        F.length("text").between(1, sample_chars))
    # Only hashes are sorted over all documents; texts follow for the few that are drawn.
    last = usable.select("draw").orderBy("draw").limit(sample_documents).agg(F.max("draw")).first()[0]
    sample = usable.where(F.col("draw") <= (last or 0)).orderBy("draw", "doc_id", "text").limit(sample_documents)
    texts = [row.text for row in sample.collect()]
    width = _width(tokenizer_path)
    arrays = [_serialize(ids, end_id, width) for ids in shared_encoder(tokenizer_path).encode(texts)]
    try:
        return zstandard.train_dictionary(dictionary_bytes, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str,
                      end_id: int) -> DataFrame:
    """Write every document's ids under ``folder`` and return the index table."""
    spark = documents.sparkSession
    data = train_dictionary(documents, tokenizer_path, end_id)
    digest, width = hashlib.sha256(data).digest(), _width(tokenizer_path)
    files, root = open_folder(folder)
    files.create_dir(f"{root}/shards", recursive=True)
    with files.open_output_stream(f"{root}/dictionary.zdict") as out:
        out.write(data)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard = task.partitionId()
        name = f"{folder}/shards/{shard:06d}-{task.taskAttemptId()}.ids"
        encoder = shared_encoder(tokenizer_path)
        press = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(data),
                                         write_content_size=True)
        task_files, path = open_folder(name)
        out, offset, start = None, len(MAGIC) + len(digest), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                doc_ids, rows = part.column(0).to_pylist(), []
                if out is None:
                    out = task_files.open_output_stream(path)
                    out.write(MAGIC + digest)
                for doc_id, ids in zip(doc_ids, encoder.encode(part.column(1).to_pylist()),
                                       strict=True):
                    frame = press.compress(_serialize(ids, end_id, width))
                    out.write(frame)
                    n = len(ids) // 4 + 1
                    rows.append((doc_id, shard, name, offset, len(frame), start, n, width,
                                 digest.hex()))
                    offset, start = offset + len(frame), start + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _INDEX_TYPES,
                                                    strict=True)], names=_INDEX_NAMES)
        if out is not None:
            out.close()

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (documents.select("doc_id", "text").repartitionByRange(shards, "doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(write_shard, INDEX)
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


_INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
_INDEX_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split()[1]]
                for c in INDEX.split(", ")]


def read_token_files(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """Read the documents that ``index`` names: doc_id, shard, start_in_shard, ids (uint32 bytes).

    ``index`` may be any subset of the folder's index table.
    """
    files, root = open_folder(folder)
    with files.open_input_stream(f"{root}/dictionary.zdict") as source:
        data = source.read()
    digest = hashlib.sha256(data).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE).to_pylist()
                if any(r["dictionary_sha256"] != digest for r in rows):
                    raise ValueError("the index belongs to another dictionary")
                wanted = ((r["file"], r["offset"], r["length"], r) for r in rows)
                ids = [np.frombuffer(unpress.decompress(frame), f"<u{r['id_bytes']}")
                       .astype("<u4").tobytes() for frame, r in coalesced_reads(wanted)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["doc_id"] for r in rows], pa.int64()),
                     pa.array([r["shard"] for r in rows], pa.int32()),
                     pa.array([r["start_in_shard"] for r in rows], pa.int64()),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "shard", "start_in_shard", "ids"])

    return index.select(*_INDEX_NAMES).mapInArrow(
        read, "doc_id long, shard int, start_in_shard long, ids binary")


def shard_starts(index: DataFrame) -> DataFrame:
    """Ids in all earlier shards, one row per shard."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
            .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report on what the files give back.

    One row per document: doc_id, start (ids of all documents before it),
    n_tokens with the end id, ids_crc32 over the ids as little-endian unsigned
    32-bit integers.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = shared_folder(spark, "token-files")
    index = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, folder,
                              end_id=1)
    return (read_token_files(spark, folder, index)
            .withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"),
                          "ids_crc32": F.crc32("ids")})
            .join(shard_starts(index), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
                    "n_tokens", "ids_crc32"))
