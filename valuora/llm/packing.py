"""Best-fit packing of token sequences by a grouping genetic algorithm.

Documents are cut into pieces of at most ``capacity`` tokens and the pieces are
packed into as few sequences as possible. A candidate packing is a list of
whole bins. Crossover injects well-filled bins of one parent into the other,
removes the bins that now hold a piece twice and puts their other pieces back
by best fit. Pieces are dealt into blocks of a fixed expected size; several
islands evolve packings of each block independently, their elites migrate to
the next island, and the best packing of the block wins.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.llm.encoding import shared_encoder
from valuora.llm.storage import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class PackingSettings:
    """Parameters of the search; they don't depend on the size of the input."""

    capacity: int = 2048
    block_pieces: int = 4096
    islands: int = 2
    epochs: int = 2
    population: int = 6
    generations: int = 12
    elites: int = 2


def document_pieces(documents: DataFrame, tokenizer_path: str, end_id: int,
                    capacity: int) -> DataFrame:
    """The pieces of each document's ids with the end id.

    Only documents of more than ``capacity`` ids are cut, into full pieces
    after a first one that takes the rest. Null and empty texts are one piece
    with the end id alone. Repeated rows give repeated pieces.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(),
                                       encoder.encode(part.column(1).to_pylist()), strict=True):
                    ids += end
                    n = len(ids) // 4
                    bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                             for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names=[c.split()[0] for c in PIECES.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


Bins = list[list[int]]


def best_fit(sizes: list[int], items: list[int], bins: Bins, capacity: int) -> Bins:
    """Put ``items`` into the fullest bins that still take them, opening bins as needed."""
    free = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for i in items:
        at = bisect_left(free, (sizes[i], -1))
        if at == len(free):
            bins.append([i])
            insort(free, (capacity - sizes[i], len(bins) - 1))
        else:
            room, k = free.pop(at)
            bins[k].append(i)
            if room > sizes[i]:
                insort(free, (room - sizes[i], k))
    return bins


def crossover(sizes: list[int], taker: Bins, giver: Bins, capacity: int,
              rng: random.Random) -> Bins:
    """Whole well-filled bins of ``giver`` go into ``taker``; displaced pieces are best-fitted."""
    fill = lambda b: sum(sizes[i] for i in b)
    ranked = sorted(giver, key=fill, reverse=True)
    chosen = [b for b in ranked[:max(1, len(ranked) // 2)] if rng.random() < 0.6]
    held = {i for b in chosen for i in b}
    kept, displaced = [list(b) for b in chosen], []
    worst = min(map(fill, taker))
    for b in taker:
        if held.isdisjoint(b) and fill(b) > worst:
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in held]
    displaced.sort(key=lambda i: -sizes[i])
    return best_fit(sizes, displaced, kept, capacity)


def _cost(sizes: list[int], bins: Bins, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then the more unequal filling, which leaves room to merge."""
    return len(bins), -sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def evolve(sizes: list[int], immigrants: list[Bins], seed: int, s: PackingSettings) -> list[Bins]:
    """The island's elites after its generations, best first."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // s.capacity)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    people = [*immigrants, best_fit(sizes, order, [], s.capacity)]
    while len(people) < s.population:
        noise = [sizes[i] * rng.uniform(0.8, 1.25) for i in range(len(sizes))]
        people.append(best_fit(sizes, sorted(order, key=lambda i: -noise[i]), [], s.capacity))
    people = sorted(((_cost(sizes, b, s.capacity), b) for b in people), key=lambda x: x[0])
    for _ in range(s.generations):
        if people[0][0][0] <= least:
            break
        a, b = rng.sample(range(len(people)), 2)
        child = crossover(sizes, people[min(a, b)][1], people[max(a, b)][1], s.capacity, rng)
        people.append((_cost(sizes, child, s.capacity), child))
        people = sorted(people, key=lambda x: x[0])[:s.population]
    return [b for _, b in people[:s.elites]]


def _as_bins(numbers: np.ndarray) -> Bins:
    bins: Bins = [[] for _ in range(int(numbers.max(initial=-1)) + 1)]
    for i, k in enumerate(numbers.tolist()):
        bins[k].append(i)
    return bins


def pack_pieces(pieces: DataFrame, settings: PackingSettings | None = None) -> DataFrame:
    """Add sequence_id and offset to ``pieces``: every piece lies in one sequence, without gaps.

    ``pieces`` needs doc_id, piece, start, length (1 to capacity) and
    ids_crc32. An empty table gives an empty result. Ties and repeated rows are
    separate pieces. A block's size is bounded by its expected number of
    pieces, whatever the documents' ids look like.
    """
    s = settings or PackingSettings()
    pieces = written(pieces, "pieces")
    blocks = max(1, -(-pieces.count() // s.block_pieces))
    fields = ["length", "doc_id", "piece", "start", "ids_crc32"]
    block = F.pmod(F.xxhash64(F.lit("block"), *fields), F.lit(blocks)).cast("int")
    salted = pieces.withColumn("block", block)
    dealt = written(salted.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("items")), "blocks")

    def island_step(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                sizes = [int(x) for x in row.sizes]
                guests = [] if row.elites is None else [
                    _as_bins(np.frombuffer(e, "<i4")) for e in row.elites]
                elites = evolve(sizes, guests, hash((row.block, row.island, row.epoch)), s)
                packed = []
                for bins in elites:
                    numbers = np.zeros(len(sizes), "<i4")
                    for k, b in enumerate(bins):
                        numbers[b] = k
                    packed.append(numbers.tobytes())
                out.append((row.block, row.island, len(elites[0]), packed))
            yield pd.DataFrame(out, columns=["block", "island", "n_bins", "elites"])

    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    islands = (dealt.select("block", F.col("items.length").alias("sizes"),
                            F.explode(F.sequence(F.lit(0), F.lit(s.islands - 1))).alias("island"))
               .repartition(tasks, "block", "island"))
    elites = None
    for epoch in range(s.epochs):
        if elites is None:
            start = islands.withColumn("elites", F.lit(None).cast("array<binary>"))
        else:
            moved = elites.select("block", ((F.col("island") + 1) % s.islands).alias("island"),
                                  "elites")
            start = islands.join(moved.repartition(tasks, "block", "island"), ["block", "island"])
        elites = written(start.withColumn("epoch", F.lit(epoch)).mapInPandas(
            island_step, "block int, island int, n_bins int, elites array<binary>"), "elites")
    best = elites.groupBy("block").agg(
        F.min(F.struct("n_bins", "island", F.col("elites")[0].alias("bins"))).alias("best"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                out = pd.DataFrame(list(map(tuple, (i.values() if isinstance(i, dict) else i
                                                    for i in row.items))), columns=fields)
                out["sequence_id"] = np.frombuffer(row.bins, "<i4").astype("int64") + (
                    row.block << 32)
                out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
                yield out[[c.split()[0] for c in PACKED.split(", ")]]

    return (dealt.join(best, "block").select("block", "items", F.col("best.bins").alias("bins"))
            .mapInPandas(place, PACKED))


PACKED = PIECES + ", sequence_id long, offset long"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, one row per piece."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None,
                   end_id: int = 0, settings: PackingSettings | None = None) -> DataFrame:
    """Tokenize, cut and pack ``documents``; see :func:`document_pieces` and :func:`pack_pieces`."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    s = settings or PackingSettings()
    return pack_pieces(document_pieces(documents, path, end_id, s.capacity), s)
