"""Finding benchmark items in documents by greedy string tiling.

Items and documents are compared as lower-cased words. An item and a document
that share a run of ``min_match`` words are a candidate pair. Tiling then marks
the longest matches that don't overlap, again and again, down to that length; a
running hash (Karp-Rabin) finds the matches of each length. An item whose words
are covered to at least ``min_coverage`` is in the document, also when its
parts come in another order. Items of up to ``WHOLE_WORDS`` words must be
covered fully, since a single common phrase can make up half of them.

The benchmark is broadcast in blocks of bounded size, so any number of items
can be searched for; every block sees every whole document. Items with fewer
words than ``min_match`` match as a whole; they are reported, but are too common
to leave a document out for. Null and empty texts and items match
nothing. Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.llm.storage import written

MIN_MATCH = 5
MIN_COVERAGE = 0.5
WHOLE_WORDS = 10
#: Characters of benchmark text in one broadcast block, as expected over a hash of the items.
BLOCK_CHARS = 8_000_000
_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def running_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * _BASE + words[k:k + count]
    return out


class RunHashes:
    """Hashes of the runs of any length in ``words``, each length in one pass."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.full(len(words) + 1, _BASE)
        powers[0] = 1
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1])])
        powers[1:] = _INVERSE
        self._back = np.cumprod(powers)

    def of(self, places: np.ndarray, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each of ``places``."""
        return (self._sums[places + length] - self._sums[places]) * self._back[places]


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (place in item, place in text, length), longest first.

    Word 0 never matches. A match holds shorter ones, so halving the range of
    lengths finds the longest that is left.
    """
    free_item, free_text, tiles = item > 0, text > 0, []
    of_item, of_text = RunHashes(item), RunHashes(text)

    def open_runs(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        at_item, at_text = (np.flatnonzero(_all_free(free, length)) for free in (free_item, free_text))
        in_item, in_text = of_item.of(at_item, length), of_text.of(at_text, length)
        shared = np.isin(in_text, in_item)
        return at_item, in_item, at_text[shared], in_text[shared]

    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            if len(open_runs(middle)[2]):
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        at_item, in_item, at_text, in_text = open_runs(low)
        places: dict[int, list[int]] = defaultdict(list)
        for i, h in zip(at_item.tolist(), in_item.tolist(), strict=True):
            places[h].append(i)
        for j, h in zip(at_text.tolist(), in_text.tolist(), strict=True):
            if free_text[j:j + low].all():
                for i in places[h]:
                    if free_item[i:i + low].all() and (item[i:i + low] == text[j:j + low]).all():
                        free_item[i:i + low] = free_text[j:j + low] = False
                        tiles.append((i, j, low))
                        break
        most = low - 1
    return tiles


def _all_free(free: np.ndarray, length: int) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(free)])
    return total[length:] - total[:-length] == length if len(free) >= length else free[:0]


class BenchmarkBlock:
    """Items by number of words, and the runs of words that lead to them."""

    def __init__(self, items: list[tuple[int | None, str | None]], min_match: int):
        self.min_match = min_match
        self.vocabulary: dict[str, int] = {}
        self.items: list[tuple[int | None, np.ndarray]] = []
        seeds: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                              for w in _WORD.findall((text or "").lower())], np.uint64)
            if len(words):
                length = min(min_match, len(words))
                for h in running_hashes(words, length).tolist():
                    seeds[length][h].add(len(self.items))
                self.items.append((item_id, words))
        self.seeds = {k: dict(v) for k, v in seeds.items()}
        self.hashes = {k: np.sort(np.array(list(v), np.uint64)) for k, v in seeds.items()}

    def matches(self, text: str | None, min_coverage: float) -> list[tuple]:
        """(item_id, covered words, words, tiles) of every item that ``text`` covers enough of."""
        found = _WORD.findall((text or "").lower())
        words = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.uint64, len(found))
        near: dict[int, np.ndarray] = {}
        for length, known in self.hashes.items():
            open_text = np.flatnonzero(_all_free(words > 0, length))
            hashes = running_hashes(words, length)[open_text] if len(open_text) else known[:0]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            for j, h in zip(open_text[hit].tolist(), hashes[hit].tolist(), strict=True):
                for item in self.seeds[length][h]:
                    near.setdefault(item, np.zeros(len(words), bool))[j:j + length] = True
        out = []
        for item, places in near.items():
            item_id, wanted = self.items[item]
            tiles = greedy_tiles(wanted, _shared_runs(words, places), min(self.min_match, len(wanted)))
            covered = sum(n for _, _, n in tiles)
            if covered >= (1 if len(wanted) <= WHOLE_WORDS else min_coverage) * len(wanted):
                out.append((item_id, covered, len(wanted), len(tiles)))
        return out


def _shared_runs(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The marked words, with a 0 between runs: tiles lie in these alone."""
    edge = places[1:] & ~places[:-1]
    runs = np.where(places, words, 0)
    keep = places.copy()
    keep[:-1] |= edge
    return runs[keep]


MATCHES = "array<struct<item_id long, covered_words int, item_words int, tiles int>>"


def benchmark_matches(benchmark: DataFrame, min_match: int = MIN_MATCH,
                      min_coverage: float = MIN_COVERAGE) -> Iterator[tuple[Column, bool]]:
    """For each block of the benchmark, a column that lists the items found in ``text``.

    The flag says whether more blocks follow. Then the column's result must be
    written before the next block is taken, which removes this one from memory.
    """
    items = benchmark.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        rows = [tuple(r) for r in items.where(block == k).collect()]
        shared = benchmark.sparkSession.sparkContext.broadcast(BenchmarkBlock(rows, min_match))
        more = k < blocks - 1
        yield _matches_column(shared, min_coverage), more
        if more:
            shared.destroy()


def _matches_column(shared, min_coverage: float) -> Column:
    @F.udf(MATCHES, useArrow=True)
    def matches(text):
        return shared.value.matches(text, min_coverage)
    return matches("text")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it, with the item's coverage."""
    found = None
    for matches, more in benchmark_matches(benchmark):
        part = (documents.select("doc_id", "text").select("doc_id", F.explode(matches).alias("m"))
                .select("doc_id", "m.*"))
        part = written(part, "benchmark-matches") if more else part
        found = part if found is None else found.unionAll(part)
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item of ``MIN_MATCH`` or more words is found, unchanged."""
    for matches, more in benchmark_matches(benchmark):
        documents = documents.where(~F.exists(matches, lambda m: m["item_words"] >= MIN_MATCH))
        documents = written(documents, "clean-documents") if more else documents
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items lie in which documents."""
    return contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                  spark.read.parquet(f"{data_dir}/benchmark.parquet"))
