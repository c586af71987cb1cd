"""Benchmark search and document cuts on made-up texts."""

import random
import time

import numpy as np
import pytest

from valuora.llm import decontamination, repeated_text, simhash


def plain_tiles(item, text, least):
    """Every pair of places, longest common run first; earliest in the text, then in the item."""
    item, text, tiles = [int(w) for w in item], [int(w) for w in text], []
    for length in range(min(len(item), len(text)), least - 1, -1):
        for j in range(len(text) - length + 1):
            for i in range(len(item) - length + 1):
                if 0 not in text[j:j + length] and -1 not in item[i:i + length] and item[i:i + length] == text[j:j + length]:
                    tiles.append((i, j, length))
                    item[i:i + length], text[j:j + length] = [-1] * length, [0] * length
                    break
    return tiles


def test_tiling_equals_a_plain_one():
    rng = np.random.default_rng(0)
    for _ in range(400):
        item, text = (rng.integers(low, 4, rng.integers(1, 22)).astype(np.uint64) for low in (1, 0))
        least = int(rng.integers(1, 5))
        assert decontamination.greedy_tiles(item, text, least) == plain_tiles(item, text, least)


def test_long_items_in_another_order_are_tiled_fast():
    item = np.random.default_rng(1).integers(1, 50_000, 20_000).astype(np.uint64)
    started = time.monotonic()
    assert decontamination.greedy_tiles(item, np.roll(item, 10_000), 5) == [(10_000, 0, 10_000), (0, 10_000, 10_000)]
    assert time.monotonic() - started < 5


@pytest.fixture(scope="module")
def words():
    rng = random.Random(6)
    return lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))


def test_blocks_of_the_benchmark_give_what_one_gives(spark, monkeypatch, words):
    items = [(k, words(14)) for k in range(30)]
    texts = [(k, f"{words(20)} {text if k % 3 else words(9)} {words(5)}") for k, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    run = lambda: (sorted(map(tuple, decontamination.contaminated_documents(documents, benchmark).collect())),
                   sorted(r.doc_id for r in decontamination.without_contaminated(documents, benchmark).collect()))
    whole = run()
    assert whole[1] == [k for k, _ in items if k % 3 == 0]
    assert [(r[0], r[1]) for r in whole[0]] == [(k, k) for k, _ in items if k % 3]
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)
    assert run() == whole


def test_columns_with_any_name_stay_as_they_are(spark, words):
    shared = words(80)
    rows = [(1, shared, "mongo-7", "x", 5, "f"), (2, shared, "mongo-8", "y", 6, "g"), (3, words(30), None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _id string, _ string, id int, first string")
    key = lambda df: sorted(map(tuple, df.collect()), key=repr)
    kept = simhash.one_per_group(documents)
    assert kept.columns == documents.columns and key(kept) == sorted([rows[0], rows[2]], key=repr)
    cut = repeated_text.cut_documents(documents)
    assert cut.columns == documents.columns and key(cut) == [rows[2]]
