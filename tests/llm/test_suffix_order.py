"""Blockwise suffix sorting against plain sorting, and joins by frequent keys."""

import random
from collections import Counter

import numpy as np
import pytest

from valuora.llm import hot_keys, suffix_order


def made_up_texts():
    rng = random.Random(5)
    passage = bytes(rng.choices(range(256), k=150))
    yield bytes(500)
    yield b"ab" * 300
    yield (bytes(rng.choices(b"abc\0", k=130)) * 6)[:700]
    yield b"".join(passage[rng.randrange(5):] + bytes(rng.choices(b"xy", k=k)) for k in range(6))
    yield bytes(rng.choices(b"ab", k=900))
    yield passage[:90]


@pytest.mark.parametrize("bucket", [3, 50, 1 << 14])
@pytest.mark.parametrize("length", [74, 120])
def test_suffixes_are_sorted_and_repeats_found(monkeypatch, bucket, length):
    monkeypatch.setattr(suffix_order, "BUCKET", bucket)
    for text in made_up_texts():
        places = np.arange(0, max(0, len(text) - length + 1))
        met = Counter(text[p:p + length] for p in places.tolist())
        assert suffix_order.repeated_strings(text, places, length).tolist() == [
            met[text[p:p + length]] > 1 for p in places.tolist()]
        if len(places):
            heads = np.ndarray(len(text) - suffix_order.COVER + 1, "S73", text, strides=(1,))
            found = suffix_order.sorted_suffixes(places, heads, suffix_order.sample_ranks(text))
            assert found.tolist() == sorted(places.tolist(), key=lambda p: text[p:])


def test_no_text():
    assert suffix_order.repeated_strings(b"", np.arange(0), 200).tolist() == []


@pytest.mark.parametrize("most", [2, 10, 10_000])
def test_frequent_keys_join_like_others(spark, monkeypatch, most):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", most)
    keys = [1] * 60 + [2] * 25 + [3, 3, 4, None, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "place long, key long")
    counted = spark.createDataFrame([(1, 60, "a"), (2, 25, "b"), (3, 2, "c")], "key long, met long, name string")
    names = {1: "a", 2: "b", 3: "c"}
    found = hot_keys.join_by_key(rows, counted, ["key"], "met").select("place", "name").collect()
    assert sorted(map(tuple, found)) == [(i, names[k]) for i, k in enumerate(keys) if k in names]
