"""Spelling variants against a comparison of all pairs of words. All words are made up."""

import random
import re
from collections import Counter

import pytest

from valuora.llm import spelling_variants as ops

SCHEMA = "doc_id long, text string, word string, n string, number int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def brute_force(texts, dominance=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= dominance * words[word]:
            forms[word] = best
    result = {}
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result[word] = (word, form, root, n, len(near[word]), words[form] if form else None)
    return result


def found(spark, texts):
    rows = [(i, text, "clash", "clash", 1) for i, text in enumerate(texts)]
    table = ops.spelling_variants(spark.createDataFrame(rows, SCHEMA))
    assert table.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    collected = table.collect()
    result = {row.word: tuple(row) for row in collected}
    assert len(result) == len(collected)
    return result


def test_random_words_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    stems = ["aabbaab", "aaaaaaa", "éaabbaa", "bbaabbaa", "aabbaaba"]
    words = []
    for _ in range(160):
        word = list(rng.choice(stems))
        for _ in range(rng.randint(0, 2)):
            word[rng.randrange(len(word))] = rng.choice(["a", "b", "é", "ab", "aa", ""])
        words += ["".join(word)] * rng.choice([1, 2, 2, 3, 25, 300])
    words += ["walkingss"] * 2 + ["walkings"] * 25 + ["walking"] * 300  # a chain of forms
    rng.shuffle(words)
    texts = [" ".join(words[at:at + 40]) for at in range(0, len(words), 40)]
    texts += [None, "", "short", "AABBAAB, Aabbaab!", "ÉAABBAA ÉAABBAA", "z" * 30_000 + " " + "z" * 30_000]
    expected = brute_force(texts)
    assert any(form and root != form for _, form, root, *_ in expected.values())
    assert found(spark, texts) == expected


def test_tries_number_equal_prefixes_alike_in_every_range(spark):
    words = sorted({f"{a}{b}{c}" for a in ("shared", "shares", "other") for b in "xyz" for c in ("", "k", "kk")})
    for backwards in (False, True):
        rows = ops.trie_nodes(spark.createDataFrame([(w,) for w in words], "word string"), backwards).collect()
        numbers, prefixes = {}, {}
        for word, nodes in rows:
            spelled = word[::-1] if backwards else word
            assert len(nodes) == len(word) + 1
            for depth, number in enumerate(nodes):
                assert numbers.setdefault(spelled[:depth], number) == number
                assert prefixes.setdefault(number, spelled[:depth]) == spelled[:depth]


@pytest.mark.parametrize("texts", [[], [None, None], ["too few words"]])
def test_without_words_nothing_is_found(spark, texts):
    assert found(spark, texts) == {}
