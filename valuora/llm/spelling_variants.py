"""Spelling variants: words one edit apart, and the common word each stands for.

Two words are near if one inserted, deleted or replaced character turns one
into the other. They are found with a dictionary of trie nodes. One trie holds
the words, another the words spelled backwards, and their nodes are numbered.
A word with a character skipped is then a pair of numbers: the node before the
gap and the backward node after it. Words that share such a pair differ in that
character alone; a word that passes the same pair without a gap lacks it. So
equal pairs give exactly the near words, with no candidate to verify, and as
many words share a pair as there are different characters at most.

Nodes are numbered in sorted order, where a word shares nodes only with the
word before it. Tasks therefore number their own range of words, and one word
per range is enough to join the tries up.

Null texts hold no words, repeated rows count again, and a word of any length is
taken whole. Without words the result is empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuora.llm.storage import written

MIN_CHARS = 7
MIN_COUNT = 2
#: How many times more common a word's standard form must be.
DOMINANCE = 10
HELD_WORDS = 150_000
PAIRS_AT_ONCE = 50_000
#: Numbers per range of words; ranges take the bits above.
RANGE_BITS = 40


def word_counts(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n of all runs of Latin letters in ``text``, with A-Z lower-cased."""
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_chars},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                           pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes A-Z alone.
                counts.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    for at, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return at
    return min(len(a), len(b))


def _rejoined(nodes: list[int], own: list[int], earlier: list[int]) -> list[int]:
    """``nodes`` with those of ``own``, the range's first word, that ``earlier`` numbered before."""
    depth = 1
    while depth < min(len(earlier), len(nodes)) and nodes[depth] == own[depth]:
        depth += 1
    return earlier[:depth] + nodes[depth:]


def trie_nodes(words: DataFrame, backwards: bool = False) -> DataFrame:
    """``word`` and ``nodes``, the numbers of the trie nodes from the root to its end.

    Words must differ. The last number names the word, and these follow the
    words' order.
    """
    spark = words.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, path = TaskContext.get().partitionId(), "", [0]
        following = (shard << RANGE_BITS) + 1
        for batch in batches:
            column = batch.column(0).to_pylist()
            nodes = []
            for word in column:
                kept = _shared(before, word) + 1
                added = len(word) + 1 - kept
                path = path[:kept] + list(range(following, following + added))
                following += added
                nodes.append(path)
                before = word
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(column), pa.int32()), batch.column(0),
                 pa.array(nodes, pa.list_(pa.int64()))], names=["shard", "spelled", "nodes"])

    spelled = F.reverse("word") if backwards else F.col("word")
    numbered = written(words.select(spelled.alias("spelled")).repartitionByRange(shards, "spelled")
                       .sortWithinPartitions("spelled")
                       .mapInArrow(number, "shard int, spelled string, nodes array<long>"), "trie-nodes")
    ends = numbered.groupBy("shard").agg(F.min(F.struct("spelled", "nodes")).alias("first"),
                                         F.max(F.struct("spelled", "nodes")).alias("last"))
    # One row per range: its first word, and the numbers that earlier ranges gave its beginning.
    joints: dict[int, tuple[list[int], list[int]]] = {}
    before, path = "", [0]
    for row in sorted(ends.collect()):
        joints[row.shard] = row.first.nodes, path[:_shared(before, row.first.spelled) + 1]
        before, path = row.last.spelled, _rejoined(row.last.nodes, *joints[row.shard])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_rejoined(own, *joints[shard]) for shard, own in
                     zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(nodes, pa.list_(pa.int64()))],
                                             names=["spelled", "nodes"])

    joined = numbered.mapInArrow(join_up, "spelled string, nodes array<long>")
    return joined.select((F.reverse("spelled") if backwards else F.col("spelled")).alias("word"), "nodes")


def _pairs(words: DataFrame) -> DataFrame:
    """Node pairs of every word (number, word, n, nodes, backward_nodes).

    ``skips`` is null where the word passes the pair without a gap. Else it
    says whether the gap ends a run of equal characters: skipping any of a
    run gives the same word, so only the last one counts as a deletion.
    """
    schema = pa.schema([("before", pa.int64()), ("after", pa.int64()), ("number", pa.int64()),
                        ("n", pa.int64()), ("skips", pa.bool_())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: tuple[list, ...] = ([], [], [], [], [])

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(out, schema)], schema=schema)
            for values in out:
                values.clear()
            return batch

        for batch in batches:
            for number, word, n, nodes, behind in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                behind.reverse()
                out[0].extend(nodes[:-1])
                out[1].extend(behind[1:])
                out[4].extend(a != b for a, b in zip(word, word[1:]))
                out[4].append(True)
                out[0].extend(nodes)
                out[1].extend(behind)
                out[4].extend([None] * len(nodes))
                rows = 2 * len(nodes) - 1
                out[2].extend([number] * rows)
                out[3].extend([n] * rows)
                if len(out[0]) >= PAIRS_AT_ONCE:
                    yield flush()
        yield flush()

    return words.select("number", "word", "n", "nodes", "backward_nodes").mapInArrow(
        pairs, "before long, after long, number long, n long, skips boolean")


def near_words(words: DataFrame) -> DataFrame:
    """number, n_near and most, the near word with the largest n, first in order among equals.

    ``most`` holds n and the word's number, negated. Words without a near word have no row.
    """
    member = F.struct("n", (-F.col("number")).alias("minus"), "skips")
    shared = (_pairs(words).groupBy("before", "after").agg(F.collect_list(member).alias("members"))
              .where(F.size("members") > 1))

    def near(one):
        # Two gaps: one character replaced. One gap: one character more or less.
        others = F.filter("members", lambda other: (other["minus"] != one["minus"]) & F.when(
            one["skips"].isNotNull() & other["skips"].isNotNull(), True).otherwise(
            F.coalesce(one["skips"], other["skips"], F.lit(False))))
        return F.struct((-one["minus"]).alias("number"), F.size(others).alias("n_near"), F.array_max(
            F.transform(others, lambda other: F.struct(other["n"], other["minus"]))).alias("most"))

    return (shared.select(F.inline(F.transform("members", near))).where("n_near > 0")
            .groupBy("number").agg(F.sum("n_near").alias("n_near"), F.max("most").alias("most")))


def _roots(forms: DataFrame) -> DataFrame:
    """number and root, the last form reached from each word that has a form.

    Each round doubles the steps taken. A form is ``DOMINANCE`` times as
    common as its word, so chains are short and hold no cycle.
    """
    roots = written(forms.select("number", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further, "root", "left")
                        .select("number", F.coalesce("next", "root").alias("root"),
                                F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("number", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """Every frequent word of ``documents`` with its standard form.

    Columns: word; form, its most common near word if that is ``dominance``
    times as common, else null; root, the end of the chain of forms, the word
    itself if it has none; n; n_near, the number of near words; form_n.
    """
    counts = written(word_counts(documents, min_chars, min_count), "word-counts")
    words = written(
        counts.join(trie_nodes(counts), "word")
        .join(trie_nodes(counts, backwards=True).withColumnRenamed("nodes", "backward_nodes"), "word")
        .withColumn("number", F.element_at("nodes", -1)), "words")
    standard = F.when(F.col("most.n") >= dominance * F.col("n"), F.col("most"))
    found = written(words.select("number", "word", "n").join(near_words(words), "number", "left")
                    .withColumn("standard", standard)
                    .select("number", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            (-F.col("standard.minus")).alias("form"), F.col("standard.n").alias("form_n")),
                    "near-words")
    with_form = found.where("form is not null")
    names = words.select("number", "word")
    spelled = (with_form.join(_roots(with_form), "number")
               .join(names.toDF("form", "form_word"), "form").join(names.toDF("root", "root_word"), "root")
               .select("word", F.col("form_word").alias("form"), F.col("root_word").alias("root"),
                       "n", "n_near", "form_n"))
    alone = found.where("form is null").select(
        "word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near", "form_n")
    return spelled.unionAll(alone)
