"""The prefix trie of logged conversations, with what sharing its nodes saves.

Conversations that begin with the same turns share those turns' nodes. A digest
names every beginning of a conversation. It rolls over the turns, so that the
parts of a long conversation can be digested apart and joined.

Most beginnings occur once, and need no grouping. A count-min sketch of all
digests tells them: it can overstate a count but never understate it, so an
estimate of one proves that a beginning is alone. Those nodes are finished where
they are; only beginnings that may be shared are shuffled and grouped exactly.
The sketch has a fixed size. A larger corpus fills it and sends more beginnings
the exact way, with the same result.

Sums over subtrees need no walk down the trie. Each node is charged to its
smallest conversation, whose own turns lead through all the node's ancestors.

Turns are in order of ``turn``, null first, then of a hash of role and text; a null
role or text is empty. Repeated rows are turns of their own, and rows without a
conversation id belong to no conversation. Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuora.llm.storage import written

#: Both rolling digests are polynomials at a base, modulo a prime: (prime, base).
FIELDS = (((1 << 61) - 1, 0x1B873593CC9E2D51), ((1 << 61) - 1, 0x0F4A7C15BF58476D))
#: Each of the sketch's two rows has 2 to this power of counters.
SKETCH_BITS = 25
BITMAP_BITS = 1 << 15
#: Turns of one conversation that are summed in one task.
BLOCK_TURNS = 1_000
#: Conversation ids that are joined to one text before they are hashed.
BLOCK_IDS = 4_096
NODE = ["a", "b"]
_BEGINNING = [("conv", pa.int64()), ("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()),
              ("parent_a", pa.int64()), ("parent_b", pa.int64()), ("chars", pa.int64()), ("last", pa.bool_())]
_TYPES = {pa.int64(): "long", pa.bool_(): "boolean"}
_BEGINNINGS = ", ".join(f"{name} {_TYPES[kind]}" for name, kind in _BEGINNING)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_BEGINNING)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in
                                       zip(columns, _BEGINNING, strict=True)], schema=pa.schema(_BEGINNING))


def _digested(turns: DataFrame) -> DataFrame:
    """Beginnings per range of the sorted turns, as if each range were all there is.

    ``last`` is null in the last row of a range, which can't see what follows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["conv", "turn", "x", "y"]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit("second"), role).alias("y"),
        F.char_length(text).cast("long").alias("chars"))
    (p, base_a), (q, base_b) = FIELDS

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, conv, depth, a, b, held = TaskContext.get().partitionId(), None, 0, 0, 0, None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return _table(rows).append_column("shard", pa.array([shard] * len(rows), pa.int32()))

        for batch in batches:
            rows = []
            for this, x, y, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held:
                    rows.append((*held, this != conv))
                if this != conv:
                    conv, depth, a, b = this, 0, 0, 0
                before = a, b
                depth, a, b = depth + 1, (a * base_a + x) % p, (b * base_b + y) % q
                held = conv, depth, a, b, *before, chars
            yield table(rows)
        if held:
            yield table([(*held, None)])

    shards = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return written(hashed.repartitionByRange(shards, *order).sortWithinPartitions(*order)
                   .select("conv", "x", "y", "chars").mapInArrow(digest, _BEGINNINGS + ", shard int"),
                   "turn-digests")


def beginnings(turns: DataFrame) -> DataFrame:
    """A row per turn: conv, depth, its digest (a, b) and its parent's, chars and last.

    Only the first conversation of a range can have begun in an earlier one, so
    one row per range tells how to go on there.
    """
    digested = _digested(turns)
    place = F.struct("conv", "depth", "a", "b")
    ends = digested.groupBy("shard").agg(F.min("conv").alias("first"), F.max(place).alias("last")).collect()
    ends.sort()
    (p, base_a), (q, base_b) = FIELDS

    def joined(start: tuple[int, int, int], depth: int, a: int, b: int) -> tuple[int, int, int]:
        return (start[0] + depth, (start[1] * pow(base_a, depth, p) + a) % p,
                (start[2] * pow(base_b, depth, q) + b) % q)

    # Per range: its first conversation, what came before of it, and the conversation that follows.
    joints: dict[int, tuple[int, tuple[int, int, int], int | None]] = {}
    conv, state = None, (0, 0, 0)
    for row, following in zip(ends, [*ends[1:], None]):
        start = state if row.first == conv else (0, 0, 0)
        joints[row.shard] = row.first, start, following and following.first
        conv, state = row.last.conv, row.last[1:]
        if conv == row.first:
            state = joined(start, *state)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, shards = (c.to_pylist() for c in batch.columns)
            rows = []
            for shard, row in zip(shards, zip(*columns, strict=True), strict=True):
                conv, depth, a, b, parent_a, parent_b, chars, last = row
                first, start, following = joints[shard]
                if conv == first and start[0]:
                    _, parent_a, parent_b = joined(start, depth - 1, parent_a, parent_b)
                    depth, a, b = joined(start, depth, a, b)
                if last is None:
                    last = conv != following
                rows.append((conv, depth, a, b, parent_a, parent_b, chars, last))
            yield _table(rows)

    return digested.mapInArrow(join_up, _BEGINNINGS)


def _cells(a: Column, b: Column) -> list[Column]:
    """The counters of a digest, one in each row of the sketch, from 1 on."""
    size = 1 << SKETCH_BITS
    return [a % size + 1, b % size + size + 1]


def _maybe_shared(nodes: DataFrame) -> Callable[[Column, Column], Column]:
    """A function of a digest: whether the sketch of ``nodes`` counts it more than once.

    Of the counters only that much is kept, in a bitmap of ``2 ** (SKETCH_BITS - 2)`` bytes.
    """
    crowded = (nodes.select(F.explode(F.array(*_cells(F.col("a"), F.col("b")))).alias("cell"))
               .groupBy("cell").count().where("count > 1")
               .groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    bitmap = np.zeros((2 << SKETCH_BITS) // 8, np.uint8)
    width = BITMAP_BITS // 8
    for row in crowded.toLocalIterator():
        bitmap[(row.bucket - 1) * width:row.bucket * width] = np.frombuffer(row.bits, np.uint8)
    shared = nodes.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def crowded_cells(one: pa.Array, other: pa.Array) -> pa.Array:
        found = True
        for cells in (one, other):
            at = cells.to_numpy(zero_copy_only=False) - 1
            found &= (shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return pa.array(found)

    return lambda a, b: crowded_cells(*_cells(a, b))


def _subtree_sums(charged: DataFrame) -> DataFrame:
    """``charged`` with ``value`` and ``leaf`` summed over its conversation's rows from its depth on."""
    block = F.floor(F.col("depth") / BLOCK_TURNS)
    charged = charged.withColumn("block", block)
    later = Window.partitionBy("conv").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    rest = (charged.groupBy("conv", "block").agg(F.sum("value").alias("value"), F.sum("leaf").alias("leaf"))
            .select("conv", "block", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}")
                                       for c in ("value", "leaf"))))
    within = Window.partitionBy("conv", "block").orderBy(F.desc("depth"))
    return (charged.withColumns({c: F.sum(c).over(within) for c in ("value", "leaf")})
            .join(rest, ["conv", "block"])
            .withColumns({c: F.col(c) + F.col(f"later_{c}") for c in ("value", "leaf")})
            .drop("block", "later_value", "later_leaf"))


def _id_hashes(ends: DataFrame) -> DataFrame:
    """a, b and the SHA-256 of the comma-joined ids of the conversations that end there."""
    joined = (ends.groupBy(*NODE, F.floor(F.col("conv") / BLOCK_IDS).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), row)) for row in rows],
                                              pa.schema([("a", pa.int64()), ("b", pa.int64()),
                                                         ("ends_sha256", pa.string())]))

        node, digest = None, None
        for batch in batches:
            rows = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield table(rows)
        if node:
            yield table([(*node, digest.hexdigest())])

    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
            .mapInArrow(hashed, "a long, b long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` lists the ids of all conversations, so that those without
    turns count too; by default there are none. Columns: conv_id, the node's
    smallest conversation; depth; parent_conv_id, that of its parent; n_convs,
    the conversations that begin so; n_children; n_leaves, the childless nodes
    in its subtree; saved_tokens, the characters that the subtree's nodes hold
    once instead of once per conversation; ends_sha256, a hash of the ids of
    the conversations that end at the node.
    """
    began = beginnings(turns)
    with_turns = began.where("depth = 1").select("conv", F.lit(False).alias("last"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv")).where("conv is not null").distinct()
        with_turns = ids.join(with_turns, "conv", "left").select("conv", F.coalesce("last", F.lit(True)).alias("last"))
    zero = F.lit(0).cast("long")
    roots = with_turns.select("conv", *(zero.alias(name) for name, _ in _BEGINNING[1:-1]), "last")
    maybe_shared = _maybe_shared(began)
    top = F.col("depth") == 0
    screened = written(began.withColumns({
        "shared": maybe_shared(F.col("a"), F.col("b")),
        "below_shared": (F.col("depth") == 1) | maybe_shared(F.col("parent_a"), F.col("parent_b"))})
        .unionAll(roots.withColumns({"shared": F.lit(True), "below_shared": F.lit(False)})), "beginnings")
    shared, alone = screened.where("shared"), screened.where("not shared")

    first = lambda c: F.min(c).alias(c)  # the same in all rows of a node
    nodes = written(shared.groupBy(*NODE).agg(
        first("conv"), first("depth"), first("parent_a"), first("parent_b"), F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.min("chars")).alias("value"), F.min("last").cast("long").alias("leaf")), "nodes")

    # Each conversation answers for the nodes where it is the smallest: from some depth on, all of its own.
    charged = written(_subtree_sums(nodes.select("conv", "depth", *NODE, "value", "leaf").unionAll(
        alone.where("below_shared or last").select(
            "conv", "depth", F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"),
            zero.alias("value"), F.col("last").cast("long").alias("leaf")))), "charged-nodes")
    owned = charged.groupBy("conv").agg(F.min("depth").alias("from"), F.max("value").alias("value"),
                                        F.max("leaf").alias("leaf"))
    above = (shared.select("conv", "depth", *NODE).join(owned, "conv").where(F.col("depth") < F.col("from"))
             .select(*NODE, "value", "leaf", zero.alias("children")))
    children = (nodes.where(~top).select("parent_a", "parent_b")
                .unionAll(alone.where("below_shared").select("parent_a", "parent_b"))
                .select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), zero.alias("value"),
                        zero.alias("leaf"), F.lit(1).cast("long").alias("children")))
    own = charged.where("a is not null").select(*NODE, "value", "leaf", zero.alias("children"))
    sums = own.unionAll(above).unionAll(children).groupBy(*NODE).agg(
        F.sum("children").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("value").alias("saved_tokens"))
    ends = _id_hashes(shared.where("last").select(*NODE, "conv"))

    none = hashlib.sha256(b"").hexdigest()
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    grouped = (nodes.join(sums, NODE).join(ends, NODE, "left")
               .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))
               .select("conv", "depth", "parent_a", "parent_b", *counts))
    one = F.lit(1).cast("long")
    single = alone.select(
        "conv", "depth", "parent_a", "parent_b", "below_shared", one.alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(none).alias("ends_sha256"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv").alias("parent_conv_id"))
    # A parent that is no shared node belongs to the same conversation.
    below = (grouped.unionAll(single.where("below_shared").drop("below_shared"))
             .join(parents, ["parent_a", "parent_b"], "left"))
    parent = F.when(~top, F.coalesce("parent_conv_id", "conv")).alias("parent_conv_id")
    return below.select(F.col("conv").alias("conv_id"), "depth", parent, *counts).unionAll(
        single.where("not below_shared").select(F.col("conv").alias("conv_id"), "depth",
                                                F.col("conv").alias("parent_conv_id"), *counts))
