"""Regression trees on binned features: forests and gradient boosting.

Numeric features are cut into bins, and each kind of place (city, ZIP code) is one
column of codes, however many places there are. A tree grows a level at a time
from sums per node and bin. Sums add up over parts of the rows, so several models
can be grown in the same passes over the rows of all of them. Of two sibling nodes
only the one with fewer rows is summed; the other has the rest of their parent's sums.
Features that depend on each other, such as a place and what is known of it, meet in few
combinations of bins. Rows are summed once per combination, then combinations per bin.

A model whose rows fill one part needs no sums from elsewhere: its trees grow in one
task, and different models, or shares of a forest, in different tasks. Larger
models are grown by passes of Spark jobs over cached parts. Both ways take the same
steps, and rows are drawn by a hash of their key, so the trees are the same.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from valuora.session import ensure_checkpoint_dir

BINS = 32
#: Rows of one part, which a task holds with their bins (about 200 bytes a row).
PART_ROWS = 2_000_000
#: Tasks that share the trees of a forest whose rows fill one part.
FOREST_SHARES = 8
#: Trees of a forest that grow in the same passes over several parts.
TREES_AT_ONCE = 8
NODES_AT_ONCE = 16
#: Rows from which a node is summed by itself, per combination of bins.
ROWS_ALONE = 1024
#: Rows whose values are summed at once, so that they stay in the processor's cache.
ROWS_AT_ONCE = 1 << 14
#: Rows that are led through all trees at once, for the same reason.
ROWS_PREDICTED = 1 << 11
#: Most combinations of bins that feature columns are joined for, unless one column alone has more.
COMBINATIONS = 1024
#: A side with a smaller share of all weight makes no node: differences of sums are not exact below that.
LEAST_WEIGHT = 1e-12
CHECKPOINT_ROUNDS = 20
#: Chances of a Poisson variable of mean 1 to be at most 0, 1, 2, ...
POISSON = np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)])


@dataclass(frozen=True)
class TreeSettings:
    """``learning_rate`` 0 grows a forest of independent trees on bootstrap samples."""

    trees: int
    max_depth: int
    min_rows: int = 1
    learning_rate: float = 0.0
    row_sampling: float = 1.0
    feature_sampling: float = 1.0
    seed: int = 42


class Bins:
    """Where each feature's bins lie in a node's row of sums."""

    def __init__(self, edges: list[np.ndarray], places: list[list[str]], fill: np.ndarray) -> None:
        self.edges, self.places, self.fill = edges, places, fill
        self.numeric = len(edges) * BINS
        sizes = [BINS] * len(edges) + [len(names) + 1 for names in places]
        self.offsets = np.cumsum([0, *sizes[:-1]])
        self.total = sum(sizes)
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        # Places that training has not seen have code 0 and are no feature.
        self.feature = np.concatenate([np.repeat(np.arange(len(edges)), BINS), *(
            np.r_[-1, np.arange(len(names)) + len(edges) + sum(map(len, places[:k]))]
            for k, names in enumerate(places))]).astype(np.int64)
        self.n_features = len(edges) + sum(map(len, places))
        self._codes = [{name: code for code, name in enumerate(names, 1)} for names in places]

    def of(self, numbers: np.ndarray, places: list[list[str | None]]) -> np.ndarray:
        """The bin of every row (down) and feature column (across); NaN takes the fill value."""
        numbers = np.where(np.isnan(numbers), self.fill, numbers)
        columns = [np.searchsorted(edges, numbers[:, k]) for k, edges in enumerate(self.edges)]
        columns += [np.fromiter((codes.get(name, 0) for name in names), np.int64, len(names))
                    for codes, names in zip(self._codes, places, strict=True)]
        return np.stack(columns, axis=1) + self.offsets

    def packed(self, numbers: np.ndarray, places: list[list[str | None]]) -> np.ndarray:
        """Bins without their offsets, those of two numeric features in one value."""
        codes, numeric = self.of(numbers, places) - self.offsets, len(self.edges)
        pairs = codes[:, :numeric:2] * BINS
        pairs[:, :numeric // 2] += codes[:, 1:numeric:2]
        return np.concatenate([pairs, codes[:, numeric:]], axis=1).astype(self.kind)

    @property
    def kind(self) -> type:
        return np.uint16 if max(map(len, self.places), default=0) < 1 << 16 else np.uint32


class Sums(tuple):
    """Weight, weighted target and rows, each per node (down) and bin (across)."""

    @staticmethod
    def of(stats: list[np.ndarray]) -> "Sums":
        """Two arrays will do where every row weighs 1."""
        return Sums((stats[0], stats[1], stats[-1] if len(stats) > 2 else stats[0]))

    def __add__(self, other: "Sums") -> "Sums":
        return Sums(mine + theirs for mine, theirs in zip(self, other, strict=True))


class Combinations:
    """Feature columns in groups whose bins meet in few combinations, each group as one column of codes."""

    def __init__(self, packed: np.ndarray, bins: Bins) -> None:
        numeric = len(bins.edges)
        columns = [packed[k // 2] % BINS if k % 2 else packed[k // 2] // BINS for k in range(numeric)]
        columns += list(packed[(numeric + 1) // 2:])
        sizes = [BINS] * numeric + [len(names) + 1 for names in bins.places]
        self.codes: list[np.ndarray] = []
        #: Per group, its columns with the bin that each code stands for, counted from the column's first.
        self.tables: list[dict[int, np.ndarray]] = []
        for column in sorted(range(len(columns)), key=lambda k: (-np.count_nonzero(np.bincount(columns[k])), k)):
            self._join(column, columns[column], sizes[column])
        self.group = {column: group for group, tables in enumerate(self.tables) for column in tables}
        self.sizes = [len(next(iter(tables.values()))) for tables in self.tables]
        self.starts = np.cumsum([0, *self.sizes])
        ends = np.concatenate([bins.offsets[column] + table for tables in self.tables for column, table in tables.items()])
        cells = np.concatenate([np.arange(size) + start for tables, size, start in zip(self.tables, self.sizes, self.starts)
                                for _ in tables])
        order = np.argsort(ends, kind="stable")
        self.cells, (self.bins, self.first) = cells[order], np.unique(ends[order], return_index=True)

    def _join(self, column: int, codes: np.ndarray, size: int) -> None:
        """Put a column into the group whose combinations grow least by it, or into a new one."""
        best = None
        for group, (held, tables) in enumerate(zip([*self.codes, np.zeros(len(codes), np.uint16)], [*self.tables, {}])):
            had = len(next(iter(tables.values()))) if tables else 1
            most = max(COMBINATIONS, had) if tables else size
            met = np.zeros(had * size, bool)
            for rows in (slice(ROWS_AT_ONCE), slice(ROWS_AT_ONCE, None)):
                met[held[rows].astype(np.int64) * size + codes[rows]] = True
                if (n := np.count_nonzero(met)) > most:
                    break
            else:
                if best is None or tables and n / had < best[0]:
                    best = (n / had, group, met)
        _, group, met = best
        found = np.flatnonzero(met)
        code_of = np.zeros(len(met), np.uint16 if len(found) <= 1 << 16 else np.uint32)
        code_of[found] = np.arange(len(found))
        if group == len(self.codes):
            self.codes.append(code_of[codes])
            self.tables.append({column: found})
        else:
            self.codes[group] = code_of[self.codes[group].astype(np.int64) * size + codes]
            self.tables[group] = {k: table[found // size] for k, table in self.tables[group].items()} | {column: found % size}

    def per_bin(self, sums: np.ndarray, out: np.ndarray) -> None:
        """Add up sums per combination, those of all groups in a row, to sums per bin."""
        out[self.bins] = np.add.reduceat(sums[self.cells], self.first)


class Tree:
    """Nodes in the order they were made; ``left`` is 0 in a leaf, the right child follows the left."""

    def __init__(self) -> None:
        self.column, self.cut, self.left, self.value, self.gain = [0], [0], [0], [0.0], [0.0]
        self.least = 0.0

    def split(self, nodes: np.ndarray, smaller: np.ndarray, sums: Sums, parents: Sums | None, bins: Bins,
              allowed: np.ndarray, min_rows: int, last: bool = False) -> tuple[np.ndarray, np.ndarray, Sums]:
        """Split nodes where it helps.

        ``nodes`` has the left one of each pair of siblings and ``smaller`` which one ``sums`` are of;
        the root has no ``parents``. Returns the left children of those nodes with a child that could be
        split in turn, whether the right child has fewer rows, and the sums of those nodes; none on the
        ``last`` level.
        """
        if parents is None:
            weight, total = (float(of_stat[0, :BINS].sum()) for of_stat in sums[:2])
            self.least = LEAST_WEIGHT * weight
            self.value[0] = total / weight if weight > 0 else 0.0
        # Where rows are their weights, one array stands for both.
        stats = 2 if sums[2] is sums[0] and (parents is None or parents[2] is parents[0]) else 3
        children, right_smaller, kept = [], [], []
        for at in range(0, len(nodes), NODES_AT_ONCE):
            here, some = nodes[at:at + NODES_AT_ONCE], [of_stat[at:at + NODES_AT_ONCE] for of_stat in sums[:stats]]
            if parents is not None:
                first, pairs = 2 * np.arange(len(here)), some
                here, less = np.stack([here, here + 1], axis=1).ravel(), smaller[at:at + NODES_AT_ONCE]
                some = [np.empty((len(here), bins.total)) for _ in pairs]
                for of_stat, of_pair, of_parent in zip(some, pairs, parents):
                    of_stat[first + less] = of_pair
                    of_stat[first + 1 - less] = of_parent[at:at + NODES_AT_ONCE] - of_pair
            cuts, gains, left, right = _best_cuts(some, bins, allowed, self.least, min_rows)
            split = np.flatnonzero(gains > 1e-12)
            if not len(split):
                continue
            cuts, (left, right) = cuts[split], ([side[split] for side in sides] for sides in (left, right))
            lefts = len(self.left) + 2 * np.arange(len(split))
            for node, column, cut, child, gain in zip(*(x.tolist() for x in (
                    here[split], bins.column[cuts], cuts, lefts, gains[split]))):
                self.column[node], self.cut[node], self.left[node], self.gain[node] = column, cut, child, gain
            self.value += np.stack([left[1] / left[0], right[1] / right[0]], axis=1).ravel().tolist()
            for column in (self.column, self.cut, self.left):
                column += [0] * (2 * len(split))
            self.gain += [0.0] * (2 * len(split))
            if last:
                continue
            left_rows, right_rows = (side[2 if stats == 3 else 0] for side in (left, right))
            further = np.maximum(left_rows, right_rows) >= 2 * min_rows
            children.append(lefts[further])
            right_smaller.append(right_rows[further] < left_rows[further])
            kept.append([of_stat[split[further]] for of_stat in some])
        if not children:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), sums
        return (np.concatenate(children), np.concatenate(right_smaller).astype(np.int64),
                Sums.of([np.concatenate(of_stat) for of_stat in zip(*kept)]))


def _best_cuts(sums: list[np.ndarray], bins: Bins, allowed: np.ndarray, least: float,
               min_rows: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Per node, the bin to cut at, its gain and the sums on the left and on the right."""
    lefts, rights, wholes = [], [], []
    for of_stat in sums:
        # A number goes left up to the cut, a place if it is the one at the cut.
        left, whole = np.empty_like(of_stat), of_stat[:, :BINS].sum(axis=1)
        by_feature = (len(of_stat), -1, BINS)
        np.cumsum(of_stat[:, :bins.numeric].reshape(by_feature), axis=2, out=left[:, :bins.numeric].reshape(by_feature))
        left[:, bins.numeric:] = of_stat[:, bins.numeric:]
        lefts.append(left)
        rights.append(whole[:, None] - left)
        wholes.append(whole)
    rows = 2 if len(sums) > 2 else 0
    fits = (lefts[rows] >= min_rows) & allowed
    fits &= rights[rows] >= min_rows
    if rows or min_rows <= least:
        fits &= lefts[0] > least
        fits &= rights[0] > least
    with np.errstate(divide="ignore", invalid="ignore"):
        gains, others = lefts[1] * lefts[1], rights[1] * rights[1]
        gains /= lefts[0]
        others /= rights[0]
        gains += others
        gains -= (wholes[1] ** 2 / wholes[0])[:, None]
    np.copyto(gains, 0.0, where=~fits)
    cuts, node = gains.argmax(axis=1), np.arange(len(gains))
    return cuts, gains[node, cuts], [x[node, cuts] for x in lefts], [x[node, cuts] for x in rights]


class Ensemble:
    """The nodes of many trees in one table."""

    def __init__(self, column: np.ndarray, cut: np.ndarray, left: np.ndarray, value: np.ndarray,
                 gain: np.ndarray, roots: np.ndarray) -> None:
        self.column, self.cut, self.left, self.value, self.gain, self.roots = column, cut, left, value, gain, roots

    @staticmethod
    def of(trees: list[Tree]) -> "Ensemble":
        roots = np.cumsum([0, *(len(tree.left) for tree in trees)])[:-1]
        lefts = [np.where(np.array(tree.left) > 0, np.array(tree.left) + root, 0)
                 for tree, root in zip(trees, roots, strict=True)]
        join = lambda name, kind: np.array([v for tree in trees for v in getattr(tree, name)], kind)
        return Ensemble(join("column", np.int32), join("cut", np.int32),
                        np.concatenate([np.zeros(0, np.int64), *lefts]).astype(np.int64),
                        join("value", float), join("gain", float), roots.astype(np.int64))

    def leaves(self, codes: np.ndarray, numeric: int, root: int = 0,
               swapped: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The node where each row ends, from ``root`` on.

        ``swapped`` holds a flag per node and other codes, which flagged nodes look at.
        """
        node, rows = np.full(len(codes), root), np.arange(len(codes)) * codes.shape[1]
        while True:
            left = self.left.take(node)
            if not left.any():
                return node
            cut, place = self.cut.take(node), rows + self.column.take(node)
            at = codes.take(place)
            if swapped:
                at = np.where(swapped[0][node], swapped[1].take(place), at)
            goes_left = (at == cut) | (at < cut) & (cut < numeric)
            node = np.where(left > 0, left + ~goes_left, node)

    def total(self, codes: np.ndarray, numeric: int) -> np.ndarray:
        """The sum of all trees' values per row."""
        out, codes = np.zeros(len(codes)), codes.astype(np.int32)
        for at in range(0, len(codes), ROWS_PREDICTED):
            some, of_some = codes[at:at + ROWS_PREDICTED], out[at:at + ROWS_PREDICTED]
            for root in self.roots.tolist():
                of_some += self.value.take(self.leaves(some, numeric, root))
        return out

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        return buffer.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> "Ensemble":
        return Ensemble(**np.load(io.BytesIO(data)))

    @staticmethod
    def joined(parts: list["Ensemble"]) -> "Ensemble":
        starts = np.cumsum([0, *(len(p.left) for p in parts)])[:-1]
        return Ensemble(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("column", "cut")),
                        np.concatenate([np.where(p.left > 0, p.left + s, 0) for p, s in zip(parts, starts)]),
                        *(np.concatenate([getattr(p, name) for p in parts]) for name in ("value", "gain")),
                        np.concatenate([p.roots + s for p, s in zip(parts, starts)]))


@dataclass
class Seats:
    """The rows of a part in the order of the nodes that they have reached in a tree that grows.

    ``spans`` has where each node's rows begin and end in ``rows``. ``stats`` holds what rows
    add to sums, in the part's own order: weight, weighted target and, unless it is the weight, count.
    """

    number: int
    rows: np.ndarray
    spans: dict[int, tuple[int, int]]
    stats: list[np.ndarray]


@dataclass
class Part:
    """Some rows of one model, with what its trees predict so far.

    ``codes`` has a row per pair of numeric features and per kind of place, until they are joined.
    """

    fit: int
    codes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    keys: np.ndarray
    fitted: np.ndarray = field(default=None)
    steps: tuple[float, float] = (0.0, 0.0)
    seats: Seats = field(default=None)
    joined: Combinations = field(default=None)

    def drawn(self, number: int, settings: TreeSettings) -> np.ndarray:
        """How often tree ``number`` draws each row."""
        mixed = self.keys + np.uint64((number * 0x9E3779B97F4A7C15 + settings.seed) % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        chance = (mixed ^ (mixed >> np.uint64(31))) / 2.0 ** 64
        if settings.learning_rate:
            return (chance < settings.row_sampling).astype(float)
        return np.searchsorted(POISSON, chance).astype(float)

    def seated(self, tree: Tree, number: int, bins: Bins, settings: TreeSettings) -> Seats:
        """The drawn rows at the nodes they have reached; those seated before only go on from there."""
        seats = self.seats
        if seats is None or seats.number != number:
            draws = self.drawn(number, settings)
            rows = np.flatnonzero(draws)
            # Multiples of a power of two add up exactly, so equally good splits tie in whatever order rows come.
            whole = lambda x, step: np.rint(x / step) * step
            weight = draws * self.weights
            stats = [whole(weight, self.steps[0]), whole(weight * (self.labels - self.fitted), self.steps[1]), draws]
            seats = self.seats = Seats(number, rows, {0: (0, len(rows))},
                                       stats[:2] if np.array_equal(stats[0], draws) else stats)
        self._move(seats, tree, bins)
        return seats

    def _move(self, seats: Seats, tree: Tree, bins: Bins) -> None:
        """Let rows go on to the nodes they reach."""
        joined, numeric = self.combinations(bins), len(bins.edges)
        moving = [node for node in seats.spans if tree.left[node]]
        while moving:
            node = moving.pop()
            (start, stop), column, left = seats.spans.pop(node), tree.column[node], tree.left[node]
            rows, cut, group = seats.rows[start:stop], tree.cut[node] - int(bins.offsets[column]), joined.group[column]
            table = joined.tables[group][column]
            stays_left = (table <= cut if column < numeric else table == cut)[joined.codes[group][rows]]
            lefts, rights = rows[stays_left.nonzero()[0]], rows[(~stays_left).nonzero()[0]]
            middle = start + len(lefts)
            seats.rows[start:middle], seats.rows[middle:stop] = lefts, rights
            seats.spans[left], seats.spans[left + 1] = (start, middle), (middle, stop)
            moving += [child for child in (left, left + 1) if tree.left[child]]

    def combinations(self, bins: Bins) -> Combinations:
        if self.joined is None:
            self.joined, self.codes = Combinations(self.codes, bins), None
        return self.joined

    def sums(self, tree: Tree, nodes: np.ndarray, number: int, bins: Bins, settings: TreeSettings) -> Sums:
        """Weight, weighted target and rows per bin of the given ``nodes``."""
        seats, joined = self.seated(tree, number, bins, settings), self.combinations(bins)
        spans = [seats.spans[node] for node in nodes.tolist()]
        out = [np.zeros((len(nodes), bins.total)) for _ in seats.stats]
        few = []
        for k, (start, stop) in enumerate(spans):
            if stop - start < ROWS_ALONE:
                few.append(k)
                continue
            met = np.zeros((len(out), joined.starts[-1]))
            for at in range(start, stop, ROWS_AT_ONCE):
                rows = seats.rows[at:min(at + ROWS_AT_ONCE, stop)]
                stats = [stat[rows] for stat in seats.stats]
                for codes, size, first in zip(joined.codes, joined.sizes, joined.starts.tolist()):
                    cells = codes[rows].astype(np.int64)
                    for of_stat, stat in zip(met, stats):
                        of_stat[first:first + size] += np.bincount(cells, stat, size)
            for of_stat, of_met in zip(out, met):
                joined.per_bin(of_met, of_stat[k])
        ends = np.cumsum([spans[k][1] - spans[k][0] for k in few])
        for some in np.split(np.array(few, np.int64), np.flatnonzero(np.diff(ends // ROWS_AT_ONCE)) + 1):
            if len(some):
                self._sum_together(some.tolist(), spans, seats, bins, out)
        return Sums.of(out)

    def _sum_together(self, places: list[int], spans: list[tuple[int, int]], seats: Seats, bins: Bins,
                      out: list[np.ndarray]) -> None:
        """Sum small nodes, those at these places, per column."""
        joined, n = self.joined, len(places)
        at = slice(None) if n == len(spans) else np.array(places)
        rows = np.concatenate([seats.rows[slice(*spans[k])] for k in places])
        node = np.repeat(np.arange(n), [spans[k][1] - spans[k][0] for k in places])
        stats = [stat[rows] for stat in seats.stats]
        ends = [*bins.offsets[1:].tolist(), bins.total]
        for codes, tables in zip(joined.codes, joined.tables):
            codes = codes[rows]
            for column, table in tables.items():
                start, stop = int(bins.offsets[column]), ends[column]
                cells = node * (stop - start)
                cells += table[codes]
                for of_stat, stat in zip(out, stats):
                    of_stat[at, start:stop] = np.bincount(cells, stat, n * (stop - start)).reshape(n, -1)

    def advanced(self, tree: Tree, number: int, bins: Bins, settings: TreeSettings) -> "Part":
        drawn, value = self.seated(tree, number, bins, settings), np.zeros(len(self.labels))
        left_out = np.ones(len(value), bool)
        left_out[drawn.rows] = False
        others = np.flatnonzero(left_out)
        others = Seats(number, others, {0: (0, len(others))}, [])
        self._move(others, tree, bins)
        for seats in (drawn, others):
            for node, (start, stop) in seats.spans.items():
                value[seats.rows[start:stop]] = tree.value[node]
        return replace(self, fitted=self.fitted + settings.learning_rate * value, seats=None)

    def started(self, mean: float, steps: tuple[float, float]) -> "Part":
        return replace(self, fitted=np.full(len(self.labels), mean), steps=steps, seats=None)


class Here:
    """Parts that this process holds."""

    def __init__(self, parts: list[Part]) -> None:
        self.parts = parts

    def added(self, of_part: Callable[[Part], dict]) -> dict:
        out: dict = {}
        for part in self.parts:
            out = _merged(out, of_part(part))
        return out

    def replace(self, change: Callable[[Part], Part]) -> None:
        self.parts = [change(part) for part in self.parts]


class Spread:
    """Parts that Spark keeps on its executors; each call is one job for all models."""

    def __init__(self, parts: RDD) -> None:
        self.parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
        self._earlier: list[RDD] = []
        self._changes = 0

    def added(self, of_part: Callable[[Part], dict]) -> dict:
        return self.parts.map(of_part).treeReduce(_merged)

    def replace(self, change: Callable[[Part], Part]) -> None:
        self._earlier.append(self.parts)
        self.parts = self.parts.map(change).persist(StorageLevel.MEMORY_AND_DISK)
        self._changes += 1
        if self._changes % CHECKPOINT_ROUNDS == 0:
            self.parts.checkpoint()
        if len(self._earlier) > 2:  # the parts after it have been computed since
            self._earlier.pop(0).unpersist()

    def close(self) -> None:
        for parts in (*self._earlier, self.parts):
            parts.unpersist()


def _merged(a: dict, b: dict) -> dict:
    return {key: a[key] + b[key] if key in a and key in b else a.get(key, b.get(key)) for key in {**a, **b}}


def _grow(rows: Here | Spread, bins: dict[int, Bins], numbers: list[int],
          settings: TreeSettings) -> dict[tuple[int, int], Tree]:
    """One tree per model and number, all a level further with each pass over the rows."""
    trees = {(fit, number): Tree() for fit in bins for number in numbers}
    allowed = {}
    for fit, number in trees:
        draw = np.random.default_rng((settings.seed, number)).random(bins[fit].n_features + 1)
        usable = draw < max(settings.feature_sampling, draw[:-1].min() * (1 + 1e-9))
        usable[-1] = False  # index -1: places that are no feature
        allowed[fit, number] = usable[bins[fit].feature]
    # Per open tree: the left one of each pair of new nodes, which one to sum, and their parents' sums.
    level = {key: (np.zeros(1, np.int64), np.zeros(1, np.int64), None) for key in trees}
    for depth in range(1, settings.max_depth + 1):
        wanted = {key: (trees[key], lefts + smaller) for key, (lefts, smaller, _) in level.items()}
        sums = rows.added(lambda part: {
            (fit, number): part.sums(tree, nodes, number, bins[fit], settings)
            for (fit, number), (tree, nodes) in wanted.items() if fit == part.fit})
        for (fit, number), of_tree in sums.items():
            lefts, smaller, parents = level.pop((fit, number))
            lefts, smaller, parents = trees[fit, number].split(
                lefts, smaller, of_tree, parents, bins[fit], allowed[fit, number], settings.min_rows,
                depth == settings.max_depth)
            if len(lefts):
                level[fit, number] = (lefts, smaller, parents)
        if not level:
            break
    return trees


def grow_trees(rows: Here | Spread, bins: dict[int, Bins], settings: TreeSettings,
               numbers: range) -> dict[int, tuple[float, Ensemble]]:
    """Per model, the starting value and the trees with these ``numbers``."""
    grown: dict[int, list[Tree]] = {fit: [] for fit in bins}
    totals = rows.added(lambda part: {part.fit: np.array(
        [part.weights.sum(), part.weights @ part.labels, part.weights @ part.labels ** 2])})
    base, steps = {}, {}
    for fit, (weight, total, squares) in totals.items():
        base[fit] = round(float(total / weight) * 2.0 ** 40) / 2.0 ** 40
        spread = np.sqrt(max(weight * squares - total ** 2, 1e-12 * weight ** 2))
        steps[fit] = tuple(float(2.0 ** (np.ceil(np.log2(most)) - 51)) for most in (weight, spread))

    def started(part: Part) -> Part:
        part = part.started(base[part.fit], steps[part.fit])
        part.combinations(bins[part.fit])
        return part

    rows.replace(started)
    if settings.learning_rate:
        for number in numbers:
            trees = _grow(rows, bins, [number], settings)
            rows.replace(lambda part, trees=trees, number=number: part.advanced(
                trees[part.fit, number], number, bins[part.fit], settings))
            for (fit, _), tree in trees.items():
                grown[fit].append(tree)
    else:
        at_once = TREES_AT_ONCE if isinstance(rows, Spread) else 1
        for at in range(0, len(numbers), at_once):
            for (fit, _), tree in _grow(rows, bins, list(numbers[at:at + at_once]), settings).items():
                grown[fit].append(tree)
    return {fit: (base[fit], Ensemble.of(trees)) for fit, trees in grown.items()}


@dataclass
class TreeModel:
    """Trees with the bins they were grown on."""

    bins: Bins
    base: float
    scale: float
    trees: Ensemble

    def predict(self, numbers: np.ndarray, places: list[list[str | None]]) -> np.ndarray:
        return self.base + self.scale * self.trees.total(self.bins.of(numbers, places), self.bins.numeric)

    def changes(self, own: tuple, other: tuple, features: list[int]) -> Iterator[np.ndarray]:
        """Per feature, how predictions for ``own`` inputs change if it is taken from ``other``.

        Only the trees that split on the feature are looked at again.
        """
        codes, others, trees = self.bins.of(*own), self.bins.of(*other), self.trees
        split_on = np.where(trees.left > 0, self.bins.feature[trees.cut], -1)
        tree_of = np.searchsorted(trees.roots, np.arange(len(split_on)), side="right") - 1
        ends = [trees.value[trees.leaves(codes, self.bins.numeric, root)] for root in trees.roots.tolist()]
        for feature in features:
            swapped, change = split_on == feature, np.zeros(len(codes))
            for tree in np.unique(tree_of[swapped]).tolist():
                change += trees.value[trees.leaves(codes, self.bins.numeric, int(trees.roots[tree]),
                                                   (swapped, others))] - ends[tree]
            yield self.scale * change

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, trees=np.frombuffer(self.trees.to_bytes(), np.uint8), base=self.base,
                            scale=self.scale, fill=self.bins.fill, edges=np.concatenate([*self.bins.edges, []]),
                            n_edges=np.array([len(e) for e in self.bins.edges]),
                            places=np.array(json.dumps(self.bins.places)))
        return buffer.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> "TreeModel":
        held = np.load(io.BytesIO(data))
        edges = np.split(held["edges"], np.cumsum(held["n_edges"])[:-1])
        bins = Bins(edges, json.loads(str(held["places"])), held["fill"])
        return TreeModel(bins, float(held["base"]), float(held["scale"]), Ensemble.from_bytes(held["trees"].tobytes()))

    def importances(self) -> np.ndarray:
        """Each feature's share in the reduction of squared error."""
        inner = self.trees.left > 0
        gains = np.bincount(self.bins.feature[self.trees.cut[inner]], self.trees.gain[inner],
                            self.bins.n_features)
        return gains / (gains.sum() or 1.0)


def _part(fit: int, rows: pa.Table, bins: Bins) -> Part:
    """The rows in the order of their keys, which gives the same sums wherever they came from."""
    label, weight, key = (rows[name].to_numpy() for name in ("label", "weight", "key"))
    width = len(rows["codes"][0].as_py())
    # Arrow's memory is read in place: an object for every row would take more than all else.
    codes = np.concatenate([np.frombuffer(chunk.buffers()[1], bins.kind).reshape(-1, width // bins.kind().itemsize)[
        chunk.offset:chunk.offset + len(chunk)] for chunk in rows["codes"].cast(pa.binary(width)).chunks])
    order = np.argsort(key, kind="stable")
    return Part(fit, np.ascontiguousarray(codes[order].T), label[order], weight[order], key[order].view(np.uint64))


def own_tasks(rows: DataFrame, sizes: dict[int, int], shares: int) -> DataFrame:
    """The rows of every fit, once per share of its trees, with a task for each fit and share.

    Dealt by hash, some would wait for others in the same task. Fits with most rows come first.
    """
    order = F.array(*(F.lit(fit) for fit in sorted(sizes, key=lambda fit: (-sizes[fit], fit))))
    task = (F.array_position(order, F.col("fit")) - 1) * shares + F.col("share")
    return (rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
            .withColumn("task", task.cast("int")).repartitionById(len(sizes) * shares, "task"))


def fit_trees(rows: DataFrame, places: list[list[str]], fills: dict[int, np.ndarray], settings: TreeSettings,
              part_rows: int = PART_ROWS) -> dict[int, TreeModel]:
    """Fit one model per value of ``fit``, all at the same time.

    ``rows`` has fit, numbers (an array), city, zip, label, weight and key, a
    64-bit number that names the row. ``places`` lists the cities and the ZIP
    codes that are features, ``fills`` has each fit's values for missing numbers.
    """
    spark = rows.sparkSession
    width = len(next(iter(fills.values())))
    cuts = F.array(*(F.lit(k / BINS) for k in range(1, BINS)))
    found = rows.groupBy("fit").agg(F.count("*").alias("n"), F.array(*(
        F.percentile_approx(F.nanvl(F.col("numbers")[k], F.lit(None)), cuts, F.lit(10_000)) for k in range(width))).alias("edges")).collect()
    bins = {row.fit: Bins([np.unique(np.array(e or [], float)) for e in row.edges], places, fills[row.fit]) for row in found}
    most, rate = max(row.n for row in found), settings.learning_rate
    shares = 1 if rate else min(FOREST_SHARES, settings.trees)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, numbers, *names = (batch.column(k) for k in range(4))
            fits, numbers = fits.to_numpy(), numbers.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            names, codes = [np.array(x.to_pylist(), object) for x in names], np.empty(len(batch), object)
            for fit in np.unique(fits).tolist():
                own = np.flatnonzero(fits == fit)
                packed = bins[fit].packed(numbers[own], [x[own].tolist() for x in names])
                codes[own] = [row.tobytes() for row in packed]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in (0, 4, 5, 6)), pa.array(codes, pa.binary())],
                                             names=["fit", "label", "weight", "key", "codes"])

    columns = ["fit", "label", "weight", "key", "codes"]
    rows = rows.select(F.col("fit").cast("int"), "numbers", "city", "zip", "label", "weight", "key").mapInArrow(
        encoded, "fit int, label double, weight double, key long, codes binary")

    def fit_share(key: tuple, of_fit: pa.Table) -> pa.Table:
        fit, share = (k.as_py() for k in key[1:])
        part = _part(fit, of_fit, bins[fit])
        base, trees = grow_trees(Here([part]), {fit: bins[fit]}, settings, range(share, settings.trees, shares))[fit]
        return pa.table({"fit": pa.array([fit], pa.int32()), "share": pa.array([share], pa.int32()),
                         "base": [base], "trees": [trees.to_bytes()]})

    def parts(rows: Iterator[Row]) -> Iterator[Part]:
        by_fit: dict[int, list[Row]] = {}
        for row in rows:
            by_fit.setdefault(row.fit, []).append(row)
        for fit, of_fit in by_fit.items():
            yield _part(fit, pa.table([list(column) for column in zip(*of_fit)], names=columns), bins[fit])

    scale = rate or 1.0 / settings.trees
    if most <= part_rows:
        grown = (own_tasks(rows, {row.fit: row.n for row in found}, shares).groupBy("task", "fit", "share")
                 .applyInArrow(fit_share, "fit int, share int, base double, trees binary").collect())
        by_fit = {fit: sorted((r for r in grown if r.fit == fit), key=lambda r: r.share) for fit in bins}
        return {fit: TreeModel(bins[fit], of_fit[0].base, scale, Ensemble.joined(
            [Ensemble.from_bytes(r.trees) for r in of_fit])) for fit, of_fit in by_fit.items()}
    ensure_checkpoint_dir(spark)
    n_parts = -(-sum(row.n for row in found) // part_rows)
    spread = Spread(rows.repartition(n_parts, "key").rdd.mapPartitions(parts))
    try:
        grown = grow_trees(spread, bins, settings, range(settings.trees))
    finally:
        spread.close()
    return {fit: TreeModel(bins[fit], base, scale, trees) for fit, (base, trees) in grown.items()}
