"""Ridge regression from sums of products.

A row adds its products of inputs to the sums of its cell, and a fit is solved
from the sum of the cells that it trains on. One pass over the rows therefore serves
any number of overlapping fits. Missing numbers are summed as a flag of their own,
so each fit can still fill them with its own medians.

ZIP codes are many and exclude each other. Their block of the equations is a
diagonal, which is solved first, so that only numbers and cities make a full matrix.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass
class Sums:
    """Weighted products: of dense inputs with each other, and of ZIP codes with those.

    ``one`` is the place of the dense input that is always 1.
    """

    dense: np.ndarray
    zips: np.ndarray
    one: int

    def __add__(self, other: "Sums") -> "Sums":
        return Sums(self.dense + other.dense, self.zips + other.zips, self.one)

    @property
    def total(self) -> float:
        """The sum of weights."""
        return float(self.dense[self.one, self.one])

    def times(self, factor: float) -> "Sums":
        return Sums(self.dense * factor, self.zips * factor, self.one)


def _codes(names: list[str | None], known: list[str]) -> np.ndarray:
    at = {name: code for code, name in enumerate(known)}
    return np.fromiter((at.get(name, -1) for name in names), np.int64, len(names))


def sums_by_cell(rows: DataFrame, places: list[list[str]], centre: np.ndarray,
                 label_centre: float) -> dict[str, Sums]:
    """Sums per ``cell`` of ``rows`` (cell, numbers, city, zip, label, weight).

    Dense inputs are the numbers less ``centre``, a flag per missing number, 1, the
    label less ``label_centre``, and the cities.
    """
    cities, zips = places
    p = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Sums] = {}
        for batch in batches:
            cell, numbers, city, code, label, weight = (c.to_pylist() for c in batch.columns)
            if not cell:
                continue
            x = np.array(numbers, float).reshape(len(cell), p) - centre
            missing = np.isnan(x)
            own = _codes(city, cities)
            dense = np.concatenate([np.where(missing, 0.0, x), missing, np.ones((len(cell), 1)),
                                    np.array(label, float)[:, None] - label_centre,
                                    own[:, None] == np.arange(len(cities))], axis=1)
            weighted = dense * np.array(weight, float)[:, None]
            cells, of_zip = np.array(cell), _codes(code, zips)
            for name in np.unique(cells).tolist():
                part = cells == name
                by_zip = np.zeros((len(zips) + 1, dense.shape[1]))
                np.add.at(by_zip, of_zip[part], weighted[part])  # unknown codes fall in the last row
                sums = Sums(weighted[part].T @ dense[part], by_zip[:-1], 2 * p)
                held[name] = held[name] + sums if name in held else sums
        for name, sums in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([sums.dense.tobytes()]), pa.array([sums.zips.tobytes()])],
                names=["cell", "dense", "zips"])

    width = 2 * p + 2 + len(cities)

    def merged(a: dict[str, Sums], b: dict[str, Sums]) -> dict[str, Sums]:
        return {k: a[k] + b[k] if k in a and k in b else a.get(k) or b[k] for k in {**a, **b}}

    parts = (rows.select("cell", "numbers", "city", "zip", "label", "weight")
             .mapInArrow(add, "cell string, dense binary, zips binary"))
    return parts.rdd.map(lambda row: {row.cell: Sums(
        np.frombuffer(row.dense).reshape(width, width), np.frombuffer(row.zips).reshape(-1, width), 2 * p)}).treeReduce(merged)


@dataclass
class RidgeModel:
    """Weights per unit of each input; ``scales`` are the deviations that standardize them."""

    fill: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    intercept: float
    places: list[list[str]]

    def _terms(self, numbers: np.ndarray, places: list[list[str | None]]) -> tuple[np.ndarray, list[np.ndarray]]:
        return (np.where(np.isnan(numbers), self.fill, numbers),
                [_codes(names, known) for names, known in zip(places, self.places, strict=True)])

    def predict(self, numbers: np.ndarray, places: list[list[str | None]]) -> np.ndarray:
        x, codes = self._terms(numbers, places)
        out, start = self.intercept + x @ self.weights[:len(self.fill)], len(self.fill)
        for code, known in zip(codes, self.places, strict=True):
            out += np.r_[self.weights[start:start + len(known)], 0.0][code]
            start += len(known)
        return out

    def changes(self, own: tuple, other: tuple, features: list[int]) -> Iterator[np.ndarray]:
        """Per feature, how predictions for ``own`` inputs change if it is taken from ``other``."""
        (x, codes), (y, others) = self._terms(*own), self._terms(*other)
        p, n_cities = len(self.fill), len(self.places[0])
        for feature in features:
            if feature < p:
                change = y[:, feature] - x[:, feature]
            else:
                kind = int(feature - p >= n_cities)
                place = feature - p - kind * n_cities
                change = (others[kind] == place) * 1.0 - (codes[kind] == place)
            yield self.weights[feature] * change

    def importances(self) -> np.ndarray:
        return self.weights * self.scales

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **{**vars(self), "places": np.array(json.dumps(self.places))})
        return buffer.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> "RidgeModel":
        held = dict(np.load(io.BytesIO(data)))
        return RidgeModel(held["fill"], held["weights"], held["scales"], float(held["intercept"]),
                          json.loads(str(held["places"])))


def solve(sums: Sums, places: list[list[str]], centre: np.ndarray, label_centre: float, fill: np.ndarray,
          alpha: float, scales: np.ndarray | None = None) -> RidgeModel:
    """The weights that minimize squared error plus ``alpha`` times the squared standardized weights.

    ``scales`` are the features' deviations, by default those of the summed rows.
    """
    p, n_cities = len(centre), len(places[0])
    one, label = sums.one, sums.one + 1
    size = sums.dense.shape[0]
    total = sums.dense[one, one]
    inputs = np.zeros((size, p + n_cities))  # each number with its missing values filled, each city
    inputs[np.arange(p), np.arange(p)] = 1.0
    inputs[np.arange(p, 2 * p), np.arange(p)] = fill - centre
    inputs[np.arange(label + 1, size), np.arange(p, p + n_cities)] = 1.0
    means = sums.dense[one] @ inputs / total
    inputs[one] -= means
    in_zip = sums.zips[:, one]
    if scales is None:
        spread = np.einsum("ij,ik,kj->j", inputs, sums.dense, inputs) / total
        scales = np.sqrt(np.maximum(np.r_[spread, in_zip / total * (1 - in_zip / total)], 0.0))
    scales = np.where(scales > 1e-12, scales, 1.0)
    inputs /= scales[:p + n_cities]
    full = np.c_[inputs, np.eye(size)[one]]  # the intercept comes last, without a penalty
    left, right = full.T @ sums.dense @ full, full.T @ sums.dense[label]
    left[np.arange(p + n_cities), np.arange(p + n_cities)] += alpha
    shared, own = sums.zips @ full, sums.zips[:, label]
    per_zip = in_zip + alpha * scales[p + n_cities:] ** 2
    by_zip = np.divide(1.0, per_zip, out=np.zeros_like(per_zip), where=in_zip > 0)
    weights = np.linalg.solve(left - shared.T @ (by_zip[:, None] * shared), right - shared.T @ (by_zip * own))
    of_zip = by_zip * (own - shared @ weights)
    raw = np.r_[weights[:-1] / scales[:p + n_cities], of_zip]
    constant = weights[-1] + label_centre - means @ raw[:p + n_cities] - centre @ raw[:p]
    return RidgeModel(fill, raw, scales, float(constant), places)
