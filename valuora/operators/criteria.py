"""Buyer criteria, the criteria funnel and the explorer's pre-scoring filter."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET_CITIES = ("Juniper Flats", "Cedar Hollow", "Alder Springs", "Harlow Bench",
                 "Pinecrest Ridge", "Copper Mesa", "Larkfield", "Bristlecone", "Tamsin")


@dataclass(frozen=True)
class BuyerCriteria:
    """A buyer's search. ``None`` or 0 turns a numeric test off; an empty
    city list turns the city test off.

    Price, beds, baths and size fail on a missing value; lot size and year
    built pass on one (many listings leave them blank).
    """

    max_price: float | None = 800_000
    min_beds: float | None = 3
    min_baths: float | None = 2
    min_sqft: float | None = 1_600
    min_lot_sqft: float | None = 5_000
    min_year_built: float | None = 1992
    max_days_on_market: float | None = None
    target_cities: tuple[str, ...] = field(default=TARGET_CITIES)
    active_only: bool = True

    def tests(self) -> list[tuple[str, Column]]:
        """(name, predicate) pairs in the order they are applied."""
        def null_fails(pred: Column) -> Column:
            return F.coalesce(pred, F.lit(False))

        def null_passes(col: str, pred: Column) -> Column:
            return F.col(col).isNull() | F.coalesce(pred, F.lit(False))

        tests: list[tuple[str, Column]] = []
        if self.max_price:
            tests.append(("max_price", null_fails(F.col("price") <= self.max_price)))
        if self.min_beds:
            tests.append(("min_beds", null_fails(F.col("beds") >= self.min_beds)))
        if self.min_baths:
            tests.append(("min_baths", null_fails(F.col("baths") >= self.min_baths)))
        if self.min_sqft:
            tests.append(("min_sqft", null_fails(F.col("sqft") >= self.min_sqft)))
        if self.min_lot_sqft:
            tests.append(("min_lot_sqft",
                          null_passes("lot_sqft", F.col("lot_sqft") >= self.min_lot_sqft)))
        if self.min_year_built:
            tests.append(("min_year_built",
                          null_passes("year_built", F.col("year_built") >= self.min_year_built)))
        if self.max_days_on_market:
            tests.append(("max_days_on_market",
                          null_passes("days_on_market",
                                      F.col("days_on_market") <= self.max_days_on_market)))
        if self.target_cities:
            tests.append(("target_cities",
                          F.coalesce(F.col("city").isin(list(self.target_cities)), F.lit(False))))
        if self.active_only:
            tests.append(("active", ~F.col("sold")))
        return tests

    def predicate(self) -> Column:
        result = F.lit(True)
        for _, pred in self.tests():
            result = result & pred
        return result


def apply_criteria(prepared: DataFrame, criteria: BuyerCriteria = BuyerCriteria()) -> DataFrame:
    """Rows passing every test, columns unchanged."""
    return prepared.filter(criteria.predicate())


def criteria_funnel(prepared: DataFrame, criteria: BuyerCriteria = BuyerCriteria()) -> DataFrame:
    """Rows removed and remaining after each test, applied cumulatively.

    One pass over the table: each cumulative predicate becomes a ``count_if``.
    """
    tests = criteria.tests()
    cumulative, aggs = F.lit(True), [F.count(F.lit(1)).alias("r0")]
    for i, (_, pred) in enumerate(tests, start=1):
        cumulative = cumulative & pred
        aggs.append(F.count_if(cumulative).alias(f"r{i}"))
    counts = prepared.agg(*aggs)
    rows = [
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("test"),
                 (F.col(f"r{i - 1}") - F.col(f"r{i}")).alias("removed"),
                 F.col(f"r{i}").alias("remaining"))
        for i, (name, _) in enumerate(tests, start=1)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("s")).select(
        F.col("s.step").cast("int").alias("step"), "s.test",
        F.col("s.removed").cast("long").alias("removed"),
        F.col("s.remaining").cast("long").alias("remaining"))


@dataclass(frozen=True)
class ExplorerFilter:
    """The interactive explorer's filter, applied before scoring.

    Unlike the buyer criteria a missing price, rooms, size or year fails.
    """

    cities: tuple[str, ...] = ()
    min_price: float = 200_000
    max_price: float = 900_000
    min_beds: float = 3
    min_baths: float = 2
    min_sqft: float = 1_500
    max_age: float = 40
    as_of_year: int = 2027

    def predicate(self) -> Column:
        age = F.lit(float(self.as_of_year)) - F.col("year_built")
        pred = (
            ~F.col("sold")
            & F.col("price").between(self.min_price, self.max_price)
            & (F.col("beds") >= self.min_beds)
            & (F.col("baths") >= self.min_baths)
            & (F.col("sqft") >= self.min_sqft)
            & (age <= self.max_age)
        )
        if self.cities:
            pred = pred & F.col("city").isin(list(self.cities))
        return F.coalesce(pred, F.lit(False))


def explore_filter(prepared: DataFrame, flt: ExplorerFilter = ExplorerFilter()) -> DataFrame:
    return prepared.filter(flt.predicate())
