"""Statistical column helpers shared by the jobs.

Quantiles are exact and linearly interpolated. ``quantile`` is Spark's
``percentile``, which keeps one value-to-count map per group: right for values
that repeat (prices, room counts) or small groups. ``summary`` finds the same
numbers in groups of any size. Every helper takes ``accuracy`` to switch to the
bounded ``percentile_approx`` sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Ranks per group that the sketch tells apart when it brackets a quantile.
BRACKET_ACCURACY = 10_000


def quantile(col: str | Column, p: float, accuracy: int | None = None) -> Column:
    """Interpolated quantile aggregate (NULLs skipped), or a sketch estimate."""
    c = F.col(col) if isinstance(col, str) else col
    if accuracy is None:
        return F.percentile(c, F.lit(p))
    return F.percentile_approx(c, F.lit(p), F.lit(accuracy)).cast("double")


def exact_percentiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str],
                      group_cols: Sequence[str] = (), accuracy: int | None = None) -> DataFrame:
    """One row (per group) holding the requested quantiles of ``col``."""
    aggs = [quantile(col, p, accuracy).alias(n) for p, n in zip(probs, names)]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def summary(df: DataFrame, aggs: Sequence[Column], quantiles: dict[str, tuple[str | Column, float]],
            group_cols: Sequence[str] = (), accuracy: int | None = None) -> DataFrame:
    """One row (per group) with ``aggs`` and exact interpolated ``quantiles``: name -> (value, share).

    A sketch first brackets each quantile between two values that are close in
    rank. A second pass counts what is below and groups what is inside by value,
    and the exact value is picked there by its rank. No task thus holds more than a
    small share of a group's distinct values. NULLs are skipped; a group without
    values has NULL quantiles.
    """
    groups = list(group_cols)
    values = {name: F.col(c) if isinstance(c, str) else c for name, (c, _) in quantiles.items()}
    if accuracy is not None:
        return df.groupBy(*groups).agg(*aggs, *(quantile(values[name], share, accuracy).alias(name)
                                                for name, (_, share) in quantiles.items()))

    def bracket(value: Column, share: float) -> Column:
        # Wide enough for several ranks on both sides: all of a small group, 1% of a middling one.
        margins, n = (1.0, 0.01, 5 / BRACKET_ACCURACY), F.count(value)
        ends = F.percentile_approx(value.cast("double"), F.array(*(
            F.lit(min(max(share + side * m, 0.0), 1.0)) for m in margins for side in (-1, 1))), F.lit(BRACKET_ACCURACY))
        widths = [F.slice(ends, 2 * k + 1, 2) for k in range(3)]
        return F.struct(((n - 1) * share).alias("rank"), F.when(n < 1_000, widths[0]).when(
            n < 100_000, widths[1]).otherwise(widths[2]).alias("ends"))

    brackets = {f"_in_{name}": bracket(values[name], share) for name, (_, share) in quantiles.items()}
    first = df.groupBy(*groups).agg(*aggs, *(column.alias(name) for name, column in brackets.items()))
    keys = [f"_key_{g}" for g in groups]
    bounds = first.select(*(F.col(g).alias(k) for g, k in zip(groups, keys)), *brackets)
    rows = df.select(*groups, *(values[name].cast("double").alias(f"_of_{name}") for name in quantiles))
    matched = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    near = rows.join(bounds, matched) if groups else rows.crossJoin(F.broadcast(bounds))

    def placed(at: int, name: str) -> Column:
        value, inside = F.col(f"_of_{name}"), F.col(f"_in_{name}")
        return F.when(value <= inside["ends"][1], F.struct(
            F.lit(at).alias("at"), inside["rank"].alias("rank"),
            F.when(value >= inside["ends"][0], value).alias("value")))

    counted = near.select(*groups, F.explode(F.array_compact(F.array(
        *(placed(at, name) for at, name in enumerate(quantiles))))).alias("_cell")).groupBy(
        *groups, "_cell.at", "_cell.rank", "_cell.value").agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy(*groups, "at").orderBy(F.asc_nulls_first("value")))
    low, high = F.floor("rank"), F.ceil("rank")
    at_rank = lambda r: F.min_by("value", F.when(F.col("_up_to") > r, F.col("_up_to")))
    picked = (counted.withColumn("_up_to", up_to).groupBy(*groups, "at", "rank")
              .agg(at_rank(low).alias("_low"), at_rank(high).alias("_high")))
    # Values below the bracket are NULL here, so a rank outside it can't pass unseen.
    exact = F.when(F.col("_low").isNull() | F.col("_high").isNull(), F.raise_error(
        F.lit("a quantile lies outside its bracket")).cast("double")).when(
        F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        (high - F.col("rank")) * F.col("_low") + (F.col("rank") - low) * F.col("_high"))
    found = picked.withColumn("_exact", exact).groupBy(*(F.col(g).alias(k) for g, k in zip(groups, keys))).agg(
        *(F.max(F.when(F.col("at") == at, F.col("_exact"))).alias(name) for at, name in enumerate(quantiles)))
    first = first.drop(*brackets)
    return (first.join(F.broadcast(found), matched, "left") if groups else first.crossJoin(F.broadcast(found))).drop(*keys)


def clip(x: Column, lo: float, hi: float) -> Column:
    """x held to [lo, hi]; NULL stays NULL (``greatest`` alone would invent lo)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def minmax_norm(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); a constant column gives 0 everywhere, NULL rows too."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def finite(x: Column) -> Column:
    """Whether x is a finite number (not NULL, NaN or infinite)."""
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


# Coefficients of Wichura's algorithm AS 241 (PPND16), the normal quantile
# function accurate to about 1e-16: central region (a, b), tails (c, d) and
# far tails (e, f).
_A = (3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
      13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
      33430.575583588128105, 2509.0809287301226727)
_B = (1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
      5226.495278852545925)
_C = (1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
      3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
      0.0227238449892691845833, 7.7454501427834140764e-4)
_D = (1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
      1.05075007164441684324e-9)
_E = (6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
      0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
      2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
      2.04426310338993978564e-15)


def _poly(coeffs: Sequence[float], x: Column) -> Column:
    result = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        result = result * x + F.lit(c)
    return result


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1) as a JVM column expression."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r_tail = F.sqrt(-F.log(F.when(q < 0, p).otherwise(1 - p)))
    near = _poly(_C, r_tail - 1.6) / _poly(_D, r_tail - 1.6)
    far = _poly(_E, r_tail - 5.0) / _poly(_F, r_tail - 5.0)
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)
