"""A closed-form log-linear valuation used as a transparent baseline.

``ln(price) = a + b * sqft + c * beds`` fitted by ordinary least squares. The
fit needs only first and second moments, so it is a single global aggregate
(partial sums per task, one tiny merge) however large the sold population;
the 2x2 normal equations of the centred problem are solved in the same
projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fitting_rows(prepared: DataFrame) -> DataFrame:
    """Sold listings with a size and a bedroom count."""
    return prepared.filter(F.col("sold") & F.col("sqft").isNotNull() & F.col("beds").isNotNull())


def fit_log_linear(rows: DataFrame) -> DataFrame:
    """One row: coefficients a, b, c and the row count n."""
    y = F.log(F.col("price"))
    s, k = F.col("sqft"), F.col("beds")
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("ms"), F.avg(k).alias("mk"), F.avg(y).alias("my"),
        F.var_pop(s).alias("vss"), F.var_pop(k).alias("vkk"),
        F.covar_pop(s, k).alias("csk"), F.covar_pop(s, y).alias("csy"),
        F.covar_pop(k, y).alias("cky"),
    )
    det = F.col("vss") * F.col("vkk") - F.col("csk") * F.col("csk")
    b = (F.col("csy") * F.col("vkk") - F.col("cky") * F.col("csk")) / det
    c = (F.col("cky") * F.col("vss") - F.col("csy") * F.col("csk")) / det
    return m.select(
        F.col("n"),
        (F.col("my") - b * F.col("ms") - c * F.col("mk")).alias("a"),
        b.alias("b"), c.alias("c"),
    )


def standin_prediction(a: Column, b: Column, c: Column) -> Column:
    """exp(a + b*sqft + c*beds); NULL when size or beds is missing."""
    return F.when(F.col("sqft").isNotNull() & F.col("beds").isNotNull(),
                  F.exp(a + b * F.col("sqft") + c * F.col("beds")))


def with_prediction(df: DataFrame, coefficients: DataFrame, col: str = "pred") -> DataFrame:
    """Attach the baseline prediction from a one-row coefficient table."""
    coef = coefficients.select(F.col("a").alias("_a"), F.col("b").alias("_b"),
                               F.col("c").alias("_c"))
    return (
        df.crossJoin(F.broadcast(coef))
        .withColumn(col, standin_prediction(F.col("_a"), F.col("_b"), F.col("_c")))
        .drop("_a", "_b", "_c")
    )


def smearing_factor(rows: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Duan's retransformation factor of the fit, over its own fitting rows."""
    pred = with_prediction(rows, coefficients)
    smear = pred.agg(F.avg(F.exp(F.log("price") - F.log("pred"))).alias("smearing"))
    return smear.crossJoin(coefficients).select("smearing", F.col("n").cast("long"),
                                                "a", "b", "c")
