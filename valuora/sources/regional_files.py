"""Regional statistics read from files as their publishers lay them out.

A folder may hold monthly county permit files (``co*c.txt``; year-to-date files,
``co*y.txt``, are ignored) and wide CSV files of annual permits, home values and
household income. A CSV file's kind is told by its first heading, and the last
file of a kind by name counts. A kind that is missing gives an empty table. The
tables have the columns that the regional jobs read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuora.functions import parse
from valuora.operators import regional

#: First heading of each kind of CSV file, and the columns of an empty table.
CSV_KINDS = {
    "permit_annual": ("stusab", "stusab string, county string"),
    "home_value_index": ("region_id", "region_id string, region_name string, state_name string, state string"),
    "zip_income": ("label_grouping", "label_grouping string"),
}


def column_name(heading: str) -> str:
    """``RegionName`` as region_name, ``2005-01-31`` as value_2005_01_31."""
    words = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", heading.lstrip("\ufeff"))
    name = re.sub(r"\W+", "_", words).strip("_").lower()
    return f"value_{name}" if re.fullmatch(r"\d{4}_\d\d_\d\d", name) else name


def read_permit_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no and line of the monthly permit files in ``folder``."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="co*c.txt").select(
        F.col("_metadata.file_name").alias("file_name"), "value")
    return files.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("at", "line")).select(
        "file_name", (F.col("at") + 1).alias("line_no"), "line")


def read_regional_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three wide tables by name, all cells as text."""
    tables = {name: spark.createDataFrame([], schema) for name, (_, schema) in CSV_KINDS.items()}
    # One heading line per file is read here; the files themselves stay with the tasks.
    for path in sorted(spark.read.text(folder, pathGlobFilter="*.csv").inputFiles()):
        rows = spark.read.csv(path, header=True, escape='"')
        names = [column_name(heading) for heading in rows.columns]
        for name, (first, _) in CSV_KINDS.items():
            if names[:1] == [first]:
                tables[name] = rows.toDF(*names)
    return tables


def regional_values(spark: SparkSession, folder: str, state: str = regional.TARGET_STATE) -> DataFrame:
    """Every value of the files in ``folder``, as source, region, period and value."""
    tables = read_regional_tables(spark, folder)
    monthly = regional.permit_monthly_series(read_permit_files(spark, folder)).select(
        F.lit("permits_monthly").alias("source"), F.col("county_fips").alias("region"),
        F.col("month").alias("period"), F.col("permits_1unit").cast("double").alias("value"))

    annual = tables["permit_annual"].filter(F.col("stusab") == state)
    years = [c for c in annual.columns if re.fullmatch(r"single_family_permits_\d{4}", c)]
    index = regional.index_observations(tables["home_value_index"], state)
    income = regional.zip_income_table(tables["zip_income"]) if len(tables["zip_income"].columns) > 1 else None
    parts = [monthly, index.select(F.lit("price_index"), "city", "date", "value")]
    if years:
        parts.append(annual.withColumn("region", regional.pad_code(F.col("county"), 3)).unpivot(
            "region", years, "year", "count").select(
            F.lit("permits_annual"), "region", F.to_date(F.concat(F.right("year", F.lit(4)), F.lit("-01-01"))),
            parse.to_double(F.col("count")).alias("value")).filter("value is not null"))
    if income is not None:
        parts.append(income.select(F.lit("income"), "zip_code", F.lit(None).cast("date"), "median_income"))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionAll(part)
    return values
