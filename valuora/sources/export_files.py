"""Listing lines from CSV exports and from stored responses of the listing search.

Two header layouts exist: ``SALE TYPE`` first, and ``MLS#`` first, which may
lack a city or sold column. Each file or response is read whole by one task,
since quoted cells can hold line breaks; a file covers one city and day. Cells
stay exact text, and empty or absent ones are null.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of both layouts and the columns they fill.
HEADER_COLUMNS = {
    "MLS#": "mls_id", "SALE TYPE": "sale_type", "SOLD DATE": "sold_date",
    "PROPERTY TYPE": "property_type", "ADDRESS": "address", "LOCATION": "location",
    "CITY": "city", "city": "city", "STATE OR PROVINCE": "state",
    "ZIP OR POSTAL CODE": "zip_code", "PRICE": "price", "BEDS": "beds", "BATHS": "baths",
    "SQUARE FEET": "sqft", "LOT SIZE": "lot_size", "YEAR BUILT": "year_built",
    "DAYS ON MARKET": "days_on_market", "$/SQUARE FEET": "price_per_sqft",
    "HOA/MONTH": "hoa_month", "STATUS": "status", "LATITUDE": "latitude",
    "LONGITUDE": "longitude", "sold": "sold",
}
REMARKS_NAMES = ("DESCRIPTION", "REMARKS", "PUBLIC REMARKS")
LINE_COLUMNS = ["source_path", "mls_id", "sale_type", "sold_date", "property_type", "address",
                "location", "city", "state", "zip_code", "price", "beds", "baths", "sqft",
                "lot_size", "year_built", "days_on_market", "price_per_sqft", "hoa_month",
                "status", "url", "latitude", "longitude", "sold", "description"]
RESPONSE_COLUMNS = ["source_path", "mls_id", "city", "sold", "state", "zip_code", "price", "beds",
                    "baths", "sqft", "url"]
TITLE_WORDS_AT_END = re.compile(r"(?<!\S)[A-Z][a-z]+(?: [A-Z][a-z]+)*$")
RESPONSE_HEADER = re.compile(r'^(?:SALE TYPE|"?MLS#)', re.MULTILINE)


def column_of(header_name: str) -> str | None:
    """The column that a header cell stands for; None if it is not kept."""
    if header_name.upper() in REMARKS_NAMES:
        return "description"
    if header_name.startswith("URL"):
        return "url"
    return HEADER_COLUMNS.get(header_name)


def csv_lines(text: str) -> tuple[list[str | None], Iterator[dict[str, str | None]]]:
    """The columns of a CSV text's header, and its lines.

    Lines without any text and lines longer than the header are left out.
    """
    csv.field_size_limit(sys.maxsize)
    cells = csv.reader(io.StringIO(text, newline=""))
    columns = [column_of(name) for name in next(cells, [])]
    return columns, ({c: v or None for c, v in zip(columns, line) if c}
                     for line in cells if any(line) and len(line) <= len(columns))


def city_of_file(path: str) -> str:
    """The city that a file's name stands for, in title case."""
    stem = re.sub(r"(_active|_sold)?\.csv$", "", path.rsplit("/", 1)[-1])
    return " ".join(word.capitalize() for word in stem.split("_"))


def file_lines(path: str, text: str) -> Iterator[dict[str, str | None]]:
    """The listing lines of one export file; none if it holds no listing columns."""
    columns, lines = csv_lines(text)
    if "mls_id" not in columns:
        return
    manual = re.search(r"(?:^|/)exports/manual/(?:([^/]+)/)?[^/]*$", path)
    for line in lines:
        if (line.get(columns[0]) or "").startswith("In accordance"):
            continue
        if "city" not in columns:
            line["city"] = (manual and manual[1]) or city_of_file(path)
        elif manual and line.get("city"):
            trimmed = line["city"].strip()
            found = TITLE_WORDS_AT_END.search(trimmed)
            line["city"] = (found[0] if found else trimmed) or None
        if "sold" not in columns:
            line["sold"] = str("sold" in path.rsplit("/", 1)[-1].lower()).lower()
        yield line | {"source_path": path}


def _parsed(texts: DataFrame, parse: Callable[..., Iterator[dict]], columns: dict[str, str]) -> DataFrame:
    """The lines that ``parse`` finds in each row of ``texts``, one row per line.

    Plain functions get a hundred texts at a time, so a task's memory does not grow with its texts.
    """
    lines = F.udf(lambda *row: [tuple(map(line.get, columns)) for line in parse(*row)],
                  "array<struct<" + ", ".join(f"{c}: {kind}" for c, kind in columns.items()) + ">>", useArrow=False)
    return texts.select(F.inline(lines(*texts.columns)))


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All listing lines of the CSV files in ``folder`` and its subfolders.

    ``source_path`` is the path within the folder. Files without listing
    columns are skipped; a folder without any usable file is an error.
    """
    root = re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").load(folder)
             .select(F.substring_index("path", root, -1).alias("path"), "content"))

    usable = F.udf(lambda content: "mls_id" in csv_lines(content.decode("utf-8-sig"))[0], "boolean", useArrow=False)
    if not files.where(usable("content")).take(1):  # looks at a few files first, at all of them only if need be
        raise ValueError(f"no CSV file with listing columns in {folder}")
    return _parsed(files, lambda path, content: file_lines(path, content.decode("utf-8-sig")),
                   dict.fromkeys(LINE_COLUMNS, "string"))


def search_response_lines(responses: DataFrame, home_state: str = "ID") -> DataFrame:
    """Listing lines of stored search responses.

    ``responses`` has source_path, the requested city, whether sold homes were
    asked for, and the body. Text before the header is ignored; a body that is
    null or has no header gives no lines. In the ``SALE TYPE`` layout, lines
    without a sale type, disclaimers and homes in other states go, and a line
    names its own city. Other lines take the requested one.
    """
    def parse(path: str, city: str, sold: bool, body: str | None) -> Iterator[dict]:
        header = RESPONSE_HEADER.search(body or "")
        if not header:
            return
        columns, lines = csv_lines(body[header.start():])
        for line in lines:
            own_city = None
            if columns[0] == "sale_type":
                own_city, kind, state = line.get("city"), line.get("sale_type") or "", line.get("state") or ""
                if not kind or kind.startswith("In accordance") or state.strip().upper() != home_state:
                    continue
            yield line | {"source_path": path, "city": own_city or city, "sold": sold}

    return _parsed(responses.select("source_path", "city", "sold", "body"), parse,
                   {c: "boolean" if c == "sold" else "string" for c in RESPONSE_COLUMNS})
