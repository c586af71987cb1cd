"""Builders for small input tables in the landed layouts."""

from __future__ import annotations

import datetime as dt

EXPORT_COLUMNS = [
    ("mls_id", "string"), ("source_path", "string"), ("line_no", "int"), ("header", "string"),
    ("exported_at", "timestamp_ntz"), ("landed_at", "timestamp_ntz"), ("sale_type", "string"),
    ("sold_date", "string"), ("property_type", "string"), ("address", "string"),
    ("location", "string"), ("city", "string"), ("state", "string"), ("zip_code", "string"),
    ("price", "string"), ("beds", "string"), ("baths", "string"), ("sqft", "string"),
    ("lot_size", "string"), ("year_built", "string"), ("days_on_market", "string"),
    ("price_per_sqft", "string"), ("hoa_month", "string"), ("status", "string"),
    ("url", "string"), ("latitude", "string"), ("longitude", "string"), ("sold", "string"),
    ("remarks", "string"), ("overflow", "string"),
]
OLD_HEADER = ("MLS#,PRICE,BEDS,BATHS,LOCATION,ZIP OR POSTAL CODE,SQUARE FEET,LOT SIZE,YEAR BUILT,"
              "DAYS ON MARKET,$/SQUARE FEET,HOA/MONTH,STATUS,URL,LATITUDE,LONGITUDE")
OLD_HEADER_SOLD = OLD_HEADER + ",city,sold"
NEW_HEADER = ("SALE TYPE,SOLD DATE,PROPERTY TYPE,ADDRESS,CITY,STATE OR PROVINCE,ZIP OR POSTAL CODE,"
              "PRICE,BEDS,BATHS,LOCATION,SQUARE FEET,LOT SIZE,YEAR BUILT,DAYS ON MARKET,"
              "$/SQUARE FEET,HOA/MONTH,STATUS,URL,SOURCE,MLS#,LATITUDE,LONGITUDE")
T0 = dt.datetime(2026, 7, 6, 6, 0)


def export_line(**values) -> tuple:
    base = {"source_path": "exports/2026-07-06/b000/juniper_flats_active.csv", "line_no": 1,
            "header": OLD_HEADER, "exported_at": T0, "landed_at": T0, "zip_code": "83201",
            "price": "500000", "beds": "3", "baths": "2", "sqft": "1800", "lot_size": "6000",
            "year_built": "2000", "days_on_market": "10", "status": "Active",
            "url": "https://www.homes.example/ID/Juniper-Flats/1-Main-St-83201/home/7",
            "latitude": "41.5", "longitude": "-113.9"}
    base.update(values)
    return tuple(base.get(name) for name, _ in EXPORT_COLUMNS)


def exports_frame(spark, lines):
    schema = ", ".join(f"{n} {t}" for n, t in EXPORT_COLUMNS)
    return spark.createDataFrame(lines, schema)
