"""Typing of raw export cells and city repair."""

from pyspark.sql import functions as F

from valuora.functions import parse
from valuora.functions.cities import canonical_city, city_from_path


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_money_and_area(spark):
    assert one(spark, parse.money, "$512,500") == 512500.0
    assert one(spark, parse.money, "512500.0") == 512500.0
    assert one(spark, parse.money, "Call for price") is None
    assert one(spark, parse.money, "nan") is None
    assert one(spark, parse.area, "1,850 Sq. Ft.") == 1850.0
    assert one(spark, parse.area, "0.25 Acres") == 0.25
    assert one(spark, parse.to_double, "$50") is None
    assert one(spark, parse.to_double, "12d") is None
    assert one(spark, parse.to_double, None) is None


def test_sold_date_formats(spark):
    import datetime as dt
    for text in ("October-3-2025", "2025-10-03", "10/03/2025"):
        assert one(spark, parse.date_any, text) == dt.date(2025, 10, 3)
    assert one(spark, parse.date_any, "not a date") is None


def test_url_path_and_property_id(spark):
    url = "https://www.homes.example/ID/Tamsin/1-Elm-Dr-83500/home/100001449?utm=feed"
    assert one(spark, parse.url_path, url) == "ID/Tamsin/1-Elm-Dr-83500/home/100001449"
    assert one(spark, parse.property_id_from_url, url) == 100001449


def test_canonical_city(spark):
    c = lambda v: one(spark, canonical_city, v)
    assert c("k3x9qa Juniper Flats") == "Juniper Flats"
    assert c("Juniper Fl") == "Juniper Flats"
    assert c("Cedar Hollow  ") == "Cedar Hollow"
    assert c("JUNIPER FLATS") == "JUNIPER FLATS"
    assert c("Tamsin") == "Tamsin"
    assert c("Walden Grove") == "Walden Grove"
    assert c("WALDEN GROVE") == "WALDEN GROVE"
    assert c("k3x9qa Walden Grove") == "Walden Grove"
    assert c("kkpxwk Tamsin") == "Tamsin"
    assert c("K3XQQA Tamsin") == "Tamsin"
    assert c("Copper Msa") == "Copper Mesa"


def test_city_from_path(spark):
    f = lambda p: one(spark, city_from_path, p)
    assert f("exports/2024-04-03/b000/juniper_flats_active.csv") == "Juniper Flats"
    assert f("exports/manual/Mesa del Oro/Sold_drop_20240403_b000.csv") == "Mesa del Oro"
