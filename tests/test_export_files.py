"""Reading export folders and search responses, and publishing files by city."""

import pytest
from pyspark.sql import functions as F

from tests.rows import NEW_HEADER, OLD_HEADER, OLD_HEADER_SOLD, export_line, exports_frame
from valuora.operators.listings import listing_snapshot
from valuora.sources.city_files import publish_city_files
from valuora.sources.export_files import read_export_folder, search_response_lines


def put(root, path, text):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(text.encode())


def test_folder_with_both_layouts(spark, tmp_path):
    # Made-up export files, some of them damaged on purpose.
    put(tmp_path, "exports/d1/juniper_flats_sold.csv",
        OLD_HEADER + ",REMARKS\nA1,\"$5,000\",3" + "," * 13 + ',"two\r\nlines, ""quoted"" é"\n'
        + "," * 16 + "\n\nA2" + "," * 17 + "extra\n")
    put(tmp_path, "exports/d1/ashby_active.csv", OLD_HEADER_SOLD + "\nB1" + "," * 16 + "  Ashby ,true\n")
    put(tmp_path, "exports/manual/Mesa del Oro/drop.csv", OLD_HEADER + "\nC1\n")
    put(tmp_path, "exports/manual/Tamsin/Sold_drop.csv",
        NEW_HEADER + "\nIn accordance with local rules\nPAST SALE,,,,k3x9qa Cedar Hollow\n")
    put(tmp_path, "exports/d1/notes.csv", "a,b\n1,2\n")
    rows = {r.source_path.removeprefix("exports/"): r
            for r in read_export_folder(spark, str(tmp_path)).collect()}
    assert len(rows) == 4
    first = rows["d1/juniper_flats_sold.csv"]
    assert (first.mls_id, first.price, first.baths) == ("A1", "$5,000", None)
    assert (first.city, first.sold) == ("Juniper Flats", "true")
    assert first.description == 'two\r\nlines, "quoted" é'
    assert (rows["d1/ashby_active.csv"].city, rows["d1/ashby_active.csv"].sold) == ("  Ashby ", "true")
    assert rows["manual/Mesa del Oro/drop.csv"].city == "Mesa del Oro"
    dropped = rows["manual/Tamsin/Sold_drop.csv"]
    assert (dropped.city, dropped.sold, dropped.sale_type) == ("Cedar Hollow", "true", "PAST SALE")


def test_texts_reach_python_a_few_at_a_time(spark):
    # Made-up responses; a task has room for a hundred of them, however many it reads.
    texts = spark.range(0, 450, 1, 1).select(F.format_string("p%s", "id").alias("source_path"), F.lit("Ashby").alias("city"),
                                             F.lit(True).alias("sold"), F.lit(OLD_HEADER + "\nM1,100\n").alias("body"))
    lines = search_response_lines(texts)
    assert lines.count() == lines.select("source_path").distinct().count() == 450
    plan = lines._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "MapInPandas" not in plan


def test_looking_for_a_usable_file_stops_at_the_first(spark, tmp_path):
    for k in range(70):  # made-up files, read by several tasks
        put(tmp_path, f"exports/ashby_{k}_sold.csv", OLD_HEADER + f"\nA{k}\n")
    context = spark.sparkContext
    context.setJobGroup(tmp_path.name, "look for a usable file")
    lines = read_export_folder(spark, str(tmp_path))
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(tmp_path.name)]
    assert {tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds} == {1}
    assert lines.rdd.getNumPartitions() > 1 and lines.count() == 70


def test_folder_without_listings_is_an_error(spark, tmp_path):
    put(tmp_path, "notes.csv", "a,b\n1,2\n")
    with pytest.raises(ValueError, match="no CSV file with listing columns"):
        read_export_folder(spark, str(tmp_path))


def test_search_responses(spark):
    # Made-up responses of the listing search.
    new = ("Search results\n" + NEW_HEADER + "\nIn accordance with local rules\n"
           "PAST SALE,,,,Ashby, id ,83201\nPAST SALE,,,,,ID\nPAST SALE,,,,Ashby,OR\n,,,,Ashby,ID\n"
           "PAST SALE,,,,Ashby,\n")
    found = search_response_lines(spark.createDataFrame(
        [("new", "Tamsin", True, new), ("old", "Tamsin", False, f"x\n{OLD_HEADER}\nM1,100\n"),
         ("own", "Tamsin", False, "MLS#,PRICE,CITY\nM2,200,6tun5v Ashby\n"),
         ("none", "Tamsin", False, "no listings"), ("null", "Tamsin", False, None)],
        "source_path string, city string, sold boolean, body string")).collect()
    assert sorted((r.source_path, r.city, r.sold, r.state or "", r.price) for r in found) == [
        ("new", "Ashby", True, " id ", None), ("new", "Tamsin", True, "ID", None),
        ("old", "Tamsin", False, "", "100"), ("own", "Tamsin", False, "", "200")]


def test_city_files_hold_the_snapshot(spark, tmp_path):
    snapshot = listing_snapshot(exports_frame(spark, [
        # Text made up to be hard to store as CSV.
        export_line(mls_id="A", remarks='a "b", \\ c\r\nd\re\n é ', header=NEW_HEADER, city="Cedar Hollow"),
        export_line(mls_id="B", remarks='\\"', header=NEW_HEADER, city="CEDAR HOLLOW", price=None),
        export_line(mls_id="C", remarks=" ", header=NEW_HEADER, city=" "),
        export_line(mls_id="D", remarks="", header=NEW_HEADER, city="a/b=c%"),
        export_line(mls_id="E", remarks="#1", header=NEW_HEADER, city="123"),
    ]))
    text = [c for c, kind in snapshot.dtypes if kind == "string"]
    expected = snapshot.withColumns({c: F.nullif(c, F.lit("")) for c in text})
    back = publish_city_files(snapshot, str(tmp_path / "files"))
    key = lambda df: sorted(map(tuple, df.select(snapshot.columns).collect()), key=str)
    assert key(back) == key(expected)
    slugs = {r.mls_id: r.city_slug for r in back.collect()}
    assert slugs == {"A": "cedar_hollow", "B": "cedar_hollow", "C": None, "D": "a/b=c%", "E": "123"}
    again = publish_city_files(snapshot.where("mls_id <> 'E'"), str(tmp_path / "files"))
    assert sorted(r.mls_id for r in again.collect()) == ["A", "B", "C", "D"]
