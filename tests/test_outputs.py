"""Result tables that other sessions read by name."""

import os

import pytest
from pyspark.sql import functions as F

from valuora.plans import descriptions, freshness, listings, regional
from valuora.sources.outputs import output_folder, publish, published, published_counts


def files(spark, data_dir, name):
    folder = output_folder(spark, data_dir, name).removeprefix("file:")
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_versions_follow_the_inputs(spark, tmp_path):
    table, builds = str(tmp_path / "events.parquet"), []

    def run():
        builds.append(1)
        return publish(spark, str(tmp_path), "doubled", lambda: spark.read.parquet(table).select((F.col("id") * 2).alias("x")),
                       split_by={"even": F.col("x") % 4 == 0}, counts=[F.count_if(F.col("x") > 2).alias("large")])

    spark.range(4).write.parquet(table)
    assert sorted(r.x for r in run().collect()) == [0, 2, 4, 6]
    before = files(spark, str(tmp_path), "doubled")
    assert run().count() == 4 and files(spark, str(tmp_path), "doubled") == before
    assert published_counts(spark, str(tmp_path), "doubled").first().asDict() == {"rows": 4, "large": 2}
    spark.range(4, 5).write.mode("append").parquet(table)
    assert run().count() == 5
    assert published(spark, str(tmp_path), "doubled").filter("even = 'true'").count() == 3
    assert before < files(spark, str(tmp_path), "doubled")


@pytest.mark.parametrize("job, name", [
    (listings.listing_snapshot, "listing_snapshot"), (listings.export_line_validation, "quarantined_lines"),
    (descriptions.description_cache_upsert, "description_cache"),
    (descriptions.description_enrichment, "enriched_descriptions"),
    (freshness.source_freshness_audit, "source_freshness"), (regional.permit_features, "permit_features"),
    (regional.price_index_features, "price_index_features")])
def test_jobs_keep_their_tables(spark, data_root, job, name):
    folder = os.path.join(data_root, "sf0.001")
    rows = job(spark, folder)
    kept = published(spark, folder, name)
    key = lambda df: sorted(map(repr, df.select(rows.columns).collect()))
    assert key(kept) == key(rows)
    counts = published_counts(spark, folder, name).first().asDict()
    assert counts["rows"] == rows.count()
    if name == "enriched_descriptions":
        assert counts["missing"] == rows.filter("description is null").count()
        assert counts["found"] == rows.filter("description_source <> 'listing'").count() > 0
    if name == "listing_snapshot":
        assert {"city_slug", "status"} < set(kept.columns)
