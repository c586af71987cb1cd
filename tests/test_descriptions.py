"""Description extraction from stored responses and pages, and cache upkeep."""

import datetime as dt

from valuora.operators import descriptions as ops
from valuora.streaming.description_cache import cache_from_texts, page_texts, payload_texts, \
    reduce_texts

T = dt.datetime(2026, 5, 1, 12, 0)
LONG = "Spacious home with a finished basement."


def payloads(spark, rows):
    return spark.createDataFrame(rows, "property_id long, fetched_at timestamp_ntz, "
                                       "http_status int, body string")


def test_payload_variants(spark):
    # Response bodies below are made up for the test.
    rows = [
        (1, T, 200, '{}&&{"payload": {"propertyId": 1, "listingId": 11, "listingRemarks": "%s"}}' % LONG),
        (2, T, 200, '{"payload": {"listingRemarks": {"remarks": "Nice home"}}}'),
        (3, T, 200, '{"payload": {"listingRemarks": {"value": "Cozy"}, '
                    '"publicRecordsInfo": {"remarks": "Short"}}}'),
        (4, T, 200, '{"payload": {"listingRemarks": "Short", "publicRecordsInfo": '
                    '{"remarks": "%s"}}}' % LONG),
        (5, T, 200, '{}&&{"payload": {"listingRemarks": "trunc'),
        (6, T, 403, None),
        (7, T, 200, '{"errorMessage": "Failure", "resultCode": 1}'),
        (1, T - dt.timedelta(days=5), 200, '{"payload": {"listingRemarks": "Older remark text"}}'),
    ]
    got = {r.property_id: (r.remarks, r.listing_id)
           for r in ops.payload_remarks(payloads(spark, rows)).collect()}
    assert got == {1: (LONG, 11), 2: ("Nice home", None), 3: ("Cozy", None), 4: (LONG, None)}


def test_page_blocks(spark):
    # Page markup below is made up for the test.
    def page(*blocks):
        return "<html>" + "".join(
            f'<script type="application/ld+json">{b}</script>' for b in blocks) + "</html>"
    rows = [
        ("https://www.homes.example/ID/A/1-St-83000/home/1?utm=feed", T, 200,
         page('{"@type": "Organization", "description": "%s"}' % LONG,
              '{"@type": ["Thing", "RealEstateListing"], "description": "%s"}' % LONG)),
        ("http://www.homes.example/ID/A/2-St-83000/home/2", T, 200,
         page('{broken', '{"@type": "Product", "description": "too short"}',
              '{"@type": "Product", "description": 42}')),
        ("https://www.homes.example/ID/A/3-St-83000/home/3", T, 404, page()),
        ("https://www.homes.example/ID/A/4-St-83000/home/4", T, 200,
         page('{"@type": "Product", "description": "Second block wins here."}')),
    ]
    df = spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, http_status int, "
                                     "html string")
    got = {r.url_path: r.description for r in ops.page_descriptions(df).collect()}
    assert got == {"ID/A/1-St-83000/home/1": LONG,
                   "ID/A/4-St-83000/home/4": "Second block wins here."}


def test_cache_upsert_prefers_payload_and_is_idempotent(spark):
    snap = spark.createDataFrame(
        [("https://www.homes.example/ID/A/1-St-83000/home/1",),
         ("https://www.homes.example/ID/A/2-St-83000/home/2",)], "url string")
    cache = spark.createDataFrame([("ID/A/2-St-83000/home/2", "old text", T),
                                   ("ID/A/9-St-83000/home/9", "kept", T)],
                                  "url string, description string, cached_at timestamp_ntz")
    pays = payloads(spark, [(1, T, 200, '{"payload": {"listingRemarks": "%s"}}' % LONG),
                            (2, T, 200, '{"payload": {"listingRemarks": {"remarks": "   "}}}')])
    pages = spark.createDataFrame(
        [("https://www.homes.example/ID/A/1-St-83000/home/1", T, 200,
          '<script type="application/ld+json">{"@type": "Product", '
          '"description": "Page text that is long"}</script>')],
        "url string, fetched_at timestamp_ntz, http_status int, html string")
    found = ops.new_texts(ops.payload_texts_by_path(snap, ops.payload_remarks(pays)),
                          ops.page_descriptions(pages))
    merged = ops.upsert_cache(cache, found)
    got = {r.url: r.description for r in merged.collect()}
    assert got == {"ID/A/1-St-83000/home/1": LONG, "ID/A/2-St-83000/home/2": "old text",
                   "ID/A/9-St-83000/home/9": "kept"}
    twice = {r.url: r.description for r in ops.upsert_cache(merged, found).collect()}
    assert twice == got
    texts = reduce_texts(payload_texts(pays).unionByName(page_texts(pages)))
    streamed = {r.url: r.description for r in cache_from_texts(cache, snap, texts).collect()}
    assert streamed == got


def test_payload_texts_are_shuffled_once(spark):
    listings = spark.createDataFrame([("https://a.example/x/home/7",), ("https://a.example/y/home/7",)], "url string")
    payloads = spark.createDataFrame([(7, "Made-up text", dt.datetime(2024, 1, 1))],
                                     "property_id long, remarks string, fetched_at timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = ops.payload_texts_by_path(listings, payloads)
        plan = texts._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # paths and payloads, by property id
        assert {r.url_path: r.text for r in texts.collect()} == {
            "x/home/7": "Made-up text", "y/home/7": "Made-up text"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
