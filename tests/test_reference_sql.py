"""Every job with reference SQL matches it, on the smallest folder and on the
folder of odd rows (nulls, repeated rows, repeated keys)."""

import os
import re

import pytest
from pyspark.sql import functions as F
from valuora.operators import adu
from valuora.plans import (approximate, descriptions, listings,
                           prepared)
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def brute_force_keyword_score(text):
    """The keyword rule written directly with Python's regex engine."""
    if text is None:
        return 0.0

    def count(phrases):
        alt = "|".join(sorted(phrases, key=lambda p: (-len(p), p)))
        return len(re.findall(rf"(?i)(?<![^\W_])(?:{alt})(?![^\W_])", text))
    n = count(adu.STRONG_PHRASES + adu.GENERAL_ONLY_PHRASES)
    s = count(adu.STRONG_PHRASES)
    if n == 0:
        return 0.0
    if s >= 3:
        return 1.0
    if s == 2:
        return min(0.7 + 0.1 * n, 1.0)
    if s == 1:
        return min(0.55 + 0.1 * n, 0.95)
    return min(0.25 + 0.1 * n, 0.65)


def test_keyword_score_matches_brute_force(spark, folder):
    rows = listings.snapshot(spark, folder).select(
        "description", adu.keyword_score(F.col("description")).alias("s")).collect()
    assert any(r.s > 0 for r in rows)
    for r in rows:
        assert r.s == pytest.approx(brute_force_keyword_score(r.description), abs=1e-12)


def test_approximate_trim_within_rank_error(spark, folder):
    approx = approximate.approx_price_trim(spark, folder).select("lo", "hi").first()
    prices = sorted(r.price for r in prepared.untrimmed(spark, folder).select("price").collect())
    n = len(prices)
    for value, p in ((approx.lo, 0.01), (approx.hi, 0.99)):
        exact_rank = p * (n - 1)
        ranks = [i for i, x in enumerate(prices) if x == value]
        assert ranks and min(abs(i - exact_rank) for i in ranks) <= max(0.001 * n, 1)


def test_remarks_jobs_run(spark, folder):
    assert descriptions.remarks_from_payloads(spark, folder).count() > 0
    assert descriptions.description_cache_upsert(spark, folder).count() >= \
        spark.read.parquet(os.path.join(folder, "description_cache.parquet")).count()
