"""Export line typing, quarantine and the listing snapshot."""

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import NEW_HEADER, OLD_HEADER_SOLD, T0, export_line, exports_frame
from valuora.operators import listings as ops
from valuora.streaming.refresh import SnapshotRefresher, merge_snapshot


def sample(spark):
    later = T0 + dt.timedelta(days=30)
    return exports_frame(spark, [
        # The same listing twice: the later export has a blank price.
        export_line(mls_id="JF1", line_no=1, price="$510,000"),
        export_line(mls_id=" jf1 ", line_no=1, exported_at=later, price=None,
                    source_path="exports/2026-08-05/b000/juniper_flats_active.csv"),
        # Two id-less lines and an exact repeat of one of them.
        export_line(mls_id=None, line_no=2),
        export_line(mls_id=None, line_no=2),
        export_line(mls_id="  ", line_no=3),
        # New layout, sold by its sale type and file name, out-of-state copy.
        export_line(mls_id="SR9", line_no=4, header=NEW_HEADER, sale_type="PAST SALE",
                    sold_date="October-3-2025", state="ID", city="k3x9qa Cedar Hollow",
                    source_path="exports/manual/Cedar Hollow/Sold_drop_20260706_b000.csv"),
        export_line(mls_id="OR1", line_no=5, header=NEW_HEADER, state="OR"),
        export_line(mls_id=None, line_no=0, header=NEW_HEADER,
                    sale_type="In accordance with local rules"),
        export_line(mls_id="OV1", line_no=6, overflow="extra"),
        # Old layout with a sold column.
        export_line(mls_id="JF2", line_no=7, header=OLD_HEADER_SOLD, sold="true", city=None),
        export_line(mls_id="JF3", line_no=8, header=OLD_HEADER_SOLD, sold=None, city=None),
    ])


def test_snapshot_keeps_most_complete_and_idless_lines(spark):
    snap = {(r.mls_id, r.source_path, r.line_no): r
            for r in ops.listing_snapshot(sample(spark)).collect()}
    jf1 = [r for k, r in snap.items() if k[0] == "JF1"]
    assert len(jf1) == 1 and jf1[0].price == 510000.0
    idless = [r for k, r in snap.items() if k[0] is None]
    assert sorted(r.line_no for r in idless) == [2, 3]
    sr9 = [r for k, r in snap.items() if k[0] == "SR9"][0]
    assert sr9.sold and sr9.city == "Cedar Hollow" and sr9.sold_date == dt.date(2025, 10, 3)
    assert not any(k[0] in ("OR1", "OV1") for k in snap)
    jf2 = [r for k, r in snap.items() if k[0] == "JF2"][0]
    jf3 = [r for k, r in snap.items() if k[0] == "JF3"][0]
    assert jf2.sold and not jf3.sold and jf2.city == "Juniper Flats"


def test_quarantine_reasons(spark):
    reasons = sorted((r.line_no, r.reason) for r in ops.quarantined_lines(sample(spark)).collect())
    assert reasons == [(0, "disclaimer"), (5, "out_of_state"), (6, "overflow")]


def test_snapshot_merge_is_order_free(spark):
    lines = sample(spark)
    whole = ops.listing_snapshot(lines)
    parts = [lines.filter(F.col("line_no") <= 2), lines.filter(F.col("line_no") > 2)]
    forward = merge_snapshot(merge_snapshot(None, parts[0]), parts[1])
    backward = merge_snapshot(merge_snapshot(None, parts[1]), parts[0])
    again = merge_snapshot(forward, parts[1])
    key = lambda df: sorted(map(tuple, df.select(*ops.SNAPSHOT_COLUMNS).collect()), key=str)
    assert key(forward) == key(whole) == key(backward) == key(again)


def test_a_batch_rewrites_only_its_buckets(spark, tmp_path):
    lines = sample(spark)
    key = lambda df: sorted(map(tuple, df.select(*ops.SNAPSHOT_COLUMNS).collect()), key=str)
    refresher = SnapshotRefresher(spark, str(tmp_path))
    refresher(lines.where("false"), 0)
    assert refresher.current_snapshot() is None
    refresher(lines.where("line_no > 1"), 1)
    before = refresher.snapshots.folders(1)
    refresher = SnapshotRefresher(spark, str(tmp_path))  # as after a restart
    for _ in range(2):  # the second time is a replay
        refresher(lines.where("line_no <= 1"), 2)
        after = refresher.snapshots.folders(2)
        changed = {b for b in after if after[b] != before.get(b)}
        assert len(changed) == 1 and before.keys() <= after.keys()
        assert key(refresher.current_snapshot()) == key(ops.listing_snapshot(lines))


def test_dedup_by_address_counts_repeats(spark):
    rows = ops.dedup_by_address(sample(spark)).collect()
    assert len(rows) == 1 and rows[0].n_lines == 3
