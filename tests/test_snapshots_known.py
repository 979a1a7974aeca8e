"""Ranking payloads with known answers: validation, reruns, flattening and summaries."""

import datetime as dt
import json

import pytest

from rankfold.plans import listings as lp
from rankfold.plans import snapshots as sp
from rankfold.sources import payloads as src

SCHEMA = ("payload_id bigint, file_path string, fetched_at timestamp, landed_at timestamp, "
          "http_status int, body string")


def _body(shops, pretty=False):
    doc = {"restaurants": [{"id": i, "name": f"shop {i}", "review_avg": r, "address": f"street {i}"}
                           for i, r in shops], "pagination": {"page": 1}}
    return json.dumps(doc, indent=2 if pretty else None, ensure_ascii=False)


def _ts(hour, minute=0):
    return dt.datetime(2024, 1, 1, hour, minute)


@pytest.fixture(scope="module")
def districts(spark):
    return spark.createDataFrame([("동", 3100), ("서", 3110), ("북 +구", 3120)], "region string, region_code bigint")


@pytest.fixture(scope="module")
def payloads(spark):
    # made-up collector responses for the test, several deliberately broken
    rows = [
        (1, "240101-09/rank-동.json", _ts(0), _ts(0, 1), 200, _body([(1, 5.0), (2, 4.0)])),
        (2, "240101-10/rank-동.json", _ts(1), _ts(1, 1), 200, _body([(3, 4.5), (2, 4.5)], pretty=True)),
        (3, "240101-09/rank-서.json", _ts(0), _ts(0, 2), 200, _body([(2, 4.75)])),
        # a rerun that fails does not replace the accepted file
        (4, "240101-09/rank-서.json", _ts(0, 30), _ts(0, 31), 503, "<html>busy</html>"),
        # an error document with status 200 has the wrong shape
        (5, "240101-10/rank-서.json", _ts(1), _ts(1, 2), 200, '{"error": 1}'),
        (6, "240101-11/rank-동.json", _ts(2), _ts(2, 1), 200, '{"restaurants":[{"id":1,'),
        (7, "240101-11/rank-서.json", _ts(2), _ts(2, 1), 200, '{"restaurants":[]} trailing'),
        (8, "241301-11/rank-동.json", _ts(2), _ts(2, 1), 200, _body([(9, 4.0)])),
        (9, "240101-11/rank-북 +구.json", _ts(2), _ts(2, 3), 200, '{"restaurants":[]}'),
        (10, "240101-11/rank-남.json", _ts(2), _ts(2, 4), 200, _body([(7, 4.0)])),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_validation_reasons(payloads):
    got = {r["payload_id"]: r["reason"] for r in src.validate_payloads(payloads).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "status", 5: "shape", 6: "json", 7: "json", 8: "path",
                   9: None, 10: None}


def test_flatten_ranks_by_position_per_file(payloads, districts):
    got = sorted((r["region"], r["snapshot_ts"].hour, r["rank"], r["shop_id"], r["review_avg"])
                 for r in src.flatten_snapshots(payloads, districts).collect())
    assert got == [("동", 9, 1, 1, 5.0), ("동", 9, 2, 2, 4.0), ("동", 10, 1, 3, 4.5), ("동", 10, 2, 2, 4.5),
                   ("서", 9, 1, 2, 4.75)]


def test_shop_fields_accept_quoted_numbers_and_reject_other_text(spark, districts):
    body = json.dumps({"restaurants": [
        {"id": "42", "review_avg": "4.5", "name": None},
        {"id": "4x", "review_avg": "n/a", "address": "a, \"b\""},
        {"id": 1.5, "review_avg": True, "name": "  padded  "},
        {"id": None},
        7,
    ]})
    payloads = spark.createDataFrame([(1, "240101-09/rank-동.json", _ts(0), _ts(0), 200, body)], SCHEMA)
    got = [(r["rank"], r["shop_id"], r["review_avg"], r["name"], r["address"])
           for r in src.flatten_snapshots(payloads, districts).orderBy("rank").collect()]
    assert got == [(1, 42, 4.5, None, None), (2, None, None, None, 'a, "b"'), (3, None, None, "  padded  ", None),
                   (4, None, None, None, None), (5, None, None, None, None)]


def test_latest_landed_rerun_replaces_the_file(spark, districts):
    rows = [(1, "240101-09/rank-동.json", _ts(0), _ts(0, 1), 200, _body([(1, 5.0)])),
            (2, "240101-09/rank-동.json", _ts(0, 40), _ts(0, 41), 200, _body([(2, 4.0), (3, 4.0)])),
            (3, "240101-09/rank-동.json", _ts(0, 50), _ts(0, 41), 200, _body([(4, 4.0)]))]
    payloads = spark.createDataFrame(rows, SCHEMA)
    got = sorted(r["shop_id"] for r in src.flatten_snapshots(payloads, districts).collect())
    assert got == [4]


def test_top_shops_summary_and_top_regions(payloads, districts):
    listings = src.flatten_snapshots(payloads, districts)
    shops = {(r["region"], r["shop_id"]): (r["avg_review"], r["avg_rank"], r["appearances"])
             for r in lp.top_shops(listings).collect()}
    assert shops == {("동", 2): (4.25, 2.0, 2), ("동", 1): (5.0, 1.0, 1), ("동", 3): (4.5, 1.0, 1),
                     ("서", 2): (4.75, 1.0, 1)}
    top1 = {(r["region"], r["shop_id"]) for r in lp.top_shops(listings, k=1).collect()}
    assert top1 == {("동", 2), ("서", 2)}
    summary = {r["region"]: (r["avg_review"], r["avg_rank"], r["sum_count"])
               for r in lp.region_summary(lp.top_shops(listings)).collect()}
    assert summary["동"][0] == pytest.approx(13.75 / 3)
    assert summary["동"][1:] == (pytest.approx(4 / 3), 4)
    assert summary["서"] == (4.75, 1.0, 1)
    assert [r["region"] for r in lp.top_regions(lp.region_summary(lp.top_shops(listings))).collect()] == ["서"]


def test_missing_snapshots_reports_gaps(payloads, districts):
    snaps = src.known_region_snapshots(payloads, districts)
    got = sorted(tuple(r) for r in sp.missing_snapshots(snaps, districts).collect())
    assert got == [("동", "240101-11"), ("북 +구", "240101-09"), ("북 +구", "240101-10"),
                   ("서", "240101-10"), ("서", "240101-11")]


def test_rank_changes_against_previous_snapshot(payloads, districts):
    snaps = src.known_region_snapshots(payloads, districts)
    got = sorted((r["region"], r["snapshot_ts"].hour, r["shop_id"], r["rank"], r["prev_rank"], r["delta"])
                 for r in lp.rank_changes(src.explode_listings(snaps, keep_empty=True)).collect())
    assert got == [("동", 9, 1, 1, None, None), ("동", 9, 2, 2, None, None),
                   ("동", 10, 2, 2, 2, 0), ("동", 10, 3, 1, None, None), ("서", 9, 2, 1, None, None)]


def test_unknown_region_and_rerun_log(payloads, districts):
    unknown = [tuple(r) for r in sp.unknown_region_files(payloads, districts).collect()]
    assert unknown == [(10, "240101-11/rank-남.json", "남")]
    log = {r["file_path"]: (r["payloads"], r["kept_payload_id"]) for r in sp.payload_rerun_log(payloads).collect()}
    assert log == {"240101-09/rank-서.json": (2, 3)}


def test_manifest_counts_shops_whatever_the_status(spark):
    rows = [(1, "240101-09/rank-동.json", _ts(0), _ts(0), 500, _body([(1, 5.0), (2, 4.0)])),
            (2, "bad/path.json", _ts(0), _ts(0), 200, '{"restaurants": []}'),
            (3, "240101-09/rank-서.json", _ts(0), _ts(0), 200, "<html/>")]
    got = {r["payload_id"]: (r["snapshot_label"], r["region"], r["listed"])
           for r in sp.snapshot_manifest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("240101-09", "동", 2), 2: (None, None, 0), 3: ("240101-09", "서", None)}


def test_consensus_points(spark):
    listings = spark.createDataFrame(
        [("동", _ts(1), 1, 10), ("동", _ts(1), 2, 11), ("동", _ts(1), 3, 10), ("동", _ts(2), 81, 12),
         ("동", _ts(2), 1, 11)],
        "region string, snapshot_ts timestamp, rank int, shop_id bigint")
    got = [tuple(r) for r in lp.consensus_region_ranking(listings).orderBy("position").collect()]
    assert got == [("동", 1, 11, 159), ("동", 2, 10, 80), ("동", 3, 12, 0)]


def test_rank_exits_and_review_trend(payloads, districts):
    snaps = src.known_region_snapshots(payloads, districts)
    exits = [(r["region"], r["snapshot_ts"].hour, r["shop_id"], r["prev_ts"].hour, r["last_rank"])
             for r in lp.rank_exits(src.explode_listings(snaps, keep_empty=True)).collect()]
    assert exits == [("동", 10, 1, 9, 1)]
    trend = {(r["region"], r["shop_id"]): (r["first_review"], r["last_review"], r["change"])
             for r in lp.shop_review_trend(src.flatten_snapshots(payloads, districts)).collect()}
    assert trend[("동", 2)] == (4.0, 4.5, 0.5)
    assert trend[("동", 1)] == (5.0, 5.0, 0.0)


def test_snapshot_archive_is_the_same_in_any_order_or_batching(spark, payloads, tmp_path):
    from rankfold.jobs import snapshots as jobs

    whole, pieces = str(tmp_path / "whole"), str(tmp_path / "pieces")
    jobs.archive_snapshots(payloads, whole)
    # the later fetch of 240101-09/rank-서 (a failure) and the rest arrive first, the
    # accepted earlier fetches after them
    for part in (payloads.where("payload_id >= 4"), payloads.where("payload_id < 4"), payloads):
        jobs.archive_snapshots(part, pieces)

    def read(path):
        return sorted(tuple(r) for r in spark.read.schema(jobs.ARCHIVE_SCHEMA).parquet(path).collect())

    assert read(pieces) == read(whole)
    assert len(read(whole)) == 5
