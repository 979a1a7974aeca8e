"""Payload, listing and export jobs against their DuckDB statements over the landed tables."""

import pytest

from rankfold.jobs import exports as ex
from rankfold.jobs import snapshots as sn
from rankfold.plans import listings as lp
from rankfold.plans import snapshots as sp
from rankfold.sources import payloads as pp

from .helpers import assert_same_rows, duck

CASES = [
    (sn.flatten_snapshots, pp.FLATTEN_SNAPSHOTS_SQL),
    (sn.payload_validation, pp.PAYLOAD_VALIDATION_SQL),
    (sn.listed_shop_ids, lp.LISTED_SHOP_IDS_SQL),
    (sn.shop_name_counts, lp.SHOP_NAME_COUNTS_SQL),
    (sn.address_counts, lp.ADDRESS_COUNTS_SQL),
    (sn.multi_region_shops, lp.MULTI_REGION_SHOPS_SQL),
    (sn.daily_region_scores, lp.DAILY_REGION_SCORES_SQL),
    (sn.shop_first_last_seen, lp.SHOP_FIRST_LAST_SEEN_SQL),
    (sn.consensus_region_ranking, lp.CONSENSUS_REGION_RANKING_SQL),
    (sn.distinct_shop_names, lp.DISTINCT_SHOP_NAMES_SQL),
    (sn.region_listings, lp.REGION_LISTINGS_SQL),
    (sn.payload_region_summary, lp.PAYLOAD_REGION_SUMMARY_SQL),
    (sn.rank_changes, lp.RANK_CHANGES_SQL),
    (sn.rank_exits, lp.RANK_EXITS_SQL),
    (sn.shop_review_trend, lp.SHOP_REVIEW_TREND_SQL),
    (sn.distinct_snapshots, sp.DISTINCT_SNAPSHOTS_SQL),
    (sn.missing_snapshots, sp.MISSING_SNAPSHOTS_SQL),
    (sn.unknown_region_files, sp.UNKNOWN_REGION_FILES_SQL),
    (sn.snapshot_manifest, sp.SNAPSHOT_MANIFEST_SQL),
    (ex.exports_to_listings, lp.EXPORT_LISTINGS_SQL),
    (ex.top_shops, lp.TOP_SHOPS_SQL),
    (ex.top_shops_by_rank, lp.TOP_SHOPS_BY_RANK_SQL),
    (ex.region_summary, lp.REGION_SUMMARY_SQL),
    (ex.top_regions, lp.TOP_REGIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, which, job, sql):
    root = f"{data_root}/{which}"
    assert_same_rows(job(spark, root).collect(), duck(root).execute(sql).fetchall())


def test_region_csv_export_reads_back_exactly(spark, sf001):
    sql = f"""
    SELECT region, strftime(snapshot_ts, '%y%m%d-%H') AS snapshot_label, rank - 1 AS row_index, shop_id,
           nullif(name, '') AS name, review_avg, rank
    FROM ({pp.FLATTEN_SNAPSHOTS_SQL})"""
    assert_same_rows(sn.region_csv_export(spark, sf001).collect(), duck(sf001).execute(sql).fetchall())


def test_snapshot_archive_keeps_current_bodies(spark, sf001):
    sql = f"SELECT snapshot_label, region, payload_id, landed_at, body FROM ({pp.CURRENT_PAYLOADS_SQL})"
    assert_same_rows(sn.snapshot_archive(spark, sf001).collect(), duck(sf001).execute(sql).fetchall())
