"""Listing history: payloads beat exports per district and hour, in any loading order."""

import datetime as dt
import os

import pytest

from rankfold.jobs import snapshots as jobs
from rankfold.plans import history as plan
from rankfold.sources import payloads as src

from .helpers import assert_same_rows, duck

NOON, ONE = dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 13)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_reference_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(jobs.listing_history(spark, root).collect(), duck(root).execute(plan.LISTING_HISTORY_SQL).fetchall())


def _payload(n, hour, shops, landed):
    body = '{"restaurants": [' + ", ".join(f'{{"id": {s}, "name": "p{s}"}}' for s in shops) + "]}"
    return n, f"250101-{hour}/rank-east.json", landed, landed, 200, body


@pytest.fixture(scope="module")
def loads(spark):
    """Made-up exports of two hours, and payloads that replace one of them twice and empty the other."""
    districts = spark.createDataFrame([("east",)], "region string")
    exports = spark.createDataFrame([
        ("rank-export-east.csv", 0, 1, "e1", 4.5, 1, "250101-12"), ("rank-export-east.csv", 0, 1, "e1", 4.5, 1, "250101-12"),
        ("rank-export-east.csv", 0, 2, "e2", None, 1, "250101-13"), ("rank-export-east.csv", 0, 3, "e3", 4.0, 1, "250101-14"),
        ("rank-export-east.csv", 0, 4, "e4", 4.0, 1, None), ("rank-export-east.csv", 0, 5, "e5", 4.0, 1, "250141-14"),
        ("rank-export-west.csv", 0, 6, "e6", 4.0, 1, None)],
        "file_name string, row_index long, shop_id long, name string, review_avg double, rank int, snapshot_label string")
    known = plan.known_exports(exports, districts)
    payload = lambda *rows: plan.payload_hours(src.known_region_snapshots(spark.createDataFrame(
        list(rows), "payload_id long, file_path string, fetched_at timestamp, landed_at timestamp, http_status int, body string"), districts))
    assert sorted(r.shop_id for r in plan.unlabelled(known).collect()) == [4, 5]
    return [plan.export_hours(known), payload(_payload(1, 12, [7], NOON)), payload(_payload(2, 12, [8, 9], ONE), _payload(3, 13, [], ONE))]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2, 0, 1, 2), (2, 2, 0, 1)])
def test_order_and_repetition_do_not_matter(spark, loads, tmp_path, order):
    table = plan.history_table(spark, str(tmp_path / "history"))
    for n in order:
        table.merge(loads[n])
    found = sorted((r.snapshot_ts.hour, r.rank, r.shop_id, r.name, r.source) for r in plan.listing_rows(table.read()).collect())
    assert found == [(12, 1, 8, "p8", "payload"), (12, 2, 9, "p9", "payload"), (14, 1, 3, "e3", "export")]
