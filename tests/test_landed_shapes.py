"""Inputs that real landings bring: folders of part files, stopped merges, long fields, bodies with a tail."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

import pytest

from rankfold.functions.text import csv_fields
from rankfold.jobs import ratings, streams
from rankfold.operators.merge import PartitionedLatestTable
from rankfold.sources import payloads
from rankfold.streaming.snapshots import SnapshotIngest


def as_folders(spark, root, to, *tables):
    for table in tables:
        spark.read.parquet(f"{root}/{table}.parquet").repartition(3).write.parquet(f"{to}/{table}.parquet")


def test_streams_read_folders_of_part_files(spark, sf001, tmp_path):
    as_folders(spark, sf001, tmp_path, "ratings", "feed_docs")
    for job in (streams.ratings_stream_item_means, streams.feed_stream_rows):
        expected = sorted(map(str, job(spark, sf001).collect()))
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == expected
        assert sorted(map(str, job(spark, str(tmp_path), files=1).collect())) == expected
    with pytest.raises(FileNotFoundError):
        streams.ratings_stream_item_means(spark, str(tmp_path / "none"))


def test_stopped_merge_is_finished_by_the_next_read(spark, tmp_path, monkeypatch):
    schema = StructType([StructField("day", StringType()), StructField("k", LongType()), StructField("at", LongType())])
    table = PartitionedLatestTable(spark, str(tmp_path / "t"), schema, ["day", "k"], ["at"], ["day"])
    table.merge(spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], schema))

    def stop(self, pending):
        """Like a stop after the old partition is deleted and before the new one is in place."""
        (tmp_path / "t" / "day=a").rename(tmp_path / "lost")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedLatestTable, "_replace", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(spark.createDataFrame([("a", 3, 1)], schema))
    assert {(r.day, r.k) for r in table.read().collect()} == {("a", 1), ("a", 3), ("b", 2)}


def test_merge_reads_and_rewrites_only_what_it_touches(spark, tmp_path):
    schema = StructType([StructField("day", StringType()), StructField("k", LongType()), StructField("at", LongType())])
    table = PartitionedLatestTable(spark, str(tmp_path / "t"), schema, ["day", "k"], ["at"], ["day"])
    table.merge(spark.createDataFrame([(d, 1, 1) for d in "abc"], schema))
    before = {d: sorted((tmp_path / "t" / f"day={d}").iterdir()) for d in "abc"}
    touched = table.merge(spark.createDataFrame([("b", 2, 1), ("b", 1, 0)], schema))
    assert sorted(map(tuple, touched.select("day", "k", "at").collect())) == [("b", 1, 1), ("b", 2, 1)]
    assert [d for d in "abc" if sorted((tmp_path / "t" / f"day={d}").iterdir()) != before[d]] == ["b"]
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "day#" in plan.split("PartitionFilters: [")[1].split("]")[0] and ">= b" in plan


def test_long_quoted_fields(spark):
    lines = [f'1,"{"x" * 1_000_000}",z', f'1,"{chr(34) * 400_000}",z']
    rows = spark.createDataFrame([(s,) for s in lines], "line string").select(F.transform(csv_fields("line"), F.length)).collect()
    assert [r[0] for r in rows] == [[1, 1_000_000, 1], [1, 200_000, 1]]


@pytest.mark.parametrize("body, ok", [
    ('{"restaurants":[]}', True), (' {"restaurants":[1]} \n', True), ('{"restaurants":[]} {"x":1}', False),
    ('{"restaurants":[]}}', False), ('{"restaurants":[]},{"x":1}', False), ('{"restaurants":[]', False), ("", False), ('{"x":1}', False)])
def test_body_must_be_one_json_value(spark, body, ok):
    found = spark.createDataFrame([(body,)], "b string").select(payloads.restaurants_of(F.col("b")).isNotNull()).first()[0]
    assert found == ok


def test_repeated_keys_are_well_formed(spark):
    rows = [(1, "250101-10/rank-a.json", 200, '{"x":1,"x":2,"restaurants":[{"id":1,"id":1}]}')]
    landed = spark.createDataFrame(rows, "payload_id long, file_path string, http_status int, body string")
    assert payloads.validate_payloads(landed).first().accepted


def test_bodies_of_unknown_regions_are_not_parsed(spark):
    rows = [(n, f"250101-10/rank-{r}.json", 200, '{"restaurants":[]}', None) for n, r in enumerate("abb")]
    landed = spark.createDataFrame(rows, "payload_id long, file_path string, http_status int, body string, landed_at timestamp")
    districts = spark.createDataFrame([("b",), ("c",)], "region string")
    found = payloads.known_region_snapshots(landed, districts)
    assert [r.region for r in found.collect()] == ["b"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("parseJson") < plan.index("Join LeftSemi")


def test_shop_fields_keep_their_json_types(spark):
    body = '{"restaurants":[{"id":7,"name":7,"address":{}},{"id":"-5","name":"n"},{"id":"08","address":"a"},{"id":1.5}]}'
    shops = payloads._compact_shops(payloads.restaurants_of(F.col("b")))
    rows = spark.createDataFrame([(body,)], "b string").select(F.inline(shops)).collect()
    assert [(r.id, r.name, r.address) for r in rows] == [("7", None, None), (None, "n", None), ("08", None, "a"), (None, None, None)]


def test_empty_title_stays_empty_text(spark, tmp_path):
    spark.createDataFrame([(u, 1, 4.0, u) for u in range(12)], "user_id long, movie_id long, rating double, rated_epoch long").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(1, "", "x")], "movie_id long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    assert [tuple(r) for r in ratings.title_ranking(spark, str(tmp_path)).collect()] == [("", 4.0)]


def test_partition_folders_hold_one_file_however_many_tasks_write(spark, tmp_path):
    schema = StructType([StructField("day", StringType()), StructField("k", LongType()), StructField("at", LongType())])
    table = PartitionedLatestTable(spark, str(tmp_path / "t"), schema, ["day", "k"], ["at"], ["day"])
    # made-up payloads for the test: one hour, one district, 50 shops
    shops = ", ".join(f'{{"id": {i}, "name": "n", "address": "a", "review_avg": 4.5}}' for i in range(50))
    payload = spark.sql(f"""SELECT 1L AS payload_id, '250901-09/rank-x.json' AS file_path, now() AS fetched_at, now() AS landed_at,
                            200 AS http_status, '{{"restaurants": [{shops}]}}' AS body""")
    ingest = SnapshotIngest(spark, str(tmp_path / "s"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.merge(spark.createDataFrame([(d, k, 1) for d in "ab" for k in range(50)], schema))
        ingest.apply(payload, spark.createDataFrame([("x",)], "region string"), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert table.read().count() == 100 and ingest.shop_stats().count() == 50
    folders = [*(tmp_path / "t").glob("day=*"), *(tmp_path / "s" / "shop_label_stats").glob("snapshot_month=*")]
    assert [len(list(f.glob("*.parquet"))) for f in folders] == [1, 1, 1]


def test_hours_of_a_month_share_folders(spark, tmp_path):
    # made-up payloads for the test: three hours of one month and one of the next
    payloads = spark.sql("""SELECT id AS payload_id, concat(array('250901-09', '250901-10', '250930-23', '251001-00')[int(id)], '/rank-x.json') AS file_path,
                            now() AS fetched_at, now() AS landed_at, 200 AS http_status, '{"restaurants": [{"id": 1}]}' AS body FROM range(4)""")
    ingest = SnapshotIngest(spark, str(tmp_path / "s"))
    for batch in range(2):
        ingest.apply(payloads.where(f"payload_id % 2 = {batch}"), spark.createDataFrame([("x",)], "region string"), batch)
    assert ingest.listings().count() == 4 and ingest.shop_stats().first().appearances == 4
    for table in "index", "listings", "shop_label_stats":
        assert sorted(f.name for f in (tmp_path / "s" / table).glob("*=*")) == ["snapshot_month=2025-09", "snapshot_month=2025-10"]


def test_bodies_are_parsed_once(spark):
    landed = spark.createDataFrame([(1, "250101-10/rank-a.json", 200, "{}")], "payload_id long, file_path string, http_status int, body string")
    plan = payloads.with_compact_shops(payloads.check_payloads(landed))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
